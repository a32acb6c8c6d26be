"""Streaming ingest of export lines as they land.

Each micro-batch of new lines is split and cleaned exactly as the batch
ingest does, then written three ways: accepted rows to ``incidents``,
rejected lines (with file, line number and failed check) to ``quarantine``,
and the three topic payloads of accepted rows to ``feeds/topic=<topic>``.
Each output of batch ``N`` goes to its own ``batch_id=N`` folder, replaced
whole if the batch is retried, so together with the checkpoint every line is
ingested exactly once across stops and restarts. A batch's feed files hold their
messages in order of file and line. When no more exports will come,
``close_feeds`` appends one end marker per topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.operators import ingest as ing
from tardy.plans.feeds import report_payloads
from tardy.plans.lines import LINE_KEYS, check_lines
from tardy.sources import feeds

INCIDENT_LINE_COLUMNS = [*LINE_KEYS, *ing.INCIDENT_COLUMNS]


class LineIngest:
    """``foreachBatch`` handler writing incidents, quarantine and feeds under ``out_dir``."""

    def __init__(self, out_dir: str, legacy: bool = False):
        self.out_dir = out_dir.rstrip("/")
        self.legacy = legacy

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        checked = check_lines(lines, self.legacy)
        checked.persist()
        try:
            ok = checked.where(F.col("status") == F.lit(ing.OK))
            ok.select(*INCIDENT_LINE_COLUMNS).write.mode("overwrite").parquet(
                f"{self.out_dir}/incidents/batch_id={batch_id}")
            ing.rejected(checked).select(*LINE_KEYS, "line", "status").write.mode("overwrite").parquet(
                f"{self.out_dir}/quarantine/batch_id={batch_id}")
            messages = ok.select(*LINE_KEYS, F.inline(report_payloads())).select("topic", *LINE_KEYS, "value")
            messages = messages.repartitionByRange("topic", *LINE_KEYS).sortWithinPartitions("topic", *LINE_KEYS)
            messages.write.mode("overwrite").partitionBy("topic").parquet(
                f"{self.out_dir}/feeds/batch_id={batch_id}")
        finally:
            checked.unpersist()


def close_feeds(spark: SparkSession, out_dir: str) -> None:
    """Append the end marker of every topic (idempotent: rewrites the marker folder)."""
    markers = spark.createDataFrame(
        [(t, None, None, feeds.end_marker_payload(t)) for t in feeds.TOPICS],
        "topic string, file_name string, line_no bigint, value string",
    )
    markers.write.mode("overwrite").partitionBy("topic").parquet(f"{out_dir.rstrip('/')}/feeds/batch_id=end")


def read_incidents(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/incidents").select(*INCIDENT_LINE_COLUMNS)


def read_feeds(spark: SparkSession, out_dir: str) -> DataFrame:
    """All topic messages written so far, in order of topic, file and line, each topic's marker last."""
    messages = spark.read.parquet(f"{out_dir.rstrip('/')}/feeds").select("topic", *LINE_KEYS, "value")
    return messages.orderBy("topic", F.col("file_name").asc_nulls_last(), "line_no")
