"""Past export files as live topic feeds, each message with the time when it is due."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.operators import ingest as ing
from tardy.operators.sequence import dense_sequence, prior_max
from tardy.plans.feeds import report_payloads
from tardy.plans.lines import LINE_KEYS, check_lines, lines_path
from tardy.session import prepare
from tardy.sources import feeds
from tardy.sources.reports import read_report_lines

# Lines of one file that are numbered together.
LINES_PER_CHUNK = 1_000_000


def replay_exports(spark: SparkSession, tables_dir: str, speed: float = 1.0) -> DataFrame:
    """The accepted lines of `report_lines` as messages ``topic, seq, send_ms, value``.

    Lines are replayed by file name and line number, one message per topic each,
    and every topic ends with its end marker. ``send_ms`` counts from the first
    message: a line is due when event time, as far as the lines so far have
    reached, comes to it, divided by ``speed``; late lines are due at once. Lines
    are numbered and event times carried forward chunk by chunk, never in one
    task. Write the feeds with ``tardy.sources.sinks.publish``, which keeps their
    order and sends the end markers last.
    """
    prepare(spark)
    checked = check_lines(read_report_lines(spark, lines_path(tables_dir)))
    rows = ing.accepted(checked, keep=(*LINE_KEYS, "time_text")).withColumn("event_ms", F.unix_millis("occurred_on"))
    chunk = F.struct("file_name", F.floor(F.col("line_no") / LINES_PER_CHUNK))
    numbered, last = dense_sequence(rows, [], list(LINE_KEYS), chunk, "seq", with_total=True)
    timed = prior_max(numbered.withColumn("feed", F.lit(0)), ["feed"], "seq", "event_ms", "reached_ms")
    reached = F.greatest("event_ms", "reached_ms")
    ends = timed.agg(F.min_by("event_ms", "seq").alias("first"), F.max("event_ms").alias("last")).first()

    def due(ms):
        return F.floor((ms - F.lit(ends["first"])) / F.lit(speed)).cast("bigint")

    messages = timed.select("seq", due(reached).alias("send_ms"), F.inline(report_payloads())).select("topic", "seq", "send_ms", "value")
    markers = spark.createDataFrame(
        [(t, last + 1, feeds.end_marker_payload(t)) for t in feeds.TOPICS], "topic string, seq bigint, value string"
    ).select("topic", "seq", F.coalesce(due(F.lit(ends["last"])), F.lit(0)).alias("send_ms"), "value")
    return messages.unionByName(markers)
