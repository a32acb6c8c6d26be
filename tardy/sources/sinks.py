"""Writers: report text files, per-grain result folders, topic feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.functions.render import file_line
from tardy.session import materialize
from tardy.sources.feeds import TOPIC_FIELDS, end_marker_payload

# Messages of a topic that are published by one task, before the next ones.
ROWS_PER_WRITE = 1_000_000


def write_report(lines: DataFrame, path: str) -> None:
    """Write one text file of report lines at ``path``, in window order, in place of an earlier one.

    ``lines`` has ``window_start, line, latency_ns`` (one row per window, so
    the file holds as many lines as there are windows). Each written line is
    ``<line>; <latency_ns>``. The rows go to a single partition, sorted by
    window start, so the folder holds exactly one ordered part file.
    """
    (lines.select("window_start", file_line(F.col("line"), F.col("latency_ns")).alias("value"))
          .repartition(1)
          .sortWithinPartitions("window_start")
          .select("value")
          .write.mode("overwrite").text(path))


def write_by_grain(results: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a multi-grain result as one folder per grain (``grain=day`` and so on)."""
    results.write.mode(mode).partitionBy("grain").parquet(path)


def write_feeds(messages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write topic messages (``topic, seq, value``) as one folder per topic."""
    messages.write.mode(mode).partitionBy("topic").parquet(path)


def publish(messages: DataFrame, connector: str, target: str, rows_per_write: int = ROWS_PER_WRITE) -> None:
    """Publish ``topic, seq, value`` messages in order of ``seq``, the end markers last.

    Ranges of ``seq`` are written one after the other, and within a range each
    topic by one task, so a topic keeps its order in a broker's partition and in
    the files that a live query reads oldest first. The markers follow when all
    data is written: a live query that saw one early would take everything after
    it for late. ``kafka`` needs Spark's Kafka connector on the class path;
    ``target`` is then the bootstrap servers (``pulsar``: its service URL).
    ``file`` appends feed tables that live queries read, one folder per topic
    under ``target``.
    """
    if connector not in ("file", "kafka", "pulsar"):
        raise ValueError(f"unknown connector {connector!r}")
    messages = materialize(messages.select("topic", "seq", "value"))
    marker = F.col("value").isin([end_marker_payload(topic) for topic in TOPIC_FIELDS])
    first, last = messages.agg(F.min("seq"), F.max("seq")).first()
    ranges = [(~marker) & F.col("seq").between(low, low + rows_per_write - 1) for low in range(first or 0, (last or 0) + 1, rows_per_write)]
    for chosen in [*ranges, marker]:
        ordered = messages.where(chosen).repartition("topic").sortWithinPartitions("topic", "seq")
        if connector == "file":
            stored = ordered.select(F.col("seq").cast("bigint").alias("message_id"), "topic", F.current_timestamp().alias("publish_time"), "value")
            stored.write.mode("append").partitionBy("topic").parquet(target)
        else:
            server = "kafka.bootstrap.servers" if connector == "kafka" else "service.url"
            ordered.select("topic", F.col("value").cast("string")).write.format(connector).option(server, target).save()
