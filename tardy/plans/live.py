"""Live queries run over a stored feed, to completion.

Each job replays the stored feed table through the Structured Streaming job
(file connector, ``availableNow`` trigger) into a fresh folder under the
session's shared checkpoint folder, and returns the final result the stream
wrote. The whole feed lands as one input, so the final result equals the
batch computation over the same messages; windows the end marker closes are
emitted once, and the marker's own window never is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.session import prepare, shared_dir
from tardy.streaming import running, runner
from tardy.streaming.ingest import read_incidents

# Patterns, because a stream reads a table that is one file only through a pattern;
# they match a table that is a folder of part files as well.
FEED_TABLE = "feed_messages.parque[t]"
LINES_TABLE = "report_lines.parque[t]"


def _run_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = f"{shared_dir(spark)}/live/{name}-{uuid.uuid4().hex}"
    return f"{base}/out", f"{base}/checkpoint"


def run_feed_query(spark: SparkSession, tables_dir: str, query: str, grain: str) -> DataFrame:
    """Run live ``query`` at ``grain`` over the stored feed and read back its result."""
    prepare(spark)
    out, ck = _run_dirs(spark, f"{query}-{grain}")
    runner.run_to_end(spark, query, grain, "file", f"{tables_dir.rstrip('/')}/{FEED_TABLE}", out, ck)
    return runner.read_result(spark, query, out)


def stream_boro_delay_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live daily borough means, final result."""
    return run_feed_query(spark, tables_dir, "boro_delay", "day")


def stream_boro_delay_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live weekly borough means, final result."""
    return run_feed_query(spark, tables_dir, "boro_delay", "week")


def stream_boro_delay_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live monthly borough means, final result."""
    return run_feed_query(spark, tables_dir, "boro_delay", "month")


def stream_top_reasons_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live daily top reasons per slot, final result."""
    return run_feed_query(spark, tables_dir, "top_reasons", "day")


def stream_top_reasons_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live weekly top reasons per slot, final result."""
    return run_feed_query(spark, tables_dir, "top_reasons", "week")


def stream_split_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live daily slot rankings paired by window, final result."""
    return run_feed_query(spark, tables_dir, "split", "day")


def stream_split_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live weekly slot rankings paired by window, final result."""
    return run_feed_query(spark, tables_dir, "split", "week")


def stream_vendor_rank_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live daily top vendors, final result."""
    return run_feed_query(spark, tables_dir, "vendor_rank", "day")


def stream_vendor_rank_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live weekly top vendors, final result."""
    return run_feed_query(spark, tables_dir, "vendor_rank", "week")


def stream_running_merge_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running daily rankings merged by union; each window's last revision."""
    return run_feed_query(spark, tables_dir, "running_merge", "day")


def stream_running_merge_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running weekly rankings merged by union; each window's last revision."""
    return run_feed_query(spark, tables_dir, "running_merge", "week")


def stream_running_join_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running daily rankings joined by window; each window's last revision."""
    return run_feed_query(spark, tables_dir, "running_join", "day")


def stream_running_join_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running weekly rankings joined by window; each window's last revision."""
    return run_feed_query(spark, tables_dir, "running_join", "week")


def stream_reports(spark: SparkSession, tables_dir: str, since: str | None = None, limit: int | None = None) -> DataFrame:
    """All live reports from one read of the feed: ``query, grain, window_start, line, newest_arrival``."""
    prepare(spark)
    out, ck = _run_dirs(spark, "reports")
    runner.run_to_end(spark, "reports", "day", "file", f"{tables_dir.rstrip('/')}/{FEED_TABLE}", out, ck, None, since, limit)
    return runner.read_result(spark, "reports", out)


def changelog_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision a running daily ranking writes: ``batch_id, window_start, am, pm, key, value``.

    The stored feed is replayed in arrival order as several micro-batches
    (``tardy.streaming.replay``), so windows are revised as their counts grow.
    """
    from tardy.streaming.replay import stage_in_arrival_order

    prepare(spark)
    out, ck = _run_dirs(spark, "changelog-day")
    staged, files = stage_in_arrival_order(spark, f"{tables_dir.rstrip('/')}/{FEED_TABLE}", f"{out}-feed")
    runner.run_to_end(spark, "running_merge", "day", "file", staged, out, ck, limit=files)
    return running.read_changelog(spark, out)


def stream_ingest_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest of the stored export lines; the incidents it appended."""
    prepare(spark)
    out, ck = _run_dirs(spark, "ingest-lines")
    runner.run_to_end(spark, "ingest_lines", "day", "file", f"{tables_dir.rstrip('/')}/{LINES_TABLE}", out, ck, last=True)
    return read_incidents(spark, out)
