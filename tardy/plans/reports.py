"""The whole batch report: every query at every window size from one pass over the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions.render import latency_ns
from tardy.operators.partials import REPORTS, WINDOW, daily_partials, entries, in_windows, merged, report_lines
from tardy.plans.ingest import load_incidents
from tardy.session import materialize, shared_dir
from tardy.sources.sinks import write_report


def report_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sums behind all seven reports, per window, slot and name.

    The export is read and cleaned once; days' sums give weeks and months.
    """
    rows = load_incidents(spark, tables_dir, with_arrival=True)
    return merged(in_windows(daily_partials(rows, F.array(*entries().values()))), *WINDOW)


def all_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``query, grain, window_start, line, newest_arrival`` of all seven reports."""
    return report_lines(report_sums(spark, tables_dir))


def write_reports(lines: DataFrame, out_dir: str) -> None:
    """Write ``<out_dir>/<query>/<grain>`` for every report, each as one text file in window order.

    The files of an earlier run are replaced, also by an empty file where a
    report has no windows any more. ``lines`` has ``query, grain, window_start,
    line, latency_ns`` and is read once per report.
    """
    for query, grain in REPORTS:
        own = lines.where((F.col("query") == query) & (F.col("grain") == grain))
        write_report(own, f"{out_dir.rstrip('/')}/{query}/{grain}")


def run_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the export once, write all seven result files, and return their lines.

    The files go to ``out_dir``, by default ``reports`` in the shared folder.
    """
    lines = all_report_lines(spark, tables_dir)
    lines = materialize(lines.withColumn("latency_ns", latency_ns(F.col("newest_arrival"))))
    write_reports(lines, out_dir or f"{shared_dir(spark)}/reports")
    return lines.select(*WINDOW, "line")
