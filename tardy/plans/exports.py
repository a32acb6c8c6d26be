"""Reports kept up to date as further export files arrive.

The store holds partial sums of every run that added files, so adding a file
reads only that file, and the order in which files arrive doesn't matter. Each
run also logs the report lines it changed; a window's current line is the one
logged last. The names of the added files are written at the very end: a run that
broke off is done again as a whole, and no file is added twice.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions.render import latency_ns
from tardy.operators import ingest as ing
from tardy.operators.partials import SUMS, WINDOW, daily_partials, entries, in_windows, merged, report_lines
from tardy.plans.ingest import checked_reports
from tardy.plans.lines import check_lines, lines_path
from tardy.plans.reports import write_reports
from tardy.session import prepare, shared_dir
from tardy.sources.reports import read_report_lines

TABLES = {
    "files": "file_name string",
    "lines": "query string, grain string, window_start date, old_line string, new_line string, latency_ns bigint",
    "sums": "query string, day date, slot string, name string, "
            + "".join(f"{c} bigint, " for c in SUMS) + "newest_arrival timestamp, newest_event timestamp",
}

CHECKED = (
    "file_name string, line_no bigint, line string, occurred_on timestamp, boro string, reason string, vendor string, "
    "delay_min int, arrived_at timestamp, status string"
)


class KeptReports:
    """All reports over the export files added so far, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = prepare(spark), path.rstrip("/")
        for name, schema in TABLES.items():  # run 0 is empty, so that every table can be read
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.path}/{name}/run=0")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(f"{TABLES[name]}, run int").parquet(f"{self.path}/{name}")

    def _put(self, name: str, run: int, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.path}/{name}/run={run}")
        return self._read(name).where(F.col("run") == run).drop("run")

    def next_run(self) -> int:
        return (self._read("files").agg(F.max("run")).first()[0] or 0) + 1

    def without_added(self, rows: DataFrame) -> DataFrame:
        """The rows whose ``file_name`` isn't in yet."""
        return rows.join(self._read("files").select("file_name"), "file_name", "left_anti")

    def lines(self) -> DataFrame:
        """``query, grain, window_start, line, latency_ns``: every window's current line."""
        log = self._read("lines").where(F.col("run") < self.next_run())
        last = log.groupBy(*WINDOW).agg(F.max_by(F.struct("new_line", "latency_ns"), "run").alias("last"))
        return last.select(*WINDOW, F.col("last.new_line").alias("line"), "last.latency_ns")

    def add(self, checked: DataFrame) -> DataFrame:
        """Add the accepted rows of new files and return the report lines that this changes.

        ``checked`` has ``file_name`` and ``arrived_at`` beside the columns of
        ``check_reports``; files that are in already are skipped. Only windows
        that the new rows touch are computed. The result is ``query, grain,
        window_start, old_line, new_line``.
        """
        run = self.next_run()
        checked = self.without_added(checked)
        rows = ing.accepted(checked, keep=("arrived_at",))
        new = self._put("sums", run, daily_partials(rows, F.array(*entries().values())))
        touched = in_windows(new).select(*WINDOW).distinct()
        everything = in_windows(self._read("sums").where(F.col("run") <= run).drop("run"))
        lines = report_lines(merged(everything.join(touched, [*WINDOW], "left_semi"), *WINDOW))
        before = self.lines().select(*WINDOW, F.col("line").alias("old_line"))
        changed = lines.join(before, [*WINDOW], "left").where(~F.col("old_line").eqNullSafe(F.col("line")))
        changed = self._put("lines", run, changed.select(
            *WINDOW, "old_line", F.col("line").alias("new_line"), latency_ns(F.col("newest_arrival")).alias("latency_ns")))
        self._put("files", run, checked.select("file_name").distinct())
        return changed.drop("latency_ns")


def add_exports(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Add the export files in `report_lines` to the reports over `bus_reports`, and return the changed lines.

    The reports are kept in ``store_dir`` (by default a new folder in the shared
    one), which starts with `bus_reports`; later runs add only files that are new
    to it. Checked lines go to ``checked`` there: ``status=ok`` holds the accepted
    ones, the other folders are the quarantine. ``reports`` holds the seven result
    files, in which unchanged windows keep their lines.
    """
    store_dir = store_dir or f"{shared_dir(spark)}/kept-reports-{uuid4().hex}"
    kept = KeptReports(spark, store_dir)
    old = checked_reports(spark, tables_dir, with_arrival=True).withColumn("file_name", F.lit("bus_reports"))
    if not kept.without_added(spark.createDataFrame([("bus_reports",)], "file_name string")).isEmpty():
        kept.add(old)
    path = f"{store_dir.rstrip('/')}/checked/run={kept.next_run()}"
    lines = kept.without_added(read_report_lines(spark, lines_path(tables_dir)))
    checked = check_lines(lines).select("file_name", "line_no", "line", "status", *ing.INCIDENT_COLUMNS)
    checked.withColumn("arrived_at", F.current_timestamp()).write.mode("overwrite").partitionBy("status").parquet(path)
    changed = kept.add(spark.read.schema(CHECKED).parquet(path))
    write_reports(kept.lines(), f"{store_dir.rstrip('/')}/reports")
    return changed
