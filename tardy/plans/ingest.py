"""Ingest jobs over the report export table ``bus_reports``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions.delay import with_delay_minutes
from tardy.operators import ingest as ing
from tardy.session import prepare
from tardy.sources.reports import read_reports


def reports_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/bus_reports.parquet"


def checked_reports(spark: SparkSession, tables_dir: str, with_arrival: bool = False) -> DataFrame:
    """Every report row with its cleaned fields and the first failed check."""
    prepare(spark)
    raw = read_reports(spark, reports_path(tables_dir), with_arrival=with_arrival)
    keep = ("arrived_at",) if with_arrival else ()
    return ing.check_reports(ing.report_fields(raw, keep=keep))


def load_incidents(spark: SparkSession, tables_dir: str, with_arrival: bool = False) -> DataFrame:
    """The incidents every query starts from (``with_arrival`` adds ``arrived_at``)."""
    keep = ("arrived_at",) if with_arrival else ()
    return ing.accepted(checked_reports(spark, tables_dir, with_arrival), keep=keep)


def ingest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ``bus_reports`` into incidents: delay in minutes, 300-minute gate, UTC event time.

    Columns: ``occurred_on, boro, reason, vendor, delay_min``. Use
    ``tardy.operators.ingest.write_ingest`` on ``checked_reports`` to write the
    incidents table and the quarantine in one pass.
    """
    return load_incidents(spark, tables_dir)


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: how many reports are usable and why the others are not."""
    return ing.status_counts(checked_reports(spark, tables_dir))


def normalize_delay_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct free-text delay with its report count and its minutes.

    Texts are counted first (a partial aggregate per task), and the cleaning
    runs once per distinct text rather than once per report.
    """
    prepare(spark)
    raw = read_reports(spark, reports_path(tables_dir))
    text = F.coalesce(F.col(raw.columns[11]), F.lit(""))
    counts = raw.groupBy(text.alias("delay_text")).agg(F.count(F.lit(1)).alias("n"))
    return with_delay_minutes(counts, "delay_text", "delay_min").select("delay_text", "n", "delay_min")


def quarantine_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected reports with all their fields as they came, and in ``failed_check`` the first check they fail."""
    prepare(spark)
    raw = read_reports(spark, reports_path(tables_dir))
    checked = ing.check_reports(ing.report_fields(raw.withColumn("raw", F.struct("*")), keep=("raw",)))
    return ing.rejected(checked).select("raw.*", F.col("status").alias("failed_check"))
