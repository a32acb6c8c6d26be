"""Ingest of raw export lines (``report_lines``): header skip, splitting, cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.operators import ingest as ing
from tardy.schemas import BORO_POS, DELAY_POS, REASON_POS, REPORT_FIELDS, TIME_POS, VENDOR_POS
from tardy.session import prepare
from tardy.sources.lines import legacy_fields, quoted_fields, strip_cr, well_formed
from tardy.sources.reports import read_report_lines

LINE_KEYS = ("file_name", "line_no")


def lines_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/report_lines.parquet"


def check_lines(lines: DataFrame, legacy: bool = False) -> DataFrame:
    """Every non-header line with its cleaned fields and status.

    Standard splitting honours quotes and needs exactly 21 fields; legacy
    splitting reproduces the old splitter (quoted ';' become spaces, quotes
    stay) and needs at least 12 fields. Lines that do not split are
    ``malformed``; the rest get the report checks.
    """
    body = lines.where(F.col("line_no") != F.lit(1)).withColumn("clean_line", strip_cr(F.col("line")))
    if legacy:
        parts = legacy_fields(F.col("clean_line"))
        fields = body.withColumn("parts", parts).select(
            *LINE_KEYS, "line",
            (F.size("parts") >= F.lit(DELAY_POS + 1)).alias("shape_ok"),
            F.get(F.col("parts"), REASON_POS).alias("reason"),
            F.get(F.col("parts"), TIME_POS).alias("time_text"),
            F.get(F.col("parts"), BORO_POS).alias("boro"),
            F.get(F.col("parts"), VENDOR_POS).alias("vendor"),
            F.get(F.col("parts"), DELAY_POS).alias("delay_text"),
        )
    else:
        shaped = body.withColumn("shape_ok", well_formed(F.col("clean_line")))
        ok = F.col("shape_ok")
        rec = F.when(ok, quoted_fields(F.col("clean_line")))
        fields = shaped.withColumn("rec", rec).select(
            *LINE_KEYS, "line", "shape_ok",
            *[F.when(ok, F.coalesce(F.col("rec")[REPORT_FIELDS[pos]], F.lit(""))).alias(name)
              for pos, name in ((REASON_POS, "reason"), (TIME_POS, "time_text"), (BORO_POS, "boro"),
                                (VENDOR_POS, "vendor"), (DELAY_POS, "delay_text"))],
        )
    return ing.check_reports(fields, shape_ok=F.col("shape_ok"))


def ingest_lines(spark: SparkSession, tables_dir: str, legacy: bool = False) -> DataFrame:
    prepare(spark)
    return ing.accepted(check_lines(read_report_lines(spark, lines_path(tables_dir)), legacy), keep=LINE_KEYS)


def ingest_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents from raw export lines with standard quoting, keyed by file and line.

    ``check_lines`` keeps the rejected lines with their failed check, for the
    quarantine (``tardy.operators.ingest.rejected``).
    """
    return ingest_lines(spark, tables_dir, legacy=False)


def ingest_report_lines_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents from raw export lines split the legacy way, to reproduce old runs."""
    return ingest_lines(spark, tables_dir, legacy=True)
