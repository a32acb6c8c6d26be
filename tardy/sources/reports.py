"""Report exports: the 21-field table and ``;`` text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.schemas import RAW_REPORT, REPORT_LINE


def read_reports(spark: SparkSession, path: str, with_arrival: bool = False) -> DataFrame:
    """Read a report export stored as Parquet, with the fixed 21-string schema.

    With ``with_arrival`` an ``arrived_at`` column holds the modification time
    of the file each row came from: when the row landed, for latency reports.
    """
    df = spark.read.schema(RAW_REPORT).parquet(path)
    if with_arrival:
        df = df.select("*", F.col("_metadata.file_modification_time").alias("arrived_at"))
    return df


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``;``-separated export files: header skipped, fields by position.

    Standard CSV quoting applies, so a quoted field may hold ``;``. Empty
    fields read as null, which the ingest treats as ''.
    """
    return (
        spark.read.schema(RAW_REPORT)
        .option("sep", ";")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw export lines kept as a table ``file_name, line_no, line``."""
    return spark.read.schema(REPORT_LINE).parquet(path)

