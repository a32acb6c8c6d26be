"""One table of all reports, each in its newest version, and what it tells about buses."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.functions.time import parse_event_time
from tardy.plans.ingest import reports_path
from tardy.plans.lines import lines_path
from tardy.schemas import RAW_REPORT, REPORT_FIELDS
from tardy.session import prepare, shared_dir
from tardy.sources.lines import quoted_fields, strip_cr, well_formed
from tardy.sources.reports import read_report_lines, read_reports


def newest_versions(versions: DataFrame) -> DataFrame:
    """One row per ``report_id``: the version updated last, of equally new ones that with the largest fields.

    A version without a valid ``updated_on`` is older than any with one. Taking
    the newest of newest versions gives the same, so tables merge in any order.
    """
    fields = F.struct(parse_event_time(F.col("updated_on")).alias("updated"), *REPORT_FIELDS)
    newest = versions.groupBy(F.col("report_id").alias("id")).agg(F.max(fields).alias("newest"))
    return newest.select(*(F.col("newest")[c].alias(c) for c in REPORT_FIELDS))


def merge_exports(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every report of `bus_reports` and `report_lines` once, in its newest version.

    Each run appends the newest versions it finds to ``versions`` in
    ``store_dir`` (by default a new folder in the shared one), and the result
    covers all runs; adding an export twice changes nothing. Malformed lines and
    versions without a ``report_id`` go to ``quarantine`` there.
    """
    prepare(spark)
    store_dir = (store_dir or f"{shared_dir(spark)}/merged-exports-{uuid4().hex}").rstrip("/")
    lines = read_report_lines(spark, lines_path(tables_dir)).where("line_no <> 1").withColumn("line", strip_cr(F.col("line")))
    split = lines.withColumn("fields", F.when(well_formed(F.col("line")), quoted_fields(F.col("line"))))
    raw = read_reports(spark, reports_path(tables_dir))
    both = split.select("file_name", "line_no", "line", "fields").unionByName(
        raw.select(F.struct(*(F.col(a).alias(b) for a, b in zip(raw.columns, REPORT_FIELDS, strict=True))).alias("fields")),
        allowMissingColumns=True)
    versions = both.select("*", *(F.coalesce(F.col("fields")[c], F.lit("")).alias(c) for c in REPORT_FIELDS))
    unfit = versions.where("fields is null or report_id = ''")
    unfit.select("file_name", "line_no", "line", "fields").write.mode("append").parquet(f"{store_dir}/quarantine")
    newest_versions(versions.where("fields is not null and report_id <> ''")).write.mode("append").parquet(f"{store_dir}/versions")
    return newest_versions(spark.read.schema(RAW_REPORT).parquet(f"{store_dir}/versions"))


def repeat_breakdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buses that broke down at least twice: how often, from when to when, and the shortest time between two.

    Gaps are taken within each day first and then between days, so no bus is
    read by one task alone.
    """
    time = parse_event_time(F.col("occurred_on"))
    rows = merge_exports(spark, tables_dir).where("breakdown_or_late = 'Breakdown' and vendor <> '' and bus_no <> ''")
    rows = rows.select("vendor", "bus_no", time.alias("at")).where("at is not null").withColumn("day", F.to_date("at"))

    def gap(later, earlier, *keys, order):
        return F.unix_micros(later) - F.unix_micros(F.lag(earlier).over(Window.partitionBy(*keys).orderBy(order)))

    days = rows.withColumn("gap", gap("at", "at", "vendor", "bus_no", "day", order="at")).groupBy("vendor", "bus_no", "day").agg(
        F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"), F.min("gap").alias("gap"))
    days = days.withColumn("between", gap("first", "last", "vendor", "bus_no", order="day"))
    return days.groupBy("vendor", "bus_no").agg(
        F.sum("n").alias("breakdowns"), F.min("first").alias("first_on"), F.max("last").alias("last_on"),
        F.floor(F.least(F.min("gap"), F.min("between")) / 1_000_000).cast("bigint").alias("shortest_gap_s"),
    ).where("breakdowns > 1")
