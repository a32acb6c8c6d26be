"""Delays by the schools that the late buses serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions.time import window_start
from tardy.operators import ingest as ing
from tardy.plans.ingest import reports_path
from tardy.session import prepare
from tardy.sources.reports import read_reports


def school_delays_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``window_start, school, reports, minutes, longest``: delays that hit each school in each month.

    A report counts in full for every school code it names, once even if it
    names the code twice. Empty codes and null name no school.
    """
    prepare(spark)
    raw = read_reports(spark, reports_path(tables_dir))
    served = ("schools_served",)
    rows = ing.accepted(ing.check_reports(ing.report_fields(raw, keep=served)), keep=served)
    hits = rows.select(
        window_start(F.col("occurred_on"), "month").alias("window_start"),
        F.explode(F.array_distinct(F.split("schools_served", ";"))).alias("school"),
        "delay_min",
    ).where(F.col("school") != F.lit(""))
    return hits.groupBy("window_start", "school").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum("delay_min").alias("minutes"),
        F.max("delay_min").alias("longest"),
    )
