"""Mean delay per borough over daily, weekly and monthly windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions import render
from tardy.functions.time import window_start
from tardy.operators import aggregates as agg
from tardy.operators.filters import boro_rows
from tardy.plans.ingest import load_incidents


def boro_delay(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    """``window_start DATE, boro STRING, avg_delay DOUBLE`` for one grain."""
    return agg.boro_delay(boro_rows(load_incidents(spark, tables_dir)), grain)


def boro_delay_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delay per borough per UTC calendar day."""
    return boro_delay(spark, tables_dir, "day")


def boro_delay_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delay per borough per 7-day window starting on Thursday (epoch-aligned)."""
    return boro_delay(spark, tables_dir, "week")


def boro_delay_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delay per borough per UTC calendar month."""
    return boro_delay(spark, tables_dir, "month")


def boro_delay_all_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly means from one scan, with a ``grain`` column.

    The input is aggregated once into daily (sum, count) per borough; weeks
    and months are rolled up from those partials, which is exact because both
    are unions of whole days. The three branches share one shuffle of the
    input (Spark reuses the identical exchange). Write the result with
    ``tardy.sources.sinks.write_by_grain`` for one folder per grain.
    """
    partials = agg.boro_delay_partials(boro_rows(load_incidents(spark, tables_dir)))
    out = None
    for grain in ("day", "week", "month"):
        part = agg.boro_delay_rollup(partials, grain).select(
            F.lit(grain).alias("grain"), "window_start", "boro", "avg_delay"
        )
        out = part if out is None else out.unionByName(part)
    return out


def boro_list_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day: every borough's mean as an ordered list."""
    return agg.boro_list(boro_delay_day(spark, tables_dir))


def boro_report_lines(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    """Report lines ``window_start, line, latency_ns`` of the borough means.

    The latency runs from the newest contributing row's arrival (the landing
    time of its export file) to the time the report is computed.
    """
    rows = boro_rows(load_incidents(spark, tables_dir, with_arrival=True))
    per_boro = rows.groupBy(window_start(F.col("occurred_on"), grain).alias("window_start"), "boro").agg(
        F.avg("delay_min").alias("avg_delay"), F.max("arrived_at").alias("arrived_at")
    )
    # each mean is written in a plain projection, then the texts are listed in borough order
    texts = render.with_plain_double(per_boro, "avg_delay", "avg_text")
    items = texts.withColumn("item", render.boro_item(F.col("boro"), F.col("avg_text")))
    per_window = items.groupBy("window_start").agg(
        F.array_sort(F.collect_list(F.struct("boro", "item"))).alias("boros"),
        F.max("arrived_at").alias("newest_arrival"),
    )
    return per_window.select(
        "window_start",
        render.boro_line(F.col("window_start"), F.transform("boros", lambda x: x["item"])).alias("line"),
        render.latency_ns(F.col("newest_arrival")).alias("latency_ns"),
    )


def boro_report_lines_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily borough-mean report lines."""
    return boro_report_lines(spark, tables_dir, "day")


def boro_report_lines_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly borough-mean report lines."""
    return boro_report_lines(spark, tables_dir, "week")


def boro_report_lines_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly borough-mean report lines."""
    return boro_report_lines(spark, tables_dir, "month")
