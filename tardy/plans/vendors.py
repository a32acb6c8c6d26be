"""Bus companies ranked by weighted disservice score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions import render
from tardy.operators import aggregates as agg
from tardy.operators.barrier import evaluate_once
from tardy.operators.filters import vendor_rows
from tardy.operators.ranking import ranking_list, top_vendors
from tardy.plans.ingest import load_incidents

TOP_VENDORS = 5


def vendor_partials(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    """``window_start, vendor, traffic, mechanical, other, reports`` for one grain."""
    return agg.vendor_partials(vendor_rows(load_incidents(spark, tables_dir)), grain)


def vendor_partials_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weighted report counts per vendor by reason class."""
    return vendor_partials(spark, tables_dir, "day")


def vendor_partials_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly weighted report counts per vendor by reason class."""
    return vendor_partials(spark, tables_dir, "week")


def vendor_rank(spark: SparkSession, tables_dir: str, grain: str, legacy_limit: bool = False) -> DataFrame:
    """``window_start, rank, vendor, score``: the 5 highest scores per window."""
    return top_vendors(vendor_partials(spark, tables_dir, grain), TOP_VENDORS, legacy_limit)


def vendor_rank_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 vendors per UTC day."""
    return vendor_rank(spark, tables_dir, "day")


def vendor_rank_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 vendors per Thursday-aligned week."""
    return vendor_rank(spark, tables_dir, "week")


def vendor_rank_legacy_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ranking shortened to ``min(5, v div 2 + 1)`` places, as old reports were."""
    return vendor_rank(spark, tables_dir, "day", legacy_limit=True)


def vendor_rank_legacy_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly ranking shortened to ``min(5, v div 2 + 1)`` places, as old reports were."""
    return vendor_rank(spark, tables_dir, "week", legacy_limit=True)


def vendor_report_lines(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    """Report lines ``window_start, line, latency_ns`` of the vendor ranking.

    One scan: the partial sums carry the newest arrival of their rows, and
    both the ranking and the window's newest arrival read those shared sums.
    """
    rows = vendor_rows(load_incidents(spark, tables_dir, with_arrival=True))
    partials = agg.vendor_partials(rows, grain, with_arrival=True)
    shared = evaluate_once(partials, partials.columns)
    arrivals = shared.groupBy("window_start").agg(F.max("arrived_at").alias("newest_arrival"))
    ranked = top_vendors(shared.drop("arrived_at"), TOP_VENDORS)
    texts = render.with_plain_double(ranked, "score", "score_text")
    items = texts.withColumn("item", render.vendor_item(F.col("vendor"), F.col("score_text")))
    lists = ranking_list(items, ["window_start"], ["item"])
    return lists.join(arrivals, "window_start").select(
        "window_start",
        render.vendor_line(F.col("window_start"), F.transform("ranking", lambda x: x["item"])).alias("line"),
        render.latency_ns(F.col("newest_arrival")).alias("latency_ns"),
    )


def vendor_report_lines_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily vendor ranking report lines."""
    return vendor_report_lines(spark, tables_dir, "day")


def vendor_report_lines_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly vendor ranking report lines."""
    return vendor_report_lines(spark, tables_dir, "week")
