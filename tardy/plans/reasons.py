"""Most frequent delay reasons in the morning and afternoon slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions import render
from tardy.functions.time import AM_SLOT, PM_SLOT, window_start
from tardy.operators import aggregates as agg
from tardy.operators.barrier import evaluate_once
from tardy.operators.filters import slot_rows
from tardy.operators.joins import slot_cogroup
from tardy.operators.ranking import top_reasons
from tardy.plans.ingest import load_incidents

TOP_REASONS = 3


def reason_counts(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    """``window_start, slot, reason, n``: reports per reason in each window and slot."""
    return agg.reason_counts(slot_rows(load_incidents(spark, tables_dir)), grain)


def reason_counts_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full daily count of reasons per slot, before ranking."""
    return reason_counts(spark, tables_dir, "day")


def reason_count_map_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and slot, one map from reason to count."""
    return agg.reason_count_map(reason_counts_day(spark, tables_dir))


def top_reasons_grain(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    """``window_start, slot, rank, reason, n``: the 3 most frequent reasons per slot."""
    return top_reasons(reason_counts(spark, tables_dir, grain), TOP_REASONS)


def top_reasons_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three most frequent reasons per slot of each UTC day."""
    return top_reasons_grain(spark, tables_dir, "day")


def top_reasons_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three most frequent reasons per slot of each Thursday-aligned week."""
    return top_reasons_grain(spark, tables_dir, "week")


def top_reasons_all_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and weekly rankings from one scan, with a ``grain`` column.

    Counts are taken per day once; weekly counts are sums of daily counts
    (a week is a union of days), then each grain is ranked.
    """
    daily = reason_counts(spark, tables_dir, "day")
    weekly = agg.reason_counts_rollup(daily, "week")
    day = top_reasons(daily, TOP_REASONS).select(F.lit("day").alias("grain"), "*")
    week = top_reasons(weekly, TOP_REASONS).select(F.lit("week").alias("grain"), "*")
    return day.unionByName(week)


def split(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    """``window_start, am, pm``: each slot ranked on its own, paired by window."""
    return slot_cogroup(top_reasons_grain(spark, tables_dir, grain))


def split_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily morning and afternoon rankings side by side."""
    return split(spark, tables_dir, "day")


def split_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly morning and afternoon rankings side by side."""
    return split(spark, tables_dir, "week")


def slot_report_lines(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    """Report lines ``window_start, line, latency_ns`` of the slot rankings.

    One scan: counts carry the newest arrival of their rows, and both the
    ranking and the window's newest arrival read those shared counts.
    """
    rows = slot_rows(load_incidents(spark, tables_dir, with_arrival=True))
    counts = rows.groupBy(window_start(F.col("occurred_on"), grain).alias("window_start"), "slot", "reason").agg(
        F.count(F.lit(1)).alias("n"), F.max("arrived_at").alias("arrived_at")
    )
    shared = evaluate_once(counts, counts.columns)
    arrivals = shared.groupBy("window_start").agg(F.max("arrived_at").alias("newest_arrival"))
    paired = slot_cogroup(top_reasons(shared.drop("arrived_at"), TOP_REASONS))
    return paired.join(arrivals, "window_start").select(
        "window_start",
        render.slot_line(F.col("window_start"), F.col("am"), F.col("pm"), AM_SLOT, PM_SLOT).alias("line"),
        render.latency_ns(F.col("newest_arrival")).alias("latency_ns"),
    )


def slot_report_lines_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily slot-ranking report lines."""
    return slot_report_lines(spark, tables_dir, "day")


def slot_report_lines_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly slot-ranking report lines."""
    return slot_report_lines(spark, tables_dir, "week")
