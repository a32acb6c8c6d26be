"""Windowed aggregations.

All are keyed hash aggregations: Spark adds a partial (map-side) aggregate
before the shuffle, so a hot key such as one very large bus company costs one
partial row per task rather than a skewed shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.functions.scoring import MECHANICAL, OTHER, TRAFFIC, reason_class, severity_weight
from tardy.functions.time import window_start, window_start_of_date


def boro_delay(rows: DataFrame, grain: str) -> DataFrame:
    """Mean delay per (window_start, boro): ``window_start DATE, boro, avg_delay DOUBLE``."""
    return (
        rows.groupBy(window_start(F.col("occurred_on"), grain).alias("window_start"), "boro")
        .agg(F.avg("delay_min").alias("avg_delay"))
    )


def boro_delay_partials(rows: DataFrame) -> DataFrame:
    """Daily sums and counts per borough, the exact basis for every coarser grain."""
    return (
        rows.groupBy(F.to_date("occurred_on").alias("day"), "boro")
        .agg(F.sum("delay_min").alias("total"), F.count(F.lit(1)).alias("n"))
    )


def boro_delay_rollup(partials: DataFrame, grain: str) -> DataFrame:
    """Means for ``grain`` from daily partials: total over count, not a mean of means."""
    return (
        partials.groupBy(window_start_of_date(F.col("day"), grain).alias("window_start"), "boro")
        .agg((F.sum("total") / F.sum("n")).alias("avg_delay"))
    )


def boro_list(means: DataFrame) -> DataFrame:
    """One row per window with its boroughs' means ordered by borough.

    The list holds one entry per distinct borough of the window, so its size
    is bounded by the borough vocabulary, not by the number of reports.
    """
    return means.groupBy("window_start").agg(
        F.array_sort(F.collect_list(F.struct("boro", "avg_delay"))).alias("boros")
    )


def reason_counts(rows: DataFrame, grain: str) -> DataFrame:
    """Report count per (window_start, slot, reason)."""
    return (
        rows.groupBy(window_start(F.col("occurred_on"), grain).alias("window_start"), "slot", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def reason_counts_rollup(daily: DataFrame, grain: str) -> DataFrame:
    """Counts for ``grain`` summed from daily counts (exact: weeks are unions of days)."""
    return (
        daily.groupBy(window_start_of_date(F.col("window_start"), grain).alias("window_start"),
                      "slot", "reason")
        .agg(F.sum("n").alias("n"))
    )


def reason_count_map(counts: DataFrame) -> DataFrame:
    """One map from reason to count per (window_start, slot).

    Built from already aggregated counts, so each map holds one entry per
    distinct reason of the window and slot.
    """
    return counts.groupBy("window_start", "slot").agg(
        F.map_from_entries(F.collect_list(F.struct("reason", "n"))).alias("counts")
    )


def vendor_partials(rows: DataFrame, grain: str, with_arrival: bool = False) -> DataFrame:
    """Weighted report counts per (window_start, vendor), split by reason class.

    ``traffic``, ``mechanical`` and ``other`` are sums of severity weights;
    ``reports`` is the row count. ``with_arrival`` adds ``arrived_at``, the
    newest arrival among the rows.
    """
    extra = [F.max("arrived_at").alias("arrived_at")] if with_arrival else []
    return (
        rows.groupBy(window_start(F.col("occurred_on"), grain).alias("window_start"), "vendor")
        .agg(*class_weight_sums(), F.count(F.lit(1)).alias("reports"), *extra)
    )


def class_weight_sums():
    """``traffic``, ``mechanical``, ``other``: severity-weight sums per reason class (BIGINT)."""
    w = severity_weight(F.col("delay_min"))
    cls = reason_class(F.col("reason"))
    return [
        F.sum(F.when(cls == F.lit(name), w).otherwise(0)).cast("bigint").alias(alias)
        for name, alias in ((TRAFFIC, "traffic"), (MECHANICAL, "mechanical"), (OTHER, "other"))
    ]
