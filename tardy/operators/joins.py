"""Pairing the morning and afternoon rankings of each window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.functions.time import AM_SLOT, PM_SLOT
from tardy.operators.barrier import evaluate_once
from tardy.operators.ranking import ranking_list


def slot_lists(ranked: DataFrame, slot: str) -> DataFrame:
    """One row per window: the slot's ranking as a list of (reason, n)."""
    return ranking_list(
        ranked.where(F.col("slot") == F.lit(slot)), ["window_start"], ["reason", "n"]
    )


def slot_cogroup(ranked: DataFrame) -> DataFrame:
    """Morning and afternoon rankings side by side: ``window_start, am, pm``.

    Each slot is listed on its own, then the two are paired with a full outer
    equi-join on the window start, so a window with one slot keeps a null for
    the other. Both sides hold one row per window, so the join is small and
    bounded by the number of windows.
    """
    # Without a barrier the slot filters are pushed below the ranking and each
    # side re-reads and re-cleans the input; behind it both sides read the
    # same ranked rows (one shared shuffle stage).
    shared = evaluate_once(ranked, ranked.columns)
    am = slot_lists(shared, AM_SLOT).withColumnRenamed("ranking", "am")
    pm = slot_lists(shared, PM_SLOT).withColumnRenamed("ranking", "pm")
    return am.join(pm, "window_start", "full_outer").select("window_start", "am", "pm")


def slot_merge(ranked: DataFrame) -> DataFrame:
    """Same result as ``slot_cogroup`` by union and regrouping, with no join.

    Both slots' rows are regrouped by window start in one aggregate, and each
    slot's list is taken with a filter, so the plan has a single shuffle.
    """
    entry = F.struct(F.col("rank"), F.struct("reason", "n").alias("e"))

    def listed(slot: str):
        items = F.array_sort(F.collect_list(F.when(F.col("slot") == F.lit(slot), entry)))
        return F.when(F.size(items) > 0, F.transform(items, lambda x: x["e"]))

    return ranked.groupBy("window_start").agg(listed(AM_SLOT).alias("am"), listed(PM_SLOT).alias("pm"))
