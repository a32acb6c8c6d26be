"""Top-k per window.

Batch ranking uses ``row_number`` over a window partitioned by the group keys
with a ``<= k`` filter; Spark plans it with a per-task group limit before the
shuffle, so each task sends at most k rows per group. Ties are broken by name
in code-point order so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardy.functions.scoring import legacy_list_length, score_tenths


def top_k(df: DataFrame, keys: list[str], order: list, k: int) -> DataFrame:
    """Rows ranked 1..k within each ``keys`` group by ``order``; adds ``rank INT``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))


def top_reasons(counts: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent reasons per (window_start, slot), ties by reason."""
    return top_k(counts, ["window_start", "slot"], [F.desc("n"), F.asc("reason")], k).select(
        "window_start", "slot", "rank", "reason", "n"
    )


def top_vendors(partials: DataFrame, k: int = 5, legacy_limit: bool = False) -> DataFrame:
    """Vendors ranked by score per window: ``window_start, rank, vendor, score``.

    Ranks on the exact integer score in tenths, ties by vendor. With
    ``legacy_limit`` each window keeps ``min(k, v div 2 + 1)`` places, ``v``
    being its vendor count, as the historical reports printed.
    """
    scored = partials.withColumn(
        "tenths", score_tenths(F.col("traffic"), F.col("mechanical"), F.col("other"))
    )
    if legacy_limit:
        # the vendor count comes from the same window pass as the rank, so the
        # scores are computed once (a separate count would re-read the input)
        w = Window.partitionBy("window_start")
        ranked = (
            scored.withColumn("vendors", F.count(F.lit(1)).over(w))
            .withColumn("rank", F.row_number().over(w.orderBy(F.desc("tenths"), F.asc("vendor"))))
            .where(F.col("rank") <= legacy_list_length(F.col("vendors"), k))
        )
    else:
        ranked = top_k(scored, ["window_start"], [F.desc("tenths"), F.asc("vendor")], k)
    return ranked.select(
        "window_start", "rank", "vendor", (F.col("tenths") / F.lit(10.0)).alias("score")
    )


def ranking_list(ranked: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Gather ranked rows into one list per group, in rank order."""
    entry = F.struct(*[F.col(f) for f in fields])
    return ranked.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("rank"), entry.alias("e")))),
            lambda x: x["e"],
        ).alias("ranking")
    )
