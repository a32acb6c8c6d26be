"""Ordered scans over very long sequences, without one task per sequence.

A running value along an order (the newest event time seen so far in a feed,
or a dense sequence number) needs, naively, a window over the whole sequence,
which puts a whole topic in one task. Here the order key is cut into chunks
of about ``rows_per_chunk`` rows: each chunk is scanned on its own, a small
table of per-chunk totals is scanned once, and the two are joined. Only the
per-chunk table (one row per chunk) crosses to a single partition.

Rows that a scan already gives in order are numbered where they are: their
place in the partition is added to the number of rows in the pieces before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.session import materialize

ROWS_PER_CHUNK = 1_000_000
# Pieces of a scan whose offsets are broadcast at most; rows in more pieces are shuffled.
MOST_PIECES = 100_000


def _chunked(df: DataFrame, group: list[str], order: str, rows_per_chunk: int) -> DataFrame:
    df = materialize(df)
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if not n:
        return df.withColumn("_chunk", F.lit(0).cast("bigint"))
    chunks = max(1, -(-n // rows_per_chunk))
    width = max(1, -(-(hi - lo + 1) // chunks))
    return df.withColumn("_chunk", ((F.col(order) - F.lit(lo)) / F.lit(width)).cast("bigint"))


def prior_max(df: DataFrame, group: list[str], order: str, value: str, out: str,
              rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same group earlier in ``order``.

    Null for the first row of a group. ``order`` must be an integral column
    that is unique within the group. The input is checkpointed once, since
    it is read three times (bounds, chunk maxima, rows).
    """
    chunked = _chunked(df, group, order, rows_per_chunk)
    keys = [*group, "_chunk"]
    per_chunk = chunked.groupBy(*keys).agg(F.max(value).alias("_chunk_max"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*keys, F.max("_chunk_max").over(before).alias("_carry"))
    within = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = chunked.withColumn("_local", F.max(value).over(within))
    joined = scanned.join(carried, keys, "left")
    return joined.withColumn(out, F.greatest(F.col("_carry"), F.col("_local"))).drop(
        "_chunk", "_carry", "_local"
    )


def _pieces(chunked: DataFrame, group: list[str], row: str) -> DataFrame:
    """One row per chunk and partition: its rows, the rows before them, and ``_apart``, whether they can be numbered in place.

    They can if they stand together in their partition, from the lowest to the
    highest, and no other partition holds rows of the chunk from between them.
    """
    at, skipped = F.col("_at"), F.col(row) - F.col("_at")
    pieces = chunked.groupBy(*group, "_chunk", "_part").agg(
        F.count(F.lit(1)).alias("_size"), F.min(at).alias("_first"), F.max(at).alias("_last"),
        F.min(row).alias("_low"), F.max(row).alias("_high"), F.min(skipped).alias("_least"), F.max(skipped).alias("_most"),
    )
    along = Window.partitionBy(*group).orderBy("_chunk", "_low")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    new_chunk = ~F.lag("_chunk").over(along).eqNullSafe(F.col("_chunk"))
    apart = (
        (new_chunk | (F.lag("_high").over(along) < F.col("_low")))
        & (F.col("_last") - F.col("_first") + 1 == F.col("_size"))
        & (F.col("_least") == F.col("_low") - F.col("_first"))
        & (F.col("_most") == F.col("_high") - F.col("_last"))
    )
    offset = F.coalesce(F.sum("_size").over(before), F.lit(0))
    return pieces.select(*group, "_chunk", "_part", "_size", "_first", offset.alias("_offset"), F.coalesce(apart, F.lit(False)).alias("_apart"))


def dense_sequence(df: DataFrame, group: list[str], order: list[str], chunk_key: Column,
                   out: str, start: int = 1, with_total: bool = False, in_order: bool = False):
    """Add ``out``: the row's position (from ``start``) within its group along ``order``.

    ``chunk_key`` must be non-decreasing along ``order`` (for example the
    source file and a row-index bucket); each chunk is numbered on its own
    and offset by the row counts of the chunks before it. The input is
    checkpointed once, since it is read twice (chunk sizes, rows). With
    ``with_total`` it returns ``(numbered, total_rows)``, the total summed from
    the small per-chunk table.

    ``in_order`` states that each partition holds the rows of a chunk in
    ascending order of the last column of ``order``, as a scan gives the rows of
    a file. They are then numbered where they are, without a shuffle, unless
    partitions hold rows from between each other's. The column must be integral.
    """
    if in_order:
        df = df.withColumn("_at", F.monotonically_increasing_id())
    chunked = materialize(df.withColumn("_chunk", chunk_key))
    keys = [*group, "_chunk"]
    if in_order:
        # the upper bits of the id are the partition
        placed = chunked.withColumn("_part", F.shiftright("_at", 33))
        pieces = materialize(_pieces(placed, group, order[-1]))
        found = pieces.agg(F.count(F.lit(1)).alias("n"), F.count_if("_apart").alias("apart"), F.sum("_size").alias("total")).first()
        if found["n"] == found["apart"] and found["n"] <= MOST_PIECES:
            offsets = F.broadcast(pieces.select(*keys, "_part", "_offset", "_first"))
            joined = placed.join(offsets, [*keys, "_part"], "left")
            position = F.col("_offset") + F.col("_at") - F.col("_first") + F.lit(start)
            numbered = joined.withColumn(out, position.cast("bigint")).drop("_chunk", "_part", "_at", "_offset", "_first")
            return (numbered, found["total"] or 0) if with_total else numbered
        chunked = chunked.drop("_at")
    sizes = chunked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(*order)
    numbered = chunked.withColumn("_pos", F.row_number().over(within))
    joined = numbered.join(offsets, keys, "left")
    numbered = joined.withColumn(out, (F.col("_offset") + F.col("_pos") + F.lit(start - 1)).cast("bigint")).drop(
        "_chunk", "_offset", "_pos"
    )
    if with_total:
        return numbered, sizes.agg(F.sum("_size")).first()[0] or 0
    return numbered
