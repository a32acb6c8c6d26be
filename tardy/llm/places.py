"""Places of rows within groups of any size, by sums over bins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: str, bin: str, order: list[Column], size: str) -> DataFrame:
    """Add ``place`` and ``offset``: the rows, and the sum of ``size``, before each row in its group.

    Rows are in order of ``bin``, then of ``order``. Only the bins' sums are
    added up along a group; the rows themselves are numbered within their bin,
    so a group that holds most of the table is still spread over many tasks.
    """
    ahead = Window.partitionBy(group).orderBy(bin).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(group, bin).agg(F.count("*").alias("_n"), F.sum(size).alias("_size"))
    sums = sums.select(group, bin, *(F.coalesce(F.sum(c).over(ahead), F.lit(0)).alias(c) for c in ("_n", "_size")))
    inside = Window.partitionBy(group, bin).orderBy(*order)
    upto = F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        rows.withColumns({"_row": F.row_number().over(inside), "_upto": upto})
        .join(sums, [group, bin])
        .withColumns({"place": F.col("_n") + F.col("_row") - 1, "offset": F.col("_size") + F.col("_upto") - F.col(size)})
        .drop("_n", "_size", "_row", "_upto")
    )
