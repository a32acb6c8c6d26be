"""Per-query row filters, applied before any shuffle so they reach the scan side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.functions.time import SLOTS, time_slot

# Reason of the end-of-feed marker.
END_MARKER_REASON = "Poison"


def boro_rows(inc: DataFrame) -> DataFrame:
    """Rows the borough means use: a non-empty borough and a delay above 0."""
    return inc.where((F.col("boro") != F.lit("")) & (F.col("delay_min") > F.lit(0)))


def slot_rows(inc: DataFrame, slots=SLOTS) -> DataFrame:
    """Rows the reason rankings use, tagged with their slot.

    Keeps a non-empty reason and a time inside a slot; zero delays count.
    """
    return (
        inc.where(F.col("reason") != F.lit(""))
        .withColumn("slot", time_slot(F.col("occurred_on"), slots))
        .where(F.col("slot").isNotNull())
    )


def vendor_rows(inc: DataFrame) -> DataFrame:
    """Rows the vendor scores use: vendor and reason non-empty, delay not 0."""
    return inc.where(
        (F.col("vendor") != F.lit(""))
        & (F.col("reason") != F.lit(""))
        & (F.col("delay_min") != F.lit(0))
    )


def drop_end_marker(df: DataFrame) -> DataFrame:
    """Remove the end-of-feed marker rows, whose reason is ``Poison``."""
    return df.where(~F.col("reason").eqNullSafe(F.lit(END_MARKER_REASON)))
