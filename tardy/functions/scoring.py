"""Vendor disservice scoring.

A report weighs 2 when its delay exceeds 30 minutes, else 1. Weights are summed
per reason class, and the score is ``0.3*traffic + 0.5*mechanical + 0.2*other``.
The score is computed from integer tenths and divided once, so it is exact
(0.3 x 3 is 0.9) and ties are decided on integers, never on rounding noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reason classes: the two named reasons are kept, any other reason is "other".
TRAFFIC = "Heavy Traffic"
MECHANICAL = "Mechanical Problem"
OTHER = "Other Reason"

# Score weights in tenths, for traffic, mechanical and other.
WEIGHTS_TENTHS = (3, 5, 2)

# Delays above this many minutes weigh double.
SEVERE_AFTER_MIN = 30


def reason_class(reason: Column) -> Column:
    """``Heavy Traffic`` and ``Mechanical Problem`` stay; other non-empty reasons are ``Other Reason``."""
    return (
        F.when(reason.isin(TRAFFIC, MECHANICAL), reason)
        .when(reason != F.lit(""), F.lit(OTHER))
    )


def severity_weight(delay_min: Column, severe_after: int = SEVERE_AFTER_MIN) -> Column:
    """2 when the delay is above ``severe_after`` minutes, else 1."""
    return F.when(delay_min > F.lit(severe_after), F.lit(2)).otherwise(F.lit(1))


def score_tenths(traffic: Column, mechanical: Column, other: Column,
                 weights=WEIGHTS_TENTHS) -> Column:
    """The score times ten, as an exact BIGINT."""
    wt, wm, wo = weights
    return (traffic * wt + mechanical * wm + other * wo).cast("bigint")


def vendor_score(traffic: Column, mechanical: Column, other: Column,
                 weights=WEIGHTS_TENTHS) -> Column:
    """Score as DOUBLE: exact tenths divided once by ten."""
    return score_tenths(traffic, mechanical, other, weights) / F.lit(10.0)


def legacy_list_length(vendors: Column, k: int = 5) -> Column:
    """How many places the historical vendor report printed: ``min(k, v div 2 + 1)``."""
    return F.least(F.lit(k), F.floor(vendors / 2).cast("int") + 1)
