"""Free-text delay durations to whole minutes.

Delay reports carry a hand-typed duration such as ``16-30 Min``, ``1 hr 30 min``
or ``45``. ``normalize_delay`` turns such a column into minutes with one chain
of built-in expressions, so it runs inside whole-stage code generation with no
Python in the path. The rules, applied to the lower-cased, untrimmed text ``s``
(first match wins):

1. ``s`` empty: null.
2. ``s`` has exactly two non-digit runs and contains both ``m`` and ``h``: with
   exactly two numbers, ``60*N0 + N1`` when the first non-digit run contains
   ``h``, else ``mean(N0, 60*N1)``; otherwise null.
3. two numbers and exactly two non-digit runs equal to ``h``: null.
4. contains ``m``: one number gives it; two give their mean; otherwise null.
5. contains ``h``: one number gives ``60*N0``; ``1`` and ``2`` give 30; ``1`` and
   ``5`` give 90; other pairs give ``mean(60*N0, N1)`` when the first non-digit
   run contains ``h``, else ``mean(N0, 60*N1)``; otherwise null.
6. two numbers: their mean.
7. ``s`` is an optional sign then digits: its absolute value.
8. anything else: null.

Numbers are runs of ASCII digits; ``mean(a, b)`` is ``ceil((a + b) / 2)``. Any
number, or result, outside the 32-bit integer range gives null. Arithmetic is
done in BIGINT so nothing wraps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MAX = 2147483647


def _mean(a: Column, b: Column) -> Column:
    # ceil((a + b) / 2) for non-negative integers, in BIGINT arithmetic
    return F.floor((a + b + F.lit(1)) / F.lit(2)).cast("bigint")


def _parts(text: Column) -> dict[str, Column]:
    """Stage 1: the lower-cased text and its digit and non-digit runs."""
    s = F.lower(F.coalesce(text, F.lit("")))
    return {
        "_s": s,
        "_nums": F.regexp_extract_all(s, F.lit("[0-9]+"), 0),
        "_lits": F.regexp_extract_all(s, F.lit("[^0-9]+"), 0),
    }


def _features(s: Column, nums: Column, lits: Column) -> dict[str, Column]:
    """Stage 2: counts, the first two numbers and the letter tests, from stage 1."""

    def num(i: int) -> Column:
        # null beyond BIGINT (try_cast) or beyond INT (the bound)
        v = F.get(nums, i).try_cast("bigint")
        return F.when(v <= F.lit(INT_MAX), v)

    # cast only text that is all digits: casting other text is far slower
    signed = s.rlike(r"^[+-]?[0-9]+\z")
    whole = F.when(signed, s.try_cast("bigint"))
    return {
        "_nn": F.size(nums),
        "_nl": F.size(lits),
        "_n0": num(0),
        "_n1": num(1),
        "_t0": F.get(nums, 0),
        "_t1": F.get(nums, 1),
        "_l0h": F.coalesce(F.get(lits, 0).contains("h"), F.lit(False)),
        "_m": s.contains("m"),
        "_h": s.contains("h"),
        # non-digit runs that are exactly "h"
        "_hr": F.size(lits) - F.size(F.array_remove(lits, "h")),
        "_empty": s == F.lit(""),
        "_whole": F.when(whole.between(-INT_MAX - 1, INT_MAX), F.abs(whole)),
    }


def _minutes(c) -> Column:
    """Stage 3: the first matching rule, from stage-2 columns ``c``."""
    nn, nl, n0, n1 = c("_nn"), c("_nl"), c("_n0"), c("_n1")
    null = F.lit(None).cast("bigint")
    pair = nn == 2
    minutes = (
        F.when(c("_empty"), null)
        .when((nl == 2) & c("_m") & c("_h"),
              F.when(pair, F.when(c("_l0h"), n0 * 60 + n1).otherwise(_mean(n0, n1 * 60))))
        .when(pair & (c("_hr") == 2), null)
        .when(c("_m"), F.when(nn == 1, n0).when(pair, _mean(n0, n1)))
        .when(
            c("_h"),
            F.when(nn == 1, n0 * 60)
            .when(pair & (c("_t0") == F.lit("1")) & (c("_t1") == F.lit("2")), F.lit(30).cast("bigint"))
            .when(pair & (c("_t0") == F.lit("1")) & (c("_t1") == F.lit("5")), F.lit(90).cast("bigint"))
            .when(pair, F.when(c("_l0h"), _mean(n0 * 60, n1)).otherwise(_mean(n0, n1 * 60))),
        )
        .when(pair, _mean(n0, n1))
        .otherwise(c("_whole"))
    )
    return minutes


def _in_int_range(minutes: Column) -> Column:
    return F.when(minutes <= F.lit(INT_MAX), minutes).cast("int")


def with_delay_minutes(df: DataFrame, text_col: str, out_col: str = "delay_min") -> DataFrame:
    """Add ``out_col``: the minutes of free-text delay column ``text_col``.

    Computed in three generated-code projections: the text's runs (the only
    regular expressions, once per row), then the rule inputs, then the rule
    chain. Filters on the result should go through
    ``tardy.operators.barrier.evaluate_once`` so the optimizer does not copy
    these projections into them.
    """
    staged = df.withColumns(_parts(F.col(text_col)))
    staged = staged.withColumns(_features(F.col("_s"), F.col("_nums"), F.col("_lits")))
    staged = staged.withColumn("_raw_minutes", _minutes(F.col))
    helpers = ["_s", "_nums", "_lits", *_features(F.lit(""), F.array(), F.array()).keys(), "_raw_minutes"]
    return staged.withColumn(out_col, _in_int_range(F.col("_raw_minutes"))).drop(*helpers)


def normalize_delay(text: Column) -> Column:
    """Minutes (INT) for a free-text delay column; null when it cannot be read.

    A null input is read as the empty string. The lower-cased text and its
    digit and non-digit runs are computed once and bound to a lambda
    variable; the rules then read that variable. The optimizer may copy this
    expression into a pushed-down filter, and the binding keeps every copy to
    one evaluation of each regular expression per row.
    """
    bound = F.array(F.struct(*[c.alias(n) for n, c in _parts(text).items()]))

    def rules(p: Column) -> Column:
        f = _features(p["_s"], p["_nums"], p["_lits"])
        return _in_int_range(_minutes(lambda name: f[name]))

    return F.get(F.transform(bound, rules), 0)


def is_whole_number(text: Column) -> Column:
    """True when the text is an optional sign then ASCII digits within INT range."""
    signed = text.rlike(r"^[+-]?[0-9]+\z")
    v = F.when(signed, text.try_cast("bigint"))
    return signed & F.coalesce(v.between(-INT_MAX - 1, INT_MAX), F.lit(False))
