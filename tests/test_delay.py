"""Free-text delay cleaning: the documented vectors and a property test against a plain model."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tardy.functions.delay import normalize_delay, with_delay_minutes

# (input, expected minutes) covering every rule of the cleaning.
VECTORS = [
    ("", None), ("1 hr 30 min", 90), ("45min-1hr", 53), ("hr 30 min", None), ("1h2h", None),
    ("15 MINS", 15), ("0-15 Min", 8), ("16-30 Min", 23), ("15-Mar", 15), ("about 1 hr 30 min", 16),
    ("10-15-20 min", None), ("min", None), ("1 hour", 60), ("5 hours", 300), ("6 hours", 360),
    ("1/2 hour", 30), ("1-2 hours", 30), ("1.5 hrs", 90), ("2.5 hrs", 151), ("45-1 hr", 53),
    ("1h30", 45), ("1 1/2 hr", None), ("half hour", None), ("10-15", 13), ("1:30", 16),
    ("30", 30), ("0", 0), ("-15", 15), ("+15", 15), ("30 ", None), ("20?", None), ("15-Oct", None),
    (None, None), ("９０ min", None), ("99999999999999999999 min", None), ("2147483648", None),
    ("-2147483648", None), ("2147483647", 2147483647), ("40000000 hours", None),
]


def model(text):
    """Plain-Python statement of the cleaning rules, for comparison."""
    s = (text or "").lower()
    nums = re.findall(r"[0-9]+", s)
    lits = re.findall(r"[^0-9]+", s)
    big = 2**31 - 1

    def n(i):
        v = int(nums[i])
        return v if v <= big else None

    def mean(a, b):
        if a is None or b is None:
            return None
        return math.ceil((a + b) / 2)

    def mul(a, k):
        return None if a is None else a * k

    def result():
        if s == "":
            return None
        if len(lits) == 2 and "m" in s and "h" in s:
            if len(nums) != 2:
                return None
            if "h" in lits[0]:
                return None if n(0) is None or n(1) is None else n(0) * 60 + n(1)
            return mean(n(0), mul(n(1), 60))
        if len(nums) == 2 and lits.count("h") == 2:
            return None
        if "m" in s:
            if len(nums) == 1:
                return n(0)
            return mean(n(0), n(1)) if len(nums) == 2 else None
        if "h" in s:
            if len(nums) == 1:
                return mul(n(0), 60)
            if nums == ["1", "2"]:
                return 30
            if nums == ["1", "5"]:
                return 90
            if len(nums) == 2:
                return mean(mul(n(0), 60), n(1)) if "h" in lits[0] else mean(n(0), mul(n(1), 60))
            return None
        if len(nums) == 2:
            return mean(n(0), n(1))
        if re.fullmatch(r"[+-]?[0-9]+", s) and -(2**31) <= int(s) <= big:
            return abs(int(s))
        return None

    r = result()
    return r if r is None or r <= big else None


def test_model_agrees_with_vectors():
    for text, want in VECTORS:
        assert model(text) == want, text


def test_vectors_with_both_forms(spark):
    df = spark.createDataFrame([(t,) for t, _ in VECTORS], "t string")
    got_col = {r.t: r.m for r in df.select("t", normalize_delay(F.col("t")).alias("m")).collect()}
    got_df = {r.t: r.delay_min for r in with_delay_minutes(df, "t").collect()}
    for text, want in VECTORS:
        assert got_col[text] == want, text
        assert got_df[text] == want, text


TOKENS = st.sampled_from(["1", "2", "5", "15", "30", "45", "0", "007", "h", "hr", "hours", "m", "min", "MIN",
                          " ", "-", "/", ".", ":", "+", "?", "half", "Mar", "é", "１", "about ", "9999999999"])


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(TOKENS, max_size=6).map("".join), min_size=1, max_size=400))
def test_cleaning_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = with_delay_minutes(df, "t").collect()
    for r in got:
        assert r.delay_min == model(r.t), r.t
