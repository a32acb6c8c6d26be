"""Number rendering against Python's shortest round-trip text."""

from __future__ import annotations

import random

import numpy as np
from tardy.functions.render import with_plain_double


def expected(x: float) -> str:
    text = np.format_float_positional(x, unique=True, trim="0")
    return text if "." in text and not text.endswith(".") else text.rstrip(".") + ".0"


def test_plain_double_matches_shortest_text(spark):
    rnd = random.Random(3)
    values = [30.0, 20.333333333333332, 0.9, 12.0, 1e8, 123456789.5, 1.5e-4, 0.001, 1e21, 2.5e-7, -42.75, 0.0]
    values += [rnd.randint(1, 10**6) / rnd.randint(1, 997) for _ in range(3000)]
    values += [rnd.randint(1, 10**9) * 10.0 ** rnd.randint(-12, 12) for _ in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in with_plain_double(df, "x", "s").collect():
        assert r.s == expected(r.x), r.x
