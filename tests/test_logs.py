"""Run-log parsing: number cleaning vectors and percentile rank bounds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tardy.plans import logs
from tardy.sources.logs import clean_metric_number, time_of_day_seconds


def test_clean_metric_number(spark):
    cases = {"1,234.5": 1234.5, "~1,100/s": 1100.0, "approx 900": 900.0, "12,34": None, "NaN": None,
             "1.2e3": 1200.0, "1,0000": None, "": None, "n/a": None, "-5": -5.0, "1,234,567": 1234567.0,
             None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", clean_metric_number(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_time_of_day(spark):
    cases = {"03:30:59": 12659, '"03:30:59"': 12659, "24:00:00": None, "3:30:59": None, "": None, "00:00:00": 0}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", time_of_day_seconds(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_percentiles_are_values_within_rank_bounds(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    lat = logs.parse_result_logs(spark, tables).where("latency_ns is not null")
    per_run = {}
    for r in lat.select("run", (F.col("latency_ns") / 1e9).alias("s")).collect():
        per_run.setdefault(r.run, []).append(r.s)
    for r in logs.latency_percentiles(spark, tables).collect():
        values = sorted(per_run[r.run])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.run, q)
            lo, hi = max(1, q * n - 0.01 * n), min(n, q * n + 0.01 * n)
            assert any(lo - 1 <= k <= hi + 1 for k in ranks), (r.run, q, got)
