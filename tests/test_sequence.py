"""Ordered scans against a brute-force pass over small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tardy.operators.sequence import dense_sequence, prior_max
from tardy.plans.feeds import publish_query_feeds


def test_prior_max_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(g, i * 3 + rnd.randint(0, 2), rnd.choice([None, rnd.randint(0, 50)])) for g in "abc" for i in range(300)]
    df = spark.createDataFrame(rows, "g string, k long, v long")
    got = {(r.g, r.k): r.m for r in prior_max(df, ["g"], "k", "v", "m", rows_per_chunk=37).collect()}
    for g in "abc":
        best = None
        for _, k, v in sorted(r for r in rows if r[0] == g):
            assert got[(g, k)] == best
            if v is not None:
                best = v if best is None else max(best, v)


def test_dense_sequence_matches_brute_force(spark):
    rows = [(f"file{f}", i) for f in range(3) for i in range(0, 500, 3)]
    df = spark.createDataFrame(rows, "f string, i long")
    chunk = F.struct(F.col("f"), (F.col("i") / 50).cast("bigint"))
    got = {(r.f, r.i): r.seq for r in dense_sequence(df, [], ["f", "i"], chunk, "seq").collect()}
    assert got == {key: n + 1 for n, key in enumerate(sorted(rows))}


def numbered_in_place(spark, *partitions):
    """Check the numbers of rows ``f, i`` in these partitions; whether they were numbered without a shuffle."""
    rdd = spark.sparkContext.parallelize(partitions, max(1, len(partitions))).flatMap(lambda rows: rows)
    chunk = F.struct(F.col("f"), (F.col("i") / 50).cast("bigint"))
    df = spark.createDataFrame(rdd, "f string, i long")
    numbered, total = dense_sequence(df, [], ["f", "i"], chunk, "seq", with_total=True, in_order=True)
    assert numbered.columns == ["f", "i", "seq"]
    rows = sorted(row for part in partitions for row in part)
    assert sorted((r.seq, r.f, r.i) for r in numbered.collect()) == [(n, *row) for n, row in enumerate(rows, 1)]
    assert total == len(rows)
    return "Window" not in numbered._jdf.queryExecution().executedPlan().toString()


def part(file, *numbers):
    return [(file, i) for i in numbers]


def test_rows_in_order_are_numbered_in_place(spark):
    # chunks that span partitions, partitions with several files, files in another order than their names
    assert numbered_in_place(spark, part("b", *range(0, 130, 3)), part("b", *range(130, 170)) + part("a", *range(20)), part("a", 30, 99))
    assert numbered_in_place(spark, part("a", *range(60, 90)), [], part("a", *range(60)))
    assert numbered_in_place(spark)


def test_rows_out_of_order_are_still_numbered_by_it(spark):
    assert not numbered_in_place(spark, part("a", 0, 1, 20, 21), part("a", 10, 11))
    assert not numbered_in_place(spark, part("a", 0, 1) + part("b", 5) + part("a", 2, 3))
    assert not numbered_in_place(spark, part("a", 0, 1, 20, 21, 10, 11))
    assert not numbered_in_place(spark, part("a", 0, 1, 1, 2), part("a", 2, 3))


def test_rows_in_many_pieces_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr("tardy.operators.sequence.MOST_PIECES", 3)
    assert not numbered_in_place(spark, part("a", *range(100)), part("a", *range(100, 200)))


def test_reports_are_published_without_a_shuffle(spark, data_dir):
    plan = publish_query_feeds(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
