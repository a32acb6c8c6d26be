import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tardy.llm import neighbours
from tardy.llm.neighbours import build_index, embedding_neighbours, nearest, search_index


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def exact(rows, k):
    """Brute force over usable rows."""
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and all(map(math.isfinite, v)) and any(v)]
    return {q: sorted((-float((v * w).sum()), i) for i, w in good if i != q)[:k] for q, v in good if q % 20 == 0}


@pytest.mark.parametrize("lengths", ["unit", "varied"])
def test_recall(spark, lengths):
    rng = np.random.default_rng(6)
    table = rng.normal(size=(3000, 24)).astype(np.float32)
    table /= np.linalg.norm(table, axis=1)[:, None] if lengths == "unit" else 1
    rows = list(enumerate(table.tolist()))
    best, found = exact(rows, 20), {}
    for r in nearest(vectors(spark, rows), F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, []).append((r.rank, -r.score, r.vec_id))
    assert found.keys() == best.keys()
    hits = sum(len({i for _, i in best[q]} & {i for _, _, i in found[q]}) for q in best)
    assert hits >= 0.9 * 20 * len(best)
    for own in found.values():
        own.sort()
        assert [r for r, _, _ in own] == list(range(1, 21))
        assert [x[1:] for x in own] == sorted(x[1:] for x in own)


def test_recall_on_the_embeddings_table(spark, data_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").collect()]
    best = exact(rows, 20)
    found = {(r.query_id, r.vec_id) for r in embedding_neighbours(spark, f"{data_dir}/sf0.1").collect()}
    assert sum((q, i) in found for q, own in best.items() for _, i in own) >= 0.9 * 20 * len(best)


def test_odd_vectors_ties_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 7)
    monkeypatch.setattr(neighbours, "QUERIES", 1)
    nan = float("nan")
    rows = [(i, [1.0, 0.0]) for i in range(30)] + [(30, None), (31, []), (32, [0.0, 0.0]), (33, [nan, 1.0]), (34, [float("inf"), 1.0]), (35, [None, 1.0]), (40, [0.5, 2.0])]
    found = nearest(vectors(spark, rows).withColumn("block", F.lit("x")), F.col("vec_id") % 20 == 0, k=5).collect()
    got = {q: [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in (0, 20, 40)}
    assert got == exact(rows, 5)
    assert len(found) == 15


def test_few_and_no_vectors(spark):
    assert nearest(vectors(spark, []), F.lit(True)).collect() == []
    assert nearest(vectors(spark, [(0, [1.0])]), F.lit(True)).collect() == []
    assert [r.vec_id for r in nearest(vectors(spark, [(0, [1.0]), (3, [-2.0])]), F.col("vec_id") == 0).collect()] == [3]


def test_a_frequent_vector_hides_no_neighbours(spark):
    """Half of all rows share one vector that is near to every query, but less so than its 20 best."""
    rng = np.random.default_rng(8)
    hot = np.eye(16)[0]
    table = np.array([hot if i % 2 else hot + rng.normal(size=16) for i in range(4000)])
    rows = list(enumerate((table / np.linalg.norm(table, axis=1)[:, None]).astype(np.float32).tolist()))
    best = exact(rows, 20)
    found = {(r.query_id, r.vec_id) for r in nearest(vectors(spark, rows), F.col("vec_id") % 20 == 0).collect()}
    assert sum((q, i) in found for q, own in best.items() for _, i in own) >= 0.9 * 20 * len(best)


def test_one_index_serves_other_queries(spark):
    rng = np.random.default_rng(9)
    rows = list(enumerate(rng.normal(size=(300, 8)).astype(np.float32).tolist()))
    index = build_index(vectors(spark, rows))
    for some in (rows[:40], rows[200:]):
        got = {(r.query_id, r["rank"]): r.vec_id for r in search_index(index, vectors(spark, some), k=3).collect()}
        assert got == {(q, n): i for q, own in exact(rows, 3).items() if q in dict(some) for n, (_, i) in enumerate(own, 1)} | {x: i for x, i in got.items() if x[0] % 20}
        assert len(got) == 3 * len(some)
