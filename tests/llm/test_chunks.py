from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tardy.llm import chunks


def keys_of(rows):
    keys = np.concatenate([np.frombuffer(x, np.uint64) for x in rows["body"]])
    return keys, np.ones(len(keys), np.int64)


@pytest.mark.parametrize(("count", "fanout"), [(1, 4), (4, 4), (5, 4), (50, 4), (50, 512)])
def test_totals_equal_plain_counts(spark, monkeypatch, count, fanout):
    monkeypatch.setattr(chunks, "FANOUT", fanout)
    rng = np.random.default_rng(count)
    known = rng.integers(0, 2**64, 200, np.uint64)
    own = {c: np.append(rng.choice(known, 30), known[[0] * 9]) for c in range(count) if c % 7 != 6}
    rows = spark.createDataFrame([(c, bytearray(k.tobytes())) for c, k in own.items()], "chunk int, body binary")
    found = chunks.totals(rows, count, keys_of, top=3)
    expected = Counter(int(k) for keys in own.values() for k in keys)
    got = found.select("chunk", "part", "totals").toPandas()
    assert set(got["chunk"]) == set(own)
    for chunk, some in got.groupby("chunk"):
        assert chunks.chunk_totals(some).tolist() == [expected[int(k)] for k in np.unique(own[chunk])]
        assert len(some) <= max(fanout, 8)
    assert tuple(found.agg(F.sum("n_keys"), F.sum("weight")).first()) == (len(expected), sum(expected.values()))
    heavy = found.select(F.inline("top")).toPandas()
    best = heavy.sort_values("weight", ascending=False).head(1)
    assert (best["key"].astype(np.int64).to_numpy().view(np.uint64)[0], best["weight"].iloc[0]) == (known[0], expected[int(known[0])])
    assert len(heavy) >= min(3, len(expected))
