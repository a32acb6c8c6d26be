from collections import defaultdict
from zlib import crc32

import pytest

from tardy.llm.sharding import assign, balanced_map, load_map, rebalance, save_map, sharded_documents

from .texts import ODD, documents, invented


def test_places_are_gapless_and_bytes_near_equal(spark, data_dir):
    rows = sharded_documents(spark, f"{data_dir}/sf0.01").collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()}
    places, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 1, crc32(texts[r.doc_id]))
        places[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert len(rows) == len(texts)
    assert sorted(places) == list(range(16))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(sizes.values()) < 1.02 * min(sizes.values())


def test_rebalancing_moves_few_slots():
    loads = {s: 10 + s % 7 for s in range(800)}
    before = rebalance({s: s % 4 for s in range(800)}, loads, 4)
    after = rebalance(before, loads, 5)
    assert {after[s] for s in after if after[s] != before[s]} <= {0, 1, 2, 3, 4}
    assert sum(after[s] != before[s] for s in after) < 0.25 * 800
    fewer = rebalance(after, loads, 3)
    assert set(fewer.values()) == {0, 1, 2}


def test_versions_are_stored_and_never_overwritten(spark, tmp_path):
    save_map(spark, {0: 1, 1: 0}, 1, str(tmp_path / "map"))
    save_map(spark, {0: 1, 1: 1}, 2, str(tmp_path / "map"))
    assert load_map(spark, str(tmp_path / "map"), 1) == {0: 1, 1: 0}
    with pytest.raises(Exception, match="(?i)exist"):
        save_map(spark, {0: 0}, 1, str(tmp_path / "map"))


def test_odd_rows(spark):
    texts = invented(7, 30) + ODD + ODD
    docs = documents(spark, texts, shard=texts, virtual_slot=texts)
    rows = assign(docs, balanced_map(docs, 3, 64)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    empty = documents(spark, [])
    assert assign(empty, balanced_map(empty, 3, 64)).collect() == []
