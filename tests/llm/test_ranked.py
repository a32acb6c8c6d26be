import math
import re
from collections import Counter

import pytest
from tardy.llm import ranked
from tardy.llm.ranked import ranked_documents

from .texts import ODD, documents, invented

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERMS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(texts, items, most):
    counts = [Counter(terms(t)) for t in texts]
    n_docs, n_terms = sum(1 for c in counts if c), sum(sum(c.values()) for c in counts)
    held = Counter(t for c in counts for t in c)
    out = []
    for item, text in enumerate(items):
        scores = []
        for doc, c in enumerate(counts):
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(text)) if c[t]
            )
            if score:
                scores.append((-score, doc))
        out += [(item, k, doc, -s) for k, (s, doc) in enumerate(sorted(scores)[:most], 1)]
    return out


def check(spark, texts, items, most, **columns):
    rows = [(k, t) for k, t in enumerate(items)]
    found = ranked_documents(documents(spark, texts, **columns), spark.createDataFrame(rows, "item_id long, text string"), most)
    assert sorted(map(tuple, found.collect())) == brute(texts, items, most)


ITEMS = [*invented(9, 25), *ODD, "A a. B-b! c", "never seen"]


def test_equals_brute_force(spark):
    check(spark, invented(9, 300) + ODD, ITEMS, 20)


@pytest.mark.parametrize("change", [{"SEGMENT_BYTES": 3000}, {"GROUP_TERMS": 60}, {"PASS_BYTES": 2000, "SEGMENT_DOCS": 20, "FIRST_BLOCKS": 1}])
def test_small_segments_groups_and_passes(spark, monkeypatch, change):
    for name, value in change.items():
        monkeypatch.setattr(ranked, name, value)
    check(spark, invented(9, 150) + ODD, ITEMS, 7)


def test_ties_go_to_smaller_ids(spark):
    check(spark, ["same words here"] * 90 + invented(2, 20), ["words here", "here"], 10)


def test_clashing_columns(spark):
    texts = invented(3, 12)
    check(spark, texts, texts[:3], 5, item=["x"] * 12, rank=["y"] * 12, ids=[None] * 12)


def test_nothing_to_search(spark):
    items = spark.createDataFrame([("a", "x y")], "item_id string, text string")
    assert ranked_documents(documents(spark, []), items).collect() == []
    assert ranked_documents(documents(spark, ["x"]), items.limit(0)).collect() == []
    assert ranked_documents(documents(spark, [None, "  "]), items).collect() == []


def test_repeated_items_each_give_rows(spark):
    items = spark.createDataFrame([("a", "x y"), ("a", "x y"), (None, "z")], "item_id string, text string")
    found = ranked_documents(documents(spark, ["x", "x", "z z", "other"]), items).collect()
    assert sorted(((r.item_id or "", r.rank, r.doc_id) for r in found)) == [("", 1, 2), ("a", 1, 0), ("a", 1, 0), ("a", 2, 1), ("a", 2, 1)]
