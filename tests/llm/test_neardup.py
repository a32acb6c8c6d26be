import numpy as np
import pytest

from tardy.llm import neardup
from tardy.llm.components import components
from tardy.llm.neardup import COLLISION, near_duplicates, sketches

from .texts import ODD, documents, invented, words


def brute(texts, size, percent):
    sets = []
    for text in texts:
        w = [x.encode().lower() for x in words(text)]
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def found(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_equals_brute_force(spark, size, percent):
    texts = invented(4, 250) + ODD + ODD
    assert found(near_duplicates(documents(spark, texts, root=texts), size, percent)) == brute(texts, size, percent)


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 7)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 120, 3)]
    result = found(near_duplicates(documents(spark, texts), 3, 85))
    assert result == brute(texts, 3, 85)
    assert {c for _, c in result.values()} == {0}


def test_chains_over_many_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 5)
    # neighbours share most of their words, texts further apart share fewer or none; wider steps break the chain
    starts = np.cumsum([40 if i % 17 == 0 else 4 + i % 4 for i in range(70)])
    texts = [" ".join(f"w{k}" for k in range(s, s + 80)) for s in starts.tolist()]
    result = found(near_duplicates(documents(spark, texts), 3, 85))
    assert result == brute(texts, 3, 85)
    assert 4 < len({c for _, c in result.values()}) < 60


def test_repeated_ids_bring_no_false_links(spark):
    texts = {0: "a b c d e f g", 1: "h i j k l m n", 2: "h i j k l m n"}
    rows = [*texts.items(), (0, "o p q r s t u")]
    result = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert sorted((r.doc_id, r.component_id) for r in result) == [(0, 0), (0, 0), (1, 1), (2, 1)]


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(5)
    for n, shared in ((40, 30), (3000, 2000)):
        values = rng.integers(0, 2**64, 2 * n - shared, np.uint64)
        a, b = sketches([np.sort(values[:n]), np.sort(values[n - shared :])])
        estimate = ((a == b).mean() - COLLISION) / (1 - COLLISION)
        assert abs(estimate - shared / (2 * n - shared)) < 0.12


def test_empty_table_and_null_texts(spark):
    assert found(near_duplicates(documents(spark, []))) == {}
    assert found(near_duplicates(documents(spark, [None, ""]))) == {0: (0, 0), 1: (0, 1)}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (3, 2), (2, 3), (40, 5)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r.node: r.root for r in rows}
    assert len(roots) == len(rows)
    assert roots == {5: 5, **dict.fromkeys(range(10, 41), 5), **dict.fromkeys(range(100, 130), 100), 2: 2, 3: 2}
