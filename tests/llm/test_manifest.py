import hashlib

import pytest
from pyspark.sql import functions as F
from tardy.llm.manifest import manifest, verify

from .texts import ODD, invented

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string"


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc, source, lang, chars, text):
    values = [None if v is None else str(v) for v in (doc, source, lang, chars, text)]
    return hashed(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes):
    """The top of a tree and for each lowest node the siblings on its way."""
    ways = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for way, k in zip(ways, at, strict=True):
            run = runs[k // 16]
            way.append(("".join(run[: k % 16]), "".join(run[k % 16 + 1 :])))
        nodes, at = [hashed(*run) for run in runs], [k // 16 for k in at]
    return nodes[0], ways


def brute(rows):
    trees = {}
    for doc, text, lang, source, chars, found in rows:
        leaf = leaf_of(doc, source, lang, chars, text)
        trees.setdefault(source, []).append(((doc is not None, doc or 0), leaf, leaf_of(doc, source, lang, chars, found)))
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = [climb([leaf for _, leaf, _ in sorted(trees[s])]) for s in sources]
    root, upper = climb([top for top, _ in tops])
    out = []
    for source, (subroot, ways), rest in zip(sources, tops, upper, strict=True):
        for ((_, doc), leaf, copy), way in zip(sorted(trees[source]), ways, strict=True):
            node = copy
            for left, right in way + rest:
                node = hashed(left, node, right)
            out.append((doc, leaf, subroot, root, hashed(*(x for pair in way + rest for x in pair)), node, node == root))
    return sorted(out)


def rows(n, sources, seed=1):
    texts = (invented(seed, n) + ODD)[-n:]
    return [
        (3 * i % 1009, t, [None, "en"][i % 2], sources[i % len(sources)], None if i % 7 == 0 else i, t.upper() if t and i % 5 == 0 else t)
        for i, t in enumerate(texts)
    ]


@pytest.mark.parametrize(("n", "sources"), [(1, ["a"]), (16, ["a"]), (17, [None]), (400, ["b", "b", "b", None, "ä", "B", ""]), (60, [f"s{i}" for i in range(40)])])
def test_equals_brute_force(spark, n, sources):
    docs = rows(n, sources)
    found = verify(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == brute(docs)


def test_null_and_repeated_rows(spark):
    docs = [(None, None, None, None, None, None)] * 3 + [(5, "x", None, "a", 1, "y")] * 20
    found = verify(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in found) == [(0, True)] * 3 + [(5, False)] * 20
    assert len({r.root for r in found}) == 1


def test_no_documents(spark):
    assert verify(spark.createDataFrame([], SCHEMA)).collect() == []


def test_clashing_columns(spark):
    docs = spark.createDataFrame(rows(40, ["a", "b"]), SCHEMA)
    names = ["tree", "place", "n", "node", "item", "range", "root", "proof", "slot0"]
    odd = docs.withColumns({name: F.lit("x") for name in names})
    assert sorted(map(tuple, verify(odd).collect())) == sorted(map(tuple, verify(docs).collect()))
    kept = manifest(odd, root_before=F.col("root"))
    assert {r.root_before for r in kept.collect()} == {"x"}
