import re

from tardy.llm import contamination as module
from tardy.llm.contamination import build_index, contamination, search

from .texts import ODD, documents, invented

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def split(text):
    return WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute(texts, items, width):
    out = {}
    for doc, text in enumerate(texts):
        w, hit, ids = split(text), set(), set()
        for item, other in items.items():
            o = split(other)
            n = min(width, len(o))
            phrases = {tuple(o[i : i + n]) for i in range(len(o) - n + 1)} if n else set()
            for i in range(len(w) - n + 1 if n else 0):
                if tuple(w[i : i + n]) in phrases:
                    hit.update(range(i, i + n))
                    ids.add(str(item))
        out[doc] = (len(w), len(hit), sorted(ids))
    return out


def benchmark(spark, items):
    return spark.createDataFrame(list(items.items()), "item_id long, text string")


def test_equals_brute_force(spark, monkeypatch):
    texts = invented(6, 150, vocabulary=60) + ODD + ["The-Cat, sat; ON the MAT"]
    items = dict(enumerate([texts[3][:200], texts[8], texts[20], "the cat sat", "x", None, "", "...", "x x x x", "nowhere to be found"]))
    for pass_words in (1_000_000, 5):  # also with several passes over the index
        monkeypatch.setattr(module, "PASS_WORDS", pass_words)
        monkeypatch.setattr(module, "CANDIDATES", 50)
        rows = contamination(documents(spark, texts, segment=texts), benchmark(spark, items), 4).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows} == brute(texts, items, 4)


def test_near_matches(spark):
    index = build_index(documents(spark, ["zinc then some iron and lead", "zinc " + "much " * 50 + "iron lead", "iron zinc lead"]))
    near = search(index, benchmark(spark, {1: "zinc iron lead"}), within=6).where("not exact").count()
    assert near == 2


def test_empty_tables(spark):
    assert contamination(documents(spark, []), benchmark(spark, {1: "a b"})).collect() == []
    rows = contamination(documents(spark, ["a b", None]), benchmark(spark, {})).collect()
    assert [(r.n_words, r.n_hit) for r in sorted(rows)] == [(2, 0), (0, 0)]
