from collections import Counter

from tardy.llm.repeats import remove_repeats

from .texts import ODD, documents, invented, words


def brute(texts, width):
    lists = [words(t) for t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in lists for i in range(len(w) - width + 1))
    out = {}
    for doc, w in enumerate(lists):
        gone = {i + k for i in range(len(w) - width + 1) if seen[tuple(w[i : i + width])] > 1 for k in range(width)}
        out[doc] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def check(spark, texts, width, **columns):
    rows = remove_repeats(documents(spark, texts, **columns), width).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == brute(texts, width)
    assert all(r.n_removed == sum(s.end - s.start for s in r.removed) for r in rows)
    assert all(a.end < b.start for r in rows for a, b in zip(r.removed, r.removed[1:], strict=False))


def test_equals_brute_force(spark):
    check(spark, invented(1, 120) + ODD, 10)
    check(spark, invented(2, 120) + ODD, 35)


def test_a_passage_repeated_within_one_document(spark):
    passage = [f"w{i}" for i in range(35)]
    check(spark, [" ".join([*passage, "between", *passage]), " ".join(passage[:34])], 35)


def test_clashing_columns_and_repeated_rows(spark):
    texts = invented(3, 10)
    check(spark, texts + texts, 10, chunk=["x"] * 20, body=[None] * 20)


def test_no_documents(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
