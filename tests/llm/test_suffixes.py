from collections import Counter

import numpy as np
from tardy.llm.suffixes import Text, least, remove_repeated_bytes, repeated_strings, suffix_sort

from .texts import ODD, documents, invented


def brute(texts, length):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in bodies for i in range(len(b) - length + 1))
    out = {}
    for doc, b in enumerate(bodies):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = True
        out[doc] = (len(b), int(gone.sum()), bytes(np.frombuffer(b, np.uint8)[~gone]))
    return out


def check(spark, texts, length, **options):
    columns = options.pop("columns", {})
    rows = remove_repeated_bytes(documents(spark, texts, **columns), length, **options).collect()
    found = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), bytes(r.kept)) for r in rows}
    assert len(rows) == len(texts)
    assert found == brute(texts, length)
    assert all(a.end < b.start for r in rows for a, b in zip(r.removed, r.removed[1:], strict=False))


def test_equals_brute_force(spark):
    check(spark, invented(1, 120) + ODD, 200)
    check(spark, invented(2, 120) + ODD, 40)


def test_crowded_anchors_are_judged_by_their_strings(spark):
    check(spark, invented(4, 150) + ODD, 60, together=3)


def test_anchors_are_counted_once(spark):
    plan = remove_repeated_bytes(documents(spark, invented(4, 5)), 60)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1


def test_a_common_line_between_other_words(spark):
    line = "this line of some length stands in every one of these texts, word by word"
    texts = [f"{a}\n{line}\n{b}" for a, b in zip(invented(5, 60), invented(6, 60), strict=True)]
    check(spark, texts, 50, together=5)
    check(spark, texts, 50)


def test_strings_across_pieces_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr("tardy.llm.suffixes.PIECE_BYTES", 700)
    check(spark, [" ".join(invented(7, 30)), *invented(7, 30)], 45)


def test_clashing_columns_and_repeated_rows(spark):
    texts = invented(3, 10)
    check(spark, texts + texts, 30, columns={"chunk": ["x"] * 20, "body": [None] * 20, "anchor": ["y"] * 20})


def test_no_documents(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_suffixes_are_sorted_by_bin_and_bytes():
    text = Text("".join(invented(8, 6, vocabulary=5)).encode())
    starts = np.arange(0, len(text.data) - 12)
    bins = starts % 3
    order, same = suffix_sort(text, starts, bins, 12)
    keys = [(bins[i], text.data[starts[i] : starts[i] + 12]) for i in order]
    assert keys == sorted(keys)
    assert same.tolist() == [False] + [a == b for a, b in zip(keys, keys[1:], strict=False)]


def test_two_strings_of_a_bin_are_compared_once(monkeypatch):
    text, compared, smaller = Text(bytes(range(100))), [], Text.smaller
    monkeypatch.setattr(Text, "smaller", lambda self, a, b, length: compared.append(len(a)) or smaller(self, a, b, length))
    starts = np.arange(80)
    order, _ = suffix_sort(text, starts, starts // 2, 12)
    assert order.tolist() == starts.tolist()
    assert sum(compared) == 40


def test_least_of_every_run_of_values():
    values = np.random.default_rng(1).integers(0, 50, 40).astype(np.uint64)
    for width in range(1, 41):
        assert least(values, width).tolist() == [min(values[i : i + width]) for i in range(41 - width)]


def test_removed_ranges_end_with_their_text(spark):
    text = invented(9, 1)[0]
    check(spark, [text, text, "", None, text + text, "x" * 30, "x" * 31], 30)


def test_colliding_hashes_are_found_out():
    text = Text(b"abcabcabdxyz")
    text.sums[:] = 0  # every hash is equal
    starts = np.arange(9)
    assert repeated_strings(text, starts, starts * 0, 3).tolist() == [True] * 6 + [False] * 3
