from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tardy.llm.mixing import mix_sources, schedule, shares

from .texts import ODD, documents


@given(st.dictionaries(st.text("abcdef", min_size=1), st.floats(0.001, 100), min_size=1, max_size=12))
def test_never_a_block_off(weights):
    counts, period = shares(weights, 60)
    order, done = schedule(counts, period), Counter()
    assert Counter(order) == counts
    for step, source in enumerate(order, 1):
        done[source] += 1
        assert all(abs(done[s] * period - n * step) < period for s, n in counts.items())


def test_all_documents_are_kept_and_proportions_hold(spark):
    texts = ["word " * 50] * 300 + ODD
    sources = ["large" if i % 3 else "small" for i in range(300)] + [None, "", "odd"] + ["small"] * (len(ODD) - 3)
    docs = documents(spark, texts, source=sources, turn=texts)
    mixed = mix_sources(docs, {"large": 1, "small": 3}, block_bytes=1000)
    rows = mixed.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert mixed.columns == [*docs.columns, "mix_source", "mix_block", "mix_step"]
    assert {r.mix_source for r in rows if r.source is None} == {""}
    steps = {(r.mix_source, r.mix_block): r.mix_step for r in rows}
    assert len(set(steps.values())) == len(steps)  # one block a step
    first = [s for (s, _), _ in sorted(steps.items(), key=lambda x: x[1]) if s in ("large", "small")][:12]
    assert 8 <= first.count("small") <= 10


def test_empty_table(spark):
    assert mix_sources(documents(spark, [], source=[])).collect() == []
