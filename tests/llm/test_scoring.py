from collections import Counter
from math import isclose, log10

import numpy as np
from pyspark.sql import functions as F

from tardy.llm.scoring import Learner, LogBilinear, document_scores, score, unfitted

from .texts import ODD, documents, invented, words


def test_unigram_scores_equal_brute_force(spark):
    texts = [*invented(10, 80), *ODD, None]
    lists = [[w.encode().lower() for w in words(t)] + [None] for t in texts]
    counts = Counter(w for i, own in enumerate(lists) if i % 3 for w in own)
    n, v = sum(counts.values()), len(counts)
    rows = score(documents(spark, texts, trained=texts), F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = lists[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert isclose(r.base_score, sum(log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own), rel_tol=1e-9)
        assert r.score < 0


def test_probabilities_are_normalised():
    rng = np.random.default_rng(2)
    counts = np.array([9, 5, 4, 3, 2, 1])
    start = unfitted(counts)
    learner = Learner(start, counts)
    learner.learn(rng.integers(0, 6, (500, 3)), rng)
    near, far, outputs, bias = learner.tables
    assert not np.array_equal(near, start[0])
    model = LogBilinear(np.arange(1, 5, dtype=np.uint64), near, far, outputs, bias[:, 0])
    for before in ([], [3], [1, 5]):
        total = sum(np.exp(model.log_probabilities(np.array([*before, w]), np.array([len(before) + 1]))[-1]) for w in range(6))
        assert isclose(total, 1, rel_tol=1e-4)


def test_model_beats_unigrams_on_held_out_documents(spark, data_dir):
    rows = document_scores(spark, f"{data_dir}/sf0.01").where("held_out")
    base, own = rows.agg(F.sum("base_score") / F.sum("n_tokens"), F.sum("score") / F.sum("n_tokens")).first()
    assert own > base + 0.12


def test_equal_tokens_may_be_taken_together():
    rng, counts = np.random.default_rng(3), np.array([60, 30, 10])
    words = rng.choice(3, 3000, p=[0.6, 0.3, 0.1])
    examples = np.column_stack([words[2:], words[1:-1], words[:-2]])
    one, many = Learner(unfitted(counts), counts), Learner(unfitted(counts), counts)
    one.learn(examples, np.random.default_rng(1))
    many.learn(examples, np.random.default_rng(1), together=16)
    for learner in (one, many):
        near, far, outputs, bias = learner.tables
        model = LogBilinear(np.array([1], np.uint64), near, far, outputs, bias[:, 0])
        share = np.exp([model.log_probabilities(np.array([w]), np.array([1]))[0] for w in range(3)])
        assert np.allclose(share, counts / 100, atol=0.1)


def test_nothing_to_learn_from(spark):
    assert score(documents(spark, []), F.lit(True)).collect() == []
    rows = score(documents(spark, ["a b", None]), F.lit(None).cast("boolean")).collect()
    assert all(r.train_tokens == r.n_known == 0 and r.score < 0 for r in rows)
