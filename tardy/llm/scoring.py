"""Language-model scores of texts from a log-bilinear model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tardy.llm.chunks import chunk_count, chunk_totals, in_chunks, totals
from tardy.llm.language import fold
from tardy.llm.words import hash_words, slices
from tardy.session import materialize, read_table

#: Words with vectors of their own: the most frequent ones. All others share one vector.
VOCABULARY = 512
DIMENSIONS = 32
#: Noise words from which each token is told apart in training.
NOISE = 64
#: Tokens, drawn evenly from all texts, on which training begins.
FIRST_TOKENS = 300_000
#: Times that it then goes through all texts.
ROUNDS = 1
#: Groups in which the tasks' models are added up.
MODEL_GROUPS = 16

#: Ends each text. It holds a space, so no word equals it.
END = b"end of text"


def tokens_of(bodies: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words and its end; tokens per text."""
    words = [[*(body or b"").lower().split(), END] for body in bodies]
    return hash_words(words), np.fromiter(map(len, words), np.int64, len(words))


@dataclass(frozen=True)
class LogBilinear:
    """P(word | two words before) is the softmax of ``outputs @ (near[w1] + far[w2]) + bias``.

    Class 0 is the end of a text, which also stands before it; the last class
    holds all words outside the vocabulary. ``keys`` are the word hashes of the
    classes between, in ascending order.
    """

    keys: np.ndarray
    near: np.ndarray
    far: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    def classes(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        found = np.where(self.keys[at] == hashes, at + 1, len(self.bias) - 1)
        return np.where(hashes == np.uint64(xxh3_64_intdigest(END)), 0, found)

    def log_probabilities(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Normalised natural log-probability of each token's class in its text."""
        near, far = contexts(words, lengths)
        pairs, where = np.unique(near * len(self.bias) + far, return_inverse=True)
        sums = np.empty(len(pairs))
        for low in range(0, len(pairs), 4096):
            near_, far_ = np.divmod(pairs[low : low + 4096], len(self.bias))
            energy = (self.near[near_] + self.far[far_]) @ self.outputs.T + self.bias
            most = energy.max(axis=1)
            sums[low : low + 4096] = most + np.log(np.exp(energy - most[:, None]).sum(axis=1))
        own = np.einsum("ij,ij->i", self.near[near] + self.far[far], self.outputs[words]) + self.bias[words]
        return own - sums[where]


def contexts(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class one and two places before each token; class 0 before the text."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    near, far = np.roll(words, 1), np.roll(words, 2)
    return np.where(place > 0, near, 0), np.where(place > 1, far, 0)


def unfitted(counts: np.ndarray, seed: int = 1) -> list[np.ndarray]:
    """The tables (near, far, outputs, bias) before training: nearly the unigram model, by the log frequencies."""
    rng, share = np.random.default_rng(seed), (counts + 0.5) / (counts + 0.5).sum()
    vectors = [rng.normal(0, 0.05, (len(counts), DIMENSIONS)).astype(np.float32) for _ in range(3)]
    return [*vectors, np.log(share).astype(np.float32)[:, None]]


class Learner:
    """Noise-contrastive estimation of a model's vectors and biases.

    Each token is told apart from ``NOISE`` words drawn by their frequency, the
    score counting as a normalised log-probability. The tokens of a step share
    the noise words, so a step is a few matrix products.
    """

    def __init__(self, tables: list[np.ndarray], counts: np.ndarray, squares: list[np.ndarray] | None = None) -> None:
        self.tables = [x.copy() for x in tables]
        self.squares = [x.copy() for x in squares] if squares else [np.full(x.shape, 1e-6, np.float32) for x in tables]
        self.share = (counts + 0.5) / (counts + 0.5).sum()
        self.log_noise = np.log(NOISE * self.share).astype(np.float32)

    def _step(self, table: int, *parts: tuple[np.ndarray, np.ndarray]) -> None:
        total = np.zeros_like(self.tables[table])
        for rows, gradient in parts:
            order = np.argsort(rows, kind="stable")
            begins = np.flatnonzero(np.diff(rows[order], prepend=-1))
            total[rows[order[begins]]] += np.add.reduceat(gradient[order], begins)
        self.squares[table] += total * total
        self.tables[table] += 0.05 * total / np.sqrt(self.squares[table])

    def learn(self, examples: np.ndarray, rng: np.random.Generator, batch_rows: int = 200, together: int = 1) -> None:
        """One pass over rows (word, one before, two before).

        Equal rows are taken together, ``together`` at most, and weigh as many.
        """
        near, far, outputs, bias = self.tables
        rows, times = np.unique(examples @ len(self.share) ** np.arange(3), return_counts=True)
        portions = -(-times // together)
        rows, weights = np.repeat(rows, portions), np.repeat((times / portions).astype(np.float32), portions)
        order = rng.permutation(len(rows))
        for part in np.array_split(order, len(order) // batch_rows + 1) if len(order) else ():
            batch = rows[part, None] // len(self.share) ** np.arange(3) % len(self.share)
            word, noise, weight = batch[:, 0], rng.choice(len(self.share), NOISE, p=self.share), weights[part, None]
            context = near[batch[:, 1]] + far[batch[:, 2]]
            own = np.einsum("ij,ij->i", context, outputs[word]) + bias[word, 0] - self.log_noise[word]
            other = context @ outputs[noise].T + bias[noise, 0] - self.log_noise[noise]
            right = weight / (1 + np.exp(np.clip(own, -30, 30)))[:, None]
            wrong = -weight / (1 + np.exp(np.clip(-other, -30, 30)))
            back = right * outputs[word] + wrong @ outputs[noise]
            self._step(2, (word, right * context), (noise, wrong.T @ context))
            self._step(3, (word, right), (noise, wrong.sum(axis=0)[:, None]))
            self._step(0, (batch[:, 1], back))
            self._step(1, (batch[:, 2], back))


def fit(texts: DataFrame, start: Learner, counts: np.ndarray, classes_of: LogBilinear, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Go on learning from every token of the column ``body``, and return the tables.

    In each round every task learns from all its texts, starting at common
    tables; the next common ones are the mean of theirs, weighted by tokens.
    Tasks' tables are added up in a fixed number of groups, so the driver gets
    the same amount whatever the number of tasks.
    """
    schema = "tokens long, tables binary"
    tables, ends = start.tables, np.cumsum([x.size for x in start.tables])[:-1]

    def add_up(batches):
        tokens, total = 0, 0.0
        for rows in batches:
            for n, own in zip(rows["tokens"], rows["tables"], strict=True):
                tokens, total = tokens + n, total + n * np.frombuffer(own, np.float32).astype(float)
        if tokens:
            yield pd.DataFrame({"tokens": [tokens], "tables": [(total / tokens).astype(np.float32).tobytes()]})

    for _ in range(rounds):
        common = texts.sparkSession.sparkContext.broadcast((tables, start.squares, tuple(vars(classes_of).values())))

        def learn(batches, common=common):
            tables, squares, model = common.value
            learner, model, tokens = Learner(tables, counts, squares), LogBilinear(*model), 0
            for rows in batches:
                bodies = rows["body"].tolist()
                for part in slices(bodies):
                    hashes, lengths = tokens_of(bodies[part])
                    words = model.classes(hashes)
                    rng = np.random.default_rng([len(hashes), int(hashes.sum(dtype=np.uint64))])
                    learner.learn(np.column_stack([words, *contexts(words, lengths)]), rng, batch_rows=500, together=16)
                    tokens += len(words)
            yield pd.DataFrame({"tokens": [tokens], "tables": [np.concatenate([x.ravel() for x in learner.tables]).tobytes()]})

        models = texts.select("body").mapInPandas(learn, schema).repartition(MODEL_GROUPS).mapInPandas(add_up, schema)
        mean = next(add_up([models.toPandas()]))["tables"][0]
        tables = [x.reshape(t.shape) for x, t in zip(np.split(np.frombuffer(mean, np.float32), ends), tables, strict=True)]
    return tables


def score(docs: DataFrame, trained: Column) -> DataFrame:
    """Log10 probabilities of all texts, under unigrams and under a log-bilinear model.

    ``trained`` says which documents the models learn from. Every word of those
    is counted, and the vectors learn from all their tokens. A word outside the vocabulary has the probability of that
    class times its smoothed share of it, so the probabilities of all known
    words and one unknown word sum to 1.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: one
    row per input row. A null or empty text is the end token alone. With
    nothing to learn from, all tokens are unknown and equally likely.
    """
    chunks = chunk_count(docs)
    chunked = in_chunks(docs, chunks, F.coalesce(trained, F.lit(False)).alias("trained"))

    def keys_of(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        hashes, lengths = tokens_of(rows["body"].tolist())
        return hashes, np.repeat(rows["trained"].to_numpy(np.int64), lengths)

    counted = materialize(totals(chunked, chunks, keys_of, top=VOCABULARY))
    n, v = (int(x or 0) for x in counted.agg(F.sum("weight"), F.sum("n_keys")).first())
    top = counted.select(F.inline("top")).orderBy(F.desc("weight"), "key").limit(VOCABULARY).toPandas()
    end = np.uint64(xxh3_64_intdigest(END))
    weight_of = dict(zip(top["key"].to_numpy(np.int64).view(np.uint64).tolist(), top["weight"].tolist(), strict=True))
    ended = weight_of.pop(int(end), 0)
    keys = np.array(sorted(weight_of) or [0], np.uint64)
    counts = np.array([ended, *(weight_of.get(int(k), 0) for k in keys), n - ended - sum(weight_of.values())])
    rare_n, rare_v = int(counts[-1]), v - len(weight_of) - bool(ended)
    empty = LogBilinear(keys, *np.zeros((3, len(counts), 1), np.float32), np.log(counts + 0.5))

    def draw(batches):
        for rows in batches:
            bodies = rows["body"].tolist()
            for part in slices(bodies):
                hashes, lengths = tokens_of(bodies[part])
                words = empty.classes(hashes)
                near, far = contexts(words, lengths)
                rng = np.random.default_rng([len(hashes), int(hashes.sum(dtype=np.uint64))])
                drawn = rng.random(len(words)) < FIRST_TOKENS / n
                yield pd.DataFrame({"word": words[drawn], "near": near[drawn], "far": far[drawn]})

    fitted = empty
    if n:
        texts, start = chunked.where("trained"), Learner(unfitted(counts), counts)
        first = texts.select("body").mapInPandas(draw, "word int, near int, far int").toPandas().to_numpy(np.int64)
        for epoch in range(4):
            start.learn(first, np.random.default_rng(epoch))
        near, far, outputs, bias = fit(texts, start, counts, empty)
        fitted = LogBilinear(keys, near, far, outputs, bias[:, 0])
    model = docs.sparkSession.sparkContext.broadcast(tuple(vars(fitted).values()))

    def judge(rows: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        hashes, lengths = tokens_of(rows["body"].tolist())
        _, where = np.unique(hashes, return_inverse=True)
        seen = chunk_totals(counted)[where]
        bilinear = LogBilinear(*model.value)
        words = bilinear.classes(hashes)
        found = bilinear.log_probabilities(words, lengths)
        rare = words == len(counts) - 1
        found[rare] += np.log((seen[rare] + 0.5) / (rare_n + 0.5 * (rare_v + 1)))
        begins = np.cumsum(lengths) - lengths
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat((seen > 0).astype(np.int64), begins),
                "train_tokens": n,
                "base_score": np.add.reduceat(np.log10((seen + 0.5) / (n + 0.5 * (v + 1))), begins),
                "score": np.add.reduceat(found / np.log(10), begins),
            }
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        chunked.groupBy("chunk")
        .cogroup(counted.select("chunk", "part", "totals").groupBy("chunk"))
        .applyInPandas(judge, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of `documents`, learnt from four folds; fold 1 is held out."""
    held_out = fold() == 1
    scores = score(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
