"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.store import stored
from tardy.llm.words import slices
from tardy.session import read_table

#: Bytes of context at most; a context and the byte after it make a gram of four.
ORDER = 3
#: Share of its language's grams that a gram of four needs to enter the model. Shorter grams are all derived from these.
LEAST_SHARE = 1e-7

UNDETERMINED = "und"


def _grams(body: bytes) -> np.ndarray:
    """The text's runs of four bytes, each as one integer; three spaces stand before the text."""
    b = np.frombuffer(b"   " + body.lower(), np.uint8).astype(np.uint32)
    return b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]


def count_grams(labelled: DataFrame) -> DataFrame:
    """``lang, gram, n`` over every labelled text; each task sends a gram once per language."""

    def count(batches):
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for rows in batches:
            for part in slices(rows["body"].tolist()):
                for lang, own in rows.iloc[part].groupby("lang"):
                    keys, n = np.unique(np.concatenate([_grams(x) for x in own["body"]]), return_counts=True)
                    if lang in seen:
                        keys, where = np.unique(np.r_[seen[lang][0], keys], return_inverse=True)
                        n = np.bincount(where, np.r_[seen[lang][1], n]).astype(np.int64)
                    seen[lang] = keys, n
        for lang, (keys, n) in seen.items():
            yield pd.DataFrame({"lang": lang, "gram": keys.astype(np.int64), "n": n})

    rows = labelled.where("lang is not null and length(text) > 0").select("lang", F.col("text").cast("binary").alias("body"))
    return rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class ContextTrees:
    """Code lengths, in nats, of every byte in every known context, for each language.

    ``nodes[k]`` maps a known context of k bytes (its parent's number times 256
    plus a byte) to its number; 0 stands for a context outside the trees.
    ``costs[k]`` has a row per known gram of k + 1 bytes; ``escapes[k]`` has one
    per context of k bytes.
    """

    langs: list[str]
    nodes: list[np.ndarray]
    costs: list[np.ndarray]
    escapes: list[np.ndarray]

    def lengths(self, body: bytes) -> np.ndarray:
        """Exact code length of the text under each language's tree."""
        b = np.frombuffer(b"   " + body.lower(), np.uint8).astype(np.int64)
        n = len(b) - ORDER
        total, left = np.zeros(len(self.langs)), np.arange(n)
        for k in range(ORDER, -1, -1):
            context = np.zeros(len(left), np.int64)
            for back in range(k, 0, -1):  # walk down the tree
                context = self._child(k - back, context, b[left + ORDER - back])
            gram = self._child(k, context, b[left + ORDER])
            known = gram > 0
            total += self.costs[k][gram[known]].sum(axis=0, dtype=float) + self.escapes[k][context[~known]].sum(axis=0, dtype=float)
            left = left[~known]
            if not len(left):
                break
        return total + len(left) * np.log(256)

    def _child(self, k: int, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        found = self.nodes[k][parents * 256 + symbols]
        return np.where(parents > 0, found, 0) if k else found


def _find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values stand, and whether they do."""
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return at, ordered[at] == values


def build_trees(counts: pd.DataFrame) -> ContextTrees:
    """Freeze gram counts (``lang, gram, n``) into context trees.

    A byte seen c times after a context that was seen n times with d different
    successors costs -log(c / (n + d)); any other byte pays the escape,
    -log(d / (n + d)), and is coded in the next shorter context. Below the
    empty context all 256 bytes are equally likely.
    """
    langs = sorted(counts["lang"].unique())
    if not langs:
        return ContextTrees([], [], [], [])
    grams, where = np.unique(counts["gram"].to_numpy(np.int64), return_inverse=True)
    table = np.zeros((len(grams), len(langs)))
    table[where, np.searchsorted(langs, counts["lang"])] = counts["n"]
    levels = []  # of grams of 1 to 4 bytes: the last bytes of the longest ones
    for size in range(1, ORDER + 2):
        keys, to = np.unique(grams & (256**size - 1), return_inverse=True)
        sums = np.zeros((len(keys), len(langs)))
        np.add.at(sums, to, table)
        levels.append((keys, sums))
    nodes, costs, escapes, shorter = [], [], [], None
    numbers = np.zeros(1, np.int64)  # of the contexts, which are the grams one byte shorter
    contexts = np.zeros(1, np.int64)
    for k, (keys, sums) in enumerate(levels):
        at, inside = _find(contexts, keys >> 8)
        if k:
            known, lower = shorter
            below, coded = _find(known, keys & (256**k - 1))
            inside &= coded
            below = lower[below[inside]]
        keys, sums, at = keys[inside], sums[inside], at[inside]
        n, d = np.zeros((2, len(contexts), len(langs)))
        np.add.at(n, at, sums)
        np.add.at(d, at, sums > 0)
        escape = np.where(n > 0, -np.log(np.maximum(d, 1) / np.maximum(n + d, 1)), 0.0)
        if not k:
            below = np.full((len(keys), len(langs)), np.log(256))
        cost = np.where(sums > 0, -np.log(np.maximum(sums, 1) / (n + d)[at].clip(1)), escape[at] + below)
        child = np.zeros((numbers.max() + 1) * 256, np.int32)
        child[numbers[at] * 256 + (keys & 255)] = np.arange(1, len(keys) + 1)
        top = np.zeros((1, len(langs)))
        nodes.append(child)
        costs.append(np.vstack([top, cost]).astype(np.float32))
        escapes.append((escape if k == 0 else np.vstack([top, escape])).astype(np.float32))
        shorter, contexts, numbers = (keys, cost), keys, np.arange(1, len(keys) + 1)
    return ContextTrees(langs, nodes, costs, escapes)


def train_language_model(labelled: DataFrame, least_share: float = LEAST_SHARE) -> ContextTrees:
    """Context trees from ``text`` and ``lang`` of every row; rows without either are passed over.

    Counts cover all rows. Each language keeps the grams that make up
    ``least_share`` of its own, whatever the other languages hold, so a rare
    language has as full a tree as a frequent one. At most 1 / ``least_share``
    grams of a language reach the driver and each task.
    """
    counts = stored(count_grams(labelled))
    sums = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = counts.join(F.broadcast(sums), "lang").where(F.col("n") >= F.col("total") * least_share)
    return build_trees(kept.select("lang", "gram", "n").toArrow().to_pandas())


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs`` (replacing columns of these names).

    The language whose tree gives the shortest code wins, ties going to the
    first in alphabetical order; the score is its posterior probability, all
    languages being equally likely beforehand. A null text, a text without any
    letter, or a model without languages gives ``und`` with score 0. No other
    column than ``text`` is looked at.
    """
    model = docs.sparkSession.sparkContext.broadcast((trees.langs, trees.nodes, trees.costs, trees.escapes))

    @F.pandas_udf("lang_pred string, score double")
    def predict(bodies: pd.Series) -> pd.DataFrame:
        trees, out = ContextTrees(*model.value), []
        for body in bodies:
            if body is None or not trees.langs:
                out.append((UNDETERMINED, 0.0))
                continue
            lengths = trees.lengths(body)
            best = int(lengths.argmin())
            out.append((trees.langs[best], float(1 / np.exp(np.maximum(lengths[best] - lengths, -700)).sum())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(F.struct(*columns).alias("row"), predict(lettered).alias("found")).select("row.*", "found.lang_pred", "found.score")


def fold(column: str = "doc_id"):
    """The fold, 0 to 4, of a document: its id's checksum decides, so folds never change."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of `documents`, learnt from four folds; fold 0 is held out."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", fold() == 0)
    trees = train_language_model(docs.where("not held_out"))
    return identify(docs.select("doc_id", "text", "held_out"), trees).select("doc_id", "held_out", "lang_pred", "score")
