"""Ranked search: the documents that match each item of a list best by their words."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.llm.store import stored
from tardy.llm.words import ALPHANUMERIC
from tardy.session import read_table

MOST = 50
#: Bytes of items searched for in one pass over the documents; a longer list takes more passes.
PASS_BYTES = 8 << 20
#: Different terms of the items that share one set of posting lists.
GROUP_TERMS = 4096
#: Text and documents of a segment, the part of the collection that one set of posting lists covers.
SEGMENT_BYTES, SEGMENT_DOCS = 8 << 20, 4096
#: Documents of a segment by whose likeness its posting lists are cut into blocks.
PIVOTS = 16
#: Most promising blocks that are scored before any block is skipped.
FIRST_BLOCKS = 8


def words_of(body: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, some megabytes of text at a time."""
    text, low = (body or b"").lower().translate(ALPHANUMERIC), 0
    while low < len(text):
        high = text.find(b" ", low + SEGMENT_BYTES)
        high = len(text) if high < 0 else high
        yield text[low:high].split()
        low = high


class Group:
    """Some items, their terms from rare to common, and which terms stand together in an item.

    A document is found through its rarest term of an item, so the list of a term
    needs to know about commoner terms only.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]], weights: np.ndarray, frequency: np.ndarray) -> None:
        terms = np.unique(np.concatenate([t for _, t in items]))
        self.terms = terms[np.argsort(frequency[terms], kind="stable")]
        number = np.full(len(weights), -1)
        number[self.terms] = np.arange(len(terms))
        self.number, self.weights = number, weights[self.terms].astype(float)
        self.items = [(i, np.sort(number[t])) for i, t in items]
        beside: list[list[np.ndarray]] = [[] for _ in terms]
        for _, own in self.items:
            for k, t in enumerate(own.tolist()):
                beside[t].append(own[k:])
        self.beside = [np.unique(np.concatenate(x)) for x in beside]


class _Pass:
    """Items searched for together, with the numbers of their terms."""

    def __init__(self, ids: list, bodies: list[bytes], first: int) -> None:
        lists = [set(chain.from_iterable(words_of(body))) for body in bodies]
        self.ids, self.first = ids, first
        self.number = {word: k for k, word in enumerate(sorted(set().union(*lists)))}
        self.items = [(k, np.array(sorted(map(self.number.__getitem__, x)), np.int64)) for k, x in enumerate(lists) if x]

    def groups(self, weights: np.ndarray, frequency: np.ndarray) -> list[Group]:
        groups, items, terms = [], [], set()
        for item in self.items:
            if items and len(terms | set(item[1].tolist())) > GROUP_TERMS:
                groups.append(Group(items, weights, frequency))
                items, terms = [], set()
            items.append(item)
            terms.update(item[1].tolist())
        return [*groups, Group(items, weights, frequency)] if items else groups


def _passes(items: DataFrame) -> Iterator[_Pass]:
    ids, bodies, size, first = [], [], 0, 0
    for row in items.select("item_id", F.col("text").cast("binary").alias("body")).toLocalIterator():
        ids.append(row.item_id)
        bodies.append(bytes(row.body or b""))
        size += len(bodies[-1])
        if size >= PASS_BYTES:
            yield _Pass(ids, bodies, first)
            ids, bodies, size, first = [], [], 0, first + len(ids)
    yield _Pass(ids, bodies, first)


def count_terms(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Segments of documents with their lengths and how often each holds the numbered terms.

    Documents without any term are left out: no item can match them.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(number)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, ids, lengths, found, size = shared.value, [], [], [], 0

        def segment() -> pd.DataFrame:
            doc = np.repeat(np.arange(len(ids)), [len(x) for x in found])
            keys, times = np.unique(doc * len(known) + np.concatenate(found), return_counts=True)
            doc, term = np.divmod(keys, max(1, len(known)))
            held, holders = np.unique(term, return_counts=True)
            counts = np.stack([doc, term, times]).astype(np.int32).tobytes()
            frequency = [{"term": t, "n": n} for t, n in zip(held.tolist(), holders.tolist(), strict=True)]
            return pd.DataFrame({"ids": [list(ids)], "lengths": [list(lengths)], "counts": [counts], "frequency": [frequency]})

        for rows in batches:
            for doc_id, body in zip(rows["doc_id"].tolist(), rows["body"].tolist(), strict=True):
                n, terms = 0, [np.zeros(0, np.int64)]
                for words in words_of(body):
                    n += len(words)
                    part = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
                    terms.append(part[part >= 0])
                if n:
                    ids.append(doc_id)
                    lengths.append(n)
                    found.append(np.concatenate(terms))
                    size += len(body)
                if size >= SEGMENT_BYTES or len(ids) >= SEGMENT_DOCS:
                    yield segment()
                    ids, lengths, found, size = [], [], [], 0
        if ids:
            yield segment()

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("body"))
    return texts.mapInPandas(count, f"ids array<{kind}>, lengths array<long>, counts binary, frequency array<struct<term:int,n:long>>")


def build_index(counted: DataFrame, groups: list[Group], n_docs: int, n_terms: int) -> DataFrame:
    """Posting lists in blocks of similar documents, each with its greatest value in every coordinate.

    A document's coordinate is what its occurrences of a term add to its score,
    before the term's weight. One row covers a segment of documents and a
    group of items: the documents' coordinates, and for each term its blocks
    (documents that are most like the same pivot among those that hold the term)
    and their summaries over the terms that stand beside it in items.
    """
    kind = counted.schema["ids"].dataType.elementType.simpleString()
    shared = counted.sparkSession.sparkContext.broadcast(groups)

    def block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                doc, term, times = np.frombuffer(row.counts, np.int32).reshape(3, -1).astype(np.int64)
                middle = np.array([50 + 50 * int(n) * n_docs // n_terms for n in row.lengths])
                value = 1_000_000_000 * times // (1000 * times + 20 * middle[doc])
                for g, group in enumerate(shared.value):
                    own = np.flatnonzero(group.number[term] >= 0)
                    yield _blocks(row.ids, g, group, doc[own], group.number[term[own]], value[own])

    return counted.select("ids", "lengths", "counts").mapInPandas(
        block, f"number int, ids array<{kind}>, coordinates binary, members binary, blocks binary, summaries binary"
    )


def _blocks(ids: list, number: int, group: Group, doc: np.ndarray, term: np.ndarray, value: np.ndarray) -> pd.DataFrame:
    table = np.zeros((len(group.terms), len(ids)), np.uint32)
    table[term, doc] = value
    pivots = np.linspace(0, len(ids) - 1, min(PIVOTS, len(ids))).astype(int)
    near = table.T.astype(np.float32) @ table[:, pivots].astype(np.float32)
    near /= np.sqrt(near[pivots, np.arange(len(pivots))]) + 1
    # of the pivots that hold the term, the one most like the document
    cluster = np.where(table[:, pivots][term] > 0, near[doc], -1).argmax(axis=1)
    order = np.lexsort((doc, cluster, term))
    doc_, list_ = doc[order], term[order] * PIVOTS + cluster[order]
    begins = np.flatnonzero(np.diff(list_, prepend=-1))
    of, summaries = list_[begins] // PIVOTS, []
    ends = np.r_[begins, len(doc_)]
    lists = np.r_[np.flatnonzero(np.diff(of, prepend=-1)), len(of)]
    for a, b in zip(lists[:-1], lists[1:], strict=True):
        members = doc_[ends[a] : ends[b]]
        columns = table[np.ix_(group.beside[of[a]], members)]
        summaries.append(np.maximum.reduceat(columns, ends[a:b] - ends[a], axis=1).T.ravel())
    return pd.DataFrame(
        {
            "number": [number],
            "ids": [ids],
            "coordinates": [np.stack([doc, term, value]).astype(np.int32).tobytes()],
            "members": [doc_.astype(np.int32).tobytes()],
            "blocks": [np.stack([of, begins]).astype(np.int32).tobytes()],
            "summaries": [np.concatenate([np.zeros(0, np.uint32), *summaries]).tobytes()],
        }
    )


class _Lists:
    """The posting lists of one index row."""

    def __init__(self, row, group: Group) -> None:
        self.ids, self.group = row.ids, group
        doc, self.term, self.value = np.frombuffer(row.coordinates, np.int32).reshape(3, -1)
        self.starts = np.searchsorted(doc, np.arange(len(row.ids) + 1))
        self.members = np.frombuffer(row.members, np.int32)
        of, begins = np.frombuffer(row.blocks, np.int32).reshape(2, -1)
        self.ends = np.r_[begins, len(self.members)]
        self.lists = np.searchsorted(of, np.arange(len(group.terms) + 1))
        self.summaries = np.frombuffer(row.summaries, np.uint32)
        self.offsets = np.r_[0, np.cumsum(np.diff(self.lists) * [len(x) for x in group.beside])]

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The blocks of the terms' lists, and the most that a document in them can score through that list."""
        blocks, most = [np.zeros(0, np.int64)], [np.zeros(0)]
        for t in terms.tolist():
            if self.lists[t] < self.lists[t + 1]:
                beside = self.group.beside[t]
                summary = self.summaries[self.offsets[t] : self.offsets[t + 1]].reshape(-1, len(beside))
                blocks.append(np.arange(self.lists[t], self.lists[t + 1]))
                most.append(summary @ weights[beside])
        return np.concatenate(blocks), np.concatenate(most)

    def scores(self, blocks: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the blocks and their whole scores."""
        docs = np.unique(np.concatenate([self.members[self.ends[b] : self.ends[b + 1]] for b in blocks.tolist()]))
        n = self.starts[docs + 1] - self.starts[docs]
        at = np.repeat(self.starts[docs] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return docs, np.add.reduceat(weights[self.term[at]] * self.value[at], np.cumsum(n) - n).astype(np.int64)


def _rank(entry: tuple) -> tuple:
    score, doc_id = entry
    return -score, doc_id is not None, doc_id


def search(index: DataFrame, groups: list[Group], most: int) -> DataFrame:
    """``item, doc_id, score``: each task's ``most`` best documents of every item.

    A block is skipped only if its summary shows that no document in it, found
    through that list, reaches the worst of the best so far.
    """
    kind = index.schema["ids"].dataType.elementType.simpleString()
    shared = index.sparkSession.sparkContext.broadcast(groups)

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, list[tuple]] = {}
        for rows in batches:
            for row in rows.itertuples():
                group = shared.value[row.number]
                lists, weights = _Lists(row, group), np.zeros(len(group.terms))
                for item, terms in group.items:
                    weights[terms] = group.weights[terms]
                    own = best.setdefault(item, [])
                    blocks, bounds = lists.bounds(terms, weights)
                    order = np.argsort(-bounds, kind="stable")
                    for part in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
                        least = own[-1][0] if len(own) == most else 1
                        part = part[bounds[part] >= least]
                        if not len(part):
                            continue
                        docs, scores = lists.scores(blocks[part], weights)
                        if len(docs) > most:
                            least = max(least, np.partition(scores, -most)[-most])
                        kept = np.flatnonzero(scores >= least)
                        found = {*own, *((s, lists.ids[d]) for s, d in zip(scores[kept].tolist(), docs[kept].tolist(), strict=True))}
                        own[:] = sorted(found, key=_rank)[:most]
                    weights[terms] = 0
        for item, own in best.items():
            yield pd.DataFrame({"item": item, "doc_id": [d for _, d in own], "score": [s for s, _ in own]})

    return index.mapInPandas(look, f"item long, doc_id {kind}, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = MOST) -> DataFrame:
    """The ``most`` documents that match each item best, by a weighted sum over its terms.

    Terms are runs of ASCII letters and digits (A-Z lower-cased) and characters
    beyond ASCII. A term that ``df`` of ``N`` documents hold weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``; with ``tf`` occurrences in a
    document of ``n`` terms it adds ``10**9 * tf div (1000 * tf + 20 * m)`` times
    that, where ``m = 50 + (50 * n * N) div L`` and ``L`` is the number of all terms.

    Returns ``item_id, rank, doc_id, score``, ranks from 1 by descending score,
    then ascending ``doc_id``. Documents that score 0 are left out, so items
    without terms give no rows. Null and empty texts have no terms. Repeated
    items each give their own rows; documents of the same id and score count once.
    """
    spark, result = docs.sparkSession, None
    for own in _passes(items):
        counted = stored(count_terms(docs, own.number))
        total = counted.select(F.size("ids").alias("docs"), F.expr("aggregate(lengths, 0L, (n, x) -> n + x)").alias("terms"))
        n_docs, n_terms = total.agg(F.sum("docs"), F.sum("terms")).first()
        frequency = np.zeros(len(own.number), np.int64)
        held = counted.select(F.inline("frequency")).groupBy("term").agg(F.sum("n").alias("n")).toPandas()
        frequency[held["term"]] = held["n"]
        weights = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * n + 1))) for n in frequency.tolist()])
        groups = own.groups(weights, frequency)
        found = search(stored(build_index(counted, groups, n_docs, n_terms)), groups, most)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        ids = spark.createDataFrame(
            pd.DataFrame({"item": np.arange(len(own.ids)), "item_id": own.ids}),
            f"item long, item_id {items.schema['item_id'].dataType.simpleString()}",
        )
        found = found.withColumn("rank", rank).where(F.col("rank") <= most).join(ids, "item").select("item_id", "rank", "doc_id", "score")
        result = found if result is None else result.union(found)
    return result


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each `benchmark` item best."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
