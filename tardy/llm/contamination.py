"""Benchmark passages in a corpus, found through a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.words import ALPHANUMERIC, hash_words, slices
from tardy.session import materialize, read_table

PHRASE_WORDS = 10
#: Benchmark words searched for in one pass over the index; a larger benchmark takes more passes.
PASS_WORDS = 1_000_000
#: Candidate places checked at once in a task.
CANDIDATES = 1_000_000

SPANS = "array<struct<start:int,end:int>>"


def words_of(bodies: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (lower-cased ASCII letters, digits, characters beyond ASCII) and word counts."""
    words = [(body or b"").lower().translate(ALPHANUMERIC).split() for body in bodies]
    return hash_words(words), np.fromiter(map(len, words), np.int64, len(words))


def build_index(docs: DataFrame) -> DataFrame:
    """A positional inverted index in segments of some megabytes of text.

    Each row is one segment: its documents (``doc_id``, first place and word
    count) and, for every term in order, the ascending places where it stands.
    Terms are 64-bit word hashes; one free place separates documents, so no
    phrase reaches over. The index is written once to the checkpoint folder.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def index(batches):
        number = TaskContext.get().partitionId() << 33
        for rows in batches:
            bodies = rows["body"].tolist()
            for part in slices(bodies):
                hashes, lengths = words_of(bodies[part])
                first = np.cumsum(lengths + 1) - lengths - 1
                places = np.arange(len(hashes)) + np.repeat(np.arange(len(lengths)), lengths)
                order = np.argsort(hashes, kind="stable")
                terms, begins = np.unique(hashes[order], return_index=True)
                yield pd.DataFrame(
                    {
                        "segment": [number],
                        "docs": [[{"doc_id": a, "first": b, "n_words": n} for a, b, n in zip(rows["doc_id"].iloc[part].tolist(), first.tolist(), lengths.tolist(), strict=True)]],
                        "terms": [terms.tobytes()],
                        "begins": [begins.astype(np.int32).tobytes()],
                        "places": [places[order].astype(np.int32).tobytes()],
                    }
                )
                number += 1

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("body"))
    return materialize(texts.mapInPandas(index, f"segment long, docs array<struct<doc_id:{kind},first:int,n_words:long>>, terms binary, begins binary, places binary"))


class _Segment:
    """Posting lists of one segment, as ascending keys ``term number << 32 | place``."""

    def __init__(self, row) -> None:
        self.terms = np.frombuffer(row.terms, np.uint64)
        places = np.frombuffer(row.places, np.int32)
        self.begins = np.r_[np.frombuffer(row.begins, np.int32), len(places)].astype(np.int64)
        self.keys = np.repeat(np.arange(len(self.terms)), np.diff(self.begins)) << 32 | places

    def postings(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and list lengths; a term that doesn't occur has length 0."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return at, np.where(self.terms[at] == hashes, np.diff(self.begins)[at], 0)

    def candidates(self, terms: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Every (row of ``terms``, place) of the given posting lists, in bounded batches."""
        ends = np.cumsum(counts)
        for low in range(0, int(ends[-1]) if len(ends) else 0, CANDIDATES):
            number = np.arange(low, min(low + CANDIDATES, ends[-1]))
            row = np.searchsorted(ends, number, side="right")
            yield row, self.keys[self.begins[terms[row]] + number - (ends - counts)[row]] & 0xFFFFFFFF

    def holds(self, terms: np.ndarray, places: np.ndarray) -> np.ndarray:
        wanted = terms << 32 | np.maximum(places, 0)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return (self.keys[at] == wanted) & (places >= 0)

    def distance(self, terms: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Words from each place to the nearest posting of its term."""
        wanted = terms << 32 | places
        at = np.searchsorted(self.keys, wanted)
        near = [self.keys[np.clip(at - k, 0, len(self.keys) - 1)] for k in (0, 1)]
        return np.minimum(*(np.where(x >> 32 == terms, abs(x - wanted), 2**31) for x in near))


def _joined(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    rows, places = zip((np.zeros(0, np.int64),) * 2, *found, strict=True)
    return np.concatenate(rows), np.concatenate(places)


def find_phrases(segment: _Segment, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, first place) of every exact occurrence of the phrases, rows of equally many words.

    The list of a phrase's rarest term gives the candidates; the lists of its
    other terms, shifted by their offsets, are intersected from rare to common.
    """
    terms, counts = segment.postings(phrases)
    there = np.flatnonzero(counts.min(axis=1) > 0)
    terms, counts = terms[there], counts[there]
    offsets = np.argsort(counts, axis=1, kind="stable")
    lines, found = np.arange(len(there)), []
    rarest = offsets[:, 0] if len(there) else lines
    for row, place in segment.candidates(terms[lines, rarest], counts[lines, rarest]):
        start = place - rarest[row]
        for k in range(1, phrases.shape[1]):
            offset = offsets[row, k]
            kept = segment.holds(terms[row, offset], start + offset)
            row, start = row[kept], start[kept]
        found.append((there[row], start))
    return _joined(found)


def find_near(segment: _Segment, phrases: np.ndarray, within: int, rare: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, place of its rarest term) where its ``rare`` rarest terms stand within so many words of that place."""
    terms, counts = segment.postings(phrases)
    offsets = np.argsort(counts, axis=1, kind="stable")[:, :rare]
    there = np.flatnonzero(np.take_along_axis(counts, offsets, axis=1).min(axis=1) > 0)
    terms, counts, offsets, found = terms[there], counts[there], offsets[there], []
    lines = np.arange(len(there))
    for row, place in segment.candidates(terms[lines, offsets[:, 0]], counts[lines, offsets[:, 0]]):
        for k in range(1, offsets.shape[1]):
            kept = segment.distance(terms[row, offsets[row, k]], place) <= within
            row, place = row[kept], place[kept]
        found.append((there[row], place))
    return _joined(found)


def _passes(items: DataFrame) -> Iterator[tuple[list, list[bytes]]]:
    """The items in blocks of a bounded number of bytes."""
    ids, bodies, size = [], [], 0
    for row in items.select("item_id", F.col("text").cast("binary").alias("body")).where("length(body) > 0").toLocalIterator():
        ids.append(row.item_id)
        bodies.append(bytes(row.body))
        size += len(row.body)
        if size >= 8 * PASS_WORDS:
            yield ids, bodies
            ids, bodies, size = [], [], 0
    yield ids, bodies


def search(index: DataFrame, items: DataFrame, phrase: int = PHRASE_WORDS, within: int | None = None) -> DataFrame:
    """Where the index holds phrases of the items: ``segment, first, item_id, exact, spans``.

    An item's phrases are all its runs of ``phrase`` words; an item of fewer
    words is one phrase; one without words has none. Each result row names a
    document by segment and first place and lists the merged word spans, from
    the document's first word, that occurrences of the item's phrases cover
    (``exact``). With ``within``, further rows (not ``exact``) list places where
    the three rarest terms of a phrase stand that close to each other.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"segment long, first int, item_id {kind}, exact boolean, spans {SPANS}"
    found = None
    for ids, bodies in _passes(items):
        hashes, lengths = words_of(bodies)
        tables: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, end, n in zip(range(len(ids)), np.cumsum(lengths), lengths, strict=True):
            width = min(phrase, int(n))
            if width:
                tables.setdefault(width, []).append((item, np.lib.stride_tricks.sliding_window_view(hashes[end - n : end], width)))
        shared = index.sparkSession.sparkContext.broadcast(
            (ids, [(np.repeat([i for i, _ in x], [len(w) for _, w in x]), np.concatenate([w for _, w in x])) for x in tables.values()])
        )

        def look(batches, shared=shared):
            ids, tables = shared.value
            for rows in batches:
                for row in rows.itertuples():
                    segment = _Segment(row)
                    if not len(segment.terms):
                        continue
                    firsts = np.array([x["first"] for x in row.docs])
                    for owner, phrases in tables:
                        kinds = [(True, phrases.shape[1], find_phrases(segment, phrases))]
                        if within is not None:
                            kinds.append((False, 1, find_near(segment, phrases, within)))
                        for exact, width, (which, place) in kinds:
                            if len(which):
                                yield _spans(row.segment, firsts, ids, owner[which], place, width, exact)

        one = index.mapInPandas(look, schema)
        found = one if found is None else found.union(one)
    return found


def _spans(segment: int, firsts: np.ndarray, ids: list, item: np.ndarray, place: np.ndarray, width: int, exact: bool) -> pd.DataFrame:
    """Merge the occurrences of each item in each document into maximal spans."""
    doc = np.searchsorted(firsts, place, side="right") - 1
    places = pd.DataFrame({"item": item, "doc": doc, "start": place - firsts[doc]}).drop_duplicates().sort_values(["doc", "item", "start"])
    same = places.duplicated(["doc", "item"])
    places["span"] = (~same | (places["start"].diff() > width)).cumsum()
    spans = places.groupby("span").agg(doc=("doc", "first"), item=("item", "first"), start=("start", "min"), end=("start", "max"))
    spans["end"] += width
    rows = [(segment, firsts[d], ids[i], exact, own[["start", "end"]].to_dict("records")) for (d, i), own in spans.groupby(["doc", "item"])]
    return pd.DataFrame(rows, columns=["segment", "first", "item_id", "exact", "spans"])


def covered(spans: str):
    """Words covered by the column's spans, overlaps counted once."""
    return F.expr(
        f"aggregate(array_sort({spans}), struct(0 as n, 0 as upto), (a, s) -> struct("
        "a.n + greatest(0, s.end - greatest(s.start, a.upto)) as n, greatest(a.upto, s.end) as upto)).n"
    )


def contamination(docs: DataFrame, items: DataFrame, phrase: int = PHRASE_WORDS) -> DataFrame:
    """Words of each document that repeat ``phrase`` consecutive words of a benchmark item.

    Returns ``doc_id, n_words, n_hit, item_ids, spans``: one row per input row,
    with the items that occur (as strings, sorted) and the hit word spans. Null
    and empty texts have no words; repeated rows count as documents of their
    own; without items nothing is hit.
    """
    index = build_index(docs)
    hits = search(index, items, phrase).groupBy("segment", "first")
    hits = hits.agg(F.flatten(F.collect_list("spans")).alias("spans"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return index.select("segment", F.inline("docs")).join(hits, ["segment", "first"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce(covered("spans"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("spans", F.array().cast(SPANS)).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of every `benchmark` item in `documents`."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
