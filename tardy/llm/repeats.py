"""Removal of long passages that occur more than once in a corpus."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.chunks import chunk_count, chunk_totals, in_chunks, totals
from tardy.llm.words import MULTIPLIER, hash_words
from tardy.session import read_table

WINDOW_WORDS = 35


def _powers(base: int, length: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(length - 1, base, np.uint64)])


def window_hashes(hashes: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and Rabin-Karp hashes of every window of ``width`` words within one text.

    ``hashes`` holds the words of all texts, ``lengths`` their word counts. With
    prefix sums of ``hash * base**i`` (mod 2**64) each window costs one
    subtraction and one multiplication, whatever its width.
    """
    n = len(hashes)
    room = np.repeat(np.cumsum(lengths), lengths) - np.arange(n) >= width
    starts = np.flatnonzero(room)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(hashes * _powers(int(MULTIPLIER), n), dtype=np.uint64)]
    return starts, (sums[starts + width] - sums[starts]) * _powers(pow(int(MULTIPLIER), -1, 2**64), n)[starts]


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window of words that also starts elsewhere.

    Words are runs of characters other than ASCII whitespace. The Rabin-Karp
    hash of every ``window`` consecutive words of every document is counted
    over the whole corpus; windows counted twice or more, in one document or in
    several, merge into maximal removal intervals. All copies go, and windows
    are judged on the input, not on what is left.

    Returns ``doc_id, n_words, n_removed, removed, text``: one row per input
    row, the removed word intervals (end exclusive) and the kept words joined
    by single spaces. A null or empty text has no words and gives an empty
    text; a text shorter than the window stays; repeated rows count as
    documents of their own. Hashes have 64 bits: among n windows about
    n**2 / 2**65 pairs may be taken for equal by chance.
    """

    def split(rows: pd.DataFrame) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
        words = [(body or b"").split() for body in rows["body"]]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        return words, lengths, *window_hashes(hash_words(words), lengths, window)

    def keys_of(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        hashes = split(rows)[-1]
        return hashes, np.ones(len(hashes), np.int64)

    def cut(rows: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        words, lengths, starts, hashes = split(rows)
        _, where = np.unique(hashes, return_inverse=True)
        repeated = starts[chunk_totals(counted)[where] > 1]
        steps = np.zeros(lengths.sum() + 1, np.int64)
        steps[repeated] += 1
        steps[repeated + window] -= 1
        covered, removed, texts = np.cumsum(steps)[:-1] > 0, [], []
        for own, end, n in zip(words, np.cumsum(lengths), lengths, strict=True):
            gone = covered[end - n : end]
            bounds = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
            removed.append([{"start": a, "end": b} for a, b in bounds.tolist()])
            texts.append(b" ".join(compress(own, ~gone) if len(bounds) else own).decode())
        gone = [sum(x["end"] - x["start"] for x in spans) for spans in removed]
        return pd.DataFrame({"doc_id": rows["doc_id"], "n_words": lengths, "n_removed": gone, "removed": removed, "text": texts})

    chunks = chunk_count(docs)
    chunked = in_chunks(docs, chunks)
    counted = totals(chunked, chunks, keys_of).select("chunk", "part", "totals")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        chunked.groupBy("chunk")
        .cogroup(counted.groupBy("chunk"))
        .applyInPandas(cut, f"doc_id {kind}, n_words long, n_removed long, removed array<struct<start:int,end:int>>, text string")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``remove_repeats`` over `documents`, with a digest of each kept text."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
