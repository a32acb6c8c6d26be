"""Counts over all documents of keys too many to collect or broadcast.

Documents are dealt into chunks of a few megabytes. Each chunk sends its
distinct 64-bit keys, packed in sorted blocks, to the tasks that add them up by
key range; the totals return to the chunk in the same order. With very many
chunks, groups of them first merge their keys within wide ranges, so that blocks
stay large: their number grows with the corpus, not with its square. A key travels once
per chunk however often it occurs, so no frequent key burdens one task, and no
task holds more than a chunk or a key range.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
#: Blocks that a chunk sends at most; more chunks than this add up their keys in two steps.
FANOUT = 512


def chunk_count(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Chunks needed for all texts at ``chunk_bytes`` each."""
    return int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // chunk_bytes + 1


def in_chunks(docs: DataFrame, chunks: int, *more: Column) -> DataFrame:
    """``chunk, doc_id, body``: each document with its UTF-8 text and its chunk; and further columns."""
    return docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int").alias("chunk"),
        "doc_id",
        F.col("text").cast("binary").alias("body"),
        *more,
    )


def pack(values: np.ndarray) -> bytes:
    """Integers from 0 on, in as many bytes each as the largest needs; the first byte says how many."""
    width = max(1, -(-int(values.max()).bit_length() // 8))
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    narrow = np.frombuffer(data, np.uint8, offset=1).reshape(-1, data[0])
    wide = np.zeros((len(narrow), 8), np.uint8)
    wide[:, : data[0]] = narrow
    return wide.view(kind).ravel()


BLOCKS = "part int, chunk int, keys binary, weights binary"


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the sum of each one's weights."""
    keys, where = np.unique(keys, return_inverse=True)
    return keys, np.bincount(where, weights, len(keys)).astype(np.int64)


def _blocks(chunk: int, keys: np.ndarray, weights: np.ndarray, low: int, high: int, ranges: int) -> pd.DataFrame:
    """Cut sorted keys from ``low`` to ``high`` into blocks by ranges of equal width."""
    edges = np.array([low + k * (high - low) // ranges for k in range(1, ranges)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges), len(keys)]
    blocks = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
    return pd.DataFrame(
        {
            "part": [k for k, _, _ in blocks],
            "chunk": chunk,
            "keys": [pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in blocks],
            "weights": [pack(weights[a:b]) for _, a, b in blocks],
        }
    )


def _keys(rows: pd.DataFrame) -> list[np.ndarray]:
    return [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in rows["keys"]]


def totals(chunked: DataFrame, chunks: int, keys_of: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]], top: int = 0) -> DataFrame:
    """Add up each key's weight over all chunks.

    ``keys_of`` gives a chunk's keys (uint64, repeats allowed) and weights. The
    result has rows ``chunk, part, totals`` with the total weights of the
    chunk's distinct keys in ascending key order (see ``chunk_totals``). Stated
    once per key range, and 0 or null elsewhere, are ``n_keys`` and ``weight``,
    the number of keys of positive weight and the sum of weights, and ``top``,
    the ``top`` keys of most weight.
    """
    wide = chunks if chunks <= FANOUT else max(FANOUT, isqrt(chunks) + 1)

    def spread(rows: pd.DataFrame) -> pd.DataFrame:
        return _blocks(int(rows["chunk"].iloc[0]), *_summed(*keys_of(rows)), 0, 2**64, wide)

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        blocks = _keys(rows)
        weights = np.concatenate([unpack(x) for x in rows["weights"]])
        keys, where = np.unique(np.concatenate(blocks), return_inverse=True)
        sums = np.bincount(where, weights).astype(np.int64)
        best = np.lexsort((keys, -sums))[:top]
        heavy = [{"key": k, "weight": n} for k, n in zip(keys[best].view(np.int64).tolist(), sums[best].tolist(), strict=True) if n]
        ends = np.cumsum([len(x) for x in blocks])
        once = np.arange(len(rows)) == 0
        return pd.DataFrame(
            {
                "chunk": rows["chunk"],
                "part": rows["part"],
                "totals": [pack(x) for x in np.split(sums[where], ends[:-1])],
                "n_keys": once * int((sums > 0).sum()),
                "weight": once * int(sums.sum()),
                "top": [heavy if x else None for x in once],
            }
        )

    result = "chunk int, part int, totals binary, n_keys long, weight long, top array<struct<key:long,weight:long>>"
    blocks = chunked.groupBy("chunk").applyInPandas(spread, BLOCKS)
    if chunks <= FANOUT:
        return blocks.groupBy("part").applyInPandas(add_up, result)

    groups = -(-chunks // wide)  # of chunks; also the narrow ranges in a wide one

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        part, group = int(rows["part"].iloc[0]), int(rows["group"].iloc[0])
        keys, weights = _summed(np.concatenate(_keys(rows)), np.concatenate([unpack(x) for x in rows["weights"]]))
        merged = _blocks(group, keys, weights, part * 2**64 // wide, (part + 1) * 2**64 // wide, groups)
        return merged.assign(part=merged["part"] + part * groups)

    def give_back(rows: pd.DataFrame, merged: pd.DataFrame) -> pd.DataFrame:
        blocks, sums = _keys(rows), chunk_totals(merged)
        keys = np.unique(np.concatenate(blocks))
        once = np.arange(len(rows)) == 0
        heavy = [x for some in merged["top"] if some is not None for x in some]
        return pd.DataFrame(
            {
                "chunk": rows["chunk"],
                "part": rows["part"],
                "totals": [pack(sums[np.searchsorted(keys, x)]) for x in blocks],
                "n_keys": once * int(merged["n_keys"].sum()),
                "weight": once * int(merged["weight"].sum()),
                "top": [heavy if x and heavy else None for x in once],
            }
        )

    grouped = blocks.withColumn("group", F.floor(F.col("chunk") / wide).cast("int"))
    summed = grouped.groupBy("part", "group").applyInPandas(merge, BLOCKS).groupBy("part").applyInPandas(add_up, result)
    summed = summed.withColumn("group", F.col("chunk")).withColumn("wide", F.floor(F.col("part") / groups).cast("int"))
    return grouped.groupBy("part", "group").cogroup(summed.groupBy("wide", "group")).applyInPandas(give_back, result)


def chunk_totals(rows: pd.DataFrame) -> np.ndarray:
    """One chunk's totals, in the order of its distinct keys."""
    parts = [unpack(x) for x in rows.sort_values("part")["totals"]]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)
