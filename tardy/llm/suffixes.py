"""Removal of long byte strings that occur more than once, found by sorting suffixes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.llm.chunks import chunk_count, in_chunks
from tardy.llm.words import MULTIPLIER, mix
from tardy.session import read_table

STRING_BYTES = 200
#: Bytes of an anchor, the part of a string by which equal strings find each other.
ANCHOR_BYTES = 32
#: First bytes of strings handled at once in a task; few enough for the processor's cache to hold their hashes.
PIECE_BYTES = 1 << 18
#: Different surroundings of one anchor that a single task sorts.
SORTED_TOGETHER = 2000

PLACE = np.uint64((1 << 24) - 1)


def _powers(base: int, length: int) -> np.ndarray:
    """``base**0, base**1, ...`` (mod 2**64), in blocks, as a running product is slow."""
    block = np.multiply.accumulate(np.r_[np.uint64(1), np.full(1023, base, np.uint64)])
    steps = np.multiply.accumulate(np.r_[np.uint64(1), np.full(length // 1024, pow(base, 1024, 2**64), np.uint64)])
    return (steps[:, None] * block).ravel()[:length]


class Text:
    """Bytes whose substrings are compared through prefix polynomial hashes (mod 2**64)."""

    def __init__(self, data: bytes) -> None:
        self.data = data
        self.bytes = np.frombuffer(data, np.uint8)
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((self.bytes + np.uint64(1)) * _powers(int(MULTIPLIER), n), out=self.sums[1:])
        self.scale = _powers(pow(int(MULTIPLIER), -1, 2**64), n + 1)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * self.scale[starts]

    def smaller(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the string at ``a`` sorts before that at ``b``; the two must differ within ``length`` bytes.

        Where the first bytes agree, the common extension is found by binary
        search over its length, with one comparison of hashes a step.
        """
        before = self.bytes[a] < self.bytes[b]
        alike = np.flatnonzero(self.bytes[a] == self.bytes[b])
        a, b = a[alike], b[alike]
        sum_a, sum_b, scale_a, scale_b = self.sums[a], self.sums[b], self.scale[a], self.scale[b]
        common, step = np.zeros(len(a), np.int64), 1 << length.bit_length() - 1
        while step:
            tried = np.minimum(common + step, length)
            same = (self.sums[a + tried] - sum_a) * scale_a == (self.sums[b + tried] - sum_b) * scale_b
            common += step * (same & (common + step <= length))
            step >>= 1
        before[alike] = self.bytes[a + common] < self.bytes[b + common]
        return before

    def equal(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the strings are equal byte by byte."""
        wide = np.ndarray(max(0, len(self.data) - 7), "<u8", self.data, strides=(1,)) if length > 7 else self.bytes
        step = 8 if length > 7 else 1
        same = np.ones(len(a), bool)
        for k in (*range(0, length - step, step), length - step):
            same &= wide[a + k] == wide[b + k]
        return same


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, from those of 2, 4, 8, ... values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :])


def suffix_sort(text: Text, starts: np.ndarray, bins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings by bin and then by their bytes, and whether each equals the one before.

    A bottom-up mergesort of all bins at once: each string of a right-hand run
    finds its place in the run to its left by binary search, the strings there
    fill the places between, and every comparison takes a logarithmic number of
    hash comparisons.
    """
    order = np.argsort(bins, kind="stable")
    begins = np.flatnonzero(np.diff(bins[order], prepend=-1))
    sizes = np.diff(np.r_[begins, len(bins)])
    begin = np.repeat(begins, sizes)
    place, whole = np.arange(len(bins)) - begin, text.hashes(starts, length)[order]
    width = 1
    while width < sizes.max(initial=0):
        right = np.flatnonzero(place & width)
        within = place[right] & (width - 1)
        low = right - within - width
        high, open_ = low + width, np.arange(len(right))
        while len(open_):
            middle, own = (low[open_] + high[open_]) // 2, right[open_]
            # of equal strings, those of the left run stand first
            before = whole[middle] == whole[own]
            differ = np.flatnonzero(~before)
            before[differ] = text.smaller(starts[order[middle[differ]]], starts[order[own[differ]]], length)
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        source, free = np.zeros(len(order), np.int64), np.ones(len(order), bool)
        free[low + within] = False
        source[low + within], source[free] = right, np.flatnonzero(place & width == 0)
        order, whole = order[source], whole[source]
        width *= 2
    return order, np.r_[False, (whole[1:] == whole[:-1]) & (begin[1:] == begin[:-1])][: len(order)]


def repeated_strings(text: Text, starts: np.ndarray, bins: np.ndarray, length: int) -> np.ndarray:
    """Whether each string of ``length`` bytes equals another one of its bin.

    Strings whose hashes agree are compared byte by byte; if any differ, all
    are compared by their bytes alone.
    """
    order, same = suffix_sort(text, starts, bins, length)
    pairs = np.flatnonzero(same)
    if not text.equal(starts[order[pairs]], starts[order[pairs - 1]], length).all():
        strings = [(b, text.data[s : s + length]) for b, s in zip(bins.tolist(), starts.tolist(), strict=True)]
        seen = Counter(strings)
        return np.array([seen[x] > 1 for x in strings])
    repeated = np.zeros(len(starts), bool)
    repeated[order[pairs]] = repeated[order[pairs - 1]] = True
    return repeated


class _Batch:
    """Some texts, or pieces of long ones, and the segments of their strings.

    A string's anchor is the part of ``ANCHOR_BYTES`` bytes with the least hash,
    the first one of equals. Equal strings have equal anchors at the same
    distance. A segment holds neighbouring strings with one anchor.
    """

    def __init__(self, pieces: list[bytes], homes: list[int], length: int) -> None:
        self.text, self.length = Text(b"".join(pieces)), length
        self.sizes, self.homes = np.array([len(x) for x in pieces]), np.array(homes)
        n, anchor = max(0, len(self.text.data) - length + 1), min(ANCHOR_BYTES, length)
        whole = np.ones(n + 1, bool)  # strings that end within their piece
        for end, size in zip(np.cumsum(self.sizes).tolist(), self.sizes.tolist(), strict=True):
            whole[end - min(size, length - 1) : end] = False
        whole[n:] = False
        owners = np.zeros(0, np.uint64)
        if n:
            hashes = (self.text.sums[anchor:] - self.text.sums[:-anchor]) * self.text.scale[:-anchor]
            owners = least(mix(hashes) & ~PLACE | np.arange(len(hashes), dtype=np.uint64), length - anchor + 1) & PLACE
        fresh = np.r_[True, (owners[1:] != owners[:-1]) | ~whole[: n - 1], True] if n else np.ones(1, bool)
        self.first = np.flatnonzero(fresh[:-1] & whole[:-1])
        self.count = np.flatnonzero(whole[:-1] & (fresh[1:] | ~whole[1:])) + 1 - self.first
        owners = owners[self.first].astype(np.int64)
        self.lead = owners - self.first
        self.anchor = self.text.hashes(owners, anchor).view(np.int64)
        shape = mix((self.lead << 32 | self.count).astype(np.uint64))
        self.code = (self.text.hashes(self.first, self.count + length - 1) ^ shape).view(np.int64)

    def home(self, places: np.ndarray) -> np.ndarray:
        """Where places of the batch stand among the bytes of all texts, with one place between texts."""
        ends = np.cumsum(self.sizes)
        piece = np.searchsorted(ends, places, side="right")
        return places + (self.homes - ends + self.sizes)[piece]

    def strings(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and hash of every string in the segments."""
        count = self.count[segments]
        ends = np.cumsum(count)
        starts = np.repeat(self.first[segments] - ends + count, count) + np.arange(count.sum())
        return starts, self.text.hashes(starts, self.length).view(np.int64)


def _batches(bodies: list[bytes], length: int) -> Iterator[_Batch]:
    pieces, homes, size, home = [], [], 0, 0
    for body in bodies:
        for low in range(0, max(1, len(body) - length + 1), PIECE_BYTES):
            pieces.append(body[low : low + PIECE_BYTES + length - 1])
            homes.append(home + low)
            size += len(pieces[-1])
            if size >= PIECE_BYTES:
                yield _Batch(pieces, homes, length)
                pieces, homes, size = [], [], 0
        home += len(body) + 1
    if size:
        yield _Batch(pieces, homes, length)


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands among ascending values, and whether it does."""
    at = np.minimum(np.searchsorted(values, wanted), max(0, len(values) - 1))
    return at, values[at] == wanted if len(values) else np.zeros(len(wanted), bool)


def remove_repeated_bytes(docs: DataFrame, length: int = STRING_BYTES, together: int = SORTED_TOGETHER) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts are taken as UTF-8. Every string of every text is judged, in the same
    text and in others; all copies go, and strings are judged on the input.

    1. Strings are grouped into segments by an anchor inside them, and anchors
       are counted over all texts. A string whose anchor is unique is unique.
    2. The segments of repeated anchors meet by anchor, equal ones of a chunk
       once, and their strings are put in order by a mergesort that compares
       suffixes through prefix hashes. Neighbours of equal hash are compared
       byte by byte.
    3. An anchor with more than ``together`` different segments isn't sorted in
       one task: its strings meet by their own 64-bit hash instead, once per
       chunk, and equal hashes count as equal strings. Repeated ones return with
       their anchor, so that only segments of such anchors are looked through.

    Returns ``doc_id, n_bytes, removed, kept``: one row per input row, the
    maximal removed byte ranges (end exclusive) and the bytes left (not always
    valid UTF-8). A null text counts as empty; shorter texts stay whole;
    repeated rows count as documents of their own.
    """

    def anchors(rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.c_[b.anchor, b.code] for b in _batches(rows["body"].tolist(), length)]
        seen = pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2), np.int64), columns=["anchor", "code"])
        seen = seen.groupby("anchor")["code"].agg(times="size", shapes="nunique").reset_index()
        return seen.assign(chunk=rows["chunk"].iloc[0])

    def candidates(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("anchor")
        common, crowded, out = known["anchor"].to_numpy(), known["crowded"].to_numpy(bool), []
        for batch in _batches(rows["body"].tolist(), length) if len(known) else ():
            at, there = _find(common, batch.anchor)
            chosen = np.flatnonzero(there & ~crowded[at])
            _, first, times = np.unique(batch.code[chosen], return_index=True, return_counts=True)
            chosen = chosen[first]
            ends = (batch.first + batch.count + length - 1)[chosen]
            bodies = [batch.text.data[a:b] for a, b in zip(batch.first[chosen].tolist(), ends.tolist(), strict=True)]
            columns = {"key": batch.anchor, "code": batch.code, "lead": batch.lead, "count": batch.count}
            out.append(pd.DataFrame({k: v[chosen] for k, v in columns.items()} | {"times": times, "body": bodies}))
            chosen = np.flatnonzero(there & crowded[at])
            hashes, first, times = np.unique(batch.strings(chosen)[1], return_index=True, return_counts=True)
            anchor = np.repeat(batch.anchor[chosen], batch.count[chosen])[first]
            out.append(pd.DataFrame({"key": hashes, "code": anchor, "lead": 0, "count": 0, "times": times, "body": None}))
        out = pd.concat(out) if out else pd.DataFrame(columns=["key", "code", "lead", "count", "times", "body"])
        out["times"] = out.groupby(["key", "code", "count"])["times"].transform("sum")
        return out.drop_duplicates(["key", "code", "count"]).assign(chunk=rows["chunk"].iloc[0] if len(rows) else 0)

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        alone = rows["body"].isna()
        strings = rows[alone]
        strings = strings[strings.groupby("key")["times"].transform("sum") > 1]
        out = [pd.DataFrame({"chunk": strings["chunk"], "code": strings["key"], "crowded": strings["code"], "repeated": None})]
        rows = rows[~alone]
        times = rows.groupby("code")["times"].transform("sum")
        several = rows.assign(times=times).drop_duplicates("code").sort_values("key", ignore_index=True)
        key = several["key"].to_numpy()
        anchor = np.cumsum(np.r_[False, key[1:] != key[:-1]])[: len(key)]
        # whole anchors at a time, so that one batch holds a bounded number of strings
        upto = several["count"].cumsum().groupby(anchor).transform("last").to_numpy()
        for _, part in several.groupby(upto // PIECE_BYTES):
            count, size = part["count"].to_numpy(), part["body"].map(len).to_numpy()
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            flags = np.repeat(part["times"].to_numpy() > 1, count)
            own = anchor[part.index] - anchor[part.index[0]]
            bins = np.repeat(own * length + part["lead"].to_numpy(), count) - within
            mixed = np.bincount(own)[own] > 1
            size = size * mixed
            shared = np.flatnonzero(np.repeat(mixed, count))
            starts = np.repeat(np.cumsum(size) - size, count)[shared] + within[shared]
            flags[shared] |= repeated_strings(Text(b"".join(part.loc[mixed, "body"])), starts, bins[shared], length)
            kept = np.add.reduceat(flags, np.cumsum(count) - count) > 0
            # each segment's flags begin with a new byte
            ends = np.cumsum(-(-count // 8))
            begins = np.r_[0, ends[:-1]]
            spread = np.zeros(8 * ends[-1], bool)
            spread[np.repeat(8 * begins, count) + within] = flags
            packed = np.packbits(spread).tobytes()
            bits = [packed[a:b] for a, b in zip(begins[kept].tolist(), ends[kept].tolist(), strict=True)]
            out.append(part.loc[kept, ["code"]].assign(crowded=0, repeated=bits).merge(rows[["chunk", "code"]], on="code"))
        return pd.concat(out)

    def cut(rows: pd.DataFrame, judged: pd.DataFrame) -> pd.DataFrame:
        bodies = rows["body"].tolist()
        # one place between texts, so that no removed range reaches into the next
        ends = np.cumsum([len(x) + 1 for x in bodies], dtype=np.int64)
        steps = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int8)
        judged = judged.sort_values("code")
        alone = judged["repeated"].isna()
        crowded = np.unique(judged.loc[alone, "crowded"].to_numpy(np.int64))
        strings = judged.loc[alone, "code"].to_numpy(np.int64)
        codes, bits = judged.loc[~alone, "code"].to_numpy(np.int64), judged.loc[~alone, "repeated"].tolist()
        bits = np.frombuffer(b"".join(x.ljust(-(-length // 8), b"\0") for x in bits), np.uint8).reshape(len(codes), -(-length // 8))
        for batch in _batches(bodies, length) if len(judged) else ():
            at, there = _find(codes, batch.code)
            there = np.flatnonzero(there)
            # the first and the last of the strings in each run of repeated ones
            flags = np.pad(np.unpackbits(bits[at[there]], axis=1), ((0, 0), (1, 1))).view(np.int8) if len(there) else np.zeros((0, 2), np.int8)
            change = np.diff(flags, axis=1)
            segment, begin = np.nonzero(change > 0)
            last = np.nonzero(change < 0)[1] - 1
            base = batch.first[there][segment]
            alone, hashes = batch.strings(np.flatnonzero(_find(crowded, batch.anchor)[1]))
            alone = alone[_find(strings, hashes)[1]]
            steps[batch.home(np.r_[base + begin, alone])] += 1
            steps[batch.home(np.r_[base + last, alone]) + length] -= 1
        covered, removed, kept = np.cumsum(steps[:-1], dtype=np.int16) > 0, [], []
        bounds = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(-1, 2)
        upto = np.searchsorted(bounds[:, 0], ends).tolist()
        for body, end, first, last in zip(bodies, ends.tolist(), [0, *upto], upto, strict=False):
            ranges = (bounds[first:last] - (end - len(body) - 1)).tolist() if last > first else []
            removed.append([{"start": a, "end": b} for a, b in ranges])
            kept.append(b"".join(body[a:b] for a, b in zip([0, *(b for _, b in ranges)], [*(a for a, _ in ranges), len(body)], strict=True)))
        return pd.DataFrame({"doc_id": rows["doc_id"], "n_bytes": [len(x) for x in bodies], "removed": removed, "kept": kept})

    chunks = chunk_count(docs)
    chunked = in_chunks(docs, chunks).withColumn("body", F.coalesce("body", F.lit(b"")))
    same = Window.partitionBy("anchor")
    seen = chunked.groupBy("chunk").applyInPandas(anchors, "chunk int, anchor long, times long, shapes long")
    seen = seen.select("chunk", "anchor", F.sum("times").over(same).alias("n"), (F.sum("shapes").over(same) > together).alias("crowded"))
    seen = seen.where("n > 1").drop("n")
    rows = chunked.groupBy("chunk").cogroup(seen.groupBy("chunk"))
    rows = rows.applyInPandas(candidates, "chunk int, key long, code long, lead int, count int, times long, body binary")
    judged = rows.groupBy(F.pmod(F.xxhash64("key"), F.lit(chunks))).applyInPandas(judge, "chunk int, code long, crowded long, repeated binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        chunked.groupBy("chunk")
        .cogroup(judged.groupBy("chunk"))
        .applyInPandas(cut, f"doc_id {kind}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
    )


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``remove_repeated_bytes`` over `documents`, with a digest of what is kept."""
    kept = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return kept.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
