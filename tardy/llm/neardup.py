"""Near-duplicate documents by HyperMinHash sketches and an exact check."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.components import components
from tardy.llm.store import stored
from tardy.llm.words import MULTIPLIER, hash_words, mix, slices
from tardy.session import read_table

#: Registers in a sketch, and registers in a band. A pair of similarity 0.85 misses all 48 bands once in 4 million.
REGISTERS, BAND = 384, 8
#: Mantissa bits kept beside the count of leading zeros.
MANTISSA = 10
#: Chance that the registers of two different values agree: same zeros (1/3), same mantissa.
COLLISION = 2.0**-MANTISSA / 3
#: Documents compared with one another in one task.
BLOCK = 1000


def shingle_sets(bodies: list[bytes | None], size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``size`` lower-cased words (all its words, if fewer)."""
    words = [(body or b"").lower().split() for body in bodies]
    hashes, out, begin = hash_words(words), [], 0
    for own in map(len, words):
        h, begin = hashes[begin : begin + own], begin + own
        width = min(size, own)
        total = np.full(own - width + 1 if own else 0, width, np.uint64)
        for k in range(width):
            total = total * MULTIPLIER + h[k : k + len(total)]
        out.append(np.unique(mix(total)))
    return out


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of HyperMinHash registers for each set that isn't empty.

    A hash falls into one of the buckets; of each bucket's least value the
    register stores the count of leading zeros and the bits after the first
    one. An empty bucket takes the register of another, drawn by a fixed hash
    sequence, so that registers of small sets agree as often as the sets do.
    """
    keys = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    least = np.full((len(sets), REGISTERS), 2**64 - 1, np.uint64)
    np.minimum.at(least, (owner, (keys % np.uint64(REGISTERS)).astype(np.int64)), mix(keys ^ MULTIPLIER) >> np.uint64(1))
    empty = least == 2**64 - 1
    fraction, exponent = np.frexp(least.astype(np.float64))
    registers = ((64 - exponent) << MANTISSA | (fraction * 2 ** (MANTISSA + 1)).astype(np.int64) & (2**MANTISSA - 1)).astype(np.uint16)
    rows, at = np.nonzero(empty)
    attempt = 1
    while len(rows):
        source = (mix(at.astype(np.uint64) + np.uint64(attempt * REGISTERS)) % np.uint64(REGISTERS)).astype(np.int64)
        found = ~empty[rows, source]
        registers[rows[found], at[found]] = registers[rows[found], source[found]]
        rows, at, attempt = rows[~found], at[~found], attempt + 1
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of registers; equal bands of different places have different keys."""
    halves = np.ascontiguousarray(registers).view(np.uint64).reshape(len(registers), -1, BAND // 4)
    keys = np.arange(halves.shape[1], dtype=np.uint64)[None, :]
    for k in range(halves.shape[2]):
        keys = mix(keys * MULTIPLIER + halves[:, :, k])
    return keys.view(np.int64)


def set_key(shingles: np.ndarray) -> bytes | None:
    """Digest of a shingle set; none for an empty one."""
    return blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _link(sets: list[np.ndarray], known: np.ndarray, side: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Links that join the sets into their components: at most one per set.

    Sets of equal ``known`` number are connected already. With ``side``, only
    sets of different sides are compared. Sketches estimate
    each similarity, corrected for register collisions; pairs within six
    standard errors of the bound are confirmed on the full sets, unless links
    found before connect them already.
    """
    registers, sizes, root, links = sketches(sets), np.array([len(x) for x in sets]), known.copy(), []
    slack = 6 * np.sqrt(0.13 / np.minimum(sizes, REGISTERS))
    for i in range(1, len(sets)):
        fits = 100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])
        fits &= root[:i] != root[i]
        if side is not None:
            fits &= side[:i] != side[i]
        others = np.flatnonzero(fits)
        alike = ((registers[others] == registers[i]).mean(axis=1) - COLLISION) / (1 - COLLISION)
        near = alike >= percent / 100 - np.maximum(slack[others], slack[i])
        for j in others[near][np.argsort(-alike[near], kind="stable")]:
            if root[j] != root[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    root[root == root[i]] = root[j]
                    links.append((i, int(j)))
    return links


def _bucket_links(classes: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the classes of every bucket.

    A class is in as many buckets as a sketch has bands. It is linked with the
    least of their first members, and those with one another: members of one
    large group mostly name the same few.
    """
    banded = classes.select("node", F.explode("bands").alias("band"))
    centers = banded.groupBy("band").agg(F.min("node").alias("center"), F.count("*").alias("n")).where("n > 1")
    met = banded.join(centers, "band").groupBy("node").agg(F.collect_set("center").alias("centers"))
    return met.select(F.explode(F.array_union("centers", F.array("node"))).alias("a"), F.array_min("centers").alias("b"))


def _dealt(blocks: str, seed: int):
    """One of so many blocks for each class; seeds deal independently."""
    return F.pmod(F.xxhash64("set_key", F.lit(seed)), F.col(blocks))


def _meetings(parts: DataFrame) -> DataFrame:
    """Deal classes of groups in several parts into tasks in which all classes of different parts meet.

    The largest part of a group is connected in itself, so its blocks (``m``)
    only meet those of the rest (``r``), which also meet one another.
    """
    sizes = parts.groupBy("root", "part").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("root").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("n"))
    sizes = sizes.where("n > most").select("root", "main", F.ceil(F.col("most") / BLOCK).alias("m"), F.ceil((F.col("n") - F.col("most")) / BLOCK).alias("r"))
    placed = parts.join(sizes, "root").withColumn("is_main", F.col("part") == F.col("main"))
    placed = placed.withColumn("own", F.when(F.col("is_main"), _dealt("m", 2)).otherwise(_dealt("r", 2)))
    with_main = F.transform(F.sequence(F.lit(0), F.col("m") - 1), lambda k: F.concat_ws("-", F.lit("main"), k, "own"))
    with_rest = F.transform(F.sequence(F.lit(0), F.col("r") - 1), lambda k: F.concat_ws("-", F.lit("rest"), F.least(k, "own"), F.greatest(k, "own")))
    of_main = F.transform(F.sequence(F.lit(0), F.col("r") - 1), lambda k: F.concat_ws("-", F.lit("main"), "own", k))
    return placed.withColumns(
        {
            "tasks": F.when(F.col("is_main"), of_main).otherwise(F.concat(with_main, with_rest)),
            "side": F.when(F.col("is_main"), F.lit(-1)).otherwise(F.col("own")),
        }
    )


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    1. Documents with equal sets collapse into one class, so thousands of
       copies cost as much as one text.
    2. Bands of each class's HyperMinHash registers name buckets. Classes that
       share a bucket, directly or through others, form a candidate group.
    3. Each candidate group's texts meet once; links are confirmed on full
       sets there. A group of over ``BLOCK`` classes meets in blocks, and some
       members of each block meet once more to connect the blocks.
    4. Where such a group is still in several parts, each block of the smaller
       parts meets every other block, so no link between blocks is missed.
    5. Confirmed links form the components.

    Returns ``doc_id, n_shingles, component_id, kept``: one row per input row,
    the smallest doc_id reachable over links, and whether the row has it.
    Lower-cased words between ASCII whitespace count; a text of fewer words
    than a shingle is one shingle. Null and empty texts have empty sets and are
    linked with nothing, so each is kept.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("body"))

    def describe(batches):
        for rows in batches:
            for part in slices(rows["body"].tolist()):
                own = rows.iloc[part]
                sets = shingle_sets(own["body"].tolist(), shingle)
                full = [i for i, x in enumerate(sets) if len(x)]
                bands = dict(zip(full, band_keys(sketches([sets[i] for i in full])) if full else [], strict=True))
                yield pd.DataFrame(
                    {
                        "doc_id": own["doc_id"],
                        "n_shingles": [len(x) for x in sets],
                        "set_key": [set_key(x) for x in sets],
                        "bands": [bands.get(i) for i in range(len(sets))],
                    }
                )

    described = stored(texts.mapInPandas(describe, f"doc_id {kind}, n_shingles long, set_key binary, bands array<long>"))
    classes = described.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    classes = classes.withColumn("node", F.xxhash64("set_key"))
    groups = components(_bucket_links(classes))

    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    member = stored(groups.join(sizes, "root").join(classes.select("node", "set_key", F.col("first_id").alias("doc_id")), "node"))

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        # a repeated doc_id brings texts of other classes along
        sets = shingle_sets(rows["body"].tolist(), shingle)
        own = {key: i for i, key in enumerate(rows["set_key"]) if set_key(sets[i]) == key}
        keys, rows = list(own), rows.iloc[list(own.values())]
        side = None if rows["side"].nunique() < 2 else rows["side"].to_numpy()
        links = _link([sets[i] for i in own.values()], pd.factorize(rows["part"])[0], side, percent) if own else []
        return pd.DataFrame([(keys[a], keys[b]) for a, b in links], columns=["a", "b"])

    def confirmed(tasks: DataFrame) -> DataFrame:
        """Links within each ``root, task``; classes of one ``part`` are connected, those of one ``side`` compared elsewhere."""
        met = texts.join(tasks, "doc_id").select("root", F.explode("tasks").alias("task"), "side", "part", "set_key", "body")
        return met.groupBy("root", "task").applyInPandas(confirm, "a binary, b binary")

    bridge = F.when((F.col("blocks") > 1) & (_dealt("blocks", 1) == 0), F.array(F.lit("bridge")))
    first = member.withColumn("tasks", F.concat(F.array(_dealt("blocks", 0).cast("string")), F.coalesce(bridge, F.array())))
    found = components(confirmed(first.withColumns({"side": F.lit(0), "part": F.col("set_key")})))
    parts = member.where("blocks > 1").join(found.select(F.col("node").alias("set_key"), F.col("root").alias("part")), "set_key", "left")
    apart = stored(_meetings(parts.withColumn("part", F.coalesce("part", "set_key"))))
    if not apart.isEmpty():
        found = components(found.toDF("a", "b").union(confirmed(apart)))
    joined = classes.drop("node").join(found.withColumnRenamed("node", "set_key"), "set_key", "left")
    joined = joined.select("set_key", "first_id", F.coalesce("root", "set_key").alias("root"))
    least = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = joined.join(least, "root").select("set_key", "component_id")
    return (
        described.join(found, "set_key", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of `documents` that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, percent=85)
