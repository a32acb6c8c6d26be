"""Shards of near-equal size through fixed virtual slots."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.places import number_rows
from tardy.session import read_table

#: Virtual slots. Fixed for the life of a data set: a record never changes its slot.
SLOTS = 8192
SHARDS = 16


def slot_of(slots: int = SLOTS):
    """A record's virtual slot, from its id and text."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int")


def rebalance(slot_map: Mapping[int, int], loads: Mapping[int, int], shards: int) -> dict[int, int]:
    """Edit a slot-to-shard map until the shards' loads are as near as moving one slot can make them.

    Slots of shards that no longer exist go to the lightest shard. Then slots
    move from the heaviest to the lightest shard, each time the one that comes
    closest to half their difference; all other slots stay where they are.
    """
    edited, sums = dict(slot_map), [0] * shards
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in sorted(edited.items(), key=lambda x: (x[1] >= shards, -loads.get(x[0], 0), x[0])):
        if shard >= shards:
            shard = edited[slot] = min(range(shards), key=lambda s: (sums[s], s))
        held[shard].add(slot)
        sums[shard] += loads.get(slot, 0)
    while True:
        heavy, light = max(range(shards), key=lambda s: (sums[s], -s)), min(range(shards), key=lambda s: (sums[s], s))
        gap = sums[heavy] - sums[light]
        movable = [s for s in held[heavy] if 0 < loads.get(s, 0) < gap]
        if not movable:
            return edited
        slot = min(movable, key=lambda s: (abs(2 * loads[s] - gap), s))
        held[heavy].remove(slot)
        held[light].add(slot)
        sums[heavy] -= loads[slot]
        sums[light] += loads[slot]
        edited[slot] = light


def slot_loads(docs: DataFrame, slots: int = SLOTS) -> dict[int, int]:
    """Bytes of every slot in use; at most ``slots`` rows reach the driver."""
    sizes = docs.groupBy(slot_of(slots).alias("slot")).agg(F.sum(record_size()).alias("bytes"))
    return {row.slot: row.bytes for row in sizes.collect()}


def record_size():
    """UTF-8 bytes of the text, and one for the record."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def save_map(spark: SparkSession, slot_map: Mapping[int, int], version: int, path: str) -> None:
    """Store a map as one version of the table at ``path``; a version is never overwritten."""
    rows = spark.createDataFrame(sorted(slot_map.items()), "slot int, shard int")
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    rows = spark.read.parquet(f"{path.rstrip('/')}/version={version}")
    return {row.slot: row.shard for row in rows.collect()}


def assign(docs: DataFrame, slot_map: Mapping[int, int]) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` (replacing columns of these names).

    Null ids and texts have slots like any other value; equal rows share one.
    """
    table = docs.sparkSession.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int")
    placed = docs.drop("shard").withColumn("virtual_slot", slot_of(len(slot_map)))
    return placed.join(F.broadcast(table), "virtual_slot").select(*[f"`{c}`" for c in placed.columns], "shard")


def with_position(docs: DataFrame) -> DataFrame:
    """Add ``position`` (replacing a column of this name), which restores the order in which the rows were written.

    A table of several files is read in any order. The position is the rank of
    the row's file among the part files, which are numbered in writing order,
    times 2^33, plus the row's index in the file. Rows that don't come from
    files are numbered as they stand.
    """
    rows, names = docs.drop("position"), {path.rpartition("/")[2] for path in docs.inputFiles()}
    if not names:
        return rows.withColumn("position", F.monotonically_increasing_id())
    ordered = sorted(names, key=lambda name: [int(x) if x.isdecimal() else x for x in re.split(r"(\d+)", name)])
    ranks = docs.sparkSession.createDataFrame([(name, i << 33) for i, name in enumerate(ordered)], "file string, begin long")
    whole = F.struct(*[f"`{c}`" for c in rows.columns]).alias("row")
    placed = rows.select(whole, F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("index"))
    return placed.join(F.broadcast(ranks), "file").select("row.*", (F.col("begin") + F.col("index")).alias("position"))


def balanced_map(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS, slot_map: Mapping[int, int] | None = None) -> dict[int, int]:
    """The given map (else slots dealt in turn) edited to the documents' bytes."""
    return rebalance(slot_map or {slot: slot % shards for slot in range(slots)}, slot_loads(docs, slots), shards)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of `documents` with near-equal bytes, and each record's place in its shard."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = assign(docs, balanced_map(docs)).select(
        "doc_id",
        "shard",
        "virtual_slot",
        record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = number_rows(rows, "shard", "virtual_slot", [F.col("doc_id"), F.col("text_crc32")], "size")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
