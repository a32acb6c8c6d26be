"""Mixing sources to target weights by proportionate-fair scheduling."""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heappop, heappush

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.places import number_rows
from tardy.session import read_table

#: Blocks after which the schedule repeats; weights are rounded to this fraction.
PERIOD = 1000
#: Bytes of text in a block.
BLOCK_BYTES = 64 << 10
#: Hash bins of a source, and one more for every ``BIN_BYTES`` of the largest; each bin is put in order by one task.
BINS, BIN_BYTES = 512, 256 << 20
#: Sources that one schedule may hold.
MOST_SOURCES = 100_000


def shares(weights: Mapping[str, float], period: int = PERIOD) -> tuple[dict[str, int], int]:
    """Whole blocks per period for each source, and the period; every source gets one at least."""
    period = max(period, 10 * len(weights))
    total = sum(weights.values())
    exact = {s: max(1.0, w / total * period) for s, w in weights.items()}
    counts = {s: int(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (counts[s] - exact[s], s))[: max(0, period - sum(counts.values()))]:
        counts[s] += 1
    return counts, sum(counts.values())


def schedule(counts: Mapping[str, int], period: int) -> list[str]:
    """The source of each block of one period.

    Block i (from 0) of a source with n of the period's T blocks is released at
    floor(i T / n) and due by ceil((i + 1) T / n). At every step the released
    block that is due first runs. As the shares fill the period exactly, every
    block runs inside its window, so after any number of steps no source is a
    whole block ahead of or behind its share.
    """
    coming = [[] for _ in range(period)]
    for source, n in counts.items():
        for i in range(n):
            coming[i * period // n].append((-(-(i + 1) * period // n), source))
    ready, out = [], []
    for released in coming:
        for block in released:
            heappush(ready, block)
        out.append(heappop(ready)[1])
    return out


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Order documents so that any stretch from the start holds the sources at their target weights.

    Each source's documents are put in hash order and cut into blocks of about
    ``block_bytes``; the schedule interleaves the blocks. All documents are
    kept: when a source is used up, the others go on in their proportions.
    ``weights`` (any positive numbers) default to the square root of each
    source's bytes, which lifts small sources; sources that it leaves out get
    its least weight. A null source counts as the source ''.

    Returns the columns of ``docs`` (but for those of the following names) plus ``mix_source``, ``mix_block`` (the
    block's number in its source) and ``mix_step`` (when the block runs; steps
    of used-up sources are left out). Order by ``mix_step`` to read the mix.
    """
    names = [c for c in docs.columns if c not in ("mix_source", "mix_block", "mix_step")]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    keyed = docs.select(
        *(F.col(f"`{c}`").alias(f"_c{i}") for i, c in enumerate(names)),
        F.coalesce("source", F.lit("")).alias("mix_source"),
        size.alias("_bytes"),
        F.xxhash64("doc_id", "text").alias("_hash"),
    )
    sums = keyed.groupBy("mix_source").agg(F.sum("_bytes")).limit(MOST_SOURCES + 1).collect()
    if len(sums) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group them first")
    bins = BINS + max((n for _, n in sums), default=0) // BIN_BYTES
    least = min(weights.values()) if weights else 0
    target = {s: (weights.get(s, least) if weights else n**0.5) for s, n in sums}
    counts, period = shares(target)
    turns, rows = dict.fromkeys(counts, 0), []
    for step, source in enumerate(schedule(counts, period) if counts else []):
        rows.append((source, turns[source], counts[source], step))
        turns[source] += 1
    plan = docs.sparkSession.createDataFrame(rows, "mix_source string, turn long, turns long, step long")
    per_source = plan.groupBy("mix_source").agg(F.first("turns").alias("turns"))
    placed = number_rows(keyed.withColumn("_bin", F.pmod("_hash", F.lit(bins))), "mix_source", "_bin", [F.col("_hash"), F.col("_c0")], "_bytes")
    blocks = placed.withColumn("mix_block", F.floor(F.col("offset") / block_bytes)).join(F.broadcast(per_source), "mix_source")
    blocks = blocks.withColumn("turn", F.col("mix_block") % F.col("turns")).join(F.broadcast(plan.drop("turns")), ["mix_source", "turn"])
    step = F.floor(F.col("mix_block") / F.col("turns")) * period + F.col("step")
    return blocks.select(*(F.col(f"_c{i}").alias(c) for i, c in enumerate(names)), "mix_source", "mix_block", step.alias("mix_step"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which `documents` are read at their default weights."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "mix_source", "mix_block", "mix_step")
