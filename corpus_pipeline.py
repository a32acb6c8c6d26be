"""From raw documents to shards that a training run can read.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
go on. ``run`` writes every stage's result to the shared folder and reads it
again, so a lost executor costs at most the stage it worked on.
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.contamination import contamination
from tardy.llm.language import UNDETERMINED, identify, train_language_model
from tardy.llm.mixing import mix_sources
from tardy.llm.neardup import near_duplicates
from tardy.llm.sharding import assign, balanced_map, with_position
from tardy.session import read_table, shared_dir


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage uses, and all others in one, so that those it adds can't clash with them."""
    return docs.select(*used, F.struct(F.lit(0), *[f"`{c}`" for c in docs.columns if c not in used]).alias("others"))


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns as they were before ``packed``."""
    used = set(docs.columns) - {"others"}
    return docs.select(*[(F.col(c) if c in used else F.col("others").getField(c)).alias(c) for c in columns])


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without letters.

    Without any label there is no language to learn; every text with letters stays then.
    """
    trees = train_language_model(docs)
    if not trees.langs:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    found = identify(packed(docs, "text"), trees).where(F.col("lang_pred") != UNDETERMINED)
    return unpacked(found.select("text", "others"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of repeated rows."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    hit = contamination(docs, read_table(spark, tables_dir, "benchmark")).where("n_hit > 0").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Store the documents in an order that mixes the sources at their target weights."""
    used = ["doc_id", "source", "text"]
    mixed = mix_sources(packed(docs, *used))
    ordered = mixed.repartitionByRange("mix_step").sortWithinPartitions("mix_step")
    return unpacked(ordered.select(*used, "others"), docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's virtual slot, shard and position in the mix; read a shard in order of ``position``."""
    return assign(with_position(docs), balanced_map(docs))


STAGES = [
    ("language ID", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return the sharded rest."""
    docs, folder = read_table(spark, tables_dir, "documents"), f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{re.sub(r'\W+', '-', name)}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
