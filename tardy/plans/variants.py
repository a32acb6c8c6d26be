"""Spelling variants of boroughs, reasons and companies.

Every job compares names exactly, so ``Bronx``, ``BRONX`` and ``Bronx `` are
three boroughs and two spellings of one company are two companies. This job
shows where that splits results: spellings of accepted reports that become
equal once case, spaces, punctuation and invisible characters (no-break and
zero-width spaces) are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.plans.ingest import load_incidents

NAME_FIELDS = ("boro", "reason", "vendor")

# Spaces, punctuation and invisible characters are ignored when matching spellings; accents and symbols count.
IGNORED = r"[^\p{L}\p{M}\p{N}\p{S}]+"


def spelling_key(text) -> F.Column:
    """Matching key of a spelling: upper case, without spaces, punctuation and invisible characters."""
    return F.upper(F.regexp_replace(text, IGNORED, ""))


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``field, key, spellings, n_spellings, reports`` for names written more than one way.

    ``spellings`` lists each exact spelling with its report count, most used
    first. Spellings are counted first (a partial aggregate per task), so the
    lists hold one entry per distinct spelling, never one per report.
    """
    inc = load_incidents(spark, tables_dir)
    names = inc.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in NAME_FIELDS
    ])).alias("v")).select("v.field", "v.text").where(F.col("text") != F.lit(""))
    per_spelling = names.groupBy("field", "text").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_spelling.withColumn("key", spelling_key(F.col("text"))).where(F.col("key") != F.lit(""))
    grouped = keyed.groupBy("field", "key").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("rank_key"), "text", "n"))).alias("entries"),
        F.count(F.lit(1)).alias("n_spellings"),
        F.sum("n").alias("reports"),
    )
    return grouped.where(F.col("n_spellings") > 1).select(
        "field",
        "key",
        F.transform("entries", lambda e: F.struct(e["text"].alias("text"), e["n"].alias("n"))).alias("spellings"),
        F.col("n_spellings").cast("int").alias("n_spellings"),
        "reports",
    )
