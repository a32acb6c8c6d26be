"""The means, counts and scores inside earlier runs' result files, as typed values."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions.time import AM_SLOT, PM_SLOT
from tardy.operators.partials import valued_names
from tardy.plans.logs import RESULT_PATH, parse_result_logs
from tardy.plans.reports import report_sums
from tardy.session import materialize, shared_dir

NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"

# A payload of each layout as a whole, without outer brackets. Names may hold
# commas, spaces and brackets, so every name is taken as short as the rest allows.
BORO_PAYLOAD = rf"(?s)\A\(.*,{NUMBER}\)\z"
VENDOR_PAYLOAD = rf"(?s)\A\((.*, {NUMBER})\)\z"
_SLOT = r"\({label},\{{({lazy}={number})\}}\)"
_AM, _PM = (_SLOT.format(label=re.escape(s), lazy=lazy, number=NUMBER) for s, lazy in ((AM_SLOT, ".*?"), (PM_SLOT, ".*")))
SLOT_PAYLOAD = rf"(?s)\A(?:{_AM}(?:, {_PM})?|{_PM})\z"

# One value: its name, then its number, then the next value or the end.
BORO_VALUE = rf"(?s)\((.*?),({NUMBER})\)(?=, \(|\z)"
VENDOR_VALUE = rf"(?s)(?:\A| ,)(.*?), ({NUMBER})(?= ,.*, {NUMBER}\z|\z)"
REASON_VALUE = rf"(?s)(?:\A|, )(.*?)=({NUMBER})(?=, .*={NUMBER}\z|\z)"


def _values(text: Column, pattern: str, slot: Column) -> Column:
    """``slot, name, value`` of every value in a text; an empty array if it is null."""
    names, numbers = (F.regexp_extract_all(text, F.lit(pattern), F.lit(k)) for k in (1, 2))
    found = F.transform(F.arrays_zip(names.alias("name"), numbers.alias("number")), lambda x: F.struct(
        slot.alias("slot"), x["name"].alias("name"), x["number"].cast("double").alias("value")))
    return F.when(text.isNotNull(), found).otherwise(F.array().cast("array<struct<slot:string,name:string,value:double>>"))


def payload_values(query: Column, payload: Column) -> Column:
    """The values of a result payload in order, or null if it doesn't fit its query's layout as a whole."""
    bare = F.when(payload.rlike(r"(?s)\A\[.*\]\z"), F.substr(payload, F.lit(2), F.length(payload) - 2)).otherwise(payload)
    vendors = F.regexp_extract(payload, VENDOR_PAYLOAD, 1)
    am = F.nullif(F.regexp_extract(bare, SLOT_PAYLOAD, 1), F.lit(""))
    pm = F.coalesce(*(F.nullif(F.regexp_extract(bare, SLOT_PAYLOAD, k), F.lit("")) for k in (2, 3)))
    none = F.lit(None).cast("string")
    return (
        F.when((query == "query1") & bare.rlike(BORO_PAYLOAD), _values(bare, BORO_VALUE, none))
        .when((query == "query2") & bare.rlike(SLOT_PAYLOAD),
              F.concat(_values(am, REASON_VALUE, F.lit(AM_SLOT)), _values(pm, REASON_VALUE, F.lit(PM_SLOT))))
        .when((query == "query3") & payload.rlike(VENDOR_PAYLOAD), _values(vendors, VENDOR_VALUE, none))
    )


def result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated result lines of known queries with their ``values``, null where the payload doesn't fit."""
    parsed = parse_result_logs(spark, tables_dir).where("day is not null and payload is not null")
    named = parsed.select("*", *[F.regexp_extract("run", RESULT_PATH, k).alias(n) for k, n in ((2, "stack"), (3, "query"), (4, "grain"))])
    known = named.where(F.col("query").isin("query1", "query2", "query3"))
    return known.withColumn("values", payload_values(F.col("query"), F.col("payload")))


def load_result_values(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """One row per value of the result files: ``run, line_no, pos, stack, query, grain, day, slot, name, value``.

    Names are kept as written; ``slot`` is set for reason counts. Lines whose
    payload doesn't fit as a whole are written to ``quarantine_dir``, by default
    ``quarantine/result_lines`` in the shared folder, in place of earlier ones.
    """
    lines = result_lines(spark, tables_dir)
    unfit = lines.where("values is null").select("run", "line_no", "day", "payload", "latency_ns")
    unfit.write.mode("overwrite").parquet(quarantine_dir or f"{shared_dir(spark)}/quarantine/result_lines")
    each = lines.select("run", "line_no", "stack", "query", "grain", "day", F.posexplode("values").alias("at", "v"))
    return each.select("run", "line_no", (F.col("at") + 1).alias("pos"), "stack", "query", "grain", "day", "v.slot", "v.name", "v.value")


def verify_old_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each value of earlier runs' files beside the one that the export gives today.

    A row per file, day, slot and name that the file or today's report holds:
    ``old_value`` is null if the file lacks it, ``new_value`` is today's figure
    even where it is too low for the report, ``same`` whether both are equal. Of a
    repeated day a file's last line with values counts, of a repeated name the
    first value.
    """
    keys, place = ["query", "grain", "day", "slot", "name"], ["run", "day", "slot", "name"]
    lines = result_lines(spark, tables_dir).where("size(values) > 0")
    last = lines.groupBy("run", "stack", "query", "grain", "day").agg(F.max_by("values", "line_no").alias("values"))
    old = last.select("run", "stack", "query", "grain", "day", F.posexplode("values").alias("at", "v")).groupBy(
        "run", "stack", "query", "grain", "day", F.coalesce("v.slot", F.lit("")).alias("slot"), "v.name",
    ).agg(F.min_by("v.value", "at").alias("old_value"))
    today = valued_names(report_sums(spark, tables_dir)).select(
        "query", "grain", F.col("window_start").alias("day"), "slot", "name", F.col("value").alias("new_value"), "listed")
    today = materialize(today)
    files = last.select("run", "stack", "query", "grain").distinct().join(today.select("query", "grain").distinct(), ["query", "grain"])
    held = old.join(files.select("run"), "run", "left_semi").join(today.drop("listed"), keys, "left")
    added = files.join(today.where("listed"), ["query", "grain"]).join(old.select(*place), place, "left_anti")
    both = held.unionByName(added.drop("listed").withColumn("old_value", F.lit(None).cast("double")))
    return both.select(
        "run", "stack", "query", "grain", "day", F.nullif("slot", F.lit("")).alias("slot"), "name", "old_value", "new_value",
        F.coalesce(F.col("old_value") == F.col("new_value"), F.lit(False)).alias("same"),
    )
