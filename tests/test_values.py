"""Values inside result payloads: names with separators, payloads that don't fit, and what reports write."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tardy.functions.time import AM_SLOT, PM_SLOT
from tardy.plans.reports import all_report_lines
from tardy.plans.values import load_result_values, payload_values, verify_old_results

# Payloads made up for the test, with the values they hold.
CASES = [
    ("query3", "(A CO., INC., 0.9 ,B , 5)", [(None, "A CO., INC.", 0.9), (None, "B ", 5.0)]),
    ("query3", "(X, 1 , 5)", [(None, "X, 1 ", 5.0)]),
    ("query3", "(, 2)", [(None, "", 2.0)]),
    ("query3", "(A, 1 ,B)", None),
    ("query3", "A, 1", None),
    ("query1", "[(Bronx,24.2), (Queens,101)]", [(None, "Bronx", 24.2), (None, "Queens", 101.0)]),
    ("query1", "(Bronx,24.2), (,3), (a, (b),4)", [(None, "Bronx", 24.2), (None, "", 3.0), (None, "a, (b)", 4.0)]),
    ("query1", "[(Bronx,24.2), (Queens)]", None),
    ("query1", "[(Bronx,24.2)", None),
    ("query1", "[]", None),
    ("query2", f"[({AM_SLOT},{{X=2, Y, Z=1}}), ({PM_SLOT},{{=1}})]", [(AM_SLOT, "X", 2.0), (AM_SLOT, "Y, Z", 1.0), (PM_SLOT, "", 1.0)]),
    ("query2", f"({PM_SLOT},{{a=b=3}})", [(PM_SLOT, "a=b", 3.0)]),
    ("query2", f"({AM_SLOT},{{X=2, Y}})", None),
    ("query2", "(NIGHT,{X=2})", None),
]


@pytest.mark.parametrize(("query", "payload", "expected"), CASES)
def test_payloads(spark, query, payload, expected):
    row = spark.createDataFrame([(query, payload)], "q string, p string").select(payload_values(F.col("q"), F.col("p")).alias("v")).first()
    assert (None if row.v is None else [tuple(x) for x in row.v]) == expected


def test_reads_back_what_the_reports_write(spark, data_dir):
    lines = all_report_lines(spark, os.path.join(data_dir, "odd")).withColumn("payload", F.substring_index("line", "; ", -1))
    lines = lines.where("size(split(line, '; ')) = 2")
    read = lines.select("query", "payload", payload_values(F.col("query"), F.col("payload")).alias("v")).collect()
    assert read and all(r.v for r in read)


def test_every_line_gives_values_or_is_quarantined(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.01")
    values = load_result_values(spark, tables, scratch_dir)
    dated = spark.read.parquet(f"{tables}/result_logs.parquet").where(r"line rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2};.*[^ ]'").count()
    assert values.select("run", "line_no").distinct().count() + spark.read.parquet(scratch_dir).count() == dated
    assert values.where("value is null or name is null").count() == 0
    assert values.groupBy("run", "line_no").agg((F.max("pos") - F.count("*")).alias("gap")).where("gap <> 0").count() == 0


def test_old_results_beside_new_ones(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    found = {(r.run, r.day, r.slot, r["name"]): r for r in verify_old_results(spark, tables).collect()}
    lines = defaultdict(lambda: defaultdict(dict))
    for r in load_result_values(spark, tables).orderBy("run", "line_no", "pos").collect():
        lines[r.run, r.query, r.grain][r.day].setdefault(r.line_no, {}).setdefault((r.slot, r["name"]), r.value)
    listed = defaultdict(set)
    for line in all_report_lines(spark, tables).select("query", "grain", "window_start", payload_values(
            F.col("query"), F.regexp_extract("line", "(?s)^[^;]*; (.*)$", 1)).alias("v")).collect():
        listed[line.query, line.grain].update((line.window_start, x.slot, x["name"]) for x in line.v)
    expected = set()
    for (run, query, grain), days in lines.items():
        if listed[query, grain]:
            expected |= {(run, *key) for key in listed[query, grain]}
            for day, own in days.items():
                for (slot, name), value in own[max(own)].items():
                    expected.add((run, day, slot, name))
                    assert found[run, day, slot, name].old_value == value
    assert set(found) == expected
    assert any(r.old_value is None for r in found.values()) and all(r.same == (r.old_value == r.new_value) for r in found.values())
