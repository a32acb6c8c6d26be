"""Export-line splitting against Python's csv module, and the legacy splitter's vectors."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from tardy.plans.lines import check_lines
from tardy.sources.lines import legacy_fields, quoted_fields, well_formed


def brute_force_fields(line: str):
    """Fields under standard quoting, or None when the line is not exactly 21 proper fields."""
    if "\n" in line or "\r" in line:
        return None
    # a quote may only open a field or be doubled inside a quoted field
    fields = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i < n and line[i] != ";":
                return None
        else:
            j = line.find(";", i)
            j = n if j < 0 else j
            text = line[i:j]
            if '"' in text:
                return None
            fields.append(text)
            i = j
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    if len(fields) != 21:
        return None
    # the csv module agrees on well-formed lines
    assert next(csv.reader(io.StringIO(line), delimiter=";")) == fields
    return fields


# Made-up lines for the test: quoting corner cases and broken lines.
ODD_LINES = [
    ";" * 20,
    'a;"x;y";' + ";".join(["c"] * 19),
    'a;"x""q;y";' + ";".join(["c"] * 19),
    'a;"unclosed;' + ";".join(["c"] * 19),
    'a;b"c;' + ";".join(["c"] * 19),
    ";" * 21,
    "",
    'a;"";' + ";".join(["c"] * 19),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_standard_split_matches_brute_force(spark, data_dir, folder):
    lines = spark.read.parquet(os.path.join(data_dir, folder, "report_lines.parquet"))
    texts = [r.line.rstrip("\r") for r in lines.where("line_no <> 1").collect()] + ODD_LINES
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = df.select("line", well_formed(F.col("line")).alias("ok"),
                    F.when(well_formed(F.col("line")), quoted_fields(F.col("line"))).alias("rec")).collect()
    for r in got:
        want = brute_force_fields(r.line)
        assert r.ok == (want is not None), r.line
        if want is not None:
            assert [v if v is not None else "" for v in r.rec] == want, r.line


def test_legacy_split_vectors(spark):
    cases = {'a;"x;y";b': 3, 'a;"x;y;z";b': 3, 'a;"w;x;y;z";b': 4, "a;;b": 3, "": 1}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: len(r.f) for r in df.select("line", legacy_fields(F.col("line")).alias("f")).collect()}
    assert got == cases
    assert df.where("line = 'a;\"x;y\";b'").select(legacy_fields(F.col("line"))[1]).first()[0] == '"x y"'


def test_header_skipped_and_malformed_quarantined(spark):
    good = ";".join(["2021-2022", "1", "r", "b", "x", "Other", "s", "2021-09-01T07:00:00.000", "c", "Bronx",
                     '"ACME, INC."', "10 min"] + [""] * 9)
    rows = [("f.csv", 1, "header"), ("f.csv", 2, good + "\r"), ("f.csv", 3, good[:60]), ("f.csv", 4, "")]
    checked = check_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    got = {r.line_no: (r.status, r.vendor, r.delay_min) for r in checked.collect()}
    assert got == {2: ("ok", "ACME, INC.", 10), 3: ("malformed", "", None), 4: ("malformed", "", None)}
