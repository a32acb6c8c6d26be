"""All reports from one pass: equal to the single reports, and files that replace earlier ones."""

from __future__ import annotations

import os

import pytest

from tardy.operators.partials import REPORTS
from tardy.plans import boro, reasons, vendors
from tardy.plans.reports import run_reports

SINGLE = {"query1": boro.boro_report_lines, "query2": reasons.slot_report_lines, "query3": vendors.vendor_report_lines}


def file_lines(out, query, grain):
    """The lines of a report's file, without the latency that ends each."""
    folder = os.path.join(out, query, grain)
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) <= 1
    lines = [line for p in parts for line in open(os.path.join(folder, p), encoding="utf-8").read().split("\n") if line]
    assert all(line.rsplit("; ", 1)[1].lstrip("-").isdigit() for line in lines)
    return [line.rsplit("; ", 1)[0] for line in lines]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_equals_the_single_reports(spark, data_dir, scratch_dir, tables):
    tables = os.path.join(data_dir, tables)
    rows = run_reports(spark, tables, scratch_dir).collect()
    for query, grain in REPORTS:
        own = sorted((r.window_start, r.line) for r in rows if (r.query, r.grain) == (query, grain))
        assert own == sorted((r.window_start, r.line) for r in SINGLE[query](spark, tables, grain).collect())
        assert file_lines(scratch_dir, query, grain) == [line for _, line in own]


def test_a_run_leaves_nothing_of_the_one_before(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    run_reports(spark, tables, scratch_dir)
    # an export without usable reports, made up for the test
    empty = os.path.join(scratch_dir, "tables")
    spark.read.parquet(f"{tables}/bus_reports.parquet").limit(0).write.parquet(f"{empty}/bus_reports.parquet")
    assert run_reports(spark, empty, scratch_dir).collect() == []
    assert [file_lines(scratch_dir, *report) for report in REPORTS] == [[]] * len(REPORTS)
