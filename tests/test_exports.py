"""Adding export files to kept reports: any order, only once, unchanged windows left alone."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tardy.operators.partials import REPORTS, WINDOW, daily_partials, entries, in_windows, merged, report_lines
from tardy.plans.exports import KeptReports, add_exports
from tardy.plans.ingest import load_incidents
from tardy.plans.lines import check_lines, ingest_report_lines, lines_path
from tardy.plans.reports import run_reports
from tardy.sources.reports import read_report_lines

from .test_reports import file_lines


def full_run(spark, tables):
    """The lines of one run over the old and the new reports together."""
    rows = load_incidents(spark, tables).unionByName(ingest_report_lines(spark, tables).drop("file_name", "line_no"))
    daily = daily_partials(rows.withColumn("arrived_at", F.current_timestamp()), F.array(*entries().values()))
    return {r[:3]: r[3] for r in map(tuple, report_lines(merged(in_windows(daily), *WINDOW)).collect())}


def test_changes_turn_the_old_reports_into_the_full_ones(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    store = os.path.join(scratch_dir, "store")
    old = {r[:3]: r[3] for r in map(tuple, run_reports(spark, tables, scratch_dir).collect())}
    changes = add_exports(spark, tables, store).collect()
    assert changes and all(r.new_line != r.old_line == old.get(tuple(r[:3])) for r in changes)
    full = full_run(spark, tables)
    assert old | {tuple(r[:3]): r.new_line for r in changes} == full
    for query, grain in REPORTS:
        assert file_lines(os.path.join(store, "reports"), query, grain) == [
            line for key, line in sorted(full.items()) if key[:2] == (query, grain)]
    rejected = spark.read.parquet(f"{store}/checked").where("status <> 'ok'")
    assert rejected.count() > 0 and "malformed" in {r.status for r in rejected.select("status").distinct().collect()}
    # nothing is new the second time
    assert add_exports(spark, tables, store).collect() == []


def test_any_order_of_files_ends_in_the_same_reports(spark, data_dir, scratch_dir):
    lines = read_report_lines(spark, lines_path(os.path.join(data_dir, "sf0.001")))
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())[:3]
    checked = check_lines(lines.where(F.col("file_name").isin(names))).withColumn("arrived_at", F.current_timestamp())
    ends = []
    for k, order in enumerate(([names], [[n] for n in names], [[n] for n in reversed(names)])):
        kept = KeptReports(spark, os.path.join(scratch_dir, str(k)))
        for files in order:
            kept.add(checked.where(F.col("file_name").isin(files)))
        ends.append({tuple(r[:4]) for r in kept.lines().collect()})
    assert ends[0] and ends[0] == ends[1] == ends[2]
