"""Plan checks: no Python in batch plans, pruned scans, partitioned window functions."""

from __future__ import annotations

import os
import re

import pytest

from tardy.plans import boro, feeds, ingest, lines, logs, reasons, vendors

BATCH_JOBS = [
    ingest.ingest_reports, ingest.ingest_counts, ingest.normalize_delay_texts, lines.ingest_report_lines,
    lines.ingest_report_lines_legacy, boro.boro_delay_day, boro.boro_delay_all_grains, boro.boro_report_lines_week,
    reasons.top_reasons_week, reasons.split_day, reasons.top_reasons_all_grains, vendors.vendor_rank_legacy_day,
    vendors.vendor_report_lines_day, feeds.decode_feed_messages, feeds.late_rows_report, feeds.publish_query_feeds,
    logs.throughput_stats, logs.latency_percentiles, logs.compare_result_runs,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_global_window(spark, data_dir, job):
    plan = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
    for first in re.findall(r"windowspecdefinition\(([^,]*)", plan):
        # a window without partition columns starts with its order; only the small table of chunks may have one
        assert " ASC" not in first and " DESC" not in first or "_chunk" in first


def test_borough_scan_reads_only_used_columns(spark, data_dir):
    plan = plan_text(boro.boro_delay_day(spark, os.path.join(data_dir, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<occurred_on:string,boro:string,delay_text:string>" in scan


def test_rankings_limit_before_the_shuffle(spark, data_dir):
    plan = plan_text(reasons.top_reasons_day(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan


SINGLE_SCAN_JOBS = [
    boro.boro_delay_all_grains, boro.boro_report_lines_day, reasons.split_day, reasons.top_reasons_all_grains,
    reasons.slot_report_lines_week, vendors.vendor_rank_legacy_week, vendors.vendor_report_lines_day,
    feeds.json_to_records, ingest.ingest_counts,
]


@pytest.mark.parametrize("job", SINGLE_SCAN_JOBS, ids=lambda j: j.__name__)
def test_branches_share_one_scan(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    plan = plan_text(df)
    final = plan[plan.find("Final Plan"):plan.find("Initial Plan")] if "Initial Plan" in plan else plan
    assert final.count("FileScan") == 1, final
