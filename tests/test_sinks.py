"""Writers: ordered report files, folders per grain, and the one-pass ingest."""

from __future__ import annotations

import os

from tardy.operators.ingest import write_ingest
from tardy.plans import boro, ingest
from tardy.sources.sinks import write_by_grain, write_report


def test_report_file_is_one_ordered_file(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch_dir, "query1", "week")
    write_report(boro.boro_report_lines_week(spark, tables), out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    lines = open(os.path.join(out, parts[0])).read().splitlines()
    days = [line.split(";")[0] for line in lines]
    assert days == sorted(days) and len(days) == boro.boro_delay_week(spark, tables).select("window_start").distinct().count()
    assert all(line.count("; ") >= 2 for line in lines)
    write_report(boro.boro_report_lines_week(spark, tables), out)
    assert len([p for p in os.listdir(out) if p.startswith("part-")]) == 1


def test_folders_per_grain(spark, data_dir, scratch_dir):
    out = os.path.join(scratch_dir, "q1")
    write_by_grain(boro.boro_delay_all_grains(spark, os.path.join(data_dir, "sf0.001")), out)
    assert sorted(p for p in os.listdir(out) if p.startswith("grain=")) == ["grain=day", "grain=month", "grain=week"]


def test_ingest_writes_incidents_and_quarantine_once(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "odd")
    counts = write_ingest(ingest.checked_reports(spark, tables), os.path.join(scratch_dir, "ingest"))
    want = ingest.ingest_counts(spark, tables).first()
    assert counts["total"] == want.total and counts.get("ok", 0) == want.accepted
    assert counts.get("no_delay", 0) == want.no_delay and counts.get("bad_time", 0) == want.bad_time


def test_publish_to_files_gives_one_folder_per_topic(spark, data_dir, scratch_dir):
    from tardy.plans import feeds
    from tardy.sources.sinks import publish

    out = os.path.join(scratch_dir, "topics")
    publish(feeds.publish_query_feeds(spark, os.path.join(data_dir, "sf0.001")), "file", out)
    assert sorted(p for p in os.listdir(out) if p.startswith("topic=")) == [
        "topic=delays.boro", "topic=delays.reason", "topic=delays.vendor"]
