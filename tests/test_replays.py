"""Replayed exports: order, due times and published feeds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tardy.plans.lines import ingest_report_lines
from tardy.plans.replays import replay_exports
from tardy.sources import feeds
from tardy.sources.sinks import publish


def test_due_times_follow_the_latest_event_time(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    lines = sorted(ingest_report_lines(spark, tables).withColumn("t", F.unix_millis("occurred_on")).collect(), key=lambda r: (r.file_name, r.line_no))
    expected, reached = [], lines[0].t
    for line in lines:
        reached = max(reached, line.t)
        expected.append((reached - lines[0].t) // 4)
    rows = replay_exports(spark, tables, speed=4).collect()
    for topic in feeds.TOPICS:
        own = sorted((r.seq, r.send_ms, r.value) for r in rows if r.topic == topic)
        assert [seq for seq, _, _ in own] == list(range(1, len(lines) + 2))
        assert [due for _, due, _ in own] == [*expected, expected[-1]]
        assert own[-1][2] == feeds.end_marker_payload(topic)
        reason = feeds.TOPIC_FIELDS[topic].index("reason") if "reason" in feeds.TOPIC_FIELDS[topic] else None
        assert reason is None or [v.split(";")[reason] for _, _, v in own[:-1]] == [r.reason.split(";")[0] for r in lines]


def test_no_lines_leave_the_end_markers(spark, data_dir, scratch_dir):
    spark.read.parquet(f"{data_dir}/sf0.001/report_lines.parquet").limit(0).write.parquet(f"{scratch_dir}/report_lines.parquet")
    assert sorted((r.topic, r.seq, r.send_ms) for r in replay_exports(spark, scratch_dir).collect()) == [(t, 1, 0) for t in feeds.TOPICS]


def test_files_of_a_topic_land_in_order(spark, scratch_dir):
    rows = [(t, k, f"message {k}") for t in ("a", "b") for k in range(1, 31)]
    publish(spark.createDataFrame(rows, "topic string, seq bigint, value string"), "file", scratch_dir, rows_per_write=7)
    for topic in ("a", "b"):
        folder = os.path.join(scratch_dir, f"topic={topic}")
        files = sorted((f for f in os.listdir(folder) if f.endswith(".parquet")), key=lambda f: os.stat(os.path.join(folder, f)).st_mtime_ns)
        assert len(files) == 5
        landed = [r.message_id for f in files for r in spark.read.parquet(os.path.join(folder, f)).collect()]
        assert landed == list(range(1, 31))
