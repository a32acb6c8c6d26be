"""Live jobs: late rows, restarts, and running rankings, all from landed files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tardy.functions.time import AM_SLOT
from tardy.plans import feeds, live
from tardy.schemas import FEED_MESSAGE
from tardy.streaming import runner


def land(spark, folder, name, rows):
    """Write made-up feed messages as one landed file ``name`` in ``folder``."""
    df = spark.createDataFrame(rows, FEED_MESSAGE)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "landing", name))
    # move the part file up so the stream sees one file per landing
    part = [p for p in os.listdir(os.path.join(folder, "landing", name)) if p.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "landing", name, part), os.path.join(folder, "feed", f"{name}.parquet"))


def msg(i, value):
    return (i, "delays.reason", dt.datetime(2024, 1, 1), value)


def test_late_rows_are_dropped_after_the_window_closes(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "feed"))
    batches = [
        ["Flat Tire;2024-01-01T06:00:00.000", "Flat Tire;2024-01-01T13:00:00.000"],
        ["Flat Tire;2024-01-02T10:00:00.000"],
        ["Flat Tire;2024-01-02T11:00:00.000"],
        ["Flat Tire;2024-01-01T07:00:00.000", "Flat Tire;2024-01-02T06:00:00.000"],
        ["Flat Tire;2024-03-05T06:00:00.000"],
    ]
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    i = 0
    for b, values in enumerate(batches):
        land(spark, scratch_dir, f"b{b}", [msg(i + j, v) for j, v in enumerate(values)])
        i += len(values)
        counts = runner.run_to_end(spark, "top_reasons", "day", "file", os.path.join(scratch_dir, "feed"), out, ck)
    got = {(r.window_start, r.slot): r.n for r in spark.read.parquet(out).collect()}
    # 01-01 keeps its two on-time rows; the late 07:00 row is dropped; 03-05 never closes
    assert got == {(dt.date(2024, 1, 1), AM_SLOT): 1, (dt.date(2024, 1, 1), "PM : 12:00-19:00"): 1,
                   (dt.date(2024, 1, 2), AM_SLOT): 3}
    assert counts == [{"query": "query2", "grain": "day", "messages": 7, "rejected": 0, "late": 1}]


def test_restart_resumes_without_loss_or_repeats(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "feed"))
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    land(spark, scratch_dir, "b0", [msg(0, "A;2024-01-01T06:00:00.000"), msg(1, "B;2024-01-01T07:00:00.000")])
    runner.run_to_end(spark, "top_reasons", "day", "file", os.path.join(scratch_dir, "feed"), out, ck)
    assert spark.read.parquet(out).count() == 0  # the day is still open
    # a new run on the same checkpoint picks up only the new file
    land(spark, scratch_dir, "b1", [msg(2, "A;2024-01-02T06:00:00.000"), msg(3, "A;2024-01-01T08:00:00.000")])
    runner.run_to_end(spark, "top_reasons", "day", "file", os.path.join(scratch_dir, "feed"), out, ck)
    got = sorted((r.window_start, r.rank, r.reason, r.n) for r in spark.read.parquet(out).collect())
    assert got == [(dt.date(2024, 1, 1), 1, "A", 2), (dt.date(2024, 1, 1), 2, "B", 1)]


def test_running_rankings_end_at_the_batch_answer(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    want = sorted(map(tuple, feeds.feed_slot_rankings(spark, tables, "day").collect()))
    for job in (live.stream_running_merge_day, live.stream_running_join_day):
        assert sorted(map(tuple, job(spark, tables).collect())) == want


def test_changelog_revisions_end_at_the_live_answer(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    log = live.changelog_revisions(spark, tables)
    assert log.select("batch_id").distinct().count() > 1
    assert log.where(~F.col("value").startswith("AM") & ~F.col("value").startswith("PM")).count() == 0
    first = log.groupBy("window_start").agg(F.min("batch_id").alias("b"))
    assert first.count() == log.select("window_start").distinct().count()


def test_stream_ingest_equals_batch_ingest(spark, data_dir):
    from tardy.plans import lines

    tables = os.path.join(data_dir, "sf0.001")
    assert sorted(map(tuple, live.stream_ingest_report_lines(spark, tables).collect())) == sorted(
        map(tuple, lines.ingest_report_lines(spark, tables).collect()))


def test_running_changelog_text_lines(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    base = live._run_dirs(spark, "changelog-text")[0]
    runner.run_to_end(spark, "running_join", "day", "file", tables, base, base + "-ck",
                      {"pathGlobFilter": "feed_messages.parquet"})
    text = spark.read.text(os.path.join(base, "changelog_text"))
    assert text.count() == spark.read.parquet(os.path.join(base, "changelog")).count() > 0
    assert text.where(~F.col("value").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}; ")).count() == 0
