"""Open windows between micro-batches: late messages, restarts, bounded state, all reports from one read."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from tardy.operators.partials import REPORTS
from tardy.plans import live
from tardy.plans.reference_sql import reference_sql
from tardy.schemas import FEED_MESSAGE
from tardy.streaming import runner
from tardy.streaming.replay import stage_in_arrival_order
from tardy.streaming.windows import OpenWindows, message_counts

from .compare import duckdb_rows


def feed(spark, values, topic="delays.reason"):
    """Feed messages made up for the test."""
    return spark.createDataFrame([(i, topic, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)], FEED_MESSAGE)


def test_late_messages_count_one_by_one_and_state_stays_bounded(spark, scratch_dir):
    windows = OpenWindows(scratch_dir, [("query2", "day"), ("query2", "week")])
    for batch in range(12):
        day = dt.date(2024, 1, 4) + dt.timedelta(days=batch)  # from a Thursday on
        late = ["Flat Tire;2024-01-04T06:00:00"] * 5 if batch else []
        found = windows.advance(feed(spark, [f"Flat Tire;{day}T07:00:00", "cut short", *late]), batch)
        closed = {(r.grain, r.window_start): r.reports for r in found.where("closed").collect()}
        # the second batch still finds the first day open; its week also takes what comes later
        expected = {} if not batch else {("day", day - dt.timedelta(days=1)): 6 if batch == 1 else 1}
        assert closed == expected | ({("week", dt.date(2024, 1, 4)): 7 + 7 * 5} if batch == 7 else {})
    late = {r["grain"]: r["late"] for r in message_counts(spark, scratch_dir)}
    assert late == {"day": 10 * 5, "week": 4 * 5}
    assert {r["rejected"] for r in message_counts(spark, scratch_dir)} == {12}
    assert sorted(os.listdir(os.path.join(scratch_dir, "state"))) == ["slot=0", "slot=1"]


def test_a_batch_that_runs_again_changes_nothing(spark, scratch_dir):
    windows = OpenWindows(scratch_dir, [("query2", "day")])
    first, second = feed(spark, ["A;2024-01-01T06:00:00"]), feed(spark, ["A;2024-01-01T07:00:00", "A;2024-01-02T07:00:00"])
    windows.advance(first, 0)
    once = sorted(map(str, windows.advance(second, 1).collect()))
    assert sorted(map(str, windows.advance(second, 1).collect())) == once
    assert message_counts(spark, scratch_dir) == [{"query": "query2", "grain": "day", "messages": 3, "rejected": 0, "late": 0}]


def expected_lines(tables, query, grain):
    """Report lines written from the rows of an independent statement."""
    name = {"query1": "boro_delay", "query2": "top_reasons", "query3": "vendor_rank"}[query]
    windows = defaultdict(list)
    for row in duckdb_rows(tables, reference_sql(f"stream_{name}_{grain}")):
        windows[row[0]].append(row[1:])
    for start, rows in windows.items():
        rows.sort()
        if query == "query1":
            yield start, f"{start}; [{', '.join(f'({b},{m!r})' for b, m in rows)}]"
        elif query == "query2":
            slots = [(s, ", ".join(f"{r[2]}={r[3]}" for r in rows if r[0] == s)) for s in sorted({r[0] for r in rows})]
            yield start, f"{start}; [{', '.join(f'({s},{{{x}}})' for s, x in slots)}]"
        else:
            yield start, f"{start}; ({' ,'.join(f'{v}, {s!r}' for _, v, s in rows)})"


def test_reports_after_a_stop_and_text_files(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    whole, part, out = (os.path.join(scratch_dir, n) for n in ("feed", "part", "out"))
    stage_in_arrival_order(spark, f"{tables}/feed_messages.parquet", whole, chunks=3)
    files = sorted((f for f in os.listdir(whole) if f.endswith(".parquet")), key=lambda f: os.path.getmtime(os.path.join(whole, f)))
    os.makedirs(part)
    for name in files:  # the job stops after every file
        os.link(os.path.join(whole, name), os.path.join(part, name))
        counts = runner.run_to_end(spark, "reports", "day", "file", part, out, out + "-progress")
    rows = runner.read_result(spark, "reports", out)
    assert rows.count() == rows.select("query", "grain", "window_start").distinct().count()
    assert {(r["query"], r["grain"]) for r in counts} == set(REPORTS)
    assert sum(r["messages"] for r in counts if r["grain"] == "day") > 0
    text = spark.read.text(f"{out}/_text")
    assert text.count() == rows.count()
    assert text.where(~F.col("value").rlike("; [0-9]+$")).count() == 0
    assert rows.where("year(window_start) > 3000").count() == 0


def test_messages_before_the_start_position_are_left_out(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    middle = spark.read.parquet(f"{tables}/feed_messages.parquet").agg(F.percentile_approx("publish_time", 0.5).cast("string")).first()[0]
    rows = live.stream_reports(spark, tables, since=middle.replace(" ", "T"))
    assert 0 < rows.count() < live.stream_reports(spark, tables).count()
    assert rows.agg(F.min("newest_arrival").cast("string")).first()[0] >= middle
