"""Lateness of feed messages, against the feed replayed row by row in Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tardy.operators.filters import boro_rows, vendor_rows
from tardy.plans import feeds as plans
from tardy.plans.feeds import decoded_feeds
from tardy.sources import feeds

WEEK_US = 7 * 86_400_000_000
DAY_US = 86_400_000_000


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_late_vendor_ranking(spark, data_dir, tables):
    tables = os.path.join(data_dir, tables)
    ok = decoded_feeds(spark, tables).where(F.col("ok") & (F.col("topic") == feeds.VENDOR_TOPIC))
    rows = vendor_rows(ok).select("message_id", F.unix_micros("occurred_on").alias("t"), "reason", "vendor", "delay_min").collect()
    everything, live, late, newest = defaultdict(dict), defaultdict(dict), defaultdict(int), None
    for r in sorted(rows, key=lambda r: r.message_id):
        week = r.t // WEEK_US
        points = {"Heavy Traffic": 3, "Mechanical Problem": 5}.get(r.reason, 2) * (2 if r.delay_min > 30 else 1)
        everything[week][r.vendor] = everything[week].get(r.vendor, 0) + points
        if newest is not None and (week + 1) * WEEK_US <= newest:
            late[week, r.vendor] += 1
        else:
            live[week][r.vendor] = live[week].get(r.vendor, 0) + points
        newest = max(r.t, newest or r.t)

    def ranks(scores):
        return {v: k for k, v in enumerate(sorted(scores, key=lambda v: (-scores[v], v.encode())), 1)}

    expected = set()
    for week, scores in everything.items():
        if week * 7 > 380_000:  # the end marker's week
            continue
        first, second = ranks(scores), ranks(live[week])
        for v in scores:
            if first[v] <= 5 or second.get(v, 9) <= 5:
                own = live[week].get(v)
                expected.add((week * 7, v, scores[v] / 10, first[v], None if own is None else own / 10, second.get(v), late[week, v]))
    found = plans.late_vendor_rank_week(spark, tables).withColumn("window_start", F.unix_date("window_start"))
    assert {tuple(r) for r in found.collect()} == expected


def test_newest_arrivals_of_closed_days(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    ok = decoded_feeds(spark, tables).where(F.col("ok") & (F.col("topic") == feeds.BORO_TOPIC))
    rows = boro_rows(ok).select(F.unix_micros("occurred_on").alias("t"), "publish_time").collect()
    newest, arrivals = max(r.t for r in rows), {}
    for r in rows:
        day = r.t // DAY_US
        if (day + 1) * DAY_US <= newest:
            arrivals[day] = max(r.publish_time, arrivals.get(day, r.publish_time))
    found = plans.window_latency_day(spark, tables).select(F.unix_date("window_start"), "newest_arrival", "latency_ns").collect()
    assert {r[0]: r[1] for r in found} == arrivals
    assert all(r.latency_ns > 0 for r in found)
