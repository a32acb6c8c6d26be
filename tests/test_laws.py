"""Laws between jobs: each result explodes into, or adds up to, another."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tardy.plans import boro, feeds, ingest, reasons

FOLDERS = ["sf0.01", "odd"]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_explodes_to_top_reasons(spark, data_dir, folder):
    t = os.path.join(data_dir, folder)
    for split, top in ((reasons.split_day, reasons.top_reasons_day), (reasons.split_week, reasons.top_reasons_week)):
        s = split(spark, t)
        exploded = s.select("window_start", F.lit("AM : 5:00-11:59").alias("slot"),
                            F.posexplode("am").alias("p", "e")).unionByName(
            s.select("window_start", F.lit("PM : 12:00-19:00").alias("slot"), F.posexplode("pm").alias("p", "e")))
        got = exploded.select("window_start", "slot", (F.col("p") + 1).alias("rank"), "e.reason", "e.n")
        assert rows(got) == rows(top(spark, t))


@pytest.mark.parametrize("folder", FOLDERS)
def test_count_map_explodes_to_counts(spark, data_dir, folder):
    t = os.path.join(data_dir, folder)
    m = reasons.reason_count_map_day(spark, t).select("window_start", "slot", F.explode("counts").alias("reason", "n"))
    assert rows(m) == rows(reasons.reason_counts_day(spark, t))


@pytest.mark.parametrize("folder", FOLDERS)
def test_all_grains_equal_single_grains(spark, data_dir, folder):
    t = os.path.join(data_dir, folder)
    allg = boro.boro_delay_all_grains(spark, t)
    for g, f in (("day", boro.boro_delay_day), ("week", boro.boro_delay_week), ("month", boro.boro_delay_month)):
        a = [(w, b, round(v, 9)) for _, w, b, v in rows(allg.where(F.col("grain") == g))]
        b = [(w, bb, round(v, 9)) for w, bb, v in rows(f(spark, t))]
        assert a == b
    r = reasons.top_reasons_all_grains(spark, t)
    assert rows(r.where("grain = 'week'").drop("grain")) == rows(reasons.top_reasons_week(spark, t))


@pytest.mark.parametrize("folder", FOLDERS)
def test_counts_add_up(spark, data_dir, folder):
    t = os.path.join(data_dir, folder)
    c = ingest.ingest_counts(spark, t).first()
    assert c.total == c.no_delay + c.over_limit + c.bad_time + c.accepted
    assert c.accepted == ingest.ingest_reports(spark, t).count()
    for r in feeds.feed_reject_counts(spark, t).collect():
        assert r.total == r.ok + r.bad_shape + r.bad_time + r.bad_delay


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_round_trip(spark, data_dir, folder):
    t = os.path.join(data_dir, folder)
    back = feeds.json_to_records(spark, t)
    decoded = feeds.decode_feed_messages(spark, t).where("ok").drop("topic", "ok")
    parsed = back.where("parsed").drop("parsed")
    assert rows(parsed) == rows(decoded)
    raw_count = spark.read.parquet(os.path.join(t, "feed_messages.parquet")).count()
    assert back.where("not parsed").count() == raw_count
    assert back.where("not parsed and (occurred_on is not null or boro is not null)").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_feeds(spark, data_dir, folder):
    t = os.path.join(data_dir, folder)
    pub = feeds.publish_query_feeds(spark, t)
    n = ingest.ingest_reports(spark, t).count()
    per_topic = {r.topic: (r.c, r.lo, r.hi) for r in pub.groupBy("topic").agg(
        F.count("*").alias("c"), F.min("seq").alias("lo"), F.max("seq").alias("hi")).collect()}
    assert per_topic == {tp: (n + 1, 1, n + 1) for tp in ("delays.boro", "delays.reason", "delays.vendor")}
    last = pub.where(F.col("seq") == n + 1).where("topic = 'delays.reason'").first().value
    assert last == "Poison;3020-09-30T07:42:00.000"


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("grain", ["day", "week"])
def test_live_split_explodes_to_live_top_reasons(spark, data_dir, folder, grain):
    from tardy.plans import live

    t = os.path.join(data_dir, folder)
    s = live.run_feed_query(spark, t, "split", grain)
    exploded = s.select("window_start", F.lit("AM : 5:00-11:59").alias("slot"),
                        F.posexplode("am").alias("p", "e")).unionByName(
        s.select("window_start", F.lit("PM : 12:00-19:00").alias("slot"), F.posexplode("pm").alias("p", "e")))
    got = exploded.select("window_start", "slot", (F.col("p") + 1).cast("int").alias("rank"), "e.reason", "e.n")
    assert rows(got) == rows(live.run_feed_query(spark, t, "top_reasons", grain))
