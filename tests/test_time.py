"""Event-time parsing, slots and window edges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tardy.functions.time import AM_SLOT, PM_SLOT, parse_event_time, time_slot, window_start


def test_parse_event_time(spark):
    cases = {
        "2022-02-28T07:00:00": dt.datetime(2022, 2, 28, 7),
        "2022-02-28T07:00:00.5": dt.datetime(2022, 2, 28, 7, 0, 0, 500000),
        "2022-02-28T07:00:00.123456789": dt.datetime(2022, 2, 28, 7, 0, 0, 123456),
        "2022-02-30T07:00:00.000": None,
        "2022-02-28T24:00:00.000": None,
        "09/14/2022 07:12 AM": None,
        " 2022-02-28T07:00:00": None,
        "2022-02-28 07:00:00": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_event_time(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_slot_edges(spark):
    cases = {
        "05:00:00": None, "05:00:00.001": AM_SLOT, "05:00:01": AM_SLOT, "11:58:59": AM_SLOT,
        "11:59:00": None, "12:00:00": None, "12:00:01": PM_SLOT, "18:59:59": PM_SLOT, "19:00:00": None,
        "03:00:00": None, "23:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string").select(
        "t", F.to_timestamp(F.concat(F.lit("2015-09-02 "), F.col("t"))).alias("ts"))
    got = {r.t: r.slot for r in df.select("t", time_slot(F.col("ts")).alias("slot")).collect()}
    assert got == cases


def test_window_edges(spark):
    rows = [
        ("2015-09-02 23:59:59", "week", dt.date(2015, 8, 27)),
        ("2015-09-03 00:00:00", "week", dt.date(2015, 9, 3)),
        ("2016-02-29 23:59:59.500", "month", dt.date(2016, 2, 1)),
        ("2016-03-01 00:00:00", "month", dt.date(2016, 3, 1)),
        ("2016-03-01 00:00:00", "day", dt.date(2016, 3, 1)),
        ("1969-12-31 23:00:00", "week", dt.date(1969, 12, 25)),
    ]
    for text, grain, want in rows:
        df = spark.createDataFrame([(text,)], "t string").select(F.to_timestamp("t").alias("ts"))
        assert df.select(window_start(F.col("ts"), grain).alias("w")).first().w == want, (text, grain)
