"""Newest versions of reports, repeated breakdowns and feed delivery, against plain Python over the same rows."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from tardy.plans import feeds, merging
from tardy.schemas import REPORT_FIELDS

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?")


def moment(text):
    if not ISO.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text[:26])
    except ValueError:
        return None


def versions(spark, tables):
    for row in spark.read.parquet(f"{tables}/bus_reports.parquet").collect():
        yield tuple(v or "" for v in row)
    for row in spark.read.parquet(f"{tables}/report_lines.parquet").where("line_no <> 1").collect():
        line = row.line.removesuffix("\r")
        fields = next(csv.reader([line], delimiter=";"), []) if "\n" not in line else []
        if len(fields) == 21 and line.count('"') % 2 == 0:
            yield tuple(fields)


def newest(spark, tables):
    best = {}
    for v in versions(spark, tables):
        updated = moment(v[REPORT_FIELDS.index("updated_on")])
        key = (updated is not None, updated or dt.datetime.min, [x.encode() for x in v])
        if v[1] and (v[1] not in best or key > best[v[1]][0]):
            best[v[1]] = key, v
    return {v for _, v in best.values()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_newest_versions_and_their_breakdowns(spark, data_dir, scratch_dir, tables):
    tables = os.path.join(data_dir, tables)
    expected = newest(spark, tables)
    assert {tuple(r) for r in merging.merge_exports(spark, tables, scratch_dir).collect()} == expected
    buses = defaultdict(list)
    for v in expected:
        r = dict(zip(REPORT_FIELDS, v, strict=True))
        if r["breakdown_or_late"] == "Breakdown" and r["vendor"] and r["bus_no"] and moment(r["occurred_on"]):
            buses[r["vendor"], r["bus_no"]].append(moment(r["occurred_on"]))
    repeated = {
        (*bus, len(t), min(t), max(t), min((b - a) // dt.timedelta(seconds=1) for a, b in zip(sorted(t), sorted(t)[1:], strict=False)))
        for bus, t in buses.items() if len(t) > 1
    }
    assert {tuple(r) for r in merging.repeat_breakdowns(spark, tables).collect()} == repeated


def test_an_export_added_twice_changes_nothing(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "odd")
    once = sorted(map(str, merging.merge_exports(spark, tables, scratch_dir).collect()))
    assert sorted(map(str, merging.merge_exports(spark, tables, scratch_dir).collect())) == once


def test_delivery_and_missing_copies(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    sent = Counter((r.topic, r.value) for r in feeds.publish_query_feeds(spark, tables).collect())
    received = Counter((r.topic, r.value) for r in spark.read.parquet(f"{tables}/feed_messages.parquet").collect())
    different = feeds.check_feed_delivery(spark, tables, scratch_dir)
    assert {tuple(r) for r in different.collect()} == {(*k, sent[k], received[k]) for k in sent | received if sent[k] != received[k]}
    assert Counter((r.topic, r.value) for r in spark.read.parquet(scratch_dir).collect()) == sent - received
    totals = {r.topic: r.surplus - r.lost for r in feeds.delivery_totals(different).collect()}
    assert sum(totals.values()) == received.total() - sent.total()
