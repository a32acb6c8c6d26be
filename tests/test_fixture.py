"""End-to-end answers on the hand-checked 14-row export."""

from __future__ import annotations

import datetime as dt

import pytest

from tardy.functions.time import AM_SLOT, PM_SLOT
from tardy.plans import boro, ingest, reasons, vendors
from tests.fixture import write_fixture

D1, D2, D3 = dt.date(2015, 9, 2), dt.date(2015, 9, 3), dt.date(2015, 10, 1)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def test_ingest(spark, tables):
    assert ingest.ingest_reports(spark, tables).count() == 12
    c = ingest.ingest_counts(spark, tables).first().asDict()
    assert c == {"total": 14, "no_delay": 1, "over_limit": 1, "bad_time": 0, "accepted": 12}


def test_boro_means(spark, tables):
    day = {(r.window_start, r.boro): r.avg_delay for r in boro.boro_delay_day(spark, tables).collect()}
    assert day == pytest.approx({(D1, "Bronx"): 61 / 3, (D1, "Queens"): 101.25, (D2, "Bronx"): 30.0,
                                 (D3, "Queens"): 30.0})
    month = {(r.window_start, r.boro): r.avg_delay for r in boro.boro_delay_month(spark, tables).collect()}
    assert month == pytest.approx({(dt.date(2015, 9, 1), "Bronx"): 24.2, (dt.date(2015, 9, 1), "Queens"): 101.25,
                                   (D3, "Queens"): 30.0})
    week = {(r.window_start, r.boro) for r in boro.boro_delay_week(spark, tables).collect()}
    assert week == {(dt.date(2015, 8, 27), "Bronx"), (dt.date(2015, 8, 27), "Queens"), (D2, "Bronx"),
                    (D3, "Queens")}


def test_report_line(spark, tables):
    lines = {r.window_start: r.line for r in boro.boro_report_lines_month(spark, tables).collect()}
    assert lines[dt.date(2015, 9, 1)] == "2015-09-01; [(Bronx,24.2), (Queens,101.25)]"
    lines = {r.window_start: r.line for r in vendors.vendor_report_lines_day(spark, tables).collect()}
    assert lines[D1] == "2015-09-02; (A, 0.9 ,B, 0.5 ,C, 0.4 ,D, 0.2 ,E, 0.2)"


def test_top_reasons(spark, tables):
    got = sorted((r.window_start, r.slot, r.rank, r.reason, r.n) for r in reasons.top_reasons_day(spark, tables).collect())
    assert got == [
        (D1, AM_SLOT, 1, "Heavy Traffic", 2), (D1, AM_SLOT, 2, "Flat Tire", 1),
        (D1, AM_SLOT, 3, "Mechanical Problem", 1), (D1, PM_SLOT, 1, "Accident", 1),
        (D2, AM_SLOT, 1, "Heavy Traffic", 1),
    ]
    split = {r.window_start: (r.am, r.pm) for r in reasons.split_day(spark, tables).collect()}
    assert split[D2][1] is None and [e.reason for e in split[D1][0]] == ["Heavy Traffic", "Flat Tire", "Mechanical Problem"]
    line = {r.window_start: r.line for r in reasons.slot_report_lines_day(spark, tables).collect()}
    assert line[D1] == ("2015-09-02; [(AM : 5:00-11:59,{Heavy Traffic=2, Flat Tire=1, Mechanical Problem=1}), "
                        "(PM : 12:00-19:00,{Accident=1})]")


def test_vendor_rank(spark, tables):
    got = sorted((r.window_start, r.rank, r.vendor, r.score) for r in vendors.vendor_rank_day(spark, tables).collect())
    assert got == [
        (D1, 1, "A", 0.9), (D1, 2, "B", 0.5), (D1, 3, "C", 0.4), (D1, 4, "D", 0.2), (D1, 5, "E", 0.2),
        (D2, 1, "A", 0.6), (D3, 1, "B", 0.5),
    ]
    legacy = {(r.window_start, r.vendor) for r in vendors.vendor_rank_legacy_day(spark, tables).collect()}
    assert (D1, "E") not in legacy and (D1, "D") in legacy
