"""Spelling variants: grouping by case, spaces, punctuation and invisible characters."""

from __future__ import annotations

import os

from tardy.plans.variants import name_variants
from tardy.schemas import REPORT_FIELDS


def write_reports(spark, folder, rows):
    full = []
    for i, (reason, boro, vendor) in enumerate(rows):
        rec = [""] * 21
        rec[0], rec[1], rec[7], rec[11] = "2022-2023", str(i), "2022-09-01T07:00:00.000", "10 min"
        rec[5], rec[9], rec[10] = reason, boro, vendor
        full.append(tuple(rec))
    spark.createDataFrame(full, ", ".join(f"{n} string" for n in REPORT_FIELDS)).write.parquet(
        os.path.join(folder, "bus_reports.parquet"))
    return folder


def test_variants_group_spellings(spark, scratch_dir):
    # made-up names: case, trailing space, no-break space, zero-width space, punctuation
    rows = [
        ("Heavy Traffic", "Bronx", "ACME BUS CO., INC."),
        ("heavy traffic", "BRONX", "Acme Bus Co., Inc."),
        ("Heavy Traffic", "Bronx ", "ACME BUS CO INC"),
        ("Heavy Traffic", "Br​onx", "ACME BUS CO., INC."),
        ("Other", "Queens", "Zeta"),
    ]
    got = {(r.field, r.key): (r.n_spellings, r.reports, [(s.text, s.n) for s in r.spellings])
           for r in name_variants(spark, write_reports(spark, scratch_dir, rows)).collect()}
    assert set(got) == {("boro", "BRONX"), ("reason", "HEAVYTRAFFIC"), ("vendor", "ACMEBUSCOINC")}
    assert got[("boro", "BRONX")][:2] == (4, 4)
    assert got[("vendor", "ACMEBUSCOINC")] == (3, 4, [("ACME BUS CO., INC.", 2), ("ACME BUS CO INC", 1),
                                                      ("Acme Bus Co., Inc.", 1)])
    assert got[("reason", "HEAVYTRAFFIC")][0] == 3


def test_variants_on_real_tables(spark, data_dir):
    df = name_variants(spark, os.path.join(data_dir, "odd"))
    assert df.where("n_spellings < 2").count() == 0
    r = df.orderBy("reports", ascending=False).first()
    assert r.reports == sum(s.n for s in r.spellings)
