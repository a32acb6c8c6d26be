"""A small hand-checked report export, written as a bus_reports table.

The rows are made up for the tests; each field sits at its export position.
"""

from __future__ import annotations

import os

from tardy.schemas import REPORT_FIELDS

ROWS = [
    ("Heavy Traffic", "2015-09-02T05:00:00.000", "Bronx", "A", "10 min"),
    ("Heavy Traffic", "2015-09-02T05:01:00.000", "Bronx", "A", "31"),
    ("Mechanical Problem", "2015-09-02T07:00:00.000", "Queens", "B", "30 MINS"),
    ("Flat Tire", "2015-09-02T07:10:00.000", "Queens", "C", "1 hr"),
    ("Other", "2015-09-02T07:20:00.000", "", "D", "10-15"),
    ("Heavy Traffic", "2015-09-02T07:30:00.000", "Bronx", "A", "0"),
    ("Accident", "2015-09-02T07:40:00.000", "Bronx", "E", "6 hours"),
    ("Other", "2015-09-02T11:59:00.000", "Bronx", "E", "20"),
    ("Other", "2015-09-02T12:00:00.000", "Queens", "F", "15"),
    ("Accident", "2015-09-02T12:01:00.000", "Queens", "", "5 hours"),
    ("Heavy Traffic", "2015-09-03T08:00:00.000", "Bronx", "A", "45min-1hr"),
    ("", "2015-09-03T09:00:00.000", "Bronx", "B", "7"),
    ("Other", "2015-09-03T13:00:00.000", "Bronx", "B", ""),
    ("Mechanical Problem", "2015-10-01T19:00:00.000", "Queens", "B", "1/2 hour"),
]


def write_fixture(spark, folder: str) -> str:
    """Write the rows as ``<folder>/bus_reports.parquet`` (21 string columns); returns ``folder``."""
    full = []
    for i, (reason, ts, boro, vendor, delay) in enumerate(ROWS):
        rec = [f"f{j}" for j in range(21)]
        rec[0], rec[1] = "2015-2016", str(1000 + i)
        rec[5], rec[7], rec[9], rec[10], rec[11] = reason, ts, boro, vendor, delay
        full.append(tuple(rec))
    schema = ", ".join(f"{n} string" for n in REPORT_FIELDS)
    spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "bus_reports.parquet"))
    return folder
