"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` beside the jobs is a plain statement over the input tables,
registered as views under their table names. Statements over cleaned reports
use the CTEs of ``checked_reports.sql`` (``checked_status``, ``incidents``,
``slot_incidents``, ``vendor_incidents``), which are prepended here. They are
used to test the Spark jobs against an independent formulation.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_REPORT_CTES = re.compile(r"\b(checked_reports|checked_status|incidents|slot_incidents|vendor_incidents)\b")
_FEED_CTES = re.compile(r"\b(feed_decoded|feed_ok)\b")


# Default input of the report cleaning CTEs: the report export table.
REPORTS_SOURCE = """SELECT NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no, true AS shape_ok,
       reason, occurred_on AS time_text, boro, vendor, delay_text
FROM bus_reports"""

_SOURCE_MARK = "-- report_source:"


def reference_sql(name: str) -> str:
    """The full reference statement for job ``name``.

    A statement may name another input for the cleaning CTEs in a leading
    ``-- report_source: <file>`` line; by default they read ``bus_reports``.
    """
    body = (_HERE / f"{name}.sql").read_text()
    parts = []
    source = REPORTS_SOURCE
    if body.startswith(_SOURCE_MARK):
        first, body = body.split("\n", 1)
        source = (_HERE / first[len(_SOURCE_MARK):].strip()).read_text().strip()
    if _REPORT_CTES.search(body):
        parts.append("WITH report_source AS (\n" + source + "\n),\n" + (_HERE / "checked_reports.sql").read_text())
    if _FEED_CTES.search(body):
        feed = (_HERE / "decoded_feeds.sql").read_text()
        parts.append(("WITH " if not parts else ",\n") + feed)
    if parts and body.lstrip()[:5].upper() == "WITH ":
        body = ",\n" + body.lstrip()[5:]
    return "\n".join(parts) + "\n" + body


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    helpers = {"checked_reports", "decoded_feeds", "legacy_line_source"}
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in helpers)
