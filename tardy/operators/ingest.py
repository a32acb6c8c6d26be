"""Ingest: raw report fields to the ``incidents`` table.

Each report's free-text delay is cleaned into minutes, the 300-minute gate is
applied, and the event time is parsed as UTC. Every input row gets a status,
the first check it fails (``no_delay``, ``over_limit``, ``bad_time``) or
``ok``, so one scan feeds the incidents table, the quarantine and the counts.
All of it is a single map-only stage: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.functions.delay import with_delay_minutes
from tardy.functions.time import parse_event_time
from tardy.operators.barrier import evaluate_once
from tardy.schemas import BORO_POS, DELAY_POS, REASON_POS, TIME_POS, VENDOR_POS

# Reports whose cleaned delay exceeds this many minutes are rejected.
MAX_DELAY_MIN = 300

OK = "ok"
NO_DELAY = "no_delay"
OVER_LIMIT = "over_limit"
BAD_TIME = "bad_time"
MALFORMED = "malformed"

INCIDENT_COLUMNS = ["occurred_on", "boro", "reason", "vendor", "delay_min"]


def report_fields(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pick the used fields of a 21-field report row by position.

    Returns ``reason, time_text, boro, vendor, delay_text`` (plus ``keep``
    columns); nulls stay null here and are read as '' by ``check_reports``.
    """
    cols = raw.columns
    return raw.select(
        *[F.col(c) for c in keep],
        F.col(cols[REASON_POS]).alias("reason"),
        F.col(cols[TIME_POS]).alias("time_text"),
        F.col(cols[BORO_POS]).alias("boro"),
        F.col(cols[VENDOR_POS]).alias("vendor"),
        F.col(cols[DELAY_POS]).alias("delay_text"),
    )


def check_reports(fields: DataFrame, max_delay: int = MAX_DELAY_MIN,
                  shape_ok: Column | None = None) -> DataFrame:
    """Add ``delay_min``, ``occurred_on`` and ``status`` to report fields.

    Checks run in order: the row must have its fields (``malformed``, only
    when ``shape_ok`` is given), the delay must clean to a number
    (``no_delay``), be at most ``max_delay`` (``over_limit``), and the time
    must be an exact ISO time on a real calendar date (``bad_time``). Text
    fields become '' when null and are otherwise kept byte for byte.
    """
    checked = with_delay_minutes(fields, "delay_text", "delay_min").withColumn(
        "occurred_on", parse_event_time(F.col("time_text"))
    )
    checks = [] if shape_ok is None else [(~shape_ok, MALFORMED)]
    checks += [
        (F.col("delay_min").isNull(), NO_DELAY),
        (F.col("delay_min") > F.lit(max_delay), OVER_LIMIT),
        (F.col("occurred_on").isNull(), BAD_TIME),
    ]
    status = F.when(checks[0][0], F.lit(checks[0][1]))
    for cond, name in checks[1:]:
        status = status.when(cond, F.lit(name))
    status = status.otherwise(F.lit(OK))
    return evaluate_once(
        checked
        .withColumn("status", status)
        .withColumn("reason", F.coalesce(F.col("reason"), F.lit("")))
        .withColumn("boro", F.coalesce(F.col("boro"), F.lit("")))
        .withColumn("vendor", F.coalesce(F.col("vendor"), F.lit(""))),
        ["delay_min", "occurred_on", "status"],
    )


def accepted(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows that passed every check, as incidents (plus ``keep`` columns)."""
    return checked.where(F.col("status") == F.lit(OK)).select(*keep, *INCIDENT_COLUMNS)


def rejected(checked: DataFrame) -> DataFrame:
    """Rows that failed a check, with the failed check in ``status``."""
    return checked.where(F.col("status") != F.lit(OK))


def incidents(raw: DataFrame, max_delay: int = MAX_DELAY_MIN) -> DataFrame:
    """Clean a raw 21-field report table into incidents.

    One output row per accepted input row; repeated rows stay repeated.
    Columns: ``occurred_on TIMESTAMP, boro, reason, vendor STRING, delay_min INT``.
    """
    return accepted(check_reports(report_fields(raw), max_delay))


def _count_status(name: str) -> Column:
    return F.count_if(F.col("status") == F.lit(name)).alias(name)


def status_counts(checked: DataFrame) -> DataFrame:
    """One row: ``total, no_delay, over_limit, bad_time, accepted``.

    A single global aggregate; each task pre-counts its rows, so only one
    small row per task reaches the final step.
    """
    return checked.agg(
        F.count(F.lit(1)).alias("total"),
        _count_status(NO_DELAY),
        _count_status(OVER_LIMIT),
        _count_status(BAD_TIME),
        F.count_if(F.col("status") == F.lit(OK)).alias("accepted"),
    )


def write_ingest(checked: DataFrame, out_dir: str, mode: str = "errorifexists") -> dict[str, int]:
    """Write checked rows once, split by status, and return the counts.

    ``<out_dir>/status=ok`` is the incidents table and the other ``status=``
    folders are the quarantine, each row tagged with its failed check. The
    counts are read back from the written table, so the input is scanned once.
    """
    checked.write.mode(mode).partitionBy("status").parquet(out_dir)
    spark = checked.sparkSession
    rows = spark.read.parquet(out_dir).groupBy("status").count().collect()
    counts = {r["status"]: r["count"] for r in rows}
    counts["total"] = sum(counts.values())
    return counts
