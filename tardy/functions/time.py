"""Event-time parsing, time-of-day slots and tumbling window starts.

All functions assume the session time zone is UTC (see ``tardy.session.prepare``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone-less ISO event time: date, 'T', time, optional fraction of 1 to 9 digits.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]"

# Time-of-day slot labels and their exclusive bounds, as (label, start, end) in
# seconds after midnight UTC.
AM_SLOT = "AM : 5:00-11:59"
PM_SLOT = "PM : 12:00-19:00"
SLOTS = ((AM_SLOT, 5 * 3600, 11 * 3600 + 59 * 60), (PM_SLOT, 12 * 3600, 19 * 3600))

GRAINS = ("day", "week", "month")
MICROS_PER_DAY = 86_400_000_000

# Event time of the marker that closes a finite feed.
END_MARKER_TIME = "3020-09-30T07:42:00.000"


def parse_event_time(text: Column) -> Column:
    """UTC timestamp for exact ``yyyy-MM-ddTHH:mm:ss[.f{1,9}]`` text, else null.

    The regular expression rejects any other shape (blanks, other separators,
    spaces); ``try_to_timestamp`` then rejects impossible dates and times such
    as February 30 or 24:00. Fractions beyond microseconds are truncated.
    """
    parsed = F.try_to_timestamp(text, F.lit(ISO_TIME_FORMAT))
    return F.when(text.rlike(ISO_TIME_PATTERN), parsed)


def time_slot(ts: Column, slots=SLOTS) -> Column:
    """Label of the slot whose open interval holds the UTC time of day, else null.

    Bounds are exclusive, and fractions of a second count: 05:00:00 is in no
    slot, 05:00:00.001 is in the morning one.
    """
    tod = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    expr = None
    for label, start, end in slots:
        cond = (tod > F.lit(start * 1_000_000)) & (tod < F.lit(end * 1_000_000))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def window_start(ts: Column, grain: str) -> Column:
    """First date of the tumbling window holding ``ts``.

    ``day`` is the UTC calendar day; ``week`` is a 7-day window aligned to
    1970-01-01, so weeks start on Thursday; ``month`` is the UTC calendar month.
    """
    return window_start_of_date(F.to_date(ts), grain)


def window_start_of_date(d: Column, grain: str) -> Column:
    """First date of the window holding date ``d`` (see ``window_start``)."""
    if grain == "day":
        return d
    if grain == "week":
        return F.date_sub(d, F.pmod(F.unix_date(d), F.lit(7)).cast("int"))
    if grain == "month":
        return F.trunc(d, "month")
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def window_end(start: Column, grain: str) -> Column:
    """Exclusive end, as a UTC timestamp, of the window starting on date ``start``."""
    if grain == "day":
        end = F.date_add(start, 1)
    elif grain == "week":
        end = F.date_add(start, 7)
    elif grain == "month":
        end = F.add_months(start, 1)
    else:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    return F.to_timestamp(end)

