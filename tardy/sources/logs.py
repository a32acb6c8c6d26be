"""Run logs: result files of earlier runs and throughput samples, kept as line tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.schemas import LOG_LINE

# A number inside text: optional '-', digits possibly joined by commas, an
# optional '.' with digits, an optional exponent.
NUMBER_IN_TEXT = r"-?[0-9]+(?:,[0-9]+)*+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# Commas are accepted only as thousands separators: each starts a group of three digits.
THOUSANDS = r"^-?[0-9]+(?:,[0-9]{3})*+(?:[.eE].*)?\z"

# Clock time of a throughput sample.
CLOCK_TIME = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a log line table ``source_file, line_no, line`` with its fixed schema."""
    return spark.read.schema(LOG_LINE).parquet(path)


def trimmed_field(line: Column, i: int) -> Column:
    """Field ``i`` (from 0) of a ``;`` line with surrounding spaces removed; null if absent."""
    return F.trim(F.get(F.split(line, ";", -1), i))


def parse_long(text: Column) -> Column:
    """BIGINT for text that is an optional '-' then digits within 64-bit range, else null."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def parse_iso_date(text: Column) -> Column:
    """DATE for exact ``yyyy-MM-dd`` text on a real calendar day, else null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def clean_metric_number(text: Column) -> Column:
    """DOUBLE from the first number inside free text; misplaced thousands commas give null.

    ``1,234.5`` is 1234.5, ``~1,100/s`` is 1100, ``approx 900`` is 900,
    ``1.2e3`` is 1200; ``12,34``, ``1,0000``, ``NaN`` and text without digits
    are null.
    """
    found = F.regexp_extract(text, NUMBER_IN_TEXT, 0)
    valid = (found != F.lit("")) & (~found.contains(",") | found.rlike(THOUSANDS))
    return F.when(valid, F.regexp_replace(found, ",", "").try_cast("double"))


def time_of_day_seconds(text: Column) -> Column:
    """Seconds after midnight of ``HH:mm:ss`` text (one pair of surrounding quotes removed)."""
    unquoted = F.regexp_replace(text, '^"(.*)"$', "$1")
    shaped = unquoted.rlike(CLOCK_TIME)
    h = F.when(shaped, F.regexp_extract(unquoted, CLOCK_TIME, 1).cast("int"))
    mi = F.when(shaped, F.regexp_extract(unquoted, CLOCK_TIME, 2).cast("int"))
    s = F.when(shaped, F.regexp_extract(unquoted, CLOCK_TIME, 3).cast("int"))
    return F.when(shaped & (h < 24) & (mi < 60) & (s < 60), h * 3600 + mi * 60 + s)
