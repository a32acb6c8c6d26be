"""Text rendering of results: numbers and the historical report layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most significant digits Spark writes for a double.
MAX_DIGITS = 18

# Spark's text of a non-negative double: integer digits, fraction digits, optional exponent.
_DOUBLE_TEXT = r"^([0-9]+)\.?([0-9]*)(?:E(-?[0-9]+))?$"


def _significant(x: Column) -> tuple[Column, Column]:
    """Significant digits (no leading or trailing zeros) and the power of ten of the first one."""
    s = F.abs(x).cast("string")
    int_digits = F.regexp_extract(s, _DOUBLE_TEXT, 1)
    frac_digits = F.regexp_extract(s, _DOUBLE_TEXT, 2)
    exp = F.coalesce(F.nullif(F.regexp_extract(s, _DOUBLE_TEXT, 3), F.lit("")).cast("int"), F.lit(0))
    all_digits = F.concat(int_digits, frac_digits)
    lead = F.length(F.regexp_extract(all_digits, "^0*", 0))
    digits = F.regexp_replace(F.substr(all_digits, lead + 1), "0+$", "")
    digits = F.when(digits == F.lit(""), F.lit("0")).otherwise(digits)  # zero
    first_power = F.length(int_digits) - 1 - lead + exp
    return digits, first_power


def with_plain_double(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: the shortest decimal text that reads back as the double ``col``, in plain notation.

    Spark's own text of a double reads back exactly but may use E notation
    and, on some Java versions, more digits than needed. Its digits are cut to
    the fewest significant digits (rounded half up) that still read back as
    the same double, then written positionally with at least one fraction
    digit: ``30.0``, ``20.333333333333332``, ``100000000.0``, ``0.00012``.
    Each step is its own projection, so every step stays small generated code.
    """
    x = F.col(col)
    digits, first_power = _significant(x)
    staged = df.withColumns({"_pd_digits": digits, "_pd_power": first_power})
    d, p = F.col("_pd_digits"), F.col("_pd_power")

    def rounded(k):
        head = F.substr(d, F.lit(1), k).cast("decimal(20,0)")
        up = F.when(F.substr(d, k + 1, F.lit(1)) >= F.lit("5"), F.lit(1)).otherwise(F.lit(0))
        return (head + up).cast("string")

    def reads_back(k):
        return F.concat(rounded(k), F.lit("E"), (p - k + 1).cast("string")).cast("double") == F.abs(x)

    # fewest digits that read back, tried in order
    k = F.when(reads_back(F.lit(1)), F.lit(1))
    for length in range(2, MAX_DIGITS + 1):
        k = k.when(reads_back(F.lit(length)), F.lit(length))
    staged = staged.withColumn("_pd_k", k.otherwise(F.length(d)))
    staged = staged.withColumn("_pd_short", rounded(F.col("_pd_k")))
    # a carry (9.99 -> 10.0) adds a digit in front
    staged = staged.withColumns({
        "_pd_sig": F.regexp_replace(F.col("_pd_short"), "0+$", ""),
        "_pd_int": p + F.length(F.col("_pd_short")) - F.col("_pd_k") + 1,
    })
    sig = F.when(F.col("_pd_sig") == F.lit(""), F.lit("0")).otherwise(F.col("_pd_sig"))
    int_len, m = F.col("_pd_int"), F.length(sig)
    whole = F.when(
        m <= int_len, F.concat(sig, F.repeat(F.lit("0"), int_len - m), F.lit(".0"))
    ).otherwise(F.concat(F.substr(sig, F.lit(1), int_len), F.lit("."), F.substr(sig, int_len + 1)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -int_len), sig)
    body = F.when(int_len > 0, whole).otherwise(small)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    text = (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x == 0, F.lit("0.0"))
        .otherwise(F.concat(sign, body))
    )
    return staged.withColumn(out, text).drop("_pd_digits", "_pd_power", "_pd_k", "_pd_short", "_pd_sig", "_pd_int")


def iso_date(d: Column) -> Column:
    """A date as ``yyyy-MM-dd``."""
    return F.date_format(d, "yyyy-MM-dd")


def boro_item(boro: Column, avg_text: Column) -> Column:
    """One borough entry of the report: ``(Bronx,24.2)``, from the mean's text."""
    return F.concat(F.lit("("), boro, F.lit(","), avg_text, F.lit(")"))


def boro_line(window_start: Column, items: Column) -> Column:
    """Borough-mean report line: ``2015-09-01; [(Bronx,24.2), (Queens,101.25)]``.

    ``items`` is the list of ``boro_item`` texts already in borough order.
    """
    return F.concat(iso_date(window_start), F.lit("; ["), F.array_join(items, ", "), F.lit("]"))


def _slot_item(label: str, ranking: Column) -> Column:
    entries = F.transform(ranking, lambda x: F.concat(x["reason"], F.lit("="), x["n"].cast("string")))
    return F.when(
        ranking.isNotNull(),
        F.concat(F.lit("(" + label + ",{"), F.array_join(entries, ", "), F.lit("})")),
    )


def slot_line(window_start: Column, am: Column, pm: Column, am_label: str, pm_label: str) -> Column:
    """Slot-ranking report line: ``2015-09-02; [(AM : 5:00-11:59,{X=2, Y=1}), (PM : 12:00-19:00,{Z=1})]``.

    Only present slots are written, morning first.
    """
    items = F.concat_ws(", ", _slot_item(am_label, am), _slot_item(pm_label, pm))
    return F.concat(iso_date(window_start), F.lit("; ["), items, F.lit("]"))


def vendor_item(vendor: Column, score_text: Column) -> Column:
    """One vendor entry of the report: ``A, 0.9`` (vendor text as is, commas included)."""
    return F.concat(vendor, F.lit(", "), score_text)


def vendor_line(window_start: Column, items: Column) -> Column:
    """Vendor ranking report line: ``2015-09-02; (A, 0.9 ,B, 0.5)``.

    ``items`` is the list of ``vendor_item`` texts in rank order.
    """
    return F.concat(iso_date(window_start), F.lit("; ("), F.array_join(items, " ,"), F.lit(")"))


def latency_ns(newest_arrival: Column, emitted_at: Column | None = None) -> Column:
    """Nanoseconds from the newest contributing arrival to the emission time."""
    emitted = F.current_timestamp() if emitted_at is None else emitted_at
    return (F.unix_micros(emitted) - F.unix_micros(newest_arrival)) * F.lit(1000)


def file_line(line: Column, latency: Column) -> Column:
    """The written report line: ``<line>; <latency_ns>``."""
    return F.concat(line, F.lit("; "), latency.cast("string"))
