"""Splitting raw ``;`` export lines into fields, with standard or legacy quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tardy.schemas import REPORT_FIELDS

# One field under standard quoting: a quoted field ("" escapes a quote inside)
# or an unquoted field holding neither ';' nor '"'.
# Possessive, so that a long field doesn't recurse once per character.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^;"]*+)'

# The legacy splitter's pattern: a quote, text without quotes or ';', a ';',
# text without quotes, a quote. Each match's ';' becomes a space, twice over.
LEGACY_QUOTED_SEMICOLON = r'(")([^";]+);([^"]+)(")'
LEGACY_REPLACEMENT = '"$2 $3"'


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def well_formed(line: Column, n_fields: int = len(REPORT_FIELDS)) -> Column:
    """True when the line splits into exactly ``n_fields`` fields under standard quoting.

    Empty lines, cut lines and unbalanced quotes fail.
    """
    pattern = "^" + _FIELD + "(?:;" + _FIELD + "){" + str(n_fields - 1) + r"}\z"
    return line.rlike(pattern)


def quoted_fields(line: Column, names=REPORT_FIELDS) -> Column:
    """Struct of the line's fields, wrapping quotes removed; empty fields are null.

    Meant for lines that pass ``well_formed``. Keep the struct as a column and
    read fields from it (``coalesce(rec[name], '')``), so the parse runs once.
    """
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(line, ddl, {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"})


def legacy_fields(line: Column) -> Column:
    """Array of fields as the legacy splitter made them.

    The replacement runs twice, left to right, then the line is split on every
    ';' keeping empty fields; quotes stay in values. A quoted field holding up
    to two ';' stays one field; a third shifts the later fields.
    """
    once = F.regexp_replace(line, LEGACY_QUOTED_SEMICOLON, LEGACY_REPLACEMENT)
    twice = F.regexp_replace(once, LEGACY_QUOTED_SEMICOLON, LEGACY_REPLACEMENT)
    return F.split(twice, ";", -1)
