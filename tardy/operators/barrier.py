"""A barrier against filter pushdown, for results that are costly to compute or shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, computed: list[str]) -> DataFrame:
    """Emit the ``computed`` columns through a one-row generator, a barrier for filter pushdown.

    Catalyst pushes a filter below the projections that define its columns by
    copying their expressions into the filter; for the delay rules that copy
    re-runs every regular expression (and can exceed the generated-method
    size limit). A filter on a generated column stays above the generator, so
    the projections below run once per row and the filter reads their result.
    The other columns pass beside the generator, so unused ones are still
    pruned from the scan and filters on them still reach it.
    """
    others = [c for c in df.columns if c not in computed]
    return df.select(*others, F.inline(F.array(F.struct(*[F.col(c) for c in computed]))))
