"""Partial sums behind all reports, and the report lines they give.

Every report is a function of a few sums per window and name. Sums of one day
merge into those of a week or a month, and sums of one input with those of
another, so reports of any window size, over files added later or over a feed
read bit by bit, all come from these tables and never from the rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.functions import render
from tardy.functions.scoring import MECHANICAL, OTHER, TRAFFIC, reason_class, score_tenths, severity_weight
from tardy.functions.time import AM_SLOT, PM_SLOT, time_slot, window_start_of_date

BORO, REASON, VENDOR = "query1", "query2", "query3"
# Window sizes each query reports.
GRAINS = {BORO: ("day", "week", "month"), REASON: ("day", "week"), VENDOR: ("day", "week")}
REPORTS = [(query, grain) for query, grains in GRAINS.items() for grain in grains]
# Places a slot's reason ranking and a window's company ranking have.
PLACES = {REASON: 3, VENDOR: 5}

SUMS = ("reports", "minutes", "traffic", "mechanical", "other")
WINDOW = ("query", "grain", "window_start")


def entries() -> dict[str, Column]:
    """What a report row adds to each query, or null if the query doesn't count it.

    The row has ``occurred_on, boro, reason, vendor, delay_min``.
    """
    boro, reason, vendor, delay = F.col("boro"), F.col("reason"), F.col("vendor"), F.col("delay_min")
    slot, weight, cls = time_slot(F.col("occurred_on")), severity_weight(delay), reason_class(reason)

    def entry(query: str, name: Column, slot: Column | None = None, minutes: Column | None = None, weighted: bool = False) -> Column:
        classes = [(TRAFFIC, "traffic"), (MECHANICAL, "mechanical"), (OTHER, "other")]
        return F.struct(
            F.lit(query).alias("query"),
            (F.lit("") if slot is None else slot).alias("slot"),
            name.alias("name"),
            (F.lit(0) if minutes is None else minutes).alias("minutes"),
            *(F.when(F.lit(weighted) & (cls == F.lit(c)), weight).otherwise(0).alias(n) for c, n in classes),
        )

    return {
        BORO: F.when((boro != "") & (delay > 0), entry(BORO, boro, minutes=delay)),
        REASON: F.when((reason != "") & slot.isNotNull(), entry(REASON, reason, slot=slot)),
        VENDOR: F.when((vendor != "") & (reason != "") & (delay != 0), entry(VENDOR, vendor, weighted=True)),
    }


def daily_partials(rows: DataFrame, counted: Column, *keys: str) -> DataFrame:
    """Sums per query, day, slot and name, from one pass over the rows.

    ``counted`` is an array of ``entries``, nulls allowed; ``keys`` are further
    grouping columns. ``newest_arrival`` is the latest ``arrived_at`` and
    ``newest_event`` the latest ``occurred_on`` among the counted rows.
    """
    each = rows.select(*keys, "occurred_on", "arrived_at", F.inline(F.array_compact(counted)))
    return each.groupBy(*keys, "query", F.to_date("occurred_on").alias("day"), "slot", "name").agg(
        F.count(F.lit(1)).alias("reports"),
        *(F.sum(c).cast("bigint").alias(c) for c in SUMS[1:]),
        F.max("arrived_at").alias("newest_arrival"),
        F.max("occurred_on").alias("newest_event"),
    )


def merged(partials: DataFrame, *keys: str) -> DataFrame:
    """Partial sums added up per ``keys``, slot and name."""
    return partials.groupBy(*keys, "slot", "name").agg(
        *(F.sum(c).alias(c) for c in SUMS), F.max("newest_arrival").alias("newest_arrival")
    )


def in_windows(daily: DataFrame, reports: list[tuple[str, str]] = REPORTS) -> DataFrame:
    """Each day's sums once per window size of ``reports``, with ``grain`` and ``window_start``."""
    sizes = [
        F.when(F.col("query") == query, F.struct(F.lit(grain).alias("grain"), window_start_of_date(F.col("day"), grain).alias("window_start")))
        for query, grain in reports
    ]
    return daily.select("*", F.inline(F.array_compact(F.array(*sizes))))


def valued_names(windows: DataFrame) -> DataFrame:
    """Every name's place and figure in its window and slot.

    ``windows`` holds merged sums per query, grain and window. Boroughs are
    placed by name; reasons and companies by count or score, ties by name.
    ``value`` is the mean, count or score, ``listed`` whether the report shows
    it, ``window_arrival`` the newest arrival of all the window's rows.
    """
    query = F.col("query")
    tenths = score_tenths(F.col("traffic"), F.col("mechanical"), F.col("other"))
    weight = F.when(query == REASON, F.col("reports")).when(query == VENDOR, tenths).otherwise(0)
    value = (F.when(query == BORO, F.col("minutes") / F.col("reports")).when(query == VENDOR, F.col("weight") / F.lit(10.0))
             .otherwise(F.col("reports").cast("double")))
    window = Window.partitionBy(*WINDOW)
    rank = F.row_number().over(Window.partitionBy(*WINDOW, "slot").orderBy(F.desc("weight"), "name"))
    places = F.when(query == REASON, PLACES[REASON]).when(query == VENDOR, PLACES[VENDOR]).otherwise(F.col("rank"))
    return (
        windows.withColumn("weight", weight)
        .withColumns({"rank": rank, "window_arrival": F.max("newest_arrival").over(window)})
        .withColumns({"listed": F.col("rank") <= places, "value": value})
    )


def ranked_names(windows: DataFrame) -> DataFrame:
    """The names each report lists (see ``valued_names``)."""
    return valued_names(windows).where("listed")


def report_lines(windows: DataFrame) -> DataFrame:
    """``query, grain, window_start, line, newest_arrival`` from merged sums per window."""
    query, start = F.col("query"), F.col("window_start")
    texts = render.with_plain_double(ranked_names(windows), "value", "number")
    item = F.when(query == BORO, render.boro_item(F.col("name"), F.col("number"))).otherwise(
        render.vendor_item(F.col("name"), F.col("number")))
    place = F.struct("rank", item.alias("item"), F.col("name").alias("reason"), F.col("reports").alias("n"))

    def listed(slot: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("slot") == slot, place)))

    gathered = texts.groupBy(*WINDOW).agg(
        listed("").alias("all"), listed(AM_SLOT).alias("am"), listed(PM_SLOT).alias("pm"), F.max("window_arrival").alias("newest_arrival"))
    items = F.transform("all", lambda x: x["item"])
    am, pm = (F.when(F.size(s) > 0, F.col(s)) for s in ("am", "pm"))
    line = (
        F.when(query == BORO, render.boro_line(start, items))
        .when(query == REASON, render.slot_line(start, am, pm, AM_SLOT, PM_SLOT))
        .otherwise(render.vendor_line(start, items))
    )
    return gathered.select(*WINDOW, line.alias("line"), "newest_arrival")
