"""Open windows of a live feed, kept as partial sums between micro-batches.

A ``foreachBatch`` job adds each micro-batch to the sums of the windows still
open. A window closes when a later message of the same query reaches its end
(and a grace, if there is one); messages of closed windows are late, and are
counted message by message. One read of the feed serves every query and window
size, each with the progress of its own topic.

State lives in two slots that take turns: batch ``N`` reads what ``N - 1`` left
and replaces what ``N - 2`` left. A batch that is run again therefore gives the
same result, closed windows leave no state, and the store doesn't grow with the
number of batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.functions.time import GRAINS, window_end
from tardy.operators import partials as p
from tardy.operators.filters import END_MARKER_REASON
from tardy.sources import feeds

TOPIC_OF = {p.BORO: feeds.BORO_TOPIC, p.REASON: feeds.REASON_TOPIC, p.VENDOR: feeds.VENDOR_TOPIC}

TOTALS = "query string, grain string, messages bigint, rejected bigint, late bigint, newest_us bigint, batch bigint"


def counted_messages(reports: list[tuple[str, str]], keep_marker: bool = True) -> Column:
    """What each decoded message adds to the query of its topic, as ``daily_partials`` takes it.

    A message that isn't ``ok`` is counted under a null name.
    """
    out = []
    for query in dict.fromkeys(query for query, _ in reports):
        entry = p.entries()[query]
        nothing = F.struct(
            F.lit(query).alias("query"), F.lit("").alias("slot"), F.lit(None).cast("string").alias("name"),
            *(F.lit(0).alias(c) for c in p.SUMS[1:]))
        keep = F.lit(True) if keep_marker else ~F.col("reason").eqNullSafe(END_MARKER_REASON)
        counted = F.when(~F.col("ok"), nothing).when(keep, entry)
        out.append(F.when(F.col("topic") == TOPIC_OF[query], counted))
    return F.array(*out)


class OpenWindows:
    """The windows of ``reports`` (pairs of query and window size) that a feed hasn't closed yet."""

    def __init__(self, store_dir: str, reports: list[tuple[str, str]], grace_s: int = 0, keep_marker: bool = True):
        self.store_dir = store_dir.rstrip("/")
        self.reports = reports
        self.grace_us = grace_s * 1_000_000
        self.keep_marker = keep_marker

    def _slot(self, table: str, batch_id: int) -> str:
        return f"{self.store_dir}/{table}/slot={batch_id % 2}"

    def _put(self, table: str, batch_id: int, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self._slot(table, batch_id))
        return df.sparkSession.read.schema(df.schema).parquet(self._slot(table, batch_id))

    def _passed(self, marks: dict[str, int | None]) -> Column:
        """Whether a window has ended by its query's newest event time."""
        ends = [F.when(F.col("grain") == g, window_end(F.col("window_start"), g)) for g in GRAINS]
        end = F.unix_micros(F.coalesce(*ends)) + self.grace_us
        known = [F.when(F.col("query") == q, end <= mark) for q, mark in marks.items() if mark is not None]
        return F.coalesce(*known, F.lit(False))

    def advance(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Add a micro-batch and return the sums of all windows open before it.

        Beside the merged sums, ``touched`` marks windows to which the batch
        added something, and ``closed`` those that it closed.
        """
        spark = messages.sparkSession
        rows = feeds.decode(messages).withColumnRenamed("publish_time", "arrived_at")
        daily = self._put("batch", batch_id, p.daily_partials(rows, counted_messages(self.reports, self.keep_marker)))
        before = {}
        if batch_id:
            before = {(r.query, r.grain): r for r in spark.read.parquet(self._slot("totals", batch_id - 1)).collect()}
        marks = {query: r.newest_us for (query, _), r in before.items()}
        new = p.in_windows(daily, self.reports).withColumn("late", F.col("name").isNotNull() & self._passed(marks))
        added = new.groupBy("query", "grain").agg(
            F.sum("reports").alias("messages"),
            F.sum(F.when(F.col("name").isNull(), F.col("reports")).otherwise(0)).alias("rejected"),
            F.sum(F.when(F.col("late"), F.col("reports")).otherwise(0)).alias("late"),
            F.max(F.when(F.col("name").isNotNull(), F.unix_micros("newest_event"))).alias("newest_us"),
        )
        totals = []
        batch = {(r.query, r.grain): r for r in added.collect()}
        for report in self.reports:
            own = [r for r in (before.get(report), batch.get(report)) if r]
            newest = max((r.newest_us for r in own if r.newest_us is not None), default=None)
            totals.append((*report, *(sum(r[c] for r in own) for c in ("messages", "rejected", "late")), newest, batch_id))

        columns = [*p.WINDOW, "slot", "name", *p.SUMS, "newest_arrival"]
        state = new.where("name is not null and not late").select(*columns, F.lit(True).alias("touched"))
        if batch_id:
            earlier = spark.read.parquet(self._slot("state", batch_id - 1)).where("not closed")
            state = state.unionByName(earlier.select(*columns, F.lit(False).alias("touched")))
        sums = state.groupBy(*p.WINDOW, "slot", "name").agg(
            *(F.sum(c).alias(c) for c in p.SUMS), F.max("newest_arrival").alias("newest_arrival"), F.max("touched").alias("touched"))
        current = self._put("state", batch_id, sums.withColumns({
            "touched": F.max("touched").over(Window.partitionBy(*p.WINDOW)),
            "closed": self._passed({query: newest for query, _, _, _, _, newest, _ in totals}),
        }))
        self._put("totals", batch_id, spark.createDataFrame(totals, TOTALS).coalesce(1))
        return current


def message_counts(spark: SparkSession, store_dir: str) -> list[dict]:
    """Per query and window size: messages its query counted or rejected so far, and how many were rejected or late."""
    totals = spark.read.schema(TOTALS).parquet(f"{store_dir.rstrip('/')}/totals")
    rows = [r.asDict() for r in totals.collect()]
    last = max((r["batch"] for r in rows), default=None)
    return [{k: r[k] for k in ("query", "grain", "messages", "rejected", "late")} for r in rows if r["batch"] == last]
