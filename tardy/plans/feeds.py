"""Jobs over topic feeds: publishing, decoding, validation, JSON, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.functions.scoring import score_tenths
from tardy.functions.time import window_end, window_start
from tardy.operators import aggregates as agg
from tardy.operators import ingest as ing
from tardy.operators.filters import boro_rows, drop_end_marker, slot_rows, vendor_rows
from tardy.operators.joins import slot_cogroup
from tardy.operators.ranking import top_reasons
from tardy.operators.sequence import dense_sequence, prior_max
from tardy.plans.ingest import checked_reports, reports_path
from tardy.session import materialize, prepare, shared_dir
from tardy.sources import feeds
from tardy.sources.reports import read_reports

# Rows per chunk when numbering export rows in order.
ROWS_PER_CHUNK = 1_000_000


def feeds_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/feed_messages.parquet"


def decoded_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored feed message decoded, with ``ok`` and the failed ``check``."""
    prepare(spark)
    return feeds.decode(feeds.read_feed_table(spark, feeds_path(tables_dir)))


def decode_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of all three topics, one row per message, ``ok`` marking valid ones."""
    return decoded_feeds(spark, tables_dir).select(*feeds.DECODED_COLUMNS)


def feed_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: total, ok, rejected by first failed check, and end markers among the ok."""
    d = decoded_feeds(spark, tables_dir)
    marker = F.col("ok") & (
        F.col("reason").eqNullSafe(F.lit(feeds.END_MARKER["reason"]))
        | (F.year("occurred_on") == F.lit(3020))
    )
    return d.groupBy("topic").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("ok")).alias("ok"),
        F.count_if(F.col("check") == F.lit(feeds.BAD_SHAPE)).alias("bad_shape"),
        F.count_if(F.col("check") == F.lit(feeds.BAD_TIME)).alias("bad_time"),
        F.count_if(F.col("check") == F.lit(feeds.BAD_DELAY)).alias("bad_delay"),
        F.count_if(marker).alias("markers"),
    )


def feed_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message_id, topic, json`` for every valid message."""
    return feeds.to_json_record(decoded_feeds(spark, tables_dir))


def json_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows read back from JSON text; non-JSON input gives nulls and ``parsed`` false.

    The input is the JSON of ``feed_to_json`` plus every raw message value,
    both taken from one read of the feed: each message yields its JSON (when
    valid) and its raw value.
    """
    decoded = decoded_feeds(spark, tables_dir)
    as_json = feeds.to_json_record(decoded, keep_invalid=True)
    texts = as_json.select(
        "message_id",
        F.explode(F.array_compact(F.array(F.col("json"), F.col("value")))).alias("text"),
    )
    return feeds.from_json_record(texts, "text")


def report_payloads() -> Column:
    """One ``topic, value`` struct per topic from a cleaned report with its ``time_text``."""
    fields = {
        "occurred_on": F.col("time_text"), "boro": F.col("boro"), "reason": F.col("reason"),
        "vendor": F.col("vendor"), "delay_min": F.col("delay_min"),
    }
    return F.array(*[F.struct(F.lit(t).alias("topic"), feeds.payload(t, fields).alias("value")) for t in feeds.TOPICS])


def check_feed_delivery(spark: SparkSession, tables_dir: str, resend_dir: str | None = None) -> DataFrame:
    """Messages of which the feeds hold another number of copies than the export gives: ``topic, value, sent, received``.

    Every missing copy is written to ``resend_dir``, one folder per topic, to be
    sent again (by default to ``resend`` in the shared folder, in place of earlier ones).
    """
    rows = ing.accepted(checked_reports(spark, tables_dir), keep=("time_text",))
    markers = spark.createDataFrame([(t, feeds.end_marker_payload(t)) for t in feeds.TOPICS], "topic string, value string")
    sent = rows.select(F.inline(report_payloads())).unionByName(markers)
    received = feeds.read_feed_table(spark, feeds_path(tables_dir)).select("topic", "value")
    copies = sent.select("*", F.lit(1).alias("s"), F.lit(0).alias("r")).unionByName(received.select("*", F.lit(0).alias("s"), F.lit(1).alias("r")))
    counts = copies.groupBy("topic", "value").agg(F.sum("s").alias("sent"), F.sum("r").alias("received"))
    different = materialize(counts.where("sent <> received"))
    missing = different.where("sent > received").select("topic", "value", F.explode(F.sequence(F.col("received") + 1, F.col("sent"))).alias("copy"))
    missing.write.mode("overwrite").partitionBy("topic").parquet(resend_dir or f"{shared_dir(spark)}/resend")
    return different


def delivery_totals(different: DataFrame) -> DataFrame:
    """Per topic, the lost and the surplus copies in the result of ``check_feed_delivery``."""
    more = F.col("received") - F.col("sent")
    return different.groupBy("topic").agg(F.sum(F.greatest(-more, F.lit(0))).alias("lost"), F.sum(F.greatest(more, F.lit(0))).alias("surplus"))


def publish_query_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three topic payloads of every accepted report, in export order, plus end markers.

    ``seq`` numbers a topic's messages from 1 in export row order (source file,
    then row index within it); the end marker comes last. Rows are numbered
    where the scan put them (see ``tardy.operators.sequence``), never in one task.
    Write with ``tardy.sources.sinks.write_feeds`` for one folder per topic.
    """
    prepare(spark)
    raw = read_reports(spark, reports_path(tables_dir)).select(
        "*", F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.row_index").alias("src_row")
    )
    keep = ("src_file", "src_row", "time_text")
    checked = ing.check_reports(ing.report_fields(raw, keep=("src_file", "src_row")))
    rows = ing.accepted(checked, keep=keep)
    chunk = F.struct(F.col("src_file"), (F.col("src_row") / F.lit(ROWS_PER_CHUNK)).cast("bigint"))
    numbered, last = dense_sequence(rows, [], ["src_file", "src_row"], chunk, "seq", with_total=True, in_order=True)
    messages = numbered.select("seq", F.inline(report_payloads())).select("topic", "seq", "value")
    markers = spark.createDataFrame(
        [(t, last + 1, feeds.end_marker_payload(t)) for t in feeds.TOPICS], "topic string, seq bigint, value string"
    )
    return messages.unionByName(markers)


def _query_rows(decoded: DataFrame) -> DataFrame:
    """Valid messages that pass their topic's query filter, tagged by topic."""
    ok = decoded.where(F.col("ok"))
    boro = boro_rows(ok.where(F.col("topic") == F.lit(feeds.BORO_TOPIC)))
    reason = slot_rows(ok.where(F.col("topic") == F.lit(feeds.REASON_TOPIC))).drop("slot")
    vendor = vendor_rows(ok.where(F.col("topic") == F.lit(feeds.VENDOR_TOPIC)))
    return boro.unionByName(reason).unionByName(vendor)


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages a zero-grace event-time stream, fed in arrival order, drops as too late.

    For each message, ``M`` is the newest event time among earlier messages of
    its topic (in ``message_id`` order) that its query keeps. A message is late
    for a window size when its window has ended by ``M``.
    """
    rows = _query_rows(decoded_feeds(spark, tables_dir)).select("message_id", "topic", "occurred_on")
    scanned = prior_max(rows, ["topic"], "message_id", "occurred_on", "newest_before")

    def late(grain: str):
        end = window_end(window_start(F.col("occurred_on"), grain), grain)
        return F.coalesce(end <= F.col("newest_before"), F.lit(False))

    return scanned.select(
        "message_id",
        "topic",
        late("day").alias("late_day"),
        late("week").alias("late_week"),
        F.when(F.col("topic") == F.lit(feeds.BORO_TOPIC), late("month")).alias("late_month"),
    )


def late_vendor_rank_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late messages do to the weekly company ranking.

    ``window_start, vendor, score_all, rank_all, score_live, rank_live, late``:
    companies among the first five over all messages, or over those that a live
    run without grace keeps (null for a company that has late messages only), and
    how many of their messages came late.
    """
    d = decoded_feeds(spark, tables_dir)
    rows = vendor_rows(d.where(F.col("ok") & (F.col("topic") == F.lit(feeds.VENDOR_TOPIC))))
    rows = rows.select("message_id", "topic", "occurred_on", "reason", "vendor", "delay_min")
    start = window_start(F.col("occurred_on"), "week")
    late = F.coalesce(window_end(start, "week") <= F.col("newest_before"), F.lit(False))
    scanned = prior_max(rows, ["topic"], "message_id", "occurred_on", "newest_before").withColumns({"window_start": start, "is_late": late})
    tenths = score_tenths(F.col("traffic"), F.col("mechanical"), F.col("other"))
    sums = scanned.where(F.year("window_start") < 3020).groupBy("window_start", "vendor", "is_late").agg(
        *agg.class_weight_sums(), F.count(F.lit(1)).alias("n"))
    scored = sums.withColumn("tenths", tenths).groupBy("window_start", "vendor").agg(
        F.sum("tenths").alias("all"),
        F.sum(F.when(~F.col("is_late"), F.col("tenths"))).alias("live"),
        F.sum(F.when(F.col("is_late"), F.col("n")).otherwise(0)).alias("late"),
    )
    week = Window.partitionBy("window_start")
    ranked = scored.withColumns({
        "rank_all": F.row_number().over(week.orderBy(F.desc("all"), "vendor")),
        "rank_live": F.row_number().over(week.orderBy(F.desc_nulls_last("live"), "vendor")),
    }).withColumn("rank_live", F.when(F.col("live").isNotNull(), F.col("rank_live")))
    return ranked.where("rank_all <= 5 or rank_live <= 5").select(
        "window_start", "vendor", (F.col("all") / F.lit(10.0)).alias("score_all"), "rank_all",
        (F.col("live") / F.lit(10.0)).alias("score_live"), "rank_live", "late",
    )


def window_latency_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per emitted daily borough result: the newest arrival among its messages and the latency.

    Only windows a zero-grace stream closes are emitted: those ending by the
    newest event time of the feed (the end marker's own window never closes).
    """
    decoded = decoded_feeds(spark, tables_dir)
    rows = boro_rows(decoded.where(F.col("ok") & (F.col("topic") == F.lit(feeds.BORO_TOPIC))))
    per_day = rows.groupBy(window_start(F.col("occurred_on"), "day").alias("window_start")).agg(
        F.max("publish_time").alias("newest_arrival"), F.max("occurred_on").alias("newest_event")
    )
    # the newest event of all days; there is one row per day, so one task holds them
    reached = F.max("newest_event").over(Window.partitionBy(F.lit(0)))
    closed = per_day.withColumn("reached", reached).where(window_end(F.col("window_start"), "day") <= F.col("reached"))
    return closed.select(
        "window_start",
        "newest_arrival",
        ((F.unix_micros(F.current_timestamp()) - F.unix_micros("newest_arrival")) * F.lit(1000)).alias("latency_ns"),
    )


def feed_slot_rankings(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    """Batch slot rankings over the reason feed: ``window_start, am, pm``.

    The answer a running ranking reaches once the whole feed is in: valid
    messages, the end marker dropped, every window kept.
    """
    d = decoded_feeds(spark, tables_dir)
    rows = slot_rows(drop_end_marker(d.where(F.col("ok") & (F.col("topic") == F.lit(feeds.REASON_TOPIC)))))
    return slot_cogroup(top_reasons(agg.reason_counts(rows, grain), 3))


def feed_slot_rankings_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily slot rankings over the whole reason feed."""
    return feed_slot_rankings(spark, tables_dir, "day")
