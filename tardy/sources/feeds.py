"""Topic feeds: keyless ``;`` text messages, one topic per query.

``delays.boro`` carries ``occurred_on;boro;delay_min``, ``delays.reason``
carries ``reason;occurred_on`` and ``delays.vendor`` carries
``reason;occurred_on;vendor;delay_min``. Decoding is pure column logic, so it
runs the same on a feed table and on a live stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardy.functions.delay import is_whole_number
from tardy.functions.time import END_MARKER_TIME, parse_event_time
from tardy.operators.barrier import evaluate_once
from tardy.schemas import FEED_MESSAGE, JSON_RECORD

BORO_TOPIC = "delays.boro"
REASON_TOPIC = "delays.reason"
VENDOR_TOPIC = "delays.vendor"
TOPICS = (BORO_TOPIC, REASON_TOPIC, VENDOR_TOPIC)

# Field order of each topic's payload.
TOPIC_FIELDS = {
    BORO_TOPIC: ("occurred_on", "boro", "delay_min"),
    REASON_TOPIC: ("reason", "occurred_on"),
    VENDOR_TOPIC: ("reason", "occurred_on", "vendor", "delay_min"),
}

# The end-of-feed marker's field values.
END_MARKER = {"reason": "Poison", "occurred_on": END_MARKER_TIME, "boro": "Unknown",
              "vendor": "Unknown", "delay_min": "30"}

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_TIME = "bad_time"
BAD_DELAY = "bad_delay"

DECODED_COLUMNS = ["message_id", "topic", "occurred_on", "boro", "reason", "vendor", "delay_min", "ok"]

# Where feeds are read from.
CONNECTORS = ("file", "kafka", "pulsar")


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored feed (``message_id, topic, publish_time, value``) with its fixed schema."""
    return spark.read.schema(FEED_MESSAGE).parquet(path)


def _field(topic: Column, parts: Column, name: str) -> Column:
    """The named field of a message, by its topic's layout; null if the topic lacks it."""
    expr = None
    for t, names in TOPIC_FIELDS.items():
        if name in names:
            cond = topic == F.lit(t)
            pick = F.get(parts, names.index(name))
            expr = F.when(cond, pick) if expr is None else expr.when(cond, pick)
    return expr if expr is not None else F.lit(None).cast("string")


def _expected_fields(topic: Column) -> Column:
    expr = None
    for t, names in TOPIC_FIELDS.items():
        cond = topic == F.lit(t)
        expr = F.when(cond, F.lit(len(names))) if expr is None else expr.when(cond, F.lit(len(names)))
    return expr


def decode(messages: DataFrame) -> DataFrame:
    """Typed records from feed messages, with ``ok`` and the failed ``check``.

    Each value is split on ';' keeping empty fields. Checks, in order: the
    field count must match the topic (``bad_shape``), the time must be an exact
    ISO time (``bad_time``), and on topics with a delay the delay must be an
    optional sign then digits within INT range (``bad_delay``). Text fields are
    kept exactly; typed fields that did not parse are null; fields the topic
    does not carry are null. Messages on unknown topics are ``bad_shape``.
    """
    topic = F.col("topic")
    passthrough = [c for c in ("publish_time", "value") if c in messages.columns]
    # stage 1: split once; stage 2: pick fields by topic; stage 3: parse and check
    staged = messages.select("message_id", "topic", *passthrough,
                             F.split(F.col("value"), ";", -1).alias("_parts"))
    parts = F.col("_parts")
    staged = staged.select(
        "message_id", "topic", *passthrough,
        F.coalesce(F.size(parts) == _expected_fields(topic), F.lit(False)).alias("_shape_ok"),
        *[_field(topic, parts, n).alias(f"_{n}") for n in ("occurred_on", "delay_min", "boro", "reason", "vendor")],
    )
    shape_ok = F.col("_shape_ok")
    time_text, delay_text = F.col("_occurred_on"), F.col("_delay_min")
    has_delay = topic.isin(BORO_TOPIC, VENDOR_TOPIC)
    staged = staged.withColumns({
        "_ts": F.when(shape_ok, parse_event_time(time_text)),
        "_delay_ok": F.coalesce(is_whole_number(delay_text), F.lit(False)),
    })
    occurred_on, delay_ok = F.col("_ts"), F.col("_delay_ok")
    delay_min = F.when(shape_ok & has_delay & delay_ok, delay_text.cast("int"))
    check = (
        F.when(~shape_ok, F.lit(BAD_SHAPE))
        .when(occurred_on.isNull(), F.lit(BAD_TIME))
        .when(has_delay & ~delay_ok, F.lit(BAD_DELAY))
        .otherwise(F.lit(OK))
    )
    decoded = staged.select(
        "message_id",
        "topic",
        *passthrough,
        occurred_on.alias("occurred_on"),
        F.when(shape_ok, F.col("_boro")).alias("boro"),
        F.when(shape_ok, F.col("_reason")).alias("reason"),
        F.when(shape_ok, F.col("_vendor")).alias("vendor"),
        delay_min.alias("delay_min"),
        check.alias("check"),
    )
    computed = ["occurred_on", "boro", "reason", "vendor", "delay_min", "check"]
    return evaluate_once(decoded, computed).withColumn("ok", F.col("check") == F.lit(OK))


def iso_time_text(ts: Column) -> Column:
    """ISO ``yyyy-MM-ddTHH:mm:ss`` text in UTC, with a fraction only when it is non-zero.

    The fraction is written in milliseconds, or in microseconds when needed.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return (
        F.when(micros == 0, base)
        .when(F.pmod(micros, F.lit(1000)) == 0, F.concat(base, F.date_format(ts, ".SSS")))
        .otherwise(F.concat(base, F.date_format(ts, ".SSSSSS")))
    )


def to_json_record(decoded: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """``message_id, topic, json``: one JSON object per ok message with its topic's keys.

    With ``keep_invalid`` every message is kept, ``json`` is null for invalid
    ones, and the raw ``value`` is carried along.
    """
    rows = decoded if keep_invalid else decoded.where(F.col("ok"))
    json = F.to_json(F.struct(
        iso_time_text(F.col("occurred_on")).alias("occurred_on"),
        F.col("boro"),
        F.col("reason"),
        F.col("vendor"),
        F.col("delay_min"),
    ))
    extra = ["value"] if keep_invalid else []
    return rows.select("message_id", "topic", F.when(F.col("ok"), json).alias("json"), *extra)


def from_json_record(texts: DataFrame, text_col: str = "json") -> DataFrame:
    """Parse JSON record text with the record schema; unreadable text gives nulls.

    ``parsed`` is true only for text that is a JSON object read without error.
    """
    schema = T.StructType([*JSON_RECORD.fields, T.StructField("_corrupt", T.StringType(), True)])
    is_object = F.ltrim(F.col(text_col)).startswith("{")
    # only text that opens an object is parsed: failing parses are costly
    rec = F.when(is_object, F.from_json(F.col(text_col), schema,
                                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}))
    keep = [c for c in texts.columns if c != text_col]
    staged = texts.select(*keep, rec.alias("_rec"))
    rec = F.col("_rec")
    parsed = F.coalesce(rec.isNotNull() & rec["_corrupt"].isNull(), F.lit(False))
    return staged.select(
        *keep,
        *[F.when(parsed, rec[f.name]).alias(f.name) for f in JSON_RECORD.fields],
        parsed.alias("parsed"),
    )


def payload(topic: str, fields: dict[str, Column]) -> Column:
    """The ``;`` payload of ``topic`` from field columns; null fields become ''."""
    return F.concat_ws(";", *[F.coalesce(fields[n].cast("string"), F.lit("")) for n in TOPIC_FIELDS[topic]])


def end_marker_payload(topic: str) -> str:
    """The end-of-feed marker message of ``topic``."""
    return ";".join(END_MARKER[n] for n in TOPIC_FIELDS[topic])


def read_topic_stream(spark: SparkSession, connector: str, source: str, topics: list[str],
                      options: dict[str, str] | None = None, start: str | None = None,
                      limit: int | None = None) -> DataFrame:
    """Subscribe to ``topics`` as a stream of ``message_id, topic, publish_time, value``.

    ``file`` reads a folder of stored feed tables with the fixed message schema
    (the only connector testable without a broker); ``kafka`` and ``pulsar``
    use Spark's connectors when their packages are on the class path, with
    ``source`` as the bootstrap servers or service URL. Messages published
    before ``start`` (a UTC time such as ``2023-01-31T06:00:00``) aren't read.
    ``limit`` bounds what a micro-batch takes: messages from Kafka and Pulsar,
    files from a folder.
    """
    opts = dict(options or {})
    begin = F.lit(start).cast("timestamp") if start else None
    if connector != "file":
        # a new stream starts with what the topic holds; a restarted one goes on where it stopped
        opts.setdefault("startingOffsets", "earliest")
    if limit:
        opts[{"file": "maxFilesPerTrigger", "kafka": "maxOffsetsPerTrigger"}.get(connector, "maxEntriesPerTrigger")] = str(limit)
    if connector == "file":
        stream = spark.readStream.schema(FEED_MESSAGE).options(**opts).parquet(source)
        messages = stream.where(F.col("topic").isin(topics))
    elif connector == "kafka":
        raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", source)
               .option("subscribe", ",".join(topics)).options(**opts).load())
        messages = raw.select(
            F.col("offset").alias("message_id"), F.col("topic"),
            F.col("timestamp").alias("publish_time"), F.col("value").cast("string").alias("value"),
        )
    elif connector == "pulsar":
        raw = (spark.readStream.format("pulsar").option("service.url", source)
               .option("topics", ",".join(topics)).options(**opts).load())
        messages = raw.select(
            F.lit(None).cast("bigint").alias("message_id"), F.regexp_extract("__topic", "[^/]+$", 0).alias("topic"),
            F.col("__publishTime").alias("publish_time"), F.col("value").cast("string").alias("value"),
        )
    else:
        raise ValueError(f"unknown connector {connector!r}; expected one of {CONNECTORS}")
    return messages if begin is None else messages.where(F.col("publish_time") >= begin)
