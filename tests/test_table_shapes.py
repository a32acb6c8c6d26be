"""Live queries over tables stored as one file, as a folder of parts, or without their topic; long and odd texts."""

import pytest
from pyspark.sql import functions as F

from tardy.functions.delay import normalize_delay
from tardy.plans import feeds as feed_plans
from tardy.plans import live
from tardy.sources import feeds, lines, logs, sinks
from tardy.streaming import runner


@pytest.mark.parametrize("query", [live.stream_boro_delay_day, live.stream_running_merge_day])
def test_folder_of_parts_gives_the_same_rows(spark, data_dir, scratch_dir, query):
    one = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{one}/feed_messages.parquet").repartition(4).write.parquet(f"{scratch_dir}/feed_messages.parquet")
    expected = sorted(query(spark, one).collect(), key=str)
    assert expected and sorted(query(spark, scratch_dir).collect(), key=str) == expected


@pytest.mark.parametrize("query", [live.stream_boro_delay_day, live.stream_split_day, live.stream_running_join_day])
def test_feed_without_the_topic_gives_no_rows(spark, data_dir, scratch_dir, query):
    other = spark.read.parquet(f"{data_dir}/sf0.001/feed_messages.parquet").where("topic = 'delays.vendor'")
    other.write.parquet(f"{scratch_dir}/feed_messages.parquet")
    assert query(spark, scratch_dir).collect() == []


def test_published_feed_gives_the_batch_answer(spark, data_dir, scratch_dir):
    messages = feed_plans.publish_query_feeds(spark, f"{data_dir}/sf0.001")
    sinks.publish(messages, "file", f"{scratch_dir}/feed")
    stored = spark.read.parquet(f"{scratch_dir}/feed")
    assert stored.count() == messages.count()
    last = stored.groupBy("topic").agg(F.max_by("value", "message_id").alias("value")).collect()
    assert {r.topic: r.value for r in last} == {t: feeds.end_marker_payload(t) for t in feeds.TOPIC_FIELDS}
    runner.run_to_end(spark, "boro_delay", "day", "file", f"{scratch_dir}/feed", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    assert runner.read_result(spark, "boro_delay", f"{scratch_dir}/out").count() > 0


def test_long_fields_and_numbers(spark):
    row = spark.range(1).select(
        lines.well_formed(F.lit('"' + 'a;""' * 250_000 + '"' + ";x" * 20)).alias("line"),
        logs.clean_metric_number(F.lit("1" + ",234" * 20_000)).alias("number"),
        normalize_delay(F.lit("30\n")).alias("delay"),
        logs.parse_long(F.lit("30\n")).alias("long"),
    ).first()
    assert (row.line, row.delay, row.long) == (True, None, None)


def test_brokers_start_at_the_earliest_message():
    class Reader:
        def __init__(self):
            self.options_, self.readStream = {}, self

        def format(self, _):
            return self

        def option(self, name, value):
            return self.options(**{name: value})

        def options(self, **more):
            self.options_ |= more
            return self

        def load(self):
            raise LookupError

    for given, start in (({}, "earliest"), ({"startingOffsets": "latest"}, "latest")):
        for connector in ("kafka", "pulsar"):
            reader = Reader()
            with pytest.raises(LookupError):
                feeds.read_topic_stream(reader, connector, "host:1", [feeds.BORO_TOPIC], given)
            assert reader.options_["startingOffsets"] == start
