"""Starting the live jobs: sources, handlers, triggers and message counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tardy.operators import partials as p
from tardy.schemas import REPORT_LINE
from tardy.session import prepare
from tardy.sources import feeds
from tardy.streaming import jobs, running
from tardy.streaming.ingest import LineIngest, close_feeds
from tardy.streaming.windows import TOPIC_OF, message_counts

# Live queries that write each window once, when it closes: what they count and their result.
CLOSING_QUERIES = {
    "boro_delay": (p.BORO, jobs.boro_means),
    "top_reasons": (p.REASON, jobs.top_reasons),
    "split": (p.REASON, jobs.slot_pairs),
    "vendor_rank": (p.VENDOR, jobs.top_vendors),
}
RUNNING_QUERIES = {"running_merge": "merge", "running_join": "join"}
QUERIES = (*CLOSING_QUERIES, *RUNNING_QUERIES, "reports", "ingest_lines")


def _handler(query: str, grain: str, out_dir: str):
    """The topics a live query reads and its ``foreachBatch`` handler."""
    if query == "reports":
        return list(feeds.TOPICS), jobs.ClosedReports(out_dir)
    if query in CLOSING_QUERIES:
        counted, result = CLOSING_QUERIES[query]
        return [TOPIC_OF[counted]], jobs.ClosedWindows(out_dir, [(counted, grain)], result)
    if query in RUNNING_QUERIES:
        return [feeds.REASON_TOPIC], running.RankingChangelog(out_dir, grain, RUNNING_QUERIES[query])
    raise ValueError(f"unknown query {query!r}; expected one of {QUERIES}")


def start(spark: SparkSession, query: str, grain: str, connector: str, source: str,
          out_dir: str, checkpoint_dir: str, trigger: str = "availableNow",
          source_options: dict[str, str] | None = None, since: str | None = None,
          limit: int | None = None) -> StreamingQuery:
    """Start one live query and return its handle.

    ``source`` is a folder of stored feed or line tables for the ``file``
    connector (``source_options`` may hold ``pathGlobFilter``), or the broker
    address for ``kafka`` and ``pulsar``; ``since`` and ``limit`` are the start
    position and read limit of ``read_topic_stream``. ``reports`` runs all
    queries at all window sizes and needs no ``grain``. Results and the state of
    open windows go to ``out_dir``, progress to ``checkpoint_dir``.
    """
    prepare(spark)
    opts = dict(source_options or {})
    if query == "ingest_lines":
        if connector != "file":
            raise ValueError("ingest_lines reads landed export files; use the file connector")
        stream, handler = spark.readStream.schema(REPORT_LINE).options(**opts).parquet(source), LineIngest(out_dir)
    else:
        topics, handler = _handler(query, grain, out_dir)
        stream = feeds.read_topic_stream(spark, connector, source, topics, opts, since, limit)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    when = {"availableNow": True} if trigger == "availableNow" else {"processingTime": trigger}
    return writer.trigger(**when).start()


def run_to_end(spark: SparkSession, query: str, grain: str, connector: str, source: str,
               out_dir: str, checkpoint_dir: str, source_options: dict[str, str] | None = None,
               since: str | None = None, limit: int | None = None, last: bool = False) -> list[dict]:
    """Process everything available now, wait for the end, and return the message counts.

    The counts cover all runs on ``out_dir`` (see ``message_counts``);
    ``ingest_lines`` has none. With ``last``, no more exports will come, and it
    ends its feeds with their markers.
    """
    start(spark, query, grain, connector, source, out_dir, checkpoint_dir, "availableNow", source_options, since, limit).awaitTermination()
    if query == "ingest_lines":
        if last:
            close_feeds(spark, out_dir)
        return []
    return message_counts(spark, jobs.store_of(out_dir))


def read_result(spark: SparkSession, query: str, out_dir: str) -> DataFrame:
    """The result a live query has written so far."""
    if query in RUNNING_QUERIES:
        return running.latest_rankings(running.read_changelog(spark, out_dir))
    return spark.read.parquet(out_dir).drop("batch_id")
