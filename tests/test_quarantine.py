"""Rejected reports and the batch form of the running rankings."""

from tardy.plans import feeds, ingest, live


def test_rejected_and_accepted_reports_make_up_the_table(spark, data_dir):
    for name in ("sf0.001", "odd"):
        tables = f"{data_dir}/{name}"
        counts = ingest.ingest_counts(spark, tables).first().asDict()
        rejected = ingest.quarantine_reports(spark, tables)
        by_check = {r.failed_check: r["count"] for r in rejected.groupBy("failed_check").count().collect()}
        assert by_check == {k: counts[k] for k in ("no_delay", "over_limit", "bad_time") if counts[k]}
        raw = spark.read.parquet(f"{tables}/bus_reports.parquet")
        assert rejected.columns == [*raw.columns, "failed_check"]
        assert rejected.drop("failed_check").exceptAll(raw).count() == 0


def test_batch_rankings_equal_the_running_ones(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    batch = sorted(feeds.feed_slot_rankings_day(spark, tables).collect(), key=str)
    assert batch == sorted(live.stream_running_merge_day(spark, tables).collect(), key=str)
