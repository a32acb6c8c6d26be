"""Jobs over run logs: parsing, latency and throughput statistics, run comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.session import prepare
from tardy.sources.logs import (
    clean_metric_number,
    parse_iso_date,
    parse_long,
    read_log_lines,
    time_of_day_seconds,
    trimmed_field,
)

# Relative rank error allowed for approximate percentiles (1 / accuracy).
PERCENTILE_ACCURACY = 10_000
# Layout of a result file path: results/<run>/<stack>/<query>/<grain>Result.txt
RESULT_PATH = r"^results/([^/]+)/([^/]+)/([^/]+)/([^/]+)Result\.txt$"


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def parse_result_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run, line_no, day, payload, latency_ns`` for every non-blank result line.

    Fields are split on ';' and trimmed; the day must be a real ``yyyy-MM-dd``
    date and the latency an integer within 64 bits, else they are null.
    """
    prepare(spark)
    lines = read_log_lines(spark, _path(tables_dir, "result_logs"))
    body = lines.where(F.trim(F.col("line")) != F.lit(""))
    return body.select(
        F.col("source_file").alias("run"),
        "line_no",
        parse_iso_date(trimmed_field(F.col("line"), 0)).alias("day"),
        trimmed_field(F.col("line"), 1).alias("payload"),
        parse_long(trimmed_field(F.col("line"), 2)).alias("latency_ns"),
    )


def latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per result file: count, mean, sample variance and deviation of latency in seconds."""
    s = F.col("latency_ns") / F.lit(1e9)
    return parse_result_logs(spark, tables_dir).groupBy("run").agg(
        F.count("latency_ns").alias("n"),
        F.avg(s).alias("mean_s"),
        F.var_samp(s).alias("var_s"),
        F.stddev_samp(s).alias("std_s"),
    )


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per result file: approximate median, 90th and 99th percentile of latency in seconds.

    Uses Spark's mergeable quantile sketch, so per-file state stays small no
    matter how long a file is; each value returned is one of the file's own.
    """
    rows = parse_result_logs(spark, tables_dir).where(F.col("latency_ns").isNotNull())
    q = F.percentile_approx(F.col("latency_ns") / F.lit(1e9), [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return rows.groupBy("run").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "run", "n", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s")
    )


def parse_throughput_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run, line_no, tod_s, out_rate, in_rate`` for every sample line (header and blanks skipped)."""
    prepare(spark)
    lines = read_log_lines(spark, _path(tables_dir, "throughput_logs"))
    body = lines.where((F.col("line_no") != F.lit(1)) & (F.trim(F.col("line")) != F.lit("")))
    return body.select(
        F.col("source_file").alias("run"),
        "line_no",
        time_of_day_seconds(trimmed_field(F.col("line"), 0)).alias("tod_s"),
        clean_metric_number(trimmed_field(F.col("line"), 1)).alias("out_rate"),
        clean_metric_number(trimmed_field(F.col("line"), 2)).alias("in_rate"),
    )


def throughput_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per throughput log: sample count, mean and sample deviation of both rates."""
    return parse_throughput_logs(spark, tables_dir).groupBy("run").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("out_rate").alias("mean_out"),
        F.stddev_samp("out_rate").alias("std_out"),
        F.avg("in_rate").alias("mean_in"),
        F.stddev_samp("in_rate").alias("std_in"),
    )


def compare_stack_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast two stacks delivered the windows that both delivered, over all runs.

    One row per query, grain and stack pair: the number of shared windows, each
    stack's mean latency over them in seconds, and the windows in which it was
    the faster one. Each file's last line per day counts.
    """
    parsed = parse_result_logs(spark, tables_dir).where(F.col("day").isNotNull() & F.col("latency_ns").isNotNull())
    window = ["run_id", "query", "grain", "day"]
    last = parsed.select(
        *[F.regexp_extract("run", RESULT_PATH, i + 1).alias(n) for i, n in enumerate(["run_id", "stack", "query", "grain"])],
        "day", "line_no", "latency_ns",
    ).where(F.col("stack") != F.lit("")).groupBy(*window, "stack").agg(F.max_by("latency_ns", "line_no").alias("latency_ns"))
    a = last.select(*window, F.col("stack").alias("stack_a"), F.col("latency_ns").alias("a_ns"))
    b = last.select(*window, F.col("stack").alias("stack_b"), F.col("latency_ns").alias("b_ns"))
    both = a.join(b, window).where(F.col("stack_a") < F.col("stack_b"))
    return both.groupBy("query", "grain", "stack_a", "stack_b").agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg(F.col("a_ns") / F.lit(1e9)).alias("mean_a_s"),
        F.avg(F.col("b_ns") / F.lit(1e9)).alias("mean_b_s"),
        F.count_if(F.col("a_ns") < F.col("b_ns")).alias("faster_a"),
        F.count_if(F.col("b_ns") < F.col("a_ns")).alias("faster_b"),
    )


def compare_result_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window-by-window comparison of what two stacks wrote for one query, grain and run.

    Each file keeps its last line per day. Stack pairs come from an equi-join
    of the (few) stacks of each run, query and grain; the days of the two files
    are then matched with a full outer join on the day.
    """
    parsed = parse_result_logs(spark, tables_dir).where(F.col("day").isNotNull())
    parts = parsed.select(
        *[F.regexp_extract("run", RESULT_PATH, i + 1).alias(n) for i, n in enumerate(["run_id", "stack", "query", "grain"])],
        "day", "line_no", "payload",
    ).where(F.col("stack") != F.lit(""))
    group = ["run_id", "query", "grain"]
    last = parts.groupBy(*group, "stack", "day").agg(
        F.max_by("payload", "line_no").alias("payload")
    )
    stacks = parts.select(*group, "stack").distinct()
    pairs = stacks.alias("a").join(stacks.alias("b"), group).where(F.col("a.stack") < F.col("b.stack")).select(
        *group, F.col("a.stack").alias("stack_a"), F.col("b.stack").alias("stack_b")
    )
    keys = [*group, "stack_a", "stack_b"]
    side_a = pairs.join(last.withColumnRenamed("stack", "stack_a"), [*group, "stack_a"]).select(
        *keys, "day", F.col("payload").alias("payload_a"))
    side_b = pairs.join(last.withColumnRenamed("stack", "stack_b"), [*group, "stack_b"]).select(
        *keys, "day", F.col("payload").alias("payload_b"))
    both = side_a.join(side_b, [*keys, "day"], "full_outer")
    return both.select(
        F.col("run_id").alias("run"), "query", "grain", "stack_a", "stack_b", "day", "payload_a", "payload_b",
        F.coalesce(F.col("payload_a") == F.col("payload_b"), F.lit(False)).alias("same"),
    )
