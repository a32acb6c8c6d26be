"""What the live jobs write when windows close, in append mode.

Each job ranks or renders the sums of closed windows with the same operators as
the batch reports. A micro-batch's results go to a folder of their own that is
replaced if the batch runs again, so every window is written exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.functions.render import file_line, latency_ns
from tardy.operators import partials as p
from tardy.operators.joins import slot_cogroup
from tardy.streaming.windows import OpenWindows


def boro_means(windows: DataFrame) -> DataFrame:
    """``window_start, boro, avg_delay``."""
    return windows.select("window_start", F.col("name").alias("boro"), (F.col("minutes") / F.col("reports")).alias("avg_delay"))


def top_reasons(windows: DataFrame) -> DataFrame:
    """``window_start, slot, rank, reason, n``: the most frequent reasons per slot."""
    return p.ranked_names(windows).select("window_start", "slot", "rank", F.col("name").alias("reason"), F.col("reports").alias("n"))


def slot_pairs(windows: DataFrame) -> DataFrame:
    """``window_start, am, pm``: the rankings of both slots side by side, either possibly missing."""
    return slot_cogroup(top_reasons(windows))


def top_vendors(windows: DataFrame) -> DataFrame:
    """``window_start, rank, vendor, score``: the companies with the highest scores."""
    return p.ranked_names(windows).select("window_start", "rank", F.col("name").alias("vendor"), F.col("value").alias("score"))


class ClosedWindows:
    """``foreachBatch`` handler that writes ``result`` of the windows each micro-batch closes to ``out_dir``."""

    def __init__(self, out_dir: str, reports: list[tuple[str, str]], result: Callable[[DataFrame], DataFrame]):
        self.out_dir = out_dir.rstrip("/")
        self.windows = OpenWindows(store_of(out_dir), reports)
        self.result = result

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        closed = self.windows.advance(messages, batch_id).where("closed")
        # the first batch always writes, so that readers find the columns
        if batch_id == 0 or not closed.isEmpty():
            self.write(self.result(closed), batch_id)

    def write(self, result: DataFrame, batch_id: int) -> None:
        result.coalesce(1).write.mode("overwrite").parquet(f"{self.out_dir}/batch_id={batch_id}")


class ClosedReports(ClosedWindows):
    """Writes report lines, also as text: one folder per query and window size, each line ending with its latency."""

    def __init__(self, out_dir: str, reports: list[tuple[str, str]] = p.REPORTS):
        super().__init__(out_dir, reports, p.report_lines)

    def write(self, result: DataFrame, batch_id: int) -> None:
        super().write(result, batch_id)
        lines = result.sparkSession.read.schema(result.schema).parquet(f"{self.out_dir}/batch_id={batch_id}")
        text = file_line(F.col("line"), latency_ns(F.col("newest_arrival"))).alias("value")
        (lines.repartition("query", "grain").sortWithinPartitions(*p.WINDOW)
              .select("query", "grain", F.lit(batch_id).alias("batch_id"), text)
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("query", "grain", "batch_id").text(f"{self.out_dir}/_text"))


def store_of(out_dir: str) -> str:
    """Where a live job keeps its open windows; readers of ``out_dir`` skip it."""
    return f"{out_dir.rstrip('/')}/_windows"
