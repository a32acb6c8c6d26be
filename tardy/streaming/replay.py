"""Replaying a stored feed in arrival order, as a sequence of landed files.

A stored topic dump can be re-fed to a live job as it originally arrived: the
messages are cut into ``message_id`` ranges and each range is written as a few
files, one range after the other, so the files land in arrival order (the file
source picks up files oldest first). Read with as many files at a time, each
range becomes one micro-batch, and late messages meet windows that have already
closed, as they did live.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tardy.schemas import FEED_MESSAGE

# Number of ordered chunks (micro-batches) a replay is cut into.
REPLAY_CHUNKS = 8
# Messages per landed file.
ROWS_PER_FILE = 1_000_000


def stage_in_arrival_order(spark: SparkSession, feed_path: str, out_dir: str,
                           chunks: int = REPLAY_CHUNKS) -> tuple[str, int]:
    """Write the feed at ``feed_path`` as ``chunks`` ranges in ``message_id`` order.

    Returns the folder and the number of files each range has.

    Range bounds come from approximate quantiles of ``message_id``; each range
    is read with a pushed-down filter and written by its own job, in order.
    """
    feed = spark.read.schema(FEED_MESSAGE).parquet(feed_path)
    files = -(-feed.count() // (chunks * ROWS_PER_FILE)) or 1
    probs = [i / chunks for i in range(1, chunks)]
    cuts = sorted(set(feed.approxQuantile("message_id", probs, 0.001)))
    bounds = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        part = feed
        if lo is not None:
            part = part.where(F.col("message_id") > F.lit(int(lo)))
        if hi is not None:
            part = part.where(F.col("message_id") <= F.lit(int(hi)))
        part.repartitionByRange(files, "message_id").sortWithinPartitions("message_id").write.mode("append").parquet(out_dir)
    return out_dir, files
