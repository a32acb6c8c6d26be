"""Command line for the live jobs.

    python -m tardy.streaming.cli --query boro_delay --grain day --connector file \\
        --source /data/feeds --glob 'feed_*.parquet' --out /shared/out --checkpoint /shared/ck

``--trigger availableNow`` (the default) processes what has landed and stops;
a duration such as ``'10 seconds'`` keeps the query running.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from tardy.streaming import runner


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(description="Run a live delay-analytics query.")
    ap.add_argument("--query", required=True, choices=runner.QUERIES)
    ap.add_argument("--grain", default="day", choices=("day", "week", "month"))
    ap.add_argument("--connector", default="file", choices=("file", "kafka", "pulsar"))
    ap.add_argument("--source", required=True, help="feed folder, or broker address")
    ap.add_argument("--glob", default=None, help="file name pattern inside the source folder")
    ap.add_argument("--option", action="append", default=[], metavar="NAME=VALUE",
                    help="option of the source, such as startingOffsets=latest or maxOffsetsPerTrigger=100000")
    ap.add_argument("--since", default=None, help="start position: leave out messages published before this UTC time")
    ap.add_argument("--limit", type=int, default=None, help="messages (from a folder: files) taken at a time")
    ap.add_argument("--last", action="store_true", help="no more exports will come: end the feeds of ingest_lines")
    ap.add_argument("--out", required=True, help="result folder")
    ap.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    ap.add_argument("--trigger", default="availableNow")
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName(f"tardy-{args.query}-{args.grain}").getOrCreate()
    opts = dict(option.split("=", 1) for option in args.option)
    if args.glob:
        opts["pathGlobFilter"] = args.glob
    if args.trigger == "availableNow":
        counts = runner.run_to_end(spark, args.query, args.grain, args.connector, args.source,
                                   args.out, args.checkpoint, opts, args.since, args.limit, args.last)
        print(json.dumps(counts))
    else:
        q = runner.start(spark, args.query, args.grain, args.connector, args.source,
                         args.out, args.checkpoint, args.trigger, opts, args.since, args.limit)
        q.awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
