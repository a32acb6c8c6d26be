"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from tardy.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table and read it from there.

    Like a checkpoint this cuts the lineage and survives lost executors. The
    files are smaller, and their size is known when a later join is planned, so
    Spark needn't shuffle a large table to join it with a small one.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/rows-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
