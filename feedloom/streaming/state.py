"""Streams that keep a small state."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start_with_small_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream that keeps its state in one part a core.

    Each part is a task in every batch, which reports some 40 KB of figures to the driver
    whatever it holds. A stream with a checkpoint keeps the number of parts it began with.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, spark.sparkContext.defaultParallelism)
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)
