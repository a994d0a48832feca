"""Merge periods of time and find the gaps between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gaps(periods: DataFrame, key: str) -> DataFrame:
    """``key, gap_start, gap_end``: stretches between the periods of each key that none of them covers.

    ``periods`` has the key and the numbers ``start`` and ``end``. Periods that touch or
    overlap leave no gap. Those that start together are merged before the shuffle, so a
    key brings no more rows than it has different starts.
    """
    merged = periods.groupBy(key, "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy(key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = merged.withColumn("covered", F.max("end").over(earlier))
    return covered.where(F.col("start") > F.col("covered")).select(
        key, F.col("covered").alias("gap_start"), F.col("start").alias("gap_end")
    )
