"""Find stretches in which a cell keeps reporting but carries no traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def idle_runs(values: DataFrame, keys: list[str], at_least: int) -> DataFrame:
    """The longest runs of ``at_least`` or more successive zeros of ``values(begintime, keys..., value)``.

    Rows without a value neither end a run nor count in it. ``awake_at`` is the next period
    with a value, null if the run is the last that is known of the cell.
    """
    in_time = Window.partitionBy(*keys).orderBy("begintime")
    return (
        values.where(F.col("value").isNotNull())
        # Zeros with equally many busy periods before them are in one run.
        .withColumn("busy_before", F.count(F.when(F.col("value") != 0, True)).over(in_time))
        .withColumn("next", F.lead("begintime").over(in_time))
        .where(F.col("value") == 0)
        .groupBy(*keys, "busy_before")
        .agg(
            F.min("begintime").alias("asleep_from"),
            F.max("begintime").alias("asleep_until"),
            F.count("*").alias("periods"),
            F.max_by("next", "begintime").alias("awake_at"),
        )
        .where(F.col("periods") >= at_least)
        .drop("busy_before")
    )
