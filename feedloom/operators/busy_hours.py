"""Find the hour of the day in which a cell, or the controller above it, carries most load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Loads this near the largest count as equal to it, as sums of doubles depend on their order.
TIE = 1e-6


def busiest(hours: Column) -> Column:
    """The entry with the largest load of an array of ``(hour, load)``; of equal loads, the earliest."""
    largest = F.array_max(F.transform(hours, lambda h: h["load"]))
    return F.array_min(F.filter(hours, lambda h: h["load"] >= largest - TIE))


def hourly_loads(values: DataFrame, keys: list[str]) -> DataFrame:
    """``day, keys..., hour, load``: the sum of ``values(begintime, keys..., value)`` in each hour that has one."""
    return (
        values.where(F.col("value").isNotNull())
        .groupBy(F.substring("begintime", 1, 10).alias("day"), *keys, F.substring("begintime", 12, 2).alias("hour"))
        .agg(F.sum("value").alias("load"))
    )


def busy_hours(loads: DataFrame, cell: list[str], controller: str) -> DataFrame:
    """Each cell's and its controller's busy hour on each day of ``loads(day, cell..., hour, load)``.

    ``load_at_rnc_hour`` is what the cell carries in its controller's busy hour, null if it
    has no value there. A day has few hours, so each is kept in one array per cell. ``loads``
    is read twice and should be a written table.
    """
    hours = F.collect_list(F.struct("hour", "load"))
    of_controller = (
        loads.groupBy("day", controller, "hour")
        .agg(F.sum("load").alias("load"))
        .groupBy("day", controller)
        .agg(busiest(hours).alias("rnc"))
    )
    at_rnc_hour = F.filter("hours", lambda h: h["hour"] == F.col("rnc.hour"))
    return (
        loads.groupBy("day", *cell)
        .agg(hours.alias("hours"))
        .join(of_controller, ["day", controller])
        .withColumn("own", busiest(F.col("hours")))
        .select(
            "day",
            *cell,
            F.col("own.hour").alias("cell_hour"),
            F.col("own.load").alias("cell_load"),
            F.col("rnc.hour").alias("rnc_hour"),
            F.col("rnc.load").alias("rnc_load"),
            F.get(at_rnc_hour, F.lit(0))["load"].alias("load_at_rnc_hour"),
        )
    )
