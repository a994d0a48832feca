"""Typical values per hour of day, and the periods that lie far from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A value is far if its distance from the typical one exceeds this many times the usual distance by more than ``SLACK``.
FAR = 3
SLACK = 0.000001


def array_median(values: Column) -> Column:
    """The median of an array without nulls: the mean of the middle two if their number is even."""
    ordered = F.array_sort(values)
    half = F.size(values) - 1
    middle = lambda i: F.get(ordered, i.cast("int"))
    return (middle(F.floor(half / 2)) + middle(F.ceil(half / 2))) / 2


def hourly_profile(wide: DataFrame, keys: list[str], counters: list[str]) -> DataFrame:
    """Per key, counter and hour of day: how many values, the typical one, their spread and the periods far off.

    ``typical`` is the median and ``spread`` the median distance from it. ``wide`` has one
    row per key and ``begintime``, so a group holds one row for each day and period of an
    hour. Wide rows are shuffled once, not once for each counter.
    """
    if not counters:
        raise ValueError("no counters to profile")
    rows = F.struct("begintime", F.array(*counters).alias("values"))
    groups = wide.groupBy(*keys, F.substring("begintime", 12, 2).alias("hour")).agg(F.collect_list(rows).alias("rows"))

    def of_counter(name: Column, i: Column) -> Column:
        found = F.transform("rows", lambda r: F.struct(r["begintime"].alias("begintime"), F.get(r["values"], i).alias("value")))
        return F.struct(name.alias("counter"), F.filter(found, lambda r: r["value"].isNotNull()).alias("found"))

    per_counter = groups.select(*keys, "hour", F.inline(F.transform(F.lit(counters).cast("array<string>"), of_counter))).where(F.size("found") > 0)
    typical = per_counter.withColumn("typical", array_median(F.col("found.value")))
    spread = typical.withColumn("spread", array_median(F.transform("found.value", lambda v: F.abs(v - F.col("typical")))))
    far = F.filter("found", lambda r: F.abs(r["value"] - F.col("typical")) - FAR * F.col("spread") > SLACK)
    return spread.select(
        *keys,
        "counter",
        "hour",
        F.size("found").cast("bigint").alias("periods"),
        "typical",
        "spread",
        F.array_sort(far["begintime"]).alias("far_periods"),
    )
