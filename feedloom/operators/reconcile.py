"""Compare a stored wide table with freshly loaded rows, key by key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.master import master_key
from feedloom.sources.lookups import RecordSchema

#: Counters whose differences are noted in one number.
_BITS = 62


def differences(stored: DataFrame, loaded: DataFrame, schema: RecordSchema) -> DataFrame:
    """One row per key on which ``stored`` and ``loaded`` disagree.

    Returns ``family, master_key, day, state, stored_rows, counters_differing``. ``state``
    is ``only_stored``, ``only_files`` or ``differs``. Stored keys may repeat: a counter
    differs if any of the key's stored rows holds another value than the loaded one, null
    being equal to null only. ``loaded`` has each key once.

    Equal stored rows are merged first, so a row that was stored many times is compared once.
    """
    counters = schema.counter_names
    key = master_key(schema.family).alias("master_key")
    day = F.substring("begintime", 1, 10)
    old = stored.select(key, day.alias("old_day"), F.array(*counters).alias("old"))
    old = old.groupBy("master_key", "old_day", "old").agg(F.count("*").alias("n"))
    new = loaded.select(key, day.alias("new_day"), F.array(*counters).alias("new"))
    both = old.join(new, "master_key", "full_outer")

    def noted(start: int) -> Column:
        other = lambda i: ~F.get("old", F.lit(i)).eqNullSafe(F.get("new", F.lit(i)))
        bits = (F.when(other(i), F.lit(1 << (i - start))).otherwise(F.lit(0)) for i in range(start, min(start + _BITS, len(counters))))
        return reduce(Column.bitwiseOR, bits)

    notes = [noted(start).cast("bigint").alias(f"note_{start}") for start in range(0, len(counters), _BITS)]
    names = [f"note_{start}" for start in range(0, len(counters), _BITS)]
    found = both.select("master_key", F.coalesce("old_day", "new_day").alias("day"), "old_day", "new_day", "n", *notes)
    keys = found.groupBy("master_key").agg(
        F.any_value("day").alias("day"),
        F.when(F.max("new_day").isNull(), "only_stored").when(F.max("old_day").isNull(), "only_files").otherwise("differs").alias("state"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("stored_rows"),
        reduce(Column.__add__, (F.bit_count(F.bit_or(name)) for name in names), F.lit(0)).cast("int").alias("differing"),
    )
    return keys.where((F.col("state") != "differs") | (F.col("differing") > 0)).select(
        F.lit(schema.family).alias("family"),
        "master_key",
        "day",
        "state",
        "stored_rows",
        F.when(F.col("state") == "differs", F.col("differing")).alias("counters_differing"),
    )
