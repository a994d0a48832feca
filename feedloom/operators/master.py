"""Stored wide masters: master keys, key collisions, and the upsert of new rows.

A master key joins a stored row's key parts with ``|``: the cell key, and for
neighbour families also the neighbour pair and the source file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.measurements import counters_map
from feedloom.sinks.datasets import swap_in
from feedloom.sources.lookups import RecordSchema, key_columns


def master_key(family: str) -> Column:
    """Pipe-joined key parts; a null part fails the job instead of being skipped."""
    parts = []
    for name in key_columns(family):
        checked = F.when(
            F.col(name).isNull(), F.raise_error(F.lit(f"null master key part: {name}"))
        ).otherwise(F.col(name).cast("string"))
        parts.append(checked)
    return F.concat_ws("|", *parts)


def keyed_store(stored: DataFrame, family: str) -> DataFrame:
    """Every stored row with ``family`` and ``master_key`` added; repeated rows repeat."""
    return stored.select(F.lit(family).alias("family"), master_key(family).alias("master_key"), "*")


def key_collisions(stored: DataFrame, family: str) -> DataFrame:
    """Master keys held by two or more stored rows; ``distinct_rows`` counts distinct whole rows.

    Rows are first grouped on all their columns (nulls equal to nulls), with
    partial aggregation, then the distinct rows of each key are counted.
    """
    keyed = keyed_store(stored, family)
    cols = stored.columns
    per_row = keyed.groupBy("family", "master_key", *cols).agg(F.count("*").alias("n"))
    return per_row.groupBy("family", "master_key").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("*").cast("bigint").alias("distinct_rows")
    ).where(F.col("rows") >= 2)


def merged_master(stored: DataFrame, new_rows: DataFrame, schema: RecordSchema) -> DataFrame:
    """Upsert: one row per master key from either side; per counter the new non-null value wins.

    Both sides are tagged with a priority and aggregated together, so the merge
    is one shuffle with partial aggregation and no join. Where the stored side
    holds a key in several differing rows, one of their values is kept.
    """
    family = schema.family
    counters = schema.counter_names
    keys = key_columns(family)

    def side(df: DataFrame, priority: int) -> DataFrame:
        present = set(df.columns)
        return df.select(
            master_key(family).alias("master_key"),
            F.lit(priority).alias("priority"),
            *[F.col(k) for k in keys],
            *[(F.col(c) if c in present else F.lit(None)).cast("double").alias(c) for c in counters],
        )

    both = side(stored, 0).unionByName(side(new_rows, 1))
    aggs = [F.max_by(F.col(k), F.col("priority")).alias(k) for k in keys]
    aggs += [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("priority"))).alias(c) for c in counters]
    merged = both.groupBy("master_key").agg(*aggs)
    return merged.select(*[F.col(f.name).cast(f.data_type).alias(f.name) for f in schema.fields])


def replace_master(stored: DataFrame, new_rows: DataFrame, schema: RecordSchema, target: str) -> str:
    """Write the merged master as a new Parquet dataset and move it to ``target`` once complete."""
    return swap_in(merged_master(stored, new_rows, schema), target)


def master_rows(master: DataFrame, schema: RecordSchema) -> DataFrame:
    """A master as ``master_key, key..., counters map`` (non-null counters only)."""
    keys = key_columns(schema.family)
    counters = [c for c in schema.counter_names if c in master.columns]
    return master.select(
        master_key(schema.family).alias("master_key"), *keys, counters_map(counters).alias("counters")
    )
