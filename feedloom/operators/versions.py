"""Tell from when to when each version of a record was in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force(versions: DataFrame, keys: list[str], issued: str, order: list[str]) -> DataFrame:
    """``versions`` with ``replaced``, when a higher version was first issued (null if none was).

    Versions of the same ``keys`` are ordered by ``order``; nulls come first. A version that
    a higher one preceded, or came out with, was never in force and is left out, so of rows
    that tie throughout one stays.
    """
    higher = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    replaced = versions.withColumn("replaced", F.min(issued).over(higher))
    return replaced.where(F.col("replaced").isNull() | (F.col(issued) < F.col("replaced")))
