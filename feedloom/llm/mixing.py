"""Mix sources to target weights along a curriculum that changes over the training run.

Each source has a weight at the start and one at the end of training and moves between
them in a straight line. The average weight sets how many words the source gives in
total. Its words are asked for at a rate in step with its current weight, so the share
of them asked for by time ``t`` is the integral of the line. Inverting that integral
turns a document's place among its source's words into the time it is trained on, and
a range sort by time puts the mix in order.

A source smaller than its target is read again from its first document, up to a limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.rows import with_row_id

#: Everything but space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Schedule:
    """A source's weight at the start and at the end of training."""

    start: float
    end: float

    @property
    def mean(self) -> float:
        return (self.start + self.end) / 2

    @property
    def slope(self) -> float:
        """Change of weight as a share of the mean; 0 is level, 1 starts at nothing."""
        return (self.end - self.start) / (self.end + self.start)


#: Given to the sources in order of their names, again from the first after the last.
SCHEDULES = (Schedule(6.0, 4.0), Schedule(2.0, 2.0), Schedule(0.5, 1.5))

#: Words of the mix as a share of all words, and the most often a source is read.
TOTAL_SHARE = 1.5
MOST_PASSES = 2

#: Columns that tell the rows of a mix apart and hold their training time while it is put in order.
ROW = "__row_id"
TIME = "__training_time"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    schedules: tuple[Schedule, ...] = SCHEDULES,
    total_share: float = TOTAL_SHARE,
    most_passes: int = MOST_PASSES,
) -> DataFrame:
    """``source, source_size, target, slope`` from ``sizes(source, source_size)``, one row per source.

    Targets share the mix by weight. A source stops at ``most_passes`` times its size,
    and the others share what it leaves, again by weight. Sources reach that limit in
    order of limit over weight; the level at which the rest is shared is the highest
    that any number of stopped sources gives.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(schedules) + 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), turn.cast("int"))
    weighted = sizes.select(
        "source",
        "source_size",
        pick([s.mean for s in schedules]).alias("weight"),
        pick([s.slope for s in schedules]).alias("slope"),
        (F.col("source_size") * F.lit(most_passes)).cast("double").alias("limit"),
    )
    everyone = Window.partitionBy()
    stopped = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(everyone) * total_share - F.coalesce(F.sum("limit").over(stopped), F.lit(0.0))
    weights = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(stopped), F.lit(0.0))
    return weighted.withColumn("level", left / weights).select(
        "source",
        "source_size",
        F.least("limit", F.max("level").over(everyone) * F.col("weight")).alias("target"),
        "slope",
    )


def demand_time(share: Column, slope: Column) -> Column:
    """When a source's first ``share`` of words has been asked for: solves ``(1 - slope) t + slope t^2 = share``."""
    level = 1 - slope
    return 2 * share / (level + F.sqrt(F.greatest(level * level + 4 * slope * share, F.lit(0.0))))


def mix(
    docs: DataFrame,
    schedules: tuple[Schedule, ...] = SCHEDULES,
    total_share: float = TOTAL_SHARE,
    most_passes: int = MOST_PASSES,
) -> DataFrame:
    """What the mix takes of each row of ``docs(doc_id, source, text)``; other columns are ignored.

    Returns ``doc_id, source, size, source_size, target, passes, taken``. ``passes``
    lists each reading of the document as ``words`` taken and training ``time`` from 0
    to 1; ``taken`` is the sum of its words. A source's documents follow each other in
    an order drawn from their ids, and the one in which a target ends gives only the
    words still missing. A null source is a source of its own, null texts have no words
    and documents without words are never taken. Repeated rows are mixed one by one, texts
    of any length count in full, and an empty table gives no rows.
    """
    # The table is narrow. Written once, it gives the ranges and running sums below the same rows.
    sized = docs.select(
        "doc_id", "source", word_count("text").alias("size"), F.xxhash64("doc_id", "source").alias("draw")
    ).checkpoint()
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), schedules, total_share, most_passes
    ).checkpoint()
    # A large source spreads over many ranges; each range needs only the total of those before it.
    ranged = (
        sized.repartitionByRange("source", "draw", "doc_id", "size").withColumn("range", F.spark_partition_id()).checkpoint()
    )
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranged.groupBy("source", "range")
        .agg(F.sum("size").alias("in_range"))
        .withColumn("before", F.coalesce(F.sum("in_range").over(before), F.lit(0)))
        .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .select(F.col("source").alias("name"), F.col("range").alias("part"), "before", "source_size", "target", "slope")
    )
    within = Window.partitionBy("range", "source").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        ranged.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(ranges, (F.col("range") == F.col("part")) & F.col("source").eqNullSafe(F.col("name")))
        .withColumn("at", F.col("before") + F.col("within"))
    )
    goal = F.round("target").cast("long")
    readings = []
    for k in range(most_passes):
        start = F.col("at") + F.col("source_size") * k
        words = F.greatest(F.least(goal - start, F.col("size")), F.lit(0))
        share = F.least((start + words / 2) / F.greatest("target", F.lit(1.0)), F.lit(1.0))
        readings.append(F.struct(words.alias("words"), demand_time(share, F.col("slope")).alias("time")))
    passes = F.filter(F.array(*readings), lambda r: r["words"] > 0)
    return placed.withColumn("passes", passes).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "passes",
        F.aggregate("passes", F.lit(0).cast("long"), lambda total, r: total + r["words"]).alias("taken"),
    )


def by_time(readings: DataFrame) -> DataFrame:
    """Readings with their row and training time, range-sorted into the order of training."""
    return readings.repartitionByRange(TIME, ROW).sortWithinPartitions(TIME, ROW)


def training_places(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix`` with what the mix, put in training order, holds of each.

    ``passes`` gives way to ``first_time`` and ``first_place``, the training time of a row's first
    reading and the number of words trained on before it; both are null for rows left out.
    ``taken`` counts the words of the ordered mix.
    """
    # Rows may repeat, so each is numbered, and written for the number to last.
    rows = mixed.drop("taken").withColumn(ROW, F.monotonically_increasing_id()).checkpoint()
    readings = rows.select(ROW, F.inline("passes")).withColumnRenamed("time", TIME)
    ordered = by_time(readings).withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    ranges = ordered.groupBy("range").agg(F.sum("words").alias("in_range"))
    ranges = ranges.select("range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("range").orderBy(TIME, ROW).rowsBetween(Window.unboundedPreceding, -1)
    placed = ordered.withColumn("within", F.coalesce(F.sum("words").over(within), F.lit(0))).join(F.broadcast(ranges), "range")
    held = placed.groupBy(ROW).agg(
        F.sum("words").alias("held"), F.min(TIME).alias("first_time"), F.min(F.col("before") + F.col("within")).alias("first_place")
    )
    return rows.join(held, ROW, "left").select(
        *[c for c in mixed.columns if c not in ("passes", "taken")],
        F.coalesce("held", F.lit(0)).cast("long").alias("taken"),
        "first_time",
        "first_place",
    )


def in_training_order(docs: DataFrame) -> DataFrame:
    """The documents of the mix, repeats included, with all their columns and sorted by training time.

    A reading that takes less than half of a document leaves it out and any other takes
    it whole, so texts are never cut. Rows are told apart by ``with_row_id``, for which
    ``docs`` must be fit; a missing or repeated doc_id does no harm.
    """
    rows = with_row_id(docs, ROW)
    read = mix(rows.select(F.col(ROW).alias("doc_id"), "source", "text")).select(
        F.col("doc_id").alias(ROW), "size", F.explode("passes").alias("reading")
    )
    times = read.where(2 * F.col("reading.words") >= F.col("size")).select(ROW, F.col("reading.time").alias(TIME))
    return by_time(rows.join(times, ROW)).select(*docs.columns)
