"""Join alert polygons that meet in place and time into storms.

A polygon is a box in three dimensions: longitude, latitude and time. Boxes that share
a point meet, and a storm is all that is linked by meetings. Where a storm is dense,
almost all of its boxes meet each other, so pairs are not listed there. Space is cut
into cells instead, and each box stands in every cell that it touches:

* if all boxes of a cell have a point in common, or one of them fills the cell, the
  boxes are all linked: each gets one link to the smallest id;
* if a cell has few boxes, they are compared in pairs;
* any other cell is cut into smaller ones, along the dimensions in which its boxes have
  nothing in common.

Two boxes that meet stand together in some cell at every stage, so no link is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.geometry import parsed_rings
from feedloom.operators.graph import connected_components
from feedloom.session import fresh_dir

#: Cells along each dimension at first, and how many each becomes when it is cut.
CELLS = 8
CUT = 4

#: Boxes of a cell that are compared in pairs.
FEW = 32

#: Most stages. Boxes that are still mixed then differ by less than their coordinates can tell.
STAGES = 20

#: Lower and upper bound of a box in each dimension.
BOUNDS = (("min_lon", "max_lon"), ("min_lat", "max_lat"), ("start", "end"))


def polygon_boxes(polys: DataFrame) -> DataFrame:
    """``object_id, start, end`` (epoch milliseconds) and bounding box of each polygon with rings and a period.

    Rows that share an OBJECTID are one polygon, from their earliest start to their
    latest end. One that ends before it starts is left out.
    """
    points = F.flatten("rings")
    along = lambda i: F.transform(points, lambda p: p[i])
    boxes = polys.select(
        F.col("OBJECTID").try_cast("bigint").alias("object_id"),
        F.col("START_DATE_TIME").try_cast("bigint").alias("start"),
        F.col("END_DATE_TIME").try_cast("bigint").alias("end"),
        parsed_rings(F.col("rings")).alias("rings"),
    ).select(
        "object_id", "start", "end", F.col("rings").isNotNull().alias("shaped"),
        F.array_min(along(0)).alias("min_lon"), F.array_max(along(0)).alias("max_lon"),
        F.array_min(along(1)).alias("min_lat"), F.array_max(along(1)).alias("max_lat"),
    )
    lower, upper = ("start", "min_lon", "min_lat"), ("end", "max_lon", "max_lat")
    return (
        boxes.where(F.col("object_id").isNotNull())
        .groupBy("object_id")
        .agg(F.max("shaped").alias("shaped"), *(F.min(c).alias(c) for c in lower), *(F.max(c).alias(c) for c in upper))
        .where(F.col("shaped") & (F.col("start") <= F.col("end")))
        .drop("shaped")
    )


def _all(conditions: list[Column]) -> Column:
    return reduce(Column.__and__, conditions)


def box_links(boxes: DataFrame) -> DataFrame:
    """``src, dst``: links between ``boxes(id, <BOUNDS>)`` that join all boxes which meet, directly or through others.

    Boxes meet if they have at least a point in common. Boxes with a null bound meet none.
    """
    spark = boxes.sparkSession
    work = fresh_dir(spark, "box-links")
    names = [c for pair in BOUNDS for c in pair]
    boxes = boxes.select("id", *names).dropna()
    limits = boxes.agg(*(F.min(low).cast("double").alias(low) for low, _ in BOUNDS), *(F.max(high).cast("double").alias(high) for _, high in BOUNDS)).first()
    if limits["start"] is None:
        return spark.createDataFrame([], "src long, dst long")

    def cell_of(name: str, dimension: int) -> Column:
        low, high = (limits[c] for c in BOUNDS[dimension])
        share = (F.col(name).cast("double") - low) / ((high - low) or 1.0)
        return F.least(F.floor(share * F.col(f"cells{dimension}")), F.col(f"cells{dimension}") - 1)

    # A cell is one of ``cells`` along each dimension, with the number ``at``.
    keys = [f"{name}{i}" for i in range(3) for name in ("cells", "at")]
    rows = boxes.select("*", *(F.lit(i % 2 == 0).cast("long").alias(key) for i, key in enumerate(keys)))
    rows = rows.select("*", *(F.lit(CELLS).alias(f"cut{i}") for i in range(3)))
    links = []
    for stage in range(STAGES):
        for i, (low, high) in enumerate(BOUNDS):
            at, cut = F.col(f"at{i}"), F.col(f"cut{i}")
            rows = rows.withColumn(f"cells{i}", F.col(f"cells{i}") * cut)
            first, last = F.greatest(cell_of(low, i), at * cut), F.least(cell_of(high, i), at * cut + cut - 1)
            rows = rows.withColumn(f"at{i}", F.explode(F.sequence(first, last)))
        fills = _all([(cell_of(low, i) < F.col(f"at{i}")) & (cell_of(high, i) > F.col(f"at{i}")) for i, (low, high) in enumerate(BOUNDS)])
        rows.select("id", *names, *keys, fills.alias("fills")).write.parquet(f"{work}/rows-{stage}")
        rows = spark.read.parquet(f"{work}/rows-{stage}")
        shared = [F.max(low) <= F.min(high) for low, high in BOUNDS]
        # Written before the join, so that the rows of a cell can be spread over tasks.
        rows.groupBy(*keys).agg(
            F.count("*").alias("n"),
            F.min("id").alias("centre"),
            (_all(shared) | F.max("fills")).alias("linked"),
            *(F.when(one, 1).otherwise(CUT).alias(f"cut{i}") for i, one in enumerate(shared)),
        ).where("n > 1").write.parquet(f"{work}/cells-{stage}")
        placed = rows.drop("fills").join(spark.read.parquet(f"{work}/cells-{stage}"), keys)
        links.append(placed.where("linked").select(F.col("id").alias("src"), F.col("centre").alias("dst")))
        mixed = placed.where("not linked")
        few = mixed if stage == STAGES - 1 else mixed.where(F.col("n") <= FEW)
        a, b = few.alias("a"), few.alias("b")
        meet = [(F.col(f"a.{low}") <= F.col(f"b.{high}")) & (F.col(f"b.{low}") <= F.col(f"a.{high}")) for low, high in BOUNDS]
        pairs = a.join(b, [*(F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys), F.col("a.id") < F.col("b.id"), *meet])
        links.append(pairs.select(F.col("a.id").alias("src"), F.col("b.id").alias("dst")))
        rows = mixed.where(F.col("n") > FEW).select("id", *names, *keys, *(f"cut{i}" for i in range(3)))
        if rows.isEmpty():
            break
    return reduce(DataFrame.union, links).distinct()


def storm_events(polys: DataFrame) -> DataFrame:
    """One row per storm: its smallest OBJECTID, its polygons and clients, its period and its bounding box."""
    path = fresh_dir(polys.sparkSession, "storm-boxes")
    polygon_boxes(polys).write.parquet(path)
    boxes = polys.sparkSession.read.parquet(path)
    alone = boxes.select(F.col("object_id").alias("src"), F.col("object_id").alias("dst"))
    storms = connected_components(box_links(boxes.withColumnRenamed("object_id", "id")).union(alone))
    storms = storms.select(F.col("node").alias("object_id"), F.col("component").alias("storm_id")).checkpoint()
    extents = boxes.join(storms, "object_id").groupBy("storm_id").agg(
        F.count("*").alias("polygons"),
        F.timestamp_millis(F.min("start")).alias("start_time"),
        F.timestamp_millis(F.max("end")).alias("end_time"),
        *(f(c).alias(c) for f, c in ((F.min, "min_lon"), (F.max, "max_lon"), (F.min, "min_lat"), (F.max, "max_lat"))),
    )
    owners = polys.select(F.col("OBJECTID").try_cast("bigint").alias("object_id"), F.col("CLIENT_ID").alias("client")).dropna().distinct()
    clients = owners.join(storms, "object_id").groupBy("storm_id").agg(F.countDistinct("client").alias("clients"))
    return extents.join(clients, "storm_id", "left").select(
        "storm_id", "polygons", F.coalesce("clients", F.lit(0)).cast("long").alias("clients"),
        "start_time", "end_time", "min_lon", "max_lon", "min_lat", "max_lat",
    )
