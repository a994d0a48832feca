"""Planar geometry of alert polygons held as ``rings`` JSON text (lists of [lon, lat] points).

All measures are array expressions evaluated per row inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RINGS_TYPE = "array<array<array<double>>>"


def parsed_rings(rings: Column) -> Column:
    """Rings as ``array<array<array<double>>>``; null unless every point has a lon and a lat."""
    parsed = F.from_json(rings, RINGS_TYPE)
    ok = (F.size(parsed) > 0) & F.forall(
        parsed, lambda r: r.isNotNull() & F.forall(r, lambda p: p.isNotNull() & (F.size(p) >= 2))
    )
    return F.when(ok, parsed)


def _all_points(rings: Column) -> Column:
    return F.flatten(rings)


def ring_signed_area(ring: Column) -> Column:
    """Shoelace sum over consecutive points, closing the ring when its last point differs from its first."""
    n = F.size(ring)
    first = F.element_at(ring, 1)
    last = F.element_at(ring, -1)
    closed_pts = F.when(
        (first[0] == last[0]) & (first[1] == last[1]), ring
    ).otherwise(F.concat(ring, F.array(first)))
    m = F.size(closed_pts)
    crosses = F.zip_with(
        F.slice(closed_pts, 1, m - 1),
        F.slice(closed_pts, 2, m - 1),
        lambda a, b: a[0] * b[1] - b[0] * a[1],
    )
    total = F.aggregate(crosses, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n >= 2, total / 2.0).otherwise(F.lit(0.0))


def _with_object(polys: DataFrame) -> DataFrame:
    return polys.where(F.col("OBJECTID").isNotNull()).select(
        F.col("OBJECTID").try_cast("bigint").alias("object_id"), parsed_rings(F.col("rings")).alias("r")
    ).where(F.col("r").isNotNull() & F.col("object_id").isNotNull())


def polygon_shapes(polys: DataFrame) -> DataFrame:
    """Per OBJECTID: rings, points, bounding box and closure of every ring."""
    rows = _with_object(polys)
    pts = _all_points(F.col("r"))
    lons = F.transform(pts, lambda p: p[0])
    lats = F.transform(pts, lambda p: p[1])
    shaped = rows.select(
        "object_id",
        F.size("r").cast("int").alias("n_rings"),
        F.size(pts).cast("int").alias("n_points"),
        F.array_min(lons).alias("min_lon"),
        F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lats).alias("max_lat"),
        F.forall(
            "r",
            lambda ring: (F.size(ring) > 0)
            & (F.element_at(ring, 1)[0] == F.element_at(ring, -1)[0])
            & (F.element_at(ring, 1)[1] == F.element_at(ring, -1)[1]),
        ).alias("closed"),
    )
    # Rows sharing an OBJECTID carry the same rings; keep one of them.
    return shaped.groupBy("object_id").agg(
        *[F.any_value(c).alias(c) for c in shaped.columns if c != "object_id"]
    )


def rings_area(rings: Column) -> Column:
    """Absolute value of the summed signed ring areas (holes run the other way)."""
    return F.abs(F.aggregate(F.transform(rings, ring_signed_area), F.lit(0.0), lambda acc, x: acc + x))


def polygon_areas(polys: DataFrame) -> DataFrame:
    """Per OBJECTID: the area of its rings."""
    rows = _with_object(polys)
    areas = rows.select("object_id", rings_area(F.col("r")).alias("area"))
    return areas.groupBy("object_id").agg(F.any_value("area").alias("area"))
