"""Spread alert polygons over the days on which they are active, and over the grid cells that they cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.alerts import normalized_event_type, utc_date
from feedloom.operators.geometry import parsed_rings, rings_area

#: Grid cells per degree, in both directions.
CELLS_PER_DEGREE = 10


def active_days(polys: DataFrame) -> DataFrame:
    """``object_id, client_id, event_type, rings, day``: polygons with rings on each UTC day of their period.

    Equal deliveries count once. The days run from that of the start to that of the end,
    both included; a polygon without a period, or whose end comes before its start, has none.
    """
    rows = polys.select(
        F.col("OBJECTID").try_cast("bigint").alias("object_id"),
        F.col("CLIENT_ID").try_cast("bigint").alias("client_id"),
        normalized_event_type(F.col("EVENT_TYPE")).alias("event_type"),
        F.when(
            F.col("START_DATE_TIME").try_cast("bigint") <= F.col("END_DATE_TIME").try_cast("bigint"),
            F.struct(utc_date(F.col("START_DATE_TIME")).alias("first"), utc_date(F.col("END_DATE_TIME")).alias("last")),
        ).alias("days"),
        "rings",
    ).where("object_id is not null and days is not null")
    once = rows.groupBy("object_id", "client_id", "event_type", "days").agg(F.any_value("rings", True).alias("rings"))
    shaped = once.withColumn("rings", parsed_rings(F.col("rings"))).where("rings is not null")
    return shaped.select("object_id", "client_id", "event_type", "rings", F.explode(F.sequence("days.first", "days.last")).alias("day"))


def client_coverage(polys: DataFrame) -> DataFrame:
    """Per client and day: the polygons active, the box around them and the sum of their areas.

    Each OBJECTID counts once a day, and where polygons overlap each counts in full.
    """
    points = F.flatten("rings")
    along = lambda i: F.transform(points, lambda p: p[i])
    figures = {
        "min_lon": F.array_min(along(0)), "max_lon": F.array_max(along(0)),
        "min_lat": F.array_min(along(1)), "max_lat": F.array_max(along(1)),
        "area": rings_area(F.col("rings")),
    }
    days = active_days(polys.where("CLIENT_ID is not null")).where("client_id is not null")
    rows = days.select("client_id", "day", "object_id", *(c.alias(name) for name, c in figures.items()))
    once = rows.groupBy("client_id", "day", "object_id").agg(*(F.any_value(name).alias(name) for name in figures))
    return once.groupBy("client_id", "day").agg(
        F.count("*").alias("polygons"),
        F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon"),
        F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat"),
        F.sum("area").alias("area"),
    )


def covered_cells(rings: Column) -> Column:
    """The grid cells whose centre lies inside ``rings``, as an array of ``x, y``.

    Cell ``(x, y)`` has its centre at ``(x + 0.5, y + 0.5) / CELLS_PER_DEGREE``. Each line
    of centres crosses the edges of all rings in an even number of places; what lies
    between the first and the second of them is inside, between the third and the fourth
    as well, and so on. So holes are left out, whichever way the rings run.
    """
    closed = F.transform(rings, lambda r: F.concat(r, F.slice(r, 1, 1)))
    edges = F.flatten(
        F.transform(closed, lambda r: F.zip_with(r, F.slice(r, 2, F.greatest(F.size(r) - 1, F.lit(0))), lambda a, b: F.struct(
            a[0].alias("ax"), a[1].alias("ay"), b[0].alias("bx"), b[1].alias("by")
        )))
    )
    edges = F.filter(edges, lambda e: e["ay"] != e["by"])
    # The first centre at or after a place on the scale of degrees.
    place = lambda degrees: F.ceil(degrees * CELLS_PER_DEGREE - 0.5).try_cast("int")
    lats = F.transform(F.flatten(rings), lambda p: p[1])
    low, high = place(F.array_min(lats)), place(F.array_max(lats))

    def line(y: Column) -> Column:
        lat = (y + 0.5) / CELLS_PER_DEGREE
        crossed = F.filter(edges, lambda e: (e["ay"] <= lat) != (e["by"] <= lat))
        at = F.array_sort(F.transform(crossed, lambda e: place(e["ax"] + (lat - e["ay"]) / (e["by"] - e["ay"]) * (e["bx"] - e["ax"]))))
        spans = F.filter(F.transform(at, lambda x, i: F.struct(x.alias("start"), F.get(at, i + 1).alias("end"), i.alias("i"))), lambda s: (s["i"] % 2 == 0) & (s["start"] < s["end"]))
        return F.flatten(F.transform(spans, lambda s: F.transform(F.sequence(s["start"], s["end"] - 1), lambda x: F.struct(x.alias("x"), y.alias("y")))))

    return F.when(low <= high, F.flatten(F.transform(F.sequence(low, high), line)))


def exposure_grid(polys: DataFrame) -> DataFrame:
    """Per day, event type and grid cell: the polygons and the clients whose warnings cover the cell's centre."""
    days = active_days(polys)
    # A polygon's cells are found once and then listed for each of its days.
    shapes = days.groupBy("object_id").agg(F.any_value("rings").alias("rings"))
    cells = shapes.select("object_id", covered_cells(F.col("rings")).alias("cells"))
    spread = days.select("object_id", "client_id", "event_type", "day").distinct().join(cells, "object_id")
    return (
        spread.select("day", "event_type", "object_id", "client_id", F.inline("cells"))
        .groupBy("day", "event_type", "x", "y")
        .agg(F.countDistinct("object_id").alias("polygons"), F.countDistinct("client_id").alias("clients"))
    )
