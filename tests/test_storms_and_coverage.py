"""Storms, days under alert and the exposure grid against direct computations over all polygons."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from alert_model import polygons
from feedloom.operators import storms as S
from feedloom.operators.coverage import covered_cells
from feedloom.operators.geometry import parsed_rings
from feedloom.plans import alert_queries as AQ

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def whole(value):
    try:
        return int(value)
    except (TypeError, ValueError):
        return None


def shaped_polygons(folder):
    """Polygon rows with usable rings, their numbers read."""
    for p in polygons(folder):
        rings = p["rings"]
        usable = isinstance(rings, list) and rings and all(isinstance(r, list) and all(isinstance(q, list) and len(q) >= 2 for q in r) for r in rings)
        if whole(p["OBJECTID"]) is None or not usable:
            continue
        yield {
            "id": whole(p["OBJECTID"]), "client": whole(p["CLIENT_ID"]), "start": whole(p["START_DATE_TIME"]), "end": whole(p["END_DATE_TIME"]),
            "event": None if p["EVENT_TYPE"] is None else str(p["EVENT_TYPE"]).strip().upper(), "rings": rings, "points": [q for r in rings for q in r],
        }


def days(p):
    if p["start"] is None or p["end"] is None or p["end"] < p["start"]:
        return []
    first, last = ((EPOCH + timedelta(milliseconds=p[k])).date() for k in ("start", "end"))
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def groups(boxes: dict[int, tuple]) -> dict[int, int]:
    """The smallest id that meetings lead to, comparing all pairs."""
    group = {i: i for i in boxes}
    for a, x in boxes.items():
        for b, y in boxes.items():
            if a < b and group[a] != group[b] and all(x[2 * k] <= y[2 * k + 1] and y[2 * k] <= x[2 * k + 1] for k in range(3)):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_storm_events(spark, table_dir):
    boxes, clients = {}, defaultdict(set)
    for p in shaped_polygons(table_dir):
        if p["client"] is not None:
            clients[p["id"]].add(p["client"])
        lons, lats = zip(*((q[0], q[1]) for q in p["points"]))
        old = boxes.get(p["id"])
        times = [[t for t in (p[k], old and old[i]) if t is not None] for i, k in enumerate(("start", "end"))]
        boxes[p["id"]] = (min(times[0], default=None), max(times[1], default=None), min(lons), max(lons), min(lats), max(lats))
    boxes = {i: b for i, b in boxes.items() if None not in b and b[0] <= b[1]}
    storms = defaultdict(list)
    for i, g in groups(boxes).items():
        storms[g].append(i)
    want = {
        (g, len(ids), len(set().union(*(clients[i] for i in ids))), *(f(boxes[i][k] for i in ids) for k, f in enumerate((min, max) * 3)))
        for g, ids in storms.items()
    }
    ms = lambda t: round(t.replace(tzinfo=timezone.utc).timestamp() * 1000)
    rows = AQ.alert_storm_events(spark, table_dir).collect()
    got = {(r["storm_id"], r["polygons"], r["clients"], ms(r["start_time"]), ms(r["end_time"]), *r[5:]) for r in rows}
    assert got == want and len(rows) == len(want)


@pytest.mark.parametrize("spread", [0.3, 6.0])
def test_links_in_dense_and_loose_groups_of_boxes(spark, monkeypatch, spread):
    """Boxes around a few centres, with some that only touch, some without extent and one far off."""
    monkeypatch.setattr(S, "FEW", 4)
    rng = random.Random(spread)
    boxes = {}
    for i in range(500):
        low = [round(rng.choice([0, 10, 20]) + rng.gauss(0, spread), 1) for _ in range(3)]
        size = [rng.choice([0, 0.1, 1, 1, 2]) for _ in range(3)]
        boxes[i] = (int(low[0] * 10), int((low[0] + size[0]) * 10), low[1], low[1] + size[1], low[2], low[2] + size[2])
    boxes[500] = (10**12, 10**12 + 5, 1e9, 1e9, -1e9, -1e9)
    table = spark.createDataFrame([(i, *b) for i, b in boxes.items()], "id long, start long, end long, min_lon double, max_lon double, min_lat double, max_lat double")
    links = [tuple(r) for r in S.box_links(table).collect()]
    group = {i: i for i in boxes}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {i: low if g == high else g for i, g in group.items()}
    assert group == groups(boxes)


def test_a_dense_storm_is_linked_without_listing_its_pairs(spark):
    i = F.col("id")
    boxes = spark.range(3000).select(
        "id", (i % 50).alias("start"), (i % 50 + 100).alias("end"),
        *((sign * (1 + (i * k % 97) / 100)).alias(name) for k, (name, sign) in enumerate([("min_lon", -1), ("max_lon", 1), ("min_lat", -1), ("max_lat", 1)], 3)),
    )
    assert 2999 <= S.box_links(boxes).count() < 100_000


def test_client_coverage(spark, table_dir):
    areas = {r["object_id"]: r["area"] for r in AQ.alert_polygon_area(spark, table_dir).collect()}
    members = defaultdict(dict)
    for p in shaped_polygons(table_dir):
        for day in days(p) if p["client"] is not None else []:
            members[p["client"], day][p["id"]] = p["points"]
    rows = AQ.alert_client_coverage(spark, table_dir).collect()
    assert {(r["client_id"], r["day"]) for r in rows} == set(members) and len(rows) == len(members)
    for r in rows:
        inside = members[r["client_id"], r["day"]]
        lons, lats = zip(*((q[0], q[1]) for points in inside.values() for q in points))
        assert (r["polygons"], r["min_lon"], r["max_lon"], r["min_lat"], r["max_lat"]) == (len(inside), min(lons), max(lons), min(lats), max(lats))
        assert r["area"] == pytest.approx(sum(areas[i] for i in inside))


def covers(rings, lon, lat) -> bool:
    odd = False
    for ring in rings:
        for a, b in zip(ring, ring[1:] + ring[:1]):
            if (a[1] > lat) != (b[1] > lat) and lon < a[0] + (lat - a[1]) / (b[1] - a[1]) * (b[0] - a[0]):
                odd = not odd
    return odd


def cells_by_centre(rings) -> set[tuple[int, int]]:
    lons, lats = zip(*((q[0], q[1]) for r in rings for q in r)) if any(rings) else ((0,), (0,))
    area = [(x, y) for x in range(int(min(lons) * 10) - 2, int(max(lons) * 10) + 3) for y in range(int(min(lats) * 10) - 2, int(max(lats) * 10) + 3)]
    return {(x, y) for x, y in area if covers(rings, (x + 0.5) / 10, (y + 0.5) / 10)}


def test_exposure_grid(spark, table_dir):
    want = defaultdict(lambda: (set(), set()))
    cells = {}
    for p in shaped_polygons(table_dir):
        spread = days(p)
        if spread and p["id"] not in cells:
            cells[p["id"]] = cells_by_centre(p["rings"])
        for day in spread:
            for cell in cells[p["id"]]:
                ids, clients = want[day, p["event"], *cell]
                ids.add(p["id"])
                clients.update({p["client"]} - {None})
    got = {tuple(r)[:4]: tuple(r)[4:] for r in AQ.alert_exposure_grid(spark, table_dir).collect()}
    assert got == {key: (len(ids), len(clients)) for key, (ids, clients) in want.items()}


def test_cells_of_polygons_with_holes(spark):
    """An outer ring that is not closed, with a hole, a second part and rings without extent."""
    rings = [
        [[0.03, 0.02], [2.01, 0.11], [1.87, 1.93], [-0.14, 1.51]],
        [[0.52, 0.47], [0.61, 1.12], [1.23, 0.98], [0.52, 0.47]],
        [[3.01, 0.02], [3.99, 0.02], [3.52, 1.03], [3.01, 0.02]],
        [],
        [[0.5, 0.5]],
    ]
    found = spark.range(1).select(F.inline(covered_cells(parsed_rings(F.lit(str(rings)))))).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == cells_by_centre(rings)
