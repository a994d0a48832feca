"""Alert jobs against the Python model of the flattening rules."""

import json
import math
from collections import Counter, defaultdict

import pytest

from alert_model import ATTRS, normalize, polygons, quarantine
from feedloom.plans import alert_queries as AQ
from feedloom.sinks.datasets import EXPORT_NULL, EXPORT_SEPARATOR


def _spark_key(r):
    rings = None if r["rings"] is None else json.dumps(json.loads(r["rings"]), sort_keys=True)
    return (r["source_file"], rings) + tuple(normalize(r[a]) for a in ATTRS)


def _model_key(r):
    rings = None if r["rings"] is None else json.dumps(r["rings"], sort_keys=True)
    return (r["source_file"], rings) + tuple(
        normalize(json.dumps(r[a]) if not isinstance(r[a], str) and r[a] is not None else r[a],
                  "s" if isinstance(r[a], str) else None) if r[a] is not None else None
        for a in ATTRS
    )


def test_polygons_match_model(spark, table_dir):
    got = Counter(_spark_key(r.asDict()) for r in AQ.source_polygons(spark, table_dir).collect())
    want = Counter(_model_key(r) for r in polygons(table_dir))
    assert got == want


def test_polygon_view_columns(spark, table_dir):
    df = AQ.alert_polygons_view(spark, table_dir)
    assert df.columns == ["rings", *ATTRS]
    assert all(t == "string" for _, t in df.dtypes)


def test_quarantine_matches_model(spark, table_dir):
    got = Counter(tuple(r) for r in AQ.alert_line_quarantine(spark, table_dir).collect())
    assert got == Counter(quarantine(table_dir))



def test_export_records_format(spark):
    # Made-up rows for the test: one with a null, one with an empty string and a newline.
    rows = [("a", None, "", "x\ny")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string")
    from feedloom.sinks.datasets import delimited_record

    rec = df.select(delimited_record(df.columns).alias("r")).collect()[0]["r"]
    assert rec == EXPORT_SEPARATOR.join(["a", EXPORT_NULL, "", "x\ny"])


def _overlaps_brute(polys):
    per = defaultdict(lambda: {"start": [], "end": [], "client": []})
    for p in polys:
        if p["ALERT_ID"] is None:
            continue
        d = per[p["ALERT_ID"]]
        for k, col in (("start", "START_DATE_TIME"), ("end", "END_DATE_TIME"), ("client", "CLIENT_ID")):
            v = p[col]
            if v is not None:
                try:
                    d[k].append(int(v))
                except (TypeError, ValueError):
                    pass
    alerts = {a: (min(d["start"]), max(d["end"]), max(d["client"]))
              for a, d in per.items() if d["start"] and d["end"] and d["client"]}
    out = {}
    names = sorted(alerts)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            sa, ea, ca = alerts[a]
            sb, eb, cb = alerts[b]
            if ca == cb and sa < eb and sb < ea:
                out[(ca, a, b)] = (min(ea, eb) - max(sa, sb)) / 60000.0
    return out


def test_overlapping_alerts_match_brute_force(spark, table_dir):
    got = {(r["client_id"], r["alert_a"], r["alert_b"]): r["overlap_minutes"]
           for r in AQ.alert_overlapping_alerts(spark, table_dir).collect()}
    want = _overlaps_brute(polygons(table_dir))
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k])


def test_overlap_small_buckets_agree(spark, table_dir):
    a = {tuple(r) for r in AQ.alert_overlapping_alerts(spark, table_dir).collect()}
    b = {tuple(r) for r in AQ.alert_overlapping_alerts(spark, table_dir, bucket_ms=600_000).collect()}
    assert a == b


def _shoelace(rings):
    total = 0.0
    for ring in rings:
        pts = list(ring)
        if len(pts) < 2:
            continue
        if pts[0][:2] != pts[-1][:2]:
            pts = pts + [pts[0]]
        total += sum(pts[i][0] * pts[i + 1][1] - pts[i + 1][0] * pts[i][1] for i in range(len(pts) - 1)) / 2.0
    return abs(total)


def test_polygon_area_and_shape(spark, table_dir):
    want_area = {}
    want_shape = {}
    for p in polygons(table_dir):
        rings = p["rings"]
        if p["OBJECTID"] is None or not isinstance(rings, list) or not rings:
            continue
        if not all(isinstance(r, list) and all(isinstance(pt, list) and len(pt) >= 2 for pt in r) for r in rings):
            continue
        oid = int(p["OBJECTID"])
        want_area[oid] = _shoelace(rings)
        pts = [pt for r in rings for pt in r]
        want_shape[oid] = (len(rings), len(pts), all(r and r[0][:2] == r[-1][:2] for r in rings))
    got = {r["object_id"]: r["area"] for r in AQ.alert_polygon_area(spark, table_dir).collect()}
    assert set(got) == set(want_area)
    for k, v in want_area.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9)
    shapes = {r["object_id"]: (r["n_rings"], r["n_points"], r["closed"]) for r in
              AQ.alert_polygon_shape(spark, table_dir).collect()}
    assert shapes == want_shape


def test_latest_version_rule(spark, table_dir):
    best = {}
    for p in polygons(table_dir):
        if p["ALERT_ID"] is None or p["POLYGON_NUMBER"] is None or p["SEQUENCE_NUMBER"] is None:
            continue
        key = (p["ALERT_ID"], int(p["POLYGON_NUMBER"]))
        num = lambda v: None if v is None else int(v)
        order = tuple((0, 0) if num(v) is None else (1, num(v)) for v in
                      (p["SEQUENCE_NUMBER"], p["ISSUE_DATE_TIME"], p["OBJECTID"]))
        if key not in best or best[key][0] < order:
            best[key] = (order, int(p["SEQUENCE_NUMBER"]))
    got = {(r["alert_id"], r["polygon_number"]): r["sequence_number"]
           for r in AQ.alert_latest_version(spark, table_dir).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_counts_by_client_day(spark, table_dir):
    import datetime as dt

    groups = defaultdict(lambda: (set(), set()))
    for p in polygons(table_dir):
        if p["CLIENT_ID"] is None or p["ISSUE_DATE_TIME"] is None:
            continue
        day = dt.datetime.fromtimestamp(int(p["ISSUE_DATE_TIME"]) / 1000, dt.timezone.utc).date()
        et = p["EVENT_TYPE"].strip().upper() if isinstance(p["EVENT_TYPE"], str) else None
        g = groups[(int(p["CLIENT_ID"]), day, et)]
        if p["ALERT_ID"] is not None:
            g[0].add(p["ALERT_ID"])
        if p["OBJECTID"] is not None:
            g[1].add(p["OBJECTID"])
    want = {k: (len(a), len(o)) for k, (a, o) in groups.items()}
    got = {(r["client_id"], r["day"], r["event_type"]): (r["alerts"], r["polygons"])
           for r in AQ.alert_counts_by_client_day(spark, table_dir).collect()}
    assert got == want


def test_event_type_fill_held_out_accuracy(spark, table_dir):
    """Hide known event types of a fixed share of polygons and check they are recovered."""
    from pyspark.sql import functions as F

    from feedloom.operators import event_types as ET

    polys = AQ.source_polygons(spark, table_dir).where(F.col("OBJECTID").isNotNull())
    labeled = polys.where(F.trim(F.coalesce("EVENT_TYPE", F.lit(""))) != "")
    held = labeled.where(F.abs(F.hash("OBJECTID")) % 5 == 0)
    truth = {r["OBJECTID"]: r["EVENT_TYPE"].strip().upper() for r in held.select("OBJECTID", "EVENT_TYPE").collect()}
    if len(truth) < 5:
        pytest.skip("too few labeled polygons")
    masked = polys.withColumn(
        "EVENT_TYPE", F.when(F.abs(F.hash("OBJECTID")) % 5 == 0, F.lit(None)).otherwise(F.col("EVENT_TYPE"))
    )
    preds = {str(r["object_id"]): r["predicted_event_type"] for r in ET.fill_event_types(masked).collect()}
    hits = sum(1 for k, v in truth.items() if preds.get(str(k)) == v)
    majority = Counter(truth.values()).most_common(1)[0][1]
    assert hits >= majority
