"""The history of alert polygons against a replay of their issue times."""

from collections import defaultdict

from pyspark.sql import functions as F

from alert_model import polygons
from feedloom.operators.versions import in_force
from feedloom.plans import alert_queries as AQ


def test_history_replays_issue_times(spark, table_dir):
    number = lambda v: None if v is None else int(v)
    versions = defaultdict(set)
    for p in polygons(table_dir):
        if None not in (p["ALERT_ID"], p["POLYGON_NUMBER"], p["SEQUENCE_NUMBER"], p["ISSUE_DATE_TIME"]):
            object_id = number(p["OBJECTID"])
            order = int(p["SEQUENCE_NUMBER"]), int(p["ISSUE_DATE_TIME"]), -1 if object_id is None else object_id
            versions[p["ALERT_ID"], int(p["POLYGON_NUMBER"])].add(order)
    want = set()
    for key, orders in versions.items():
        current = []
        for moment in sorted({o[1] for o in orders}):
            best = max(o for o in orders if o[1] <= moment)
            if not current or current[-1][1] != best:
                current.append((moment, best))
        for (start, best), (end, _) in zip(current, [*current[1:], (None, None)]):
            want.add((*key, start, end, best[0], best[2]))
    got = AQ.alert_version_history(spark, table_dir).select(
        "alert_id", "polygon_number", F.unix_millis("valid_from"), F.unix_millis("valid_to"), "sequence_number",
        F.coalesce("object_id", F.lit(-1)),
    ).collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_versions_overtaken_or_repeated(spark):
    rows = [("a", 1, 10), ("a", 2, 30), ("a", 3, 20), ("a", 3, 20), ("b", 1, 5), ("b", 2, 5), ("c", 1, 7)]
    found = in_force(spark.createDataFrame(rows, "id string, version int, issued int"), ["id"], "issued", ["version", "issued"])
    assert sorted(map(tuple, found.collect()), key=str) == [("a", 1, 10, 20), ("a", 3, 20, None), ("b", 2, 5, None), ("c", 1, 7, None)]
