"""Inputs at the edges of what the feeds may hold, and runs that stop half-way. All of them are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedloom.operators import alerts as A
from feedloom.operators.graph import connected_components
from feedloom.plans import alert_queries as AQ
from feedloom.plans import pm_load as P
from feedloom.sinks import datasets as S
from tests.test_edge_cases import LDN, NLDN, SCHEMA_HSPA, SCHEMA_UMTS, doc, hspa_rows, inputs, run

SOURCE = "/landing/wx_alerts/26-06-10/a/10/f.json"
ALERT = json.dumps({"layers": [{"features": [{"geometry": {"rings": [[[0, 0]]]}, "attributes": {"OBJECTID": 7}}]}]})


def test_families_beyond_the_two_known_ones(spark, tmp_path):
    files = [("/d/RNC1_a.xml", doc("2024-01-15T10:00:00Z", [(3, "301", [(NLDN.format(n=1, c=2, d=3, e=4), "9")])]))]
    known = inputs(spark, files, groups=("1,HSPA", "3,LTE"), counters=("LTE|C301,1",))
    schemas = [("HSPA", SCHEMA_HSPA), ("LTE", SCHEMA_UMTS.replace("umtscell", "lte"))]
    full = P.PmInputs(
        known.files, known.group_lines, known.counter_lines, spark.createDataFrame(schemas, "family string, schema_text string")
    )
    out = P.DailyOutputs.under(str(tmp_path / "run"), ["HSPA", "LTE"])
    P.run_daily_load(full, "2024-01-15", "2024-01-14", out)
    rows = spark.read.parquet(out.path("current", "LTE")).collect()
    assert [(r["dest_rnc"], r["dest_cellid"], r["C301"]) for r in rows] == [(3, 4, 9.0)]
    with pytest.raises(ValueError, match="LTE"):
        P.run_daily_load(known, "2024-01-15", "2024-01-14", P.DailyOutputs.under(str(tmp_path / "other")))


def test_very_long_value_list(spark):
    types = " ".join(["999"] * 19_999 + ["101"])
    files = [("/d/RNC1.xml", doc("2024-01-15T10:00:00Z", [(1, types, [(LDN.format(n=1, c=1), " ".join(["5"] * 20_000))])]))]
    assert [r["C101"] for r in hspa_rows(spark, files)] == [5.0]


def test_id_beyond_an_int_is_a_bad_key(spark):
    files = [("/d/RNC1.xml", doc("2024-01-15T10:00:00Z", [(1, "101", [(LDN.format(n=1, c=99999999999), "5")])]))]
    assert [r["reason"] for r in run(spark, files)[1].select("reason").collect()] == ["bad_key"]


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    got = connected_components(chain.union(spark.createDataFrame([(1000, 0), (2000, 2000)], "src long, dst long")))
    assert {tuple(r) for r in got.groupBy("component").count().collect()} == {(0, 1001), (2000, 1)}


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        (ALERT, None),
        (f" {ALERT}\t", None),
        (ALERT.replace('"layers"', '"feed": 1, "feed": 2, "layers"'), None),
        (" \t", "empty"),
        (ALERT + " x", "invalid_json"),
        (ALERT + ALERT, "invalid_json"),
        (f"{ALERT}],[{ALERT}", "invalid_json"),
        (f"{ALERT}, {ALERT}", "invalid_json"),
        (ALERT.replace('"', "'"), "invalid_json"),
        (ALERT.replace("OBJECTID", "OBJ\tID"), "invalid_json"),
        (ALERT[:-2], "invalid_json"),
        ("null", "no_layers"),
        ("[1]", "no_layers"),
        ('{"layers": "[{}]"}', "no_layers"),
        ('{"layers": [{"features": "[{}]"}, 3]}', "no_features"),
    ],
)
def test_each_line_gives_polygons_or_a_reason(spark, line, reason):
    lines = spark.createDataFrame([(SOURCE, line)], "source_file string, value string")
    assert [r["reason"] for r in A.quarantine_lines(lines).collect()] == [reason] * (reason is not None)
    assert A.polygons(lines).count() == (reason is None)


def _alerts(spark, root, *attributes: dict) -> str:
    layers = [{"features": [{"attributes": a} for a in attributes]}]
    lines = spark.createDataFrame([(SOURCE, json.dumps({"layers": layers}))], "source_file string, value string")
    lines.write.parquet(f"{root}/alert_lines.parquet")
    return str(root)


def test_alert_without_length_overlaps_the_one_around_it(spark, tmp_path):
    hour = 3_600_000
    alert = lambda name, start, end: {"ALERT_ID": name, "CLIENT_ID": 1, "START_DATE_TIME": start, "END_DATE_TIME": end}
    root = _alerts(spark, tmp_path, alert("a", hour, 3 * hour), alert("b", 2 * hour, 2 * hour), alert("c", hour, hour))
    assert [tuple(r) for r in AQ.alert_overlapping_alerts(spark, root).collect()] == [(1, "a", "b", 0.0)]


def test_days_are_utc_in_any_session(spark, tmp_path):
    root = _alerts(spark, tmp_path, {"CLIENT_ID": 1, "ISSUE_DATE_TIME": 1_781_053_200_000, "EVENT_TYPE": "\thail "})
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = AQ.alert_counts_by_client_day(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r["day"], r["event_type"]) for r in got] == [(dt.date(2026, 6, 10), "HAIL")]


def test_upsert_after_a_swap_that_stopped_keeps_all_history(spark, tmp_path):
    table = str(tmp_path / "latest")
    version = lambda alert, number: spark.createDataFrame(
        [(alert, 1, number, 0, 0, 1, "HAIL", "[]")],
        "alert_id string, polygon_number long, sequence_number long, issue_ms long, object_id long, client_id long, "
        "event_type string, rings string",
    )
    for alert in "ab":
        AQ.upsert_latest(spark, version(alert, 5), table)
    # The state between the two moves of a swap.
    spark.read.parquet(table).write.parquet(f"{table}.next-0")
    S.rename(spark, table, f"{table}.replaced-0")
    AQ.upsert_latest(spark, version("c", 1), table)
    AQ.upsert_latest(spark, version("a", 4), table)
    got = {(r["alert_id"], r["sequence_number"]) for r in spark.read.parquet(table).collect()}
    assert got == {("a", 5), ("b", 5), ("c", 1)}
