"""Hand-built PM files and lookups exercising the load rules one at a time."""

import os

import pytest
from pyspark.sql import functions as F

from feedloom.operators import measurements as M
from feedloom.plans import pm_load as P
from feedloom.sinks import datasets as S
from feedloom.sources import lookups as L

SCHEMA_HSPA = (
    '{"type":"record","name":"hspa","fields":[{"name":"begintime","type":"string"},'
    '{"name":"rnc_id","type":"int"},{"name":"nodeb_id","type":"int"},{"name":"cell_id","type":"int"},'
    '{"name":"C101","type":["null","double"],"default":null},{"name":"C102","type":["null","double"],"default":null},'
    '{"name":"C103","type":["null","double"],"default":null}]}'
)
SCHEMA_UMTS = (
    '{"type":"record","name":"umtscell","fields":[{"name":"begintime","type":"string"},'
    '{"name":"rnc_id","type":"int"},{"name":"nodeb_id","type":"int"},{"name":"cell_id","type":"int"},'
    '{"name":"dest_rnc","type":"int"},{"name":"dest_cellid","type":"int"},{"name":"source_file","type":"string"},'
    '{"name":"C301","type":["null","double"],"default":null}]}'
)


def doc(begin, groups):
    """A PM document; ``groups`` is [(id, types text, [(ldn, results or None)])]. Made up for the tests."""
    parts = [
        '<?xml version="1.0" encoding="UTF-8"?>',
        '<measCollecFile xmlns="http://example.invalid/pm">',
        f'<fileHeader><measCollec beginTime="{begin}"/></fileHeader>' if begin else "<fileHeader/>",
        "<measData>",
    ]
    for gid, types, objects in groups:
        parts.append(f'<measInfo measInfoId="{gid}">\n  <measTypes>{types}</measTypes>')
        for ldn, res in objects:
            inner = "" if res is None else f"<measResults>{res}</measResults>"
            parts.append(f'<measValue measObjLdn="{ldn}">{inner}</measValue>')
        parts.append("</measInfo>")
    parts.append("</measData></measCollecFile>")
    return "\n".join(parts)


LDN = "X/UCELL:Label=SITE{n}-1, CellID={c}"
NLDN = "X/UCELL_NCELL:Label=SITE{n}-1, CellID={c}/BSCUMTS:{d}/DEST Cell ID:{e}"


def inputs(spark, files, groups=("1,HSPA", "2,UMTSCELL"), counters=("HSPA|C101,1", "HSPA|C102,1", "UMTSCELL|C301,1")):
    f = spark.createDataFrame(files, "source_file string, content string")
    g = spark.createDataFrame(list(enumerate(groups, 1)), "line_no bigint, line string")
    c = spark.createDataFrame(list(enumerate(counters, 1)), "line_no bigint, line string")
    s = spark.createDataFrame([("HSPA", SCHEMA_HSPA), ("UMTSCELL", SCHEMA_UMTS)], "family string, schema_text string")
    return P.PmInputs(f, g, c, s)


def run(spark, files, **kw):
    inp = inputs(spark, files, **kw)
    lk = P.lookups_of(inp)
    docs = P.documents(inp, lk)
    return lk, docs


def hspa_rows(spark, files, **kw):
    lk, docs = run(spark, files, **kw)
    return P.family_rows(P.wide_by_family(docs, lk), lk, "HSPA").collect()


def test_offset_is_dropped_not_applied(spark):
    files = [("/d/A_RNC7.xml", doc("2024-01-15T23:30:00-04:00", [(1, "101 ", [(LDN.format(n=1, c=2), "5 ")])]))]
    rows = hspa_rows(spark, files)
    assert [(r["begintime"], r["rnc_id"], r["nodeb_id"], r["cell_id"], r["C101"]) for r in rows] == [
        ("2024-01-15 23:30:00", 7, 1, 2, 5.0)
    ]


def test_pairs_stop_at_shorter_list(spark):
    files = [
        ("/d/RNC1_a.xml", doc("2024-01-15T10:00:00Z", [(1, "101 102 103", [(LDN.format(n=1, c=1), "1 2")])])),
        ("/d/RNC1_b.xml", doc("2024-01-15T10:15:00Z", [(1, "101 102", [(LDN.format(n=1, c=1), "1 2 3")])])),
    ]
    lk, docs = run(spark, files)
    pairs = M.pair_rows(docs).groupBy("source_file").count().collect()
    assert {r["source_file"]: r["count"] for r in pairs} == {"/d/RNC1_a.xml": 2, "/d/RNC1_b.xml": 2}


def test_missing_tokens_and_zero(spark):
    files = [("/d/RNC1.xml", doc("2024-01-15T10:00:00Z", [(1, "101 102 103", [(LDN.format(n=1, c=1), "NIL null 0")])]))]
    rows = hspa_rows(spark, files)
    assert (rows[0]["C101"], rows[0]["C102"]) == (None, None)


def test_bad_token_only_matters_in_allowed_counter(spark):
    files = [
        ("/d/RNC1_ok.xml", doc("2024-01-15T10:00:00Z", [(1, "101 103", [(LDN.format(n=1, c=1), "1 abc")])])),
        ("/d/RNC1_bad.xml", doc("2024-01-15T10:00:00Z", [(1, "101 103", [(LDN.format(n=1, c=1), "abc 1")])])),
    ]
    _, docs = run(spark, files)
    reasons = {r["source_file"]: r["reason"] for r in docs.select("source_file", "reason").collect()}
    assert reasons == {"/d/RNC1_ok.xml": None, "/d/RNC1_bad.xml": "bad_value"}


def test_rnc_from_directory_and_missing_rnc(spark):
    body = doc("2024-01-15T10:00:00Z", [(1, "101", [(LDN.format(n=1, c=1), "1")])])
    files = [("/in/RNC9/A_RNC7.xml", body), ("/in/a.xml", body), ("/in/A+0200_RNC 7.xml", body)]
    _, docs = run(spark, files)
    got = {r["source_file"]: (r["rnc_id"], r["reason"]) for r in docs.select("source_file", "rnc_id", "reason").collect()}
    assert got == {"/in/RNC9/A_RNC7.xml": (9, None), "/in/a.xml": (None, "no_rnc"), "/in/A+0200_RNC 7.xml": (7, None)}


def test_leading_zero_cells_share_a_key(spark):
    files = [("/d/RNC1.xml", doc("2024-01-15T10:00:00Z", [
        (1, "101 102", [(LDN.format(n=1, c="011"), "1 NIL"), (LDN.format(n=1, c="11"), "NIL 2")])
    ]))]
    rows = hspa_rows(spark, files)
    assert [(r["cell_id"], r["C101"], r["C102"]) for r in rows] == [(11, 1.0, 2.0)]


def test_object_without_allowed_counter_keeps_its_key(spark):
    files = [("/d/RNC1.xml", doc("2024-01-15T10:00:00Z", [(1, "103", [(LDN.format(n=1, c=5), "7")])]))]
    rows = hspa_rows(spark, files)
    assert len(rows) == 1 and rows[0]["cell_id"] == 5 and rows[0]["C101"] is None


def test_last_non_null_wins_never_summed(spark):
    files = [
        ("/d/RNC1_a.xml", doc("2024-01-15T10:00:00Z", [(1, "101 101", [(LDN.format(n=1, c=1), "1 2")])])),
        ("/d/RNC1_b.xml", doc("2024-01-15T10:00:00Z", [(1, "101", [(LDN.format(n=1, c=1), "NIL")])])),
    ]
    rows = hspa_rows(spark, files)
    assert [r["C101"] for r in rows] == [2.0]


def test_neighbor_key_includes_file(spark):
    body = doc("2024-01-15T10:00:00Z", [(2, "301", [(NLDN.format(n=1, c=2, d=3, e=4), "9")])])
    files = [("/d/RNC1_a.xml", body), ("/d/RNC1_b.xml", body), ("/d/RNC1_c.xml", doc("2024-01-15T10:00:00Z", [
        (1, "101", [(LDN.format(n=1, c=2), "1")])]))]
    lk, docs = run(spark, files)
    wide = P.wide_by_family(docs, lk)
    assert P.family_rows(wide, lk, "UMTSCELL").count() == 2
    assert P.family_rows(wide, lk, "HSPA").count() == 1


def test_quarantine_reasons(spark):
    good = doc("2024-01-15T10:00:00Z", [(1, "101", [(LDN.format(n=1, c=1), "1")])])
    files = [
        ("/d/RNC1_empty.xml", ""),
        ("/d/RNC1_trunc.xml", good[: len(good) // 2]),
        ("/d/RNC1_nobegin.xml", doc(None, [(1, "101", [(LDN.format(n=1, c=1), "1")])])),
        ("/d/RNC1_gid.xml", doc("2024-01-15T10:00:00Z", [("x1", "101", [(LDN.format(n=1, c=1), "1")])])),
        ("/d/RNC1_key.xml", doc("2024-01-15T10:00:00Z", [(1, "101", [("X/UCELL:Label=SITE-1, CellID=", "1")])])),
        ("/d/RNC1_unmapped_key.xml", doc("2024-01-15T10:00:00Z", [(5, "101", [("no markers", "1")])])),
    ]
    _, docs = run(spark, files)
    got = {r["source_file"]: r["reason"] for r in docs.select("source_file", "reason").collect()}
    assert got == {
        "/d/RNC1_empty.xml": "empty",
        "/d/RNC1_trunc.xml": "malformed",
        "/d/RNC1_nobegin.xml": "no_begin_time",
        "/d/RNC1_gid.xml": "bad_group_id",
        "/d/RNC1_key.xml": "bad_key",
        "/d/RNC1_unmapped_key.xml": None,
    }


def test_lookup_last_listing_wins_and_allowlist_distinct(spark):
    g = spark.createDataFrame([(1, "7,HSPA"), (2, "7,UMTSCELL,extra"), (3, "8,HSPA")], "line_no bigint, line string")
    assert {tuple(r) for r in L.load_group_lookup(g).collect()} == {(7, "UMTSCELL"), (8, "HSPA")}
    c = spark.createDataFrame([(1, "HSPA|C1,1"), (2, "HSPA|C1,2,x"), (3, "UMTSCELL|C2,0")], "line_no bigint, line string")
    assert sorted(tuple(r) for r in L.load_counter_allowlist(c).collect()) == [("HSPA", "C1"), ("UMTSCELL", "C2")]


def test_newline_inside_value_list_fuses_tokens(spark):
    files = [("/d/RNC1.xml", doc("2024-01-15T10:00:00Z", [(1, "101 102", [(LDN.format(n=1, c=1), "1\n2 3")])]))]
    rows = hspa_rows(spark, files)
    assert (rows[0]["C101"], rows[0]["C102"]) == (12.0, 3.0)


def test_daily_load_writes_refuses_and_resumes(spark, tmp_path):
    files = [
        ("/d/RNC1_a.xml", doc("2024-01-15T10:00:00Z", [(1, "101", [(LDN.format(n=1, c=1), "1")])])),
        ("/d/RNC1_b.xml", doc("2024-01-14T10:00:00Z", [(2, "301", [(NLDN.format(n=1, c=2, d=3, e=4), "9")])])),
        ("/d/RNC1_c.xml", doc("2024-01-13T10:00:00Z", [(1, "101", [(LDN.format(n=1, c=1), "1")])])),
        ("/d/bad.xml", "<oops"),
    ]
    inp = inputs(spark, files)
    out = P.DailyOutputs.under(str(tmp_path / "run"))
    status = P.run_daily_load(inp, "2024-01-15", "2024-01-14", out)
    assert status[out.path("current", "HSPA")] == "written"
    assert status[out.path("previous", "UMTSCELL")] == "written"
    assert not os.path.exists(out.path("current", "UMTSCELL"))
    assert not os.path.exists(out.path("previous", "HSPA"))
    written = spark.read.parquet(out.path("current", "HSPA"))
    assert written.columns == ["begintime", "rnc_id", "nodeb_id", "cell_id", "C101", "C102", "C103"]
    assert {tuple(r) for r in spark.read.parquet(out.quarantine).collect()} == {("/d/bad.xml", "malformed")}
    with pytest.raises(FileExistsError):
        P.run_daily_load(inp, "2024-01-15", "2024-01-14", out)
    os.remove(os.path.join(out.path("previous", "UMTSCELL"), S.SUCCESS_MARKER))
    status = P.run_daily_load(inp, "2024-01-15", "2024-01-14", out, resume=True)
    assert status[out.path("current", "HSPA")] == "kept"
    assert status[out.path("previous", "UMTSCELL")] == "replaced"
    assert spark.read.parquet(out.path("previous", "UMTSCELL")).count() == 1


def test_allowed_counter_missing_from_schema_fails(spark, tmp_path):
    files = [("/d/RNC1.xml", doc("2024-01-15T10:00:00Z", [(1, "101", [(LDN.format(n=1, c=1), "1")])]))]
    inp = inputs(spark, files, counters=("HSPA|C999,1",))
    with pytest.raises(ValueError):
        P.run_daily_load(inp, "2024-01-15", "2024-01-14", P.DailyOutputs.under(str(tmp_path / "x")))


def test_plan_parses_once_without_python(spark, table_dir):
    from feedloom.plans import pm_queries as PQ

    df = PQ.pivot_counters(spark, table_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_xml(") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
