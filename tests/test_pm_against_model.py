"""The Spark PM jobs against the row-by-row Python model, on the small input tables."""

import math
from collections import Counter

import pytest

from feedloom.plans import pm_load as P
from feedloom.plans import pm_queries as PQ
from feedloom.plans import pm_reports as PR
from feedloom.streaming import pm_stream as PS
from pm_model import Model, digits_after, split_list, table, value_of


@pytest.fixture(scope="module")
def model(table_dir):
    return Model(table_dir)


def _num_eq(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_quarantine_matches_model(spark, table_dir, model):
    got = {r["source_file"]: r["reason"] for r in PQ.pm_file_quarantine(spark, table_dir).collect()}
    want = {k: v for k, v in model.reasons.items() if v is not None}
    assert got == want


def test_headers_match_model(spark, table_dir, model):
    rows = PQ.parse_pm_documents(spark, table_dir).collect()
    assert {r["source_file"] for r in rows} == set(model.docs)
    for r in rows:
        begin, groups, _ = model.docs[r["source_file"]]
        assert r["begin_raw"] == begin
        assert r["begintime"] == model.begintime(begin)
        assert r["day"] == model.begintime(begin)[:10]
        assert r["n_groups"] == len(groups)
        assert r["n_objects"] == sum(len(g[2]) for g in groups)


def _groups(model, mapped=False):
    """Each measurement group: path, position, id, family, counters and objects."""
    for path, (_, groups, _) in model.docs.items():
        for pos, (gid, types, objects) in enumerate(groups, 1):
            family = model.families.get(int(gid))
            if family is not None or not mapped:
                yield path, pos, int(gid), family, types, objects


def _objects(model, mapped=False):
    for path, pos, gid, family, types, objects in _groups(model, mapped):
        for opos, (ldn, results) in enumerate(objects, 1):
            yield path, pos, gid, family, types, opos, ldn, results


def _pairs(model):
    for path, pos, gid, family, types, opos, _, results in _objects(model):
        for tpos, (counter, token) in enumerate(zip(types, split_list(results)), 1):
            yield path, pos, gid, family, opos, tpos, counter, token


def _same_rows(df, want):
    assert Counter(tuple(r) for r in df.collect()) == Counter(want)


def test_processing_days(spark, table_dir, model):
    begins = {path: model.begintime(begin) for path, (begin, _, _) in model.docs.items()}
    days = (PQ.CUR_DAY, PQ.PREV_DAY)
    _same_rows(PQ.filter_processing_days(spark, table_dir), [(p, b, b[:10]) for p, b in begins.items() if b[:10] in days])


def test_groups_and_their_families(spark, table_dir, model):
    want = [(path, pos, gid, len(types), len(objects)) for path, pos, gid, _, types, objects in _groups(model)]
    _same_rows(PQ.explode_measurement_groups(spark, table_dir), want)
    want = [(path, pos, gid, family) for path, pos, gid, family, _, _ in _groups(model, mapped=True)]
    _same_rows(PQ.join_group_lookup(spark, table_dir), want)


def test_measured_objects(spark, table_dir, model):
    want = [(path, pos, gid, opos, ldn, results) for path, pos, gid, _, _, opos, ldn, results in _objects(model)]
    _same_rows(PQ.explode_measured_objects(spark, table_dir), want)


def test_cell_and_neighbor_keys(spark, table_dir, model):
    cells, neighbors = [], []
    for path, pos, _, family, _, opos, ldn, _ in _objects(model, mapped=True):
        cell = (path, pos, opos, *(digits_after(t, m) for t, m in ((path, "RNC"), (ldn, "Label="), (ldn, "CellID="))))
        cells.append(cell)
        if family != "HSPA":
            neighbors.append((*cell, digits_after(ldn, "UMTS:"), digits_after(ldn, "Cell ID")))
    _same_rows(PQ.extract_cell_key(spark, table_dir), cells)
    _same_rows(PQ.extract_neighbor_key(spark, table_dir), neighbors)


def test_counter_values(spark, table_dir, model):
    pairs = list(_pairs(model))
    want = [(path, pos, gid, opos, tpos, counter, token) for path, pos, gid, _, opos, tpos, counter, token in pairs]
    _same_rows(PQ.zip_counters(spark, table_dir), want)
    want = [(path, pos, opos, tpos, counter, value_of(token)) for path, pos, _, _, opos, tpos, counter, token in pairs]
    _same_rows(PQ.cast_counter_values(spark, table_dir), want)
    want = [
        (path, pos, opos, tpos, family, counter, value_of(token))
        for path, pos, _, family, opos, tpos, counter, token in pairs
        if (family, counter) in model.allowed
    ]
    _same_rows(PQ.filter_allowed_counters(spark, table_dir), want)


@pytest.mark.parametrize("family, store", [("HSPA", "hspa_store"), ("UMTSCELL", "umtscell_store")])
def test_master_takes_new_values_over_stored_ones(spark, table_dir, model, family, store):
    counters = [c for c in model.schemas[family] if c.startswith("C")]
    keys = [c for c in model.schemas[family] if not c.startswith("C")]
    stored = {}
    for row in table(table_dir, store):
        held = stored.setdefault("|".join(str(row[k]) for k in keys), {})
        for c in counters:
            held.setdefault(c, set()).add(row.get(c))
    new = {"|".join(map(str, k)): v for k, v in model.wide(family, days={PQ.CUR_DAY, PQ.PREV_DAY}).items()}
    rows = {r["master_key"]: r["counters"] for r in PQ.upsert_master(spark, table_dir, family).collect()}
    assert set(rows) == set(stored) | set(new)
    for key, got in rows.items():
        for c in counters:
            want = {new[key][c]} if c in new.get(key, {}) else stored.get(key, {}).get(c, {None})
            assert got.get(c) in want, (key, c)


def test_daily_load_parses_each_file_once(spark, table_dir):
    inputs = P.inputs_from_tables(spark, table_dir)
    lookups = P.lookups_of(inputs)
    load = P.load_and_quarantine(P.documents(inputs, lookups), lookups, PQ.CUR_DAY, PQ.PREV_DAY)
    plan = load._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml(") + plan.count("xmltostructs(") == 1


def test_stream_lists_broken_files(spark, table_dir, tmp_path):
    (tmp_path / "in" / "RNC1").mkdir(parents=True)
    (tmp_path / "in" / "RNC1" / "no-header.xml").write_text("<measCollecFile></measCollecFile>")
    (tmp_path / "in" / "RNC1" / "broken.xml").write_text("<measCollecFile>")
    lookups = P.lookups_of(P.inputs_from_tables(spark, table_dir))
    files = PS.landed_files(spark, str(tmp_path / "in"))
    PS.start_stream_load(spark, files, lookups, str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    _same_rows(
        PS.quarantine_rows(spark, str(tmp_path / "out")), [("/RNC1/no-header.xml", "no_begin_time"), ("/RNC1/broken.xml", "malformed")]
    )


def _compare_wide(rows, want, keys, counters):
    got = {}
    for r in rows:
        key = tuple(r[k] for k in keys)
        assert key not in got, f"duplicate key {key}"
        got[key] = {c: r[c] for c in counters if r[c] is not None}
    assert set(got) == set(want)
    for key, vals in want.items():
        expect = {c: v for c, v in vals.items() if c in counters}
        assert set(got[key]) == set(expect), key
        for c, v in expect.items():
            assert _num_eq(got[key][c], v), (key, c)


def test_pivot_counters_matches_model(spark, table_dir, model):
    df = PQ.pivot_counters(spark, table_dir)
    counters = [c for c in model.schemas["HSPA"] if c.startswith("C")]
    assert df.columns == model.schemas["HSPA"]
    _compare_wide(df.collect(), model.wide("HSPA"), ["begintime", "rnc_id", "nodeb_id", "cell_id"], counters)


def test_conform_to_schema_matches_model(spark, table_dir, model):
    df = PQ.conform_to_schema(spark, table_dir)
    assert df.columns == model.schemas["UMTSCELL"]
    counters = [c for c in model.schemas["UMTSCELL"] if c.startswith("C")]
    keys = ["begintime", "rnc_id", "nodeb_id", "cell_id", "dest_rnc", "dest_cellid", "source_file"]
    _compare_wide(df.collect(), model.wide("UMTSCELL"), keys, counters)


def test_merge_fragments_match_model(spark, table_dir, model):
    rows = PQ.merge_counter_fragments(spark, table_dir).collect()
    for fam in ("HSPA", "UMTSCELL"):
        want = model.fragments(fam)
        got = {}
        for r in rows:
            if r["family"] != fam:
                continue
            if fam == "HSPA":
                key = (r["begintime"], r["rnc_id"], r["nodeb_id"], r["cell_id"])
                assert r["dest_rnc"] is None and r["source_file"] is None
            else:
                key = (r["begintime"], r["rnc_id"], r["nodeb_id"], r["cell_id"], r["dest_rnc"], r["dest_cellid"],
                       r["source_file"])
            got[key] = [(p["counter"], p["value"]) for p in r["pairs"]]
        assert got == want


def test_daily_load_matches_model(spark, table_dir, model):
    rows = PQ.pm_daily_load(spark, table_dir).collect()
    days = {"current": PQ.CUR_DAY, "previous": PQ.PREV_DAY}
    for output, day in days.items():
        for fam in ("HSPA", "UMTSCELL"):
            want = model.wide(fam, days={day})
            got = {}
            for r in rows:
                if r["output"] != output or r["family"] != fam:
                    continue
                key = (r["begintime"], r["rnc_id"], r["nodeb_id"], r["cell_id"])
                if fam != "HSPA":
                    key = key + (r["dest_rnc"], r["dest_cellid"], r["source_file"])
                got[key] = dict(r["counters"])
            assert got == want, (output, fam)


def test_counter_quantiles_of_both_families(spark, table_dir, model):
    held = {}
    for family, fields in model.schemas.items():
        for row in model.wide(family).values():
            for counter in set(row) & set(fields):
                held.setdefault((family, counter), []).append(row[counter])
    # On few values the sketch is exact: the smallest value with at least that share of all at or below it.
    want = {
        key: tuple(sorted(values)[max(math.ceil(q * len(values)) - 1, 0)] for q in (0.5, 0.95, 0.99))
        for key, values in held.items()
    }
    rows = PR.pm_counter_quantiles_approx(spark, table_dir).collect()
    got = {(r["family"], r["counter"]): tuple(v for v in r if isinstance(v, float)) for r in rows}
    assert got == want
