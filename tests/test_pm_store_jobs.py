"""Delivery gaps, hourly profiles, store comparison and family backfill against the Python model of the PM load."""

import json
import re
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedloom.operators.reconcile import differences
from feedloom.plans import pm_backfill as PB
from feedloom.plans import pm_load as P
from feedloom.plans import pm_reports as PR
from feedloom.sources.lookups import parse_record_schema
from pm_model import Model, digits_after, table


@pytest.fixture(scope="module")
def model(table_dir):
    return Model(table_dir)


def test_delivery_gaps(spark, table_dir, model):
    covered = defaultdict(list)
    for path, (begin, _, f) in model.docs.items():
        seconds = [int(s) for s in re.findall(r'<granPeriod[^>]*duration="PT([0-9]+)S"', f["content"])]
        try:
            start = datetime.strptime(model.begintime(begin), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if seconds:
            covered[digits_after(path, "RNC")].append((start, start + timedelta(seconds=max(seconds))))
    want = set()
    for rnc, periods in covered.items():
        periods.sort()
        end = periods[0][1]
        for start, until in periods:
            if start > end:
                want.add((rnc, str(end), str(start), int((start - end).total_seconds())))
            end = max(end, until)
    rows = [tuple(r) for r in PR.pm_delivery_gaps(spark, table_dir).collect()]
    assert set(rows) == want and len(rows) == len(want) > 0


def test_cell_hourly_profile(spark, table_dir, model):
    values = defaultdict(list)
    for (begin, *cell), counters in model.wide("HSPA").items():
        for counter, value in counters.items():
            if counter in model.schemas["HSPA"]:
                values[*cell, counter, begin[11:13]].append((begin, value))
    rows = {tuple(r)[:5]: r for r in PR.pm_cell_hourly_profile(spark, table_dir).collect()}
    assert set(rows) == set(values)
    for key, found in values.items():
        typical = statistics.median(v for _, v in found)
        spread = statistics.median(abs(v - typical) for _, v in found)
        far = sorted(b for b, v in found if abs(v - typical) - 3 * spread > 0.000001)
        assert tuple(rows[key])[5:] == (len(found), pytest.approx(typical), pytest.approx(spread), far)


def test_store_reconcile(spark, table_dir, model):
    want = {}
    for family, store in (("HSPA", "hspa_store"), ("UMTSCELL", "umtscell_store")):
        loaded = {"|".join(map(str, k)): v for k, v in model.wide(family).items()}
        stored = defaultdict(list)
        keys = ["begintime", "rnc_id", "nodeb_id", "cell_id"] + (["dest_rnc", "dest_cellid", "source_file"] if family != "HSPA" else [])
        for r in table(table_dir, store):
            stored["|".join(str(r[k]) for k in keys)].append(r)
        counters = [c for c in model.schemas[family] if c not in keys]
        for key in loaded.keys() | stored.keys():
            if key not in loaded:
                state, differing = "only_stored", None
            elif key not in stored:
                state, differing = "only_files", None
            else:
                state = "differs"
                differing = sum(any(r[c] != loaded[key].get(c) for r in stored[key]) for c in counters)
            if differing != 0:
                want[family, key] = (key[:10], state, len(stored.get(key, [])), differing)
    rows = PR.pm_store_reconcile(spark, table_dir).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == want and len(rows) == len(want)


def test_differences_of_more_counters_than_one_number_holds(spark):
    names = [f"C{i}" for i in range(130)]
    keys = {"begintime": "string", "rnc_id": "int", "nodeb_id": "int", "cell_id": "int"}
    fields = [{"name": n, "type": t} for n, t in keys.items()] + [{"name": c, "type": ["null", "double"]} for c in names]
    schema = parse_record_schema("HSPA", json.dumps({"fields": fields}))
    columns = ", ".join([*(f"{n} {t}" for n, t in keys.items()), *(f"{c} double" for c in names)])
    row = lambda changed: ("2026-06-01 00:00:00", 1, 2, 3, *(None if i in changed else float(i) for i in range(130)))
    stored = spark.createDataFrame([row({0}), row({0}), row({61, 62}), row({129})], columns)
    (found,) = differences(stored, spark.createDataFrame([row({7})], columns), schema).collect()
    assert (found["state"], found["stored_rows"], found["counters_differing"]) == ("differs", 4, 5)


FAMILY = "UMTSNCELL"
COUNTERS = [f"C7392000{k}" for k in range(1, 7)]


@pytest.fixture()
def arguments(spark, table_dir, tmp_path):
    """Lookup files with a family that they did not list before, and its schema."""
    keys = {"begintime": "string", "rnc_id": "int", "nodeb_id": "int", "cell_id": "int", "dest_rnc": "int", "dest_cellid": "int", "source_file": "string"}
    fields = [{"name": n, "type": t} for n, t in keys.items()] + [{"name": c, "type": ["null", "double"], "default": None} for c in COUNTERS]
    lines = lambda name: [r["line"] for r in sorted(table(table_dir, name), key=lambda r: r["line_no"])]
    (tmp_path / "groups").write_text("\n".join([*lines("om_group_lines"), f"67190002,{FAMILY}"]))
    (tmp_path / "counters").write_text("\n".join([*lines("counter_lines"), *(f"{FAMILY}|{c},1" for c in COUNTERS)]) + "\n")
    (tmp_path / "schema").write_text(json.dumps({"type": "record", "name": FAMILY, "fields": fields}))
    for i, f in enumerate(table(table_dir, "pm_files")):
        path = tmp_path / "files" / f["source_file"].lstrip("/")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(f["content"].encode())
    return {"input_dir": f"{tmp_path}/files", "schema_path": f"{tmp_path}/schema", "group_lookup_path": f"{tmp_path}/groups", "counter_lookup_path": f"{tmp_path}/counters"}


def test_family_backfill(spark, table_dir, tmp_path, arguments):
    inputs = P.inputs_from_files(spark, **arguments, relative=True)
    other = tmp_path / "out" / "hspa" / "2026-06-30"
    other.mkdir(parents=True)
    status = PB.backfill_family(inputs, FAMILY, f"{tmp_path}/out")
    changed = Model(table_dir)
    changed.families[67190002] = FAMILY
    changed.allowed |= {(FAMILY, c) for c in COUNTERS}
    changed.docs = {}
    for f in changed.files:
        changed._judge(f)
    want = {key: tuple(values.get(c) for c in COUNTERS) for key, values in changed.wide(FAMILY).items()}
    rows = PB.read_backfill(inputs, FAMILY, f"{tmp_path}/out").collect()
    assert {tuple(r)[:7]: tuple(r)[7:] for r in rows} == want and len(rows) == len(want) > 0
    assert set(status) == {PB.day_path(f"{tmp_path}/out", FAMILY, day) for day in {k[0][:10] for k in want}}
    assert list(other.iterdir()) == []
    with pytest.raises(FileExistsError):
        PB.backfill_family(inputs, FAMILY, f"{tmp_path}/out")
    assert set(PB.backfill_family(inputs, FAMILY, f"{tmp_path}/out", resume=True).values()) == {"kept"}


def test_backfill_refuses_counters_without_a_column(spark, tmp_path, arguments):
    with open(arguments["counter_lookup_path"], "a") as f:
        f.write(f"{FAMILY}|C1,1\n")
    with pytest.raises(ValueError, match="C1"):
        PB.backfill_family(P.inputs_from_files(spark, **arguments), FAMILY, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


#: Documents made up for the test: the first three are well-formed.
@pytest.mark.parametrize(
    "content, reason",
    [
        ("<?xml version='1.0'?><m xmlns='u'>{}</m>\n <!-- end <x/> --> <?p q?>\n", None),
        ("<m:m xmlns:m='u'>{}</m:m >" + " " * 20_000, None),
        ("<m>{}</m>", None),
        ("<m>{}</m> text", "malformed"),
        ("<m>{}</m><n/>", "malformed"),
        ("<m>{}</m><m>{}</m>", "malformed"),
        ("<m>{}<x:y/></m>", "malformed"),
    ],
)
def test_what_follows_the_root_element(spark, table_dir, content, reason):
    head = "<fileHeader><measCollec beginTime='2026-06-30T00:00:00-04:00'/></fileHeader>"
    inputs = P.inputs_from_tables(spark, table_dir)
    lookups = P.lookups_of(inputs, with_schemas=False)
    files = spark.createDataFrame([("/RNC1/a.xml", content.replace("{}", head))], "source_file string, content string")
    (row,) = P.documents(P.PmInputs(files, inputs.group_lines, inputs.counter_lines, inputs.schemas), lookups).select("reason").collect()
    assert row["reason"] == reason
