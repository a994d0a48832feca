"""Busy hours, sleeping cells and neighbour relations against plain Python over the loaded rows."""

from collections import defaultdict

import pytest

from feedloom.operators.busy_hours import busy_hours, hourly_loads
from feedloom.operators.sleeping import idle_runs
from feedloom.plans import pm_queries as PQ
from feedloom.plans import pm_reports as PR


def busiest(hours):
    largest = max(hours.values())
    hour = min(h for h, load in hours.items() if load >= largest - 1e-6)
    return hour, hours[hour]


def test_busy_hours(spark, table_dir):
    cells, controllers = defaultdict(lambda: defaultdict(float)), defaultdict(lambda: defaultdict(float))
    for r in PQ.pivot_counters(spark, table_dir).collect():
        value, day, hour = r[PR.WATCHED_COUNTER], r["begintime"][:10], r["begintime"][11:13]
        if value is not None:
            cells[day, r["rnc_id"], r["nodeb_id"], r["cell_id"]][hour] += value
            controllers[day, r["rnc_id"]][hour] += value
    got = {tuple(r)[:4]: tuple(r)[4:] for r in PR.pm_busy_hour(spark, table_dir).collect()}
    assert cells and got.keys() == cells.keys()
    for key, hours in cells.items():
        rnc_hour, rnc_load = busiest(controllers[key[:2]])
        cell_hour, cell_load, *rest = got[key]
        assert (cell_hour, rest[0]) == (busiest(hours)[0], rnc_hour)
        assert cell_load == pytest.approx(busiest(hours)[1]) and rest[1] == pytest.approx(rnc_load)
        assert rest[2] == (pytest.approx(hours[rnc_hour]) if rnc_hour in hours else None)


def test_busy_hour_ties_zeros_and_missing_values(spark):
    rows = [
        ("2026-06-30 05:00:00", 1, 1, 0.0),
        ("2026-06-30 07:15:00", 1, 1, 0.0),
        ("2026-06-30 07:30:00", 1, 2, 3.0),
        ("2026-06-30 09:00:00", 1, 2, 3.0000001),
        ("2026-06-30 08:00:00", 1, 3, None),
        ("2026-06-30 23:00:00", 1, 4, 1.0),
    ]
    values = spark.createDataFrame(rows, "begintime string, rnc_id int, cell_id int, value double")
    found = busy_hours(hourly_loads(values, ["rnc_id", "cell_id"]), ["rnc_id", "cell_id"], "rnc_id")
    assert {tuple(r)[2:] for r in found.collect()} == {
        (1, "05", 0.0, "07", 3.0, 0.0),
        (2, "07", 3.0, "07", 3.0, 3.0),
        (4, "23", 1.0, "07", 3.0, None),
    }


def test_one_way_relations(spark, table_dir):
    relations = {tuple(r)[:4]: r for r in PR.pm_neighbor_relations(spark, table_dir).select(
        "rnc_id", "cell_id", "dest_rnc", "dest_cellid", "periods", "first_seen", "last_seen").collect()}
    sources = {key[:2] for key in relations}
    want = {
        (*key, key[2:] in sources, *tuple(r)[4:])
        for key, r in relations.items()
        if key[2:] + key[:2] not in relations
    }
    assert {tuple(r) for r in PR.pm_one_way_neighbors(spark, table_dir).collect()} == want


def test_one_way_relations_leave_out_cells_related_to_themselves(spark):
    rows = [(1, 1, 1, 2), (1, 2, 1, 1), (1, 3, 1, 3), (1, 1, 1, 3), (1, 1, 2, 9)]
    relations = spark.createDataFrame(
        [(*r, 1, "a", "b") for r in rows],
        "rnc_id int, cell_id int, dest_rnc int, dest_cellid int, periods long, first_seen string, last_seen string",
    )
    assert {tuple(r)[:5] for r in PR.one_way_relations(relations).collect()} == {(1, 1, 1, 3, True), (1, 1, 2, 9, False)}


def test_suggested_relations(spark, table_dir):
    listed = defaultdict(set)
    for r in PR.pm_neighbor_relations(spark, table_dir).collect():
        listed[r["rnc_id"], r["cell_id"]].add((r["dest_rnc"], r["dest_cellid"]))
    want = set()
    for cell, near in list(listed.items()):
        shared = defaultdict(int)
        for via in near - {cell}:
            for far in listed.get(via, set()) - {via, cell} - near:
                shared[far] += 1
        want |= {(*cell, *far, n, 1 + sum(m > n for m in shared.values())) for far, n in shared.items()}
    assert {tuple(r) for r in PR.pm_neighbor_suggestions(spark, table_dir).collect()} == want


def test_suggestions_by_hand(spark):
    rows = [(1, 1, 1, 2), (1, 1, 1, 3), (1, 2, 2, 4), (1, 3, 2, 4), (1, 3, 1, 5), (1, 3, 1, 1), (1, 2, 1, 2)]
    relations = spark.createDataFrame(rows, "rnc_id int, cell_id int, dest_rnc int, dest_cellid int")
    assert {tuple(r) for r in PR.suggested_relations(relations).collect()} == {
        (1, 1, 2, 4, 2, 1),
        (1, 1, 1, 5, 1, 2),
        (1, 3, 1, 2, 1, 1),
    }


def zero_runs(values, at_least):
    """Runs of zeros in ``(begintime, value)`` pairs, with the period after each."""
    runs, run = [], []
    for time, value in [*sorted(values), (None, None)]:
        if value == 0:
            run.append(time)
            continue
        if len(run) >= at_least:
            runs.append((run[0], run[-1], len(run), time))
        run = []
    return runs


def test_sleeping_cells(spark, table_dir):
    cells = defaultdict(list)
    for r in PQ.pivot_counters(spark, table_dir).collect():
        if r[PR.WATCHED_COUNTER] is not None:
            cells[r["rnc_id"], r["nodeb_id"], r["cell_id"]].append((r["begintime"], r[PR.WATCHED_COUNTER]))
    want = {(*cell, *run) for cell, values in cells.items() for run in zero_runs(values, 3)}
    assert {tuple(r) for r in PR.pm_sleeping_cells(spark, table_dir).collect()} == want


def test_sleeping_cells_by_hand(spark):
    series = {1: [0, 0, None, 0, 5, 0, 0], 2: [1, 0, 0, 0], 3: [0, 0, 1, 0], 4: [0, 0, 0, 2, 0, 0, 0, 0]}
    rows = [(f"t{i}", cell, None if v is None else float(v)) for cell, values in series.items() for i, v in enumerate(values)]
    found = idle_runs(spark.createDataFrame(rows, "begintime string, cell_id int, value double"), ["cell_id"], 3)
    assert {tuple(r) for r in found.collect()} == {
        (1, "t0", "t3", 3, "t4"),
        (2, "t1", "t3", 3, None),
        (4, "t0", "t2", 3, "t3"),
        (4, "t4", "t7", 4, None),
    }
