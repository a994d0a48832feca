"""PM reports checked against plain pandas / Python computations over the pivoted rows."""

import math
from collections import defaultdict

import pandas as pd
import pytest

from feedloom.plans import pm_queries as PQ
from feedloom.plans import pm_reports as PR


@pytest.fixture(scope="module")
def hspa(spark, table_dir):
    return PQ.pivot_counters(spark, table_dir).toPandas()


@pytest.fixture(scope="module")
def umts(spark, table_dir):
    return PQ.conform_to_schema(spark, table_dir).toPandas()


def test_daily_totals(spark, table_dir, hspa):
    counters = [c for c in hspa.columns if c.startswith("C")]
    longf = hspa.melt(id_vars=["begintime", "rnc_id", "nodeb_id", "cell_id"], value_vars=counters,
                      var_name="counter", value_name="value").dropna(subset=["value"])
    longf["day"] = longf["begintime"].str[:10]
    want = longf.groupby(["day", "rnc_id", "nodeb_id", "cell_id", "counter"])["value"].agg(["sum", "count"])
    got = PR.pm_cell_daily_totals(spark, table_dir).toPandas().set_index(
        ["day", "rnc_id", "nodeb_id", "cell_id", "counter"]).sort_index()
    want = want.sort_index()
    assert len(got) == len(want)
    assert (got["periods"].values == want["count"].values).all()
    assert all(math.isclose(a, b) for a, b in zip(got["total"].values, want["sum"].values))


def test_top_cells(spark, table_dir, hspa):
    d = hspa.dropna(subset=[PR.WATCHED_COUNTER]).copy()
    d["day"] = d["begintime"].str[:10]
    tot = d.groupby(["day", "rnc_id", "nodeb_id", "cell_id"])[PR.WATCHED_COUNTER].sum().reset_index()
    rows = []
    for day, g in tot.groupby("day"):
        g = g.sort_values([PR.WATCHED_COUNTER, "rnc_id", "nodeb_id", "cell_id"],
                          ascending=[False, True, True, True]).head(10)
        for rank, r in enumerate(g.itertuples(index=False), 1):
            rows.append((day, rank, r.rnc_id, r.nodeb_id, r.cell_id))
    got = [(r["day"], r["rank"], r["rnc_id"], r["nodeb_id"], r["cell_id"])
           for r in PR.pm_top_cells(spark, table_dir).collect()]
    assert sorted(got) == sorted(rows)


def test_anomalies(spark, table_dir, hspa):
    d = hspa.dropna(subset=[PR.WATCHED_COUNTER])
    want = set()
    for _, g in d.groupby(["rnc_id", "begintime"]):
        if len(g) < 8:
            continue
        v = g[PR.WATCHED_COUNTER]
        mean, sd = v.mean(), v.std(ddof=0)
        if sd <= 0:
            continue
        for r in g.itertuples(index=False):
            if abs(getattr(r, PR.WATCHED_COUNTER) - mean) > 3 * sd:
                want.add((r.rnc_id, r.nodeb_id, r.cell_id, r.begintime))
    got = {(r["rnc_id"], r["nodeb_id"], r["cell_id"], r["begintime"]) for r in PR.pm_cell_anomalies(spark, table_dir).collect()}
    assert got == want


def test_clusters_match_union_find(spark, table_dir, umts):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in umts.itertuples(index=False):
        a, b = (r.rnc_id, r.cell_id), (r.dest_rnc, r.dest_cellid)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for n in list(parent):
        comps[find(n)].append(n)
    want = {}
    for members in comps.values():
        root = min(members)
        for m in members:
            want[m] = (root, len(members))
    got = {(r["rnc_id"], r["cell_id"]): ((r["cluster_rnc"], r["cluster_cell"]), r["size"])
           for r in PR.pm_neighbor_clusters(spark, table_dir).collect()}
    assert got == want


def test_quantiles_within_rank_bound(spark, table_dir, hspa):
    counters = [c for c in hspa.columns if c.startswith("C")]
    got = {(r["family"], r["counter"]): r for r in PR.pm_counter_quantiles_approx(spark, table_dir).collect()}
    for c in counters:
        vals = sorted(hspa[c].dropna().tolist())
        if not vals:
            assert ("HSPA", c) not in got
            continue
        r = got[("HSPA", c)]
        n = len(vals)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_cells_within_five_percent(spark, table_dir, hspa):
    d = hspa.copy()
    d["day"] = d["begintime"].str[:10]
    exact = d.groupby(["rnc_id", "day"])[["nodeb_id", "cell_id"]].apply(lambda g: len(set(zip(g.nodeb_id, g.cell_id))))
    got = {(r["rnc_id"], r["day"]): r["approx_cells"] for r in PR.pm_distinct_cells_approx(spark, table_dir).collect()}
    assert set(got) == set(exact.index)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_forecast_matches_least_squares(spark, table_dir):
    import numpy as np

    totals = PR.pm_cell_daily_totals(spark, table_dir).toPandas()
    got = PR.forecast_next_day(spark.createDataFrame(totals)).toPandas()
    got = got.set_index(["rnc_id", "nodeb_id", "cell_id", "counter"])
    for key, g in list(totals.groupby(["rnc_id", "nodeb_id", "cell_id", "counter"]))[:200]:
        x = (pd.to_datetime(g["day"]) - pd.Timestamp("2000-01-01")).dt.days.to_numpy(dtype=float)
        y = g["total"].to_numpy(dtype=float)
        nxt = (pd.Timestamp(max(g["day"])) + pd.Timedelta(days=1) - pd.Timestamp("2000-01-01")).days
        if len(set(x)) > 1:
            slope, icept = np.polyfit(x, y, 1)
            pred = icept + slope * nxt
        else:
            pred = y.mean()
        assert math.isclose(got.loc[key, "forecast"], max(pred, 0.0), rel_tol=1e-6, abs_tol=1e-6)


def test_duplicate_pairs(spark, table_dir, umts):
    counters = [c for c in umts.columns if c.startswith("C")]
    key = ["begintime", "rnc_id", "nodeb_id", "cell_id", "dest_rnc", "dest_cellid"]
    want = {}
    for k, g in umts.groupby(key):
        if len(g) >= 2:
            variants = {tuple(None if pd.isna(v) else v for v in row) for row in g[counters].itertuples(index=False)}
            want[k] = (len(g), len(variants) == 1, min(g["source_file"]))
    got = {tuple(r[c] for c in key): (r["files"], r["identical"], r["first_file"])
           for r in PR.pm_umtscell_duplicate_pairs(spark, table_dir).collect()}
    assert got == want
