"""The master upsert against a direct pandas computation of its rule."""

import math

import pandas as pd

from feedloom.plans import pm_queries as PQ

KEY = ["begintime", "rnc_id", "nodeb_id", "cell_id"]


def test_hspa_upsert_rule(spark, table_dir):
    got = {r["master_key"]: (tuple(r[k] for k in KEY), dict(r["counters"]))
           for r in PQ.pm_master_upsert_hspa(spark, table_dir).collect()}
    stored = pd.read_parquet(f"{table_dir}/hspa_store.parquet")
    new = PQ.pivot_counters(spark, table_dir).toPandas()
    new = new[new["begintime"].str[:10].isin([PQ.CUR_DAY, PQ.PREV_DAY])]
    counters = [c for c in new.columns if c.startswith("C")]

    def mkey(r):
        return "|".join(str(r[k]) for k in KEY)

    stored_vals = {}
    for _, r in stored.iterrows():
        d = stored_vals.setdefault(mkey(r), {})
        for c in counters:
            if c in r and not pd.isna(r[c]):
                d.setdefault(c, set()).add(float(r[c]))
    new_vals = {mkey(r): {c: float(r[c]) for c in counters if not pd.isna(r[c])} for _, r in new.iterrows()}
    assert set(got) == set(stored_vals) | set(new_vals)
    for key, (_, vals) in got.items():
        fresh = new_vals.get(key, {})
        old = stored_vals.get(key, {})
        assert set(vals) == set(fresh) | set(old), key
        for c, v in vals.items():
            if c in fresh:
                assert math.isclose(v, fresh[c])
            else:
                assert any(math.isclose(v, o) for o in old[c])
