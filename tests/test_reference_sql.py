"""Queries whose result plain SQL can state, compared with DuckDB over the same tables."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from feedloom.plans import pm_queries as PQ

TABLES = ["om_group_lines", "counter_lines", "hspa_store", "umtscell_store", "pm_files"]

CASES = [
    (PQ.load_group_lookup, PQ.GROUP_LOOKUP_SQL),
    (PQ.load_counter_allowlist, PQ.COUNTER_ALLOWLIST_SQL),
    (PQ.derive_master_key, PQ.MASTER_KEYS_SQL),
    (PQ.pm_master_key_collisions, PQ.MASTER_KEY_COLLISIONS_SQL),
    (PQ.pm_redelivered_files, PQ.REDELIVERED_FILES_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, table_dir, query, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    want = Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    df = query(spark, table_dir)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == want
