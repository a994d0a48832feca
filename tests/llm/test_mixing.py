"""The source mix against its targets, and all steps of the corpus pipeline together."""

import re

import pytest

import corpus_pipeline
from feedloom.llm import mixing
from feedloom.llm import queries as Q


def targets(sizes: dict) -> dict:
    """Share 150 % of all words by weight, with each source at most twice its size."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / total > 2 * sizes[s]}
        for s in over or open_:
            out[s] = 2.0 * sizes[s] if over else left * weights[s] / total
        left -= sum(out[s] for s in over)
        open_ -= over or open_
    return out


def test_mix(spark, root, documents):
    got = Q.document_mix(spark, root).collect()
    source = {r["doc_id"]: r["source"] for r in documents}
    words = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in documents}
    sizes: dict = {}
    for d, n in words.items():
        sizes[source[d]] = sizes.get(source[d], 0) + n
    want, taken = targets(sizes), dict.fromkeys(sizes, 0)
    assert len(got) == len(documents)
    for r in got:
        s = source[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (words[r["doc_id"]], sizes[s])
        assert r["target"] == pytest.approx(want[s]) and r["taken"] <= 2 * r["size"]
        taken[s] += r["taken"]
    assert taken == {s: pytest.approx(t, abs=1) for s, t in want.items()}
    assert sorted(map(str, got)) == sorted(map(str, Q.document_mix(spark, root).collect()))


def test_documents_stand_in_training_order(spark, root):
    rows = Q.document_mix(spark, root).collect()
    used = sorted((r for r in rows if r["taken"]), key=lambda r: r["first_place"])
    assert used[0]["first_place"] == 0 and len({r["first_place"] for r in used}) == len(used)
    assert [r["first_time"] for r in used] == sorted(r["first_time"] for r in used)
    assert max(r["first_place"] for r in used) < sum(r["taken"] for r in rows)
    assert all(r["first_place"] is None for r in rows if not r["taken"])


def test_sources_move_along_their_schedules(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "concat('s', id % 3) AS source", "'a b c d' AS text")
    rows = [(r["source"], p["time"]) for r in mixing.mix(docs).collect() for p in r["passes"]]
    share = lambda s, lo, hi: sum(x == s and lo <= t < hi for x, t in rows) / sum(lo <= t < hi for _, t in rows)
    assert share("s0", 0, 0.2) > share("s0", 0.8, 1) + 0.05
    assert share("s2", 0.8, 1) > share("s2", 0, 0.2) + 0.05


def test_tables_without_rows_and_repeated_rows(spark, no_rows, repeated):
    assert Q.document_mix(spark, no_rows).count() == 0
    assert Q.document_mix(spark, repeated).count() == 36


def test_pipeline(spark, root, documents, no_rows):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns
    got = {r["doc_id"] for r in corpus_pipeline.run(spark, root).collect()}
    texts = {r["doc_id"]: r["text"] for r in documents}
    assert got and all(len(texts[d].split()) >= 50 for d in got)
    assert len({texts[d] for d in got}) == len(got)
    assert corpus_pipeline.run(spark, no_rows).count() == 0
