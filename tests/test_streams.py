"""Streams that land in one batch or in many, and how documents are dealt over tasks."""

import os

import pytest
from pyspark.sql import functions as F

from feedloom.operators import measurements as M
from feedloom.plans import pm_load as P
from feedloom.sources import files as SF
from feedloom.streaming import pm_stream as PS
from pm_model import table


def _batches(root) -> list[str]:
    return sorted(p for p in os.listdir(root) if p.startswith("batch="))


def _land(root, names, content: str) -> None:
    root.mkdir(parents=True)
    for name in names:
        (root / name).write_text(content)


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return P.inputs_from_tables(spark, f"{data_root}/sf0.001")


def test_many_pm_files_make_one_batch(spark, inputs, tmp_path):
    _land(tmp_path / "in", (f"RNC{i}.xml" for i in range(1100)), "<measCollecFile/>")
    lookups = P.lookups_of(inputs)
    for start, changes in ((PS.start_stream_load, "changes"), (PS.start_file_counts, "snapshots")):
        out = f"{tmp_path}/{changes}"
        start(spark, PS.landed_files(spark, f"{tmp_path}/in"), lookups, out, f"{out}-state").awaitTermination()
        assert _batches(f"{out}/{changes}") == ["batch=0"]


def test_files_that_arrive_one_by_one_give_whole_rows(spark, inputs, data_root, tmp_path):
    lookups = P.lookups_of(inputs)
    good = M.usable_documents(P.documents(inputs, lookups)).where(F.size("groups") > 0)
    name = good.agg(F.min("source_file")).first()[0]
    content = next(f["content"] for f in table(f"{data_root}/sf0.001", "pm_files") if f["source_file"] == name)
    # Copies of one file under other names, the second without any value: made up for the test.
    empty = content.replace("<measResults>", "<measResults>NIL ")
    copies = [(f"{name}.{i}", text) for i, text in enumerate((content, empty, content))]
    for path, text in copies:
        target = tmp_path / "in" / path.lstrip("/")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(text)
    stream = PS.landed_files(spark, f"{tmp_path}/in", max_files_per_trigger=1)
    PS.start_stream_load(spark, stream, lookups, f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    assert len(_batches(f"{tmp_path}/out/changes")) == 3
    files = spark.createDataFrame(copies, "source_file string, content string")
    wide = P.wide_by_family(M.pm_documents(files, lookups), lookups)
    want = [r for f in lookups.schemas for r in P.as_counter_map(wide.where(F.col("family") == f), f, lookups).collect()]
    got = PS.current_rows(spark, f"{tmp_path}/out", lookups).collect()
    assert sorted(map(str, got)) == sorted(map(str, want)) and got


def test_parts_grow_with_the_table(spark, tmp_path, monkeypatch):
    spark.range(1000).selectExpr("id", "sha2(string(id), 256) AS text").coalesce(1).write.parquet(f"{tmp_path}/t")
    docs = spark.read.parquet(f"{tmp_path}/t")
    cores = spark.sparkContext.defaultParallelism
    assert SF.spread_documents(docs, "id").rdd.getNumPartitions() == cores
    monkeypatch.setattr(SF, "PART_BYTES", 2000)
    dealt = SF.spread_documents(docs, "id")
    assert dealt.rdd.getNumPartitions() > 4 * cores and dealt.distinct().count() == 1000


def test_counters_pair_by_position(spark):
    objects = spark.createDataFrame(
        [("a", ["C1", "C2", "C3"], [True, False, True], "7  9 10 "), ("b", ["C1", "C2"], [True, True], "5"), ("c", ["C1"], [True], " ")],
        "name string, types array<string>, allowed array<boolean>, results string",
    )
    rows = {tuple(r) for r in M.explode_pairs(objects).collect()}
    assert rows == {("a", 1, "C1", "7", True), ("a", 2, "C2", "", False), ("a", 3, "C3", "9", True), ("b", 1, "C1", "5", True)}
