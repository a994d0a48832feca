"""Equal texts and near duplicates against comparisons of all pairs."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from feedloom.llm import exact_duplicates, mixing, near_duplicates
from feedloom.llm import queries as Q
from feedloom.llm.rows import with_row_id


def window_set(text: str | None) -> frozenset:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def groups_by_all_pairs(rows: list[dict]) -> dict[int, tuple[int, int]]:
    sets = {r["doc_id"]: window_set(r["text"]) for r in rows}
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and group[a] != group[b]:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                    low, high = sorted((group[a], group[b]))
                    group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


def found(frame) -> dict:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in frame.collect()}


def test_near_duplicates(spark, root, documents):
    want = groups_by_all_pairs(documents)
    assert len({g for _, g in want.values()}) < len(want) - 6
    assert found(Q.near_duplicate_documents(spark, root)) == want


def test_links_between_texts_that_all_share_a_passage(spark, save):
    """Most pairs share two thirds of their windows and do not link; some share more and do."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(10**6)}"
    passage = [word() for _ in range(50)]
    tails = [[word() for _ in range(14)] for _ in range(60)]
    rows = [
        {"doc_id": i, "text": " ".join(passage + tails[i % 60][: rng.randrange(8, 15)] + [word()]), "source": None}
        for i in range(240)
    ]
    rng.shuffle(rows)
    assert found(Q.near_duplicate_documents(spark, save(rows))) == groups_by_all_pairs(rows)


def test_links_among_many_short_texts_of_one_template(spark, save):
    """The template is 60% of any two texts' windows; the pairs that also share the word after it have 78%."""
    template = " ".join(f"t{k}" for k in range(10))
    texts = [f"{template} p{i // 2 if i < 80 else i} own{i}" for i in range(3000)]
    rows = [{"doc_id": i, "text": t, "source": None} for i, t in enumerate(texts)]
    want = {i: (8, i - i % 2 if i < 80 else i) for i in range(3000)}
    assert found(Q.near_duplicate_documents(spark, save(rows))) == want


def test_equal_texts(spark, root, documents):
    groups = defaultdict(list)
    for r in documents:
        groups[r["text"] or ""].append(r["doc_id"])
    want = {
        (d, max(g), len(g), d == max(g), hashlib.sha256(text.encode()).hexdigest()) for text, g in groups.items() for d in g
    }
    assert {tuple(r)[:5] for r in Q.equal_documents(spark, root).collect()} == want


def test_a_large_group_of_equal_texts_is_spread_over_tasks(spark, tmp_path):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.files.openCostInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key) for key in small}
    text = F.when(F.col("id") % 2 == 0, F.lit("same text " * 4)).otherwise(F.concat(F.lit("own "), "id"))
    docs = spark.range(0, 20_000, 1, 16).select(F.col("id").alias("doc_id"), text.alias("text"))
    docs.write.parquet(f"{tmp_path}/docs")
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        rows = exact_duplicates.equal_texts(with_row_id(spark.read.parquet(f"{tmp_path}/docs"), "row_id"))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    # Each task has written a file of its own.
    files = rows.where("group_size = 10000").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in files) == 10_000
    assert max(r["count"] for r in files) < 5_000


@pytest.fixture()
def splits_that_change(spark, monkeypatch):
    """From the second written table on, files are cut into other splits, as when executors come or go."""
    few, many = {"maxPartitionBytes": "1g", "openCostInBytes": "4m"}, {"maxPartitionBytes": "2k", "openCostInBytes": "1k"}
    names = [f"spark.sql.files.{k}" for k in few]
    before = {name: spark.conf.get(name) for name in names}
    written = []

    def parquet(self, *args, **kwargs):
        write(self, *args, **kwargs)
        written.append(args)
        for key, value in (many if len(written) % 2 else few).items():
            spark.conf.set(f"spark.sql.files.{key}", value)

    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    yield written
    for name, value in before.items():
        spark.conf.set(name, value)


def test_no_row_is_lost_when_files_are_split_anew(spark, tmp_path, splits_that_change):
    same = F.lit("a text that many rows have " * 20)
    text = F.when(F.col("id") % 4 == 0, same).otherwise(F.concat(F.lit("own text "), F.col("id"), same))
    spark.range(0, 4000, 1, 8).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("web").alias("source")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = Q.equal_documents(spark, str(tmp_path)).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tmp_path}/documents.parquet").collect()}
    assert {r["doc_id"]: r["text_sha256"] for r in rows} == {d: hashlib.sha256(t.encode()).hexdigest() for d, t in texts.items()}
    assert len(rows) == 4000 and sum(r["kept"] for r in rows) == 3001 and len(splits_that_change) > 3
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert exact_duplicates.drop_copies(docs).count() == 3001
    mixed = mixing.in_training_order(docs)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3k")
    assert mixed.select("doc_id").distinct().count() == 4000


def test_one_of_each_repeated_row_stays(spark, repeated):
    docs = spark.read.parquet(f"{repeated}/documents.parquet")
    kept = exact_duplicates.drop_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == docs.selectExpr("coalesce(text, '')").distinct().count()


def test_near_copies_are_dropped_with_their_columns_kept(spark, root, documents):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = near_duplicates.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {g for _, g in groups_by_all_pairs(documents).values()}


def test_tables_without_rows_and_repeated_rows(spark, no_rows, repeated):
    for query in (Q.near_duplicate_documents, Q.equal_documents):
        assert query(spark, no_rows).count() == 0
        assert query(spark, repeated).count() == 36
