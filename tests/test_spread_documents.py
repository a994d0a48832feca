"""How the documents of a table are dealt over tasks."""

from pyspark.sql import functions as F

from feedloom.sources import files
from feedloom.sources.files import PART_BYTES, spread_documents


def test_parts_follow_the_text_and_not_its_compressed_files(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    size = 1 << 20
    n = cores * PART_BYTES // size + 1
    docs = spark.range(0, n, 1, 1).select(F.col("id").cast("string").alias("path"), F.repeat(F.lit("x"), size).alias("content"))
    docs.write.parquet(str(tmp_path / "docs"))
    spread = spread_documents(spark.read.parquet(str(tmp_path / "docs")), "path", "content")
    assert spread.rdd.getNumPartitions() == 2 * cores
    assert spread.count() == n


def test_later_shuffles_have_as_many_parts_as_the_table(spark, tmp_path, monkeypatch):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = {key: spark.conf.get(key) for key in keys}
    monkeypatch.setattr(files, "PART_BYTES", 2000)
    try:
        spark.conf.set(keys[0], 2)
        spark.conf.set(keys[1], "64m")
        spark.range(1000).selectExpr("id", "sha2(string(id), 256) AS text").coalesce(1).write.parquet(f"{tmp_path}/t")
        parts = spread_documents(spark.read.parquet(f"{tmp_path}/t"), "id").rdd.getNumPartitions()
        assert int(spark.conf.get(keys[0])) == parts > 4 * spark.sparkContext.defaultParallelism
        assert spark.conf.get(keys[1]) == f"{files.SHUFFLED_BYTES}b"
        spark.conf.set(keys[0], 2 * parts)
        spark.conf.set(keys[1], "1m")
        spread_documents(spark.read.parquet(f"{tmp_path}/t"), "id")
        assert [spark.conf.get(key) for key in keys] == [str(2 * parts), "1m"]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
