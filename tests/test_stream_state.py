"""How streams keep their state."""

from pathlib import Path

from feedloom.streaming.state import start_with_small_state


def test_small_state_has_one_part_a_core(spark, tmp_path):
    key = "spark.sql.shuffle.partitions"
    before, cores = spark.conf.get(key), spark.sparkContext.defaultParallelism
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a").write_text("x\ny\nx\n")
    found = []
    counts = spark.readStream.text(f"{tmp_path}/in").groupBy("value").count()
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", f"{tmp_path}/state")
    writer = writer.foreachBatch(lambda batch, _: found.extend(batch.collect())).trigger(availableNow=True)
    try:
        spark.conf.set(key, 3 * cores)
        start_with_small_state(spark, writer).awaitTermination()
        assert spark.conf.get(key) == str(3 * cores)
    finally:
        spark.conf.set(key, before)
    assert sorted(map(tuple, found)) == [("x", 2), ("y", 1)]
    assert sum(p.name.isdigit() for p in Path(f"{tmp_path}/state/state/0").iterdir()) == cores
