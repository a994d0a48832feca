"""Group equal texts by radix partitioning from their first bytes on.

All texts start in one group. Each round splits every group by the next bytes of its
texts. A text that is alone in its group has no copy and leaves; a group whose texts
have ended holds equal texts and is done. The others go on. Rounds look at more and
more bytes, so a few of them reach the end of the longest text. Texts are compared by
their bytes alone, never by a digest.

A round shuffles only the bytes that it looks at, and after the first one only those of
texts that still share a group. The sizes of the new groups are written before they are
joined to the rows: adaptive execution can then split the join, so that a group of any
size is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.rows import rows_with, with_row_id
from feedloom.session import fresh_dir

#: Bytes of the first round, and how many times more each later one looks at.
FIRST_BYTES = 256
GROWTH = 64

#: Column that tells rows apart while copies are dropped.
ROW = "__row_id"

#: Orders rows without a doc_id before all others.
_NO_ID = -(1 << 63)


def _split_groups(rows: DataFrame, width: int, path: str) -> DataFrame:
    """Decide or regroup ``rows(row_id, doc_id, group_no, digits)`` by ``digits``, up to ``width`` bytes of each text.

    The new groups of several rows are written to ``path``, which gives them their
    numbers. ``goes_on`` marks rows whose text may have more bytes.
    """
    tie = F.xxhash64("row_id")
    groups = rows.groupBy("group_no", "digits").agg(
        F.count("*").alias("group_size"),
        F.max("doc_id").alias("keep_id"),
        F.max_by(tie, F.coalesce("doc_id", F.lit(_NO_ID))).alias("keep_tie"),
    )
    groups.where("group_size > 1").withColumn("next_no", F.monotonically_increasing_id()).write.parquet(path)
    groups = rows.sparkSession.read.parquet(path)
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (tie == F.col("keep_tie"))
    return rows.join(groups, ["group_no", "digits"], "left").select(
        "row_id",
        "doc_id",
        F.col("next_no").alias("group_no"),
        ((F.col("group_size") > 1) & (F.octet_length("digits") == width)).alias("goes_on"),
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.when(F.col("group_size") > 1, kept).otherwise(F.lit(True)).alias("kept"),
    )


def equal_texts(docs: DataFrame) -> DataFrame:
    """``row_id, doc_id, keep_id, group_size, kept`` for every row of ``docs(row_id, doc_id, text)``.

    Of equal texts the row with the largest doc_id is kept, and just one row if several
    share it or none has one. A null text equals an empty one, and texts of any length
    are compared to their ends. ``row_id`` must come from ``with_row_id``. Other columns
    are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    work = fresh_dir(spark, "equal-texts")
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))

    def digits(start: int, width: int) -> Column:
        return F.substring(content, start + 1, width).alias("digits")

    rows = docs.select("row_id", F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("group_no"), digits(0, FIRST_BYTES))
    start, width, done = 0, FIRST_BYTES, []
    while True:
        path = f"{work}/{len(done)}"
        _split_groups(rows, width, f"{work}/groups-{len(done)}").write.parquet(path)
        split = spark.read.parquet(path)
        done.append(split.where(~F.coalesce("goes_on", F.lit(False))).drop("group_no", "goes_on"))
        left = split.where("goes_on").select("row_id", "doc_id", "group_no")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, done)
        start, width = start + width, width * GROWTH
        texts = docs.select(F.col("row_id").alias("id"), digits(start, width))
        texts = rows_with(texts, left.select(F.col("row_id").alias("id"))).withColumnRenamed("id", "row_id")
        rows = left.join(texts, "row_id")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, one for each different text, with all their columns.

    ``docs`` must be fit for ``with_row_id``.
    """
    rows = with_row_id(docs, ROW)
    dropped = equal_texts(rows.select(F.col(ROW).alias("row_id"), "doc_id", "text")).where(~F.col("kept"))
    return rows.join(dropped.select(F.col("row_id").alias(ROW)), ROW, "left_anti").select(*docs.columns)
