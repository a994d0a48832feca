"""Tell the rows of a table apart, and pick rows by a filter of fixed size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.session import fresh_dir

#: Bits of the filter that spares most texts a shuffle, one for each remainder of an id's hash.
FILTER_BITS = 1 << 26


def with_row_id(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name`` that differs from row to row and is the same at every read.

    It holds the row's file and its place in that file, so it does not depend on how
    files are split over tasks, which changes with the number of cores. Every row of
    ``docs`` must come from a row of its own: filters and added columns do no harm, but
    the result of a join or an explode has to be written first. A table that does not
    come from files is written here and read again.
    """
    try:
        place = docs.metadataColumn("_metadata")
        return docs.withColumn(name, F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("row")))
    except AnalysisException:
        path = fresh_dir(docs.sparkSession, "rows")
        docs.write.parquet(path)
        return with_row_id(docs.sparkSession.read.parquet(path), name)


def bit_table(hashes: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A table of ``bits`` bits, in words of 32, that has a one at the remainder of each of ``hashes(hash)``."""
    words = (
        hashes.select(F.pmod("hash", F.lit(bits)).alias("bit"))
        .groupBy((F.col("bit") / 32).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(bits // 32, np.uint32)
    table[np.asarray(words["word"])] = np.asarray(words["bits"]).astype(np.uint32)
    return table


def has_bit(table: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether ``table`` has a one at each of ``bits``."""
    return (table[bits >> 5] >> (bits & 31).astype(np.uint32) & 1).astype(bool)


def listed(docs: DataFrame, ids: DataFrame, name: str = "id") -> Column:
    """Whether the id in column ``name`` of ``docs`` is in ``ids(id)``; true by chance for a few others."""
    table = docs.sparkSession.sparkContext.broadcast(bit_table(ids.select(F.xxhash64("id").alias("hash"))))

    def run(bits: pa.Array) -> pa.Array:
        return pa.array(has_bit(table.value, np.asarray(bits)))

    return F.arrow_udf(run, "boolean")(F.pmod(F.xxhash64(name), F.lit(FILTER_BITS)))


def rows_with(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs(id, ...)`` whose id is in ``ids(id)``, and perhaps a few others.

    A bit filter of fixed size drops the other rows where they are read. What it lets
    through by chance finds no partner in later joins.
    """
    return docs.where(listed(docs, ids))
