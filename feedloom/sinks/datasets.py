"""File sinks: Parquet datasets, delimited text exports, and folder swaps.

A dataset counts as complete when Spark's committer has written its
``_SUCCESS`` marker. Readers and reruns use that marker to tell a finished
dataset from the leftovers of an interrupted write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"

#: Field separator and null marker of the delimited text export (Ctrl-A, ``\N``).
EXPORT_SEPARATOR = "\u0001"
EXPORT_NULL = "\\N"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def dataset_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a dataset whose write finished (its ``_SUCCESS`` marker exists)."""
    fs, hpath = _fs(spark, path.rstrip("/") + "/" + SUCCESS_MARKER)
    return bool(fs.exists(hpath))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a folder (atomic on HDFS-like file systems)."""
    fs, src_path = _fs(spark, src)
    _, dst_path = _fs(spark, dst)
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not rename {src} to {dst}")


def write_parquet_dataset(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Snappy Parquet; by default refuse to write over an existing dataset."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def write_dataset_once(df: DataFrame, path: str, resume: bool) -> str:
    """Write a dataset unless a complete one is already there.

    Without ``resume`` an existing path is an error. With ``resume`` a complete
    dataset is kept as it is, and a partial one (no ``_SUCCESS``) is replaced:
    the new dataset is swapped in and the partial one moved aside.
    Returns ``'written'``, ``'kept'`` or ``'replaced'``.
    """
    spark = df.sparkSession
    exists = path_exists(spark, path)
    if exists and not resume:
        raise FileExistsError(f"dataset already exists: {path}")
    if exists and dataset_complete(spark, path):
        return "kept"
    if exists:
        swap_in(df, path)
        return "replaced"
    write_parquet_dataset(df, path)
    return "written"


def finish_swap(spark: SparkSession, target: str) -> None:
    """Give ``target`` the new output of a swap that stopped after moving the old one aside."""
    if path_exists(spark, target):
        return
    fs, pattern = _fs(spark, f"{target.rstrip('/')}.replaced-*")
    moved = sorted(fs.globStatus(pattern) or [], key=lambda s: s.getModificationTime(), reverse=True)
    for status in moved:
        staging = status.getPath().toString().replace(".replaced-", ".next-")
        if dataset_complete(spark, staging):
            return rename(spark, staging, target)


def swap_in(df: DataFrame, target: str, fmt: str = "parquet") -> str:
    """Write ``df`` beside ``target`` and move it into place only once it is complete.

    An existing ``target`` is moved aside (kept, never deleted) just before the
    new output takes its name, so a stopped write never leaves a partial one at
    ``target``. A run that stops between the two moves leaves no ``target``;
    ``finish_swap`` makes up for it and must come before ``target`` is read to be
    replaced. Returns the path the old output was moved to, or ``''`` if there was none.
    """
    spark = df.sparkSession
    token = uuid.uuid4().hex[:12]
    staging = f"{target.rstrip('/')}.next-{token}"
    writer = df.write.mode("errorifexists")
    if fmt == "parquet":
        writer.option("compression", "snappy").parquet(staging)
    else:
        writer.format(fmt).save(staging)
    if not dataset_complete(spark, staging):
        raise OSError(f"new output at {staging} is incomplete; {target} left unchanged")
    finish_swap(spark, target)
    moved = ""
    if path_exists(spark, target):
        moved = f"{target.rstrip('/')}.replaced-{token}"
        rename(spark, target, moved)
    rename(spark, staging, target)
    return moved


def delimited_record(columns: list[str]) -> Column:
    """Join columns with Ctrl-A; a null becomes ``\\N`` and an empty string stays empty."""
    return F.concat_ws(
        EXPORT_SEPARATOR, *[F.coalesce(F.col(c).cast("string"), F.lit(EXPORT_NULL)) for c in columns]
    )


def export_delimited(df: DataFrame, directory: str) -> None:
    """Replace ``directory`` with headerless Ctrl-A delimited text, one record per row.

    Values are written as they are: a newline inside a value splits the record
    over two lines of the files, as in a plain text export. Earlier contents,
    including files of a stopped run, are moved aside, never mixed in.
    """
    swap_in(df.select(delimited_record(df.columns).alias("value")), directory, fmt="text")
