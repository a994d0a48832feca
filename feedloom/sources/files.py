"""File sources: whole-file scans of XML trees and line scans of landing folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that one task parses.
PART_BYTES = 16 << 20

#: Most shuffled bytes that one task takes. Rows of many counters need some fifteen times as much memory.
SHUFFLED_BYTES = 4 << 20


def decoded_file_path() -> Column:
    """The scanned file's path, with percent escapes decoded (``+`` stays a plus)."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _strip_scheme(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path


def relative_path(full: Column, root: str) -> Column:
    """``full`` relative to ``root``, with a leading ``/``; unchanged if ``root`` is not in it."""
    base = _strip_scheme(root).rstrip("/")
    pos = F.instr(full, base)
    return F.when(pos > 0, F.substr(full, pos + F.lit(len(base)), F.length(full))).otherwise(full)


def scan_whole_files(spark: SparkSession, root: str, relative: bool = False) -> DataFrame:
    """Read every file below ``root`` (nested folders included) as one row: ``(source_file, content)``.

    Files are never split by lines, so a document and its path stay together.
    Zero-length files give no row. With ``relative`` the path is given relative
    to ``root``, starting with ``/``.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    path = decoded_file_path()
    path = relative_path(path, root) if relative else path
    return df.select(path.alias("source_file"), F.col("value").alias("content"))


def scan_text_lines(spark: SparkSession, pattern: str, root: str | None = None) -> DataFrame:
    """Read files matching a path glob as one row per text line: ``(source_file, value)``.

    ``pattern`` may use Hadoop globs (``26-06-*/*/*/*``) so only the wanted
    folders are listed. With ``root`` the path is given relative to it.
    """
    df = spark.read.option("lineSep", "\n").text(pattern)
    path = decoded_file_path()
    if root is not None:
        path = relative_path(path, root)
    return df.select(path.alias("source_file"), F.col("value"))


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session list files in a few tasks a core. By default each file of a stream's batch takes a task of its own."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks)


def shuffle_in_small_parts(spark: SparkSession, parts: int) -> None:
    """Let the session shuffle in at least ``parts`` parts, and join small ones only up to ``SHUFFLED_BYTES``.

    A task that merges or joins rows then needs the same memory however large the tables are.
    Settings that make parts smaller still are kept.
    """
    if int(spark.conf.get("spark.sql.shuffle.partitions")) < parts:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    utils = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils
    if utils.byteStringAsBytes(spark.conf.get(size)) > SHUFFLED_BYTES:
        spark.conf.set(size, f"{SHUFFLED_BYTES}b")


def spread_documents(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Deal the documents of a table over parts of about ``PART_BYTES`` of their ``text`` by ``key``.

    Parsing a document costs far more than moving it, and what a task reads can be a large row
    group. The number of parts grows with the table, so that the time and memory of a task do
    not, and every core gets as many as the others. The texts are measured themselves, as files
    of similar documents are compressed to a small part of them. A table that is read in as many
    parts or more is left as it is. What the session shuffles later is dealt over as many parts.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = cores * max(1, -(-size // (cores * PART_BYTES)))
    shuffle_in_small_parts(docs.sparkSession, parts)
    return docs.repartition(parts, key) if docs.rdd.getNumPartitions() < parts else docs
