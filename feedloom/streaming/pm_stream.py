"""PM loads as Structured Streaming jobs over a landing folder of XML files.

Files are picked up as they land (file modification time is the landing time).
Each micro-batch parses its files once and adds the objects that count to a folder
of its own. The rows of the keys it touches are merged anew from these folders, so a
late file updates the row of its own period and key. The checkpoint tells which files
were read, and a repeated batch overwrites its folders, so a restart neither loses nor
repeats files. Changed rows are written per batch to an idempotent change log; the
table's current state is the latest change of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators import measurements as M
from feedloom.plans import pm_load as P
from feedloom.sources import lookups as L
from feedloom.sources.files import decoded_file_path, list_in_few_tasks, relative_path
from feedloom.streaming.state import start_with_small_state


#: Most files of one batch. Batches are large, as each has its fixed costs.
MAX_FILES = 50_000


def landed_files(spark: SparkSession, root: str, max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """A stream of ``(source_file, content, landed_at)``, one row per landed file below ``root``.

    Spark's file sources pass over zero-length files, so those give no row.
    """
    list_in_few_tasks(spark)
    stream = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .text(root, wholetext=True)
    )
    return stream.select(
        relative_path(decoded_file_path(), root).alias("source_file"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def _changed_rows(objects: DataFrame, batch_id: int, counters: list[str]) -> DataFrame:
    """Whole rows of the keys in batch ``batch_id``, merged from the ``objects`` of all batches up to it."""
    known = objects.where(F.col("reason").isNull() & (F.col("batch") <= batch_id))
    if batch_id > 0:
        new = known.where(F.col("batch") == batch_id)
        first, last = new.agg(F.min("begintime"), F.max("begintime")).first()
        keys = new.select(*[F.col(k).alias(f"new_{k}") for k in M.MERGE_KEY]).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in M.MERGE_KEY]
        known = known.where(F.col("begintime").between(first, last)).join(keys, same, "left_semi")
    return M.merged_objects(known, counters).drop("reason")


def start_stream_load(
    spark: SparkSession,
    files: DataFrame,
    lookups: L.PmLookups,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming load of ``files`` (a stream from ``landed_files``).

    Broken files become one quarantine row each; usable files are keyed and
    merged per family and key, the last non-null value of each counter being
    defined by file, group, object and token position, not by arrival.
    """
    lookups.check_allowed_in_schema()
    counters = P.all_counters(lookups)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folders makes a replayed batch idempotent.
        keyed = M.keyed_objects(M.pm_documents(batch, lookups), with_broken=True)
        found = M.last_objects(M.object_values(keyed, counters))
        found.write.mode("overwrite").parquet(f"{out_root}/objects/batch={batch_id}")
        objects = batch.sparkSession.read.parquet(f"{out_root}/objects")
        bad = objects.where((F.col("batch") == batch_id) & F.col("reason").isNotNull()).select("source_file", "reason")
        bad.write.mode("overwrite").parquet(f"{out_root}/quarantine/batch={batch_id}")
        changed = _changed_rows(objects, batch_id, counters).withColumn("batch_id", F.lit(batch_id).cast("long"))
        changed.write.mode("overwrite").parquet(f"{out_root}/changes/batch={batch_id}")

    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rows(spark: SparkSession, out_root: str, lookups: L.PmLookups) -> DataFrame:
    """The load's current state: the latest change of every family and key, with counters as a map."""
    counters = P.all_counters(lookups)
    changes = spark.read.parquet(f"{out_root}/changes")
    key = ["family", "begintime", "rnc_id", "nodeb_id", "cell_id", "dest_rnc", "dest_cellid", "source_file"]
    latest = changes.groupBy(*key).agg(
        F.max_by(F.struct(*counters), "batch_id").alias("c")
    ).select(*key, "c.*")
    frames = []
    for family in sorted(lookups.schemas):
        fam_rows = latest.where(F.col("family") == family)
        frames.append(P.as_counter_map(fam_rows, family, lookups))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quarantine_rows(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/quarantine").select("source_file", "reason").distinct()


def start_file_counts(
    spark: SparkSession, files: DataFrame, lookups: L.PmLookups, out_root: str, checkpoint: str
) -> StreamingQuery:
    """Hourly (UTC, by landing time) counts of usable files and their bytes per RNC, as files land.

    Nothing is dropped as late: the counts' state holds every hour seen, which
    is small (hours times controllers). Each batch rewrites the full result.
    """
    docs = M.usable_documents(M.pm_documents(files, lookups))
    counts = docs.groupBy(F.window("landed_at", "1 hour").alias("w"), "rnc_id").agg(
        F.count("*").alias("files"), F.sum("n_bytes").cast("bigint").alias("bytes")
    ).select(F.col("w.start").alias("window_start"), "rnc_id", "files", "bytes")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out_root}/snapshots/batch={batch_id}"
        )

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return start_with_small_state(spark, writer.trigger(availableNow=True))


def latest_snapshot(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest complete snapshot written by a complete-mode stream."""
    snaps = spark.read.parquet(f"{out_root}/snapshots")
    last = snaps.agg(F.max("batch_id")).collect()[0][0]
    return snaps.where(F.col("batch_id") == last).drop("batch_id", "batch")
