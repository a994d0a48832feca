"""PM jobs over a folder of input tables, each a function of ``(spark, folder)``.

The folder holds ``pm_files`` (one row per landed XML file), the two lookup
files as ``(line_no, line)`` tables, ``out_schemas`` and the stored wide
tables ``hspa_store`` and ``umtscell_store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.pm_expr import CELL_FAMILY, begin_instant
from feedloom.operators import measurements as M
from feedloom.operators import master as MS
from feedloom.plans import pm_load as P
from feedloom.session import fresh_dir, table_path
from feedloom.sinks.datasets import write_parquet_dataset
from feedloom.sources import lookups as L

CUR_DAY = "2026-06-30"
PREV_DAY = "2026-06-29"

#: Minutes after the period start beyond which a file counts as late.
LATE_AFTER_MINUTES = 120


def _prepared(spark: SparkSession, folder: str, with_schemas: bool = True):
    inputs = P.inputs_from_tables(spark, folder)
    lookups = P.lookups_of(inputs, with_schemas=with_schemas)
    return inputs, lookups, P.documents(inputs, lookups)


# -- lookups -----------------------------------------------------------------


def load_group_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Group lookup file parsed into one family per group id, the last listing winning."""
    return L.load_group_lookup(spark.read.parquet(table_path(folder, "om_group_lines")))


def load_counter_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Allow-list file parsed into distinct (family, counter) pairs."""
    return L.load_counter_allowlist(spark.read.parquet(table_path(folder, "counter_lines")))


# -- flattening steps ----------------------------------------------------------


def pm_file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write every broken PM file with the first validation rule it fails to a quarantine table, and read it."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    path = fresh_dir(spark, "pm-quarantine")
    write_parquet_dataset(M.quarantined_files(docs), f"{path}/files")
    return spark.read.schema("source_file string, reason string").parquet(f"{path}/files")


def parse_pm_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Header of each usable file: raw and normalised period start, day, group and object counts."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    return M.parsed_headers(docs)


def filter_processing_days(
    spark: SparkSession, folder: str, cur_day: str = CUR_DAY, prev_day: str = PREV_DAY
) -> DataFrame:
    """Usable files whose local period day is either processing day."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    return M.filter_processing_days(docs, cur_day, prev_day).select("source_file", "begintime", "day")


def explode_measurement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """One row per measurement group of each usable file, with id and list sizes."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    return M.group_rows(docs)


def join_group_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups with their family from the lookup; unlisted groups dropped."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    return M.mapped_group_rows(docs)


def explode_measured_objects(spark: SparkSession, folder: str) -> DataFrame:
    """One row per measured object with its name and raw value list."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    return M.object_rows(docs)


def zip_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Counter ids paired with value tokens by position, one row per pair."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    return M.pair_rows(docs).select(
        "source_file", "group_pos", "group_id", "object_pos", "token_pos", "counter", "token"
    )


def cast_counter_values(spark: SparkSession, folder: str) -> DataFrame:
    """Paired tokens as nullable doubles."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    return M.cast_pairs(M.pair_rows(docs)).select(
        "source_file", "group_pos", "object_pos", "token_pos", "counter", "value"
    )


def extract_cell_key(spark: SparkSession, folder: str) -> DataFrame:
    """RNC, NodeB and cell ids of each measured object in a mapped group."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    return M.cell_key_rows(docs)


def extract_neighbor_key(spark: SparkSession, folder: str) -> DataFrame:
    """Full neighbour-pair key of each measured object in a neighbour-family group."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    return M.neighbor_key_rows(docs)


def filter_allowed_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Counter values of mapped groups that the allow-list names for the group's family."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    return M.allowed_pairs(M.pair_rows(docs)).select(
        "source_file", "group_pos", "object_pos", "token_pos", "family", "counter", "value"
    )


def merge_counter_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Per family and key, every allowed (counter, value) pair in a fixed order."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    return M.merged_fragments(docs)


def family_table(spark: SparkSession, folder: str, family: str) -> tuple[L.PmLookups, DataFrame]:
    """The lookups, and one family's wide rows from every usable file."""
    _, lookups, docs = _prepared(spark, folder)
    return lookups, P.family_rows(P.wide_by_family(docs, lookups, family=family), lookups, family)


def pivot_counters(spark: SparkSession, folder: str) -> DataFrame:
    """HSPA wide rows: one per period and cell, one column per declared counter."""
    return family_table(spark, folder, CELL_FAMILY)[1]


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """UMTSCELL wide rows projected onto the declared UMTSCELL record schema."""
    return family_table(spark, folder, "UMTSCELL")[1]


# -- loads ----------------------------------------------------------------------


def pm_daily_load(spark: SparkSession, folder: str, cur_day: str = CUR_DAY, prev_day: str = PREV_DAY) -> DataFrame:
    """Run the daily load into a fresh folder and read its datasets back."""
    inputs = P.inputs_from_tables(spark, folder)
    lookups = P.lookups_of(inputs)
    outputs = P.DailyOutputs.under(fresh_dir(spark, "pm-daily-load"), lookups.schemas)
    P.run_daily_load(inputs, cur_day, prev_day, outputs)
    return P.read_daily_outputs(spark, outputs, lookups)


def upsert_master(spark: SparkSession, folder: str, family: str) -> DataFrame:
    """Merge both days' newly loaded rows of a family into a copy of its stored master, by master key.

    The copy stands where the merged master goes, and gives way to it once that is complete.
    """
    inputs = P.inputs_from_tables(spark, folder)
    lookups = P.lookups_of(inputs)
    docs = P.documents(inputs, lookups)
    wide = P.wide_by_family(docs, lookups, days=(CUR_DAY, PREV_DAY), family=family)
    new_rows = P.family_rows(wide, lookups, family)
    store = "hspa_store" if family == CELL_FAMILY else "umtscell_store"
    schema = lookups.schemas[family]
    target = f"{fresh_dir(spark, f'master-{family.lower()}')}/master"
    write_parquet_dataset(spark.read.parquet(table_path(folder, store)), target)
    MS.replace_master(spark.read.parquet(target), new_rows, schema, target)
    merged = spark.read.parquet(target)
    return MS.master_rows(merged, schema)


def pm_master_upsert_hspa(spark: SparkSession, folder: str) -> DataFrame:
    """HSPA master after merging both days' new rows, new values overriding stored ones."""
    return upsert_master(spark, folder, CELL_FAMILY)


def pm_master_upsert_umtscell(spark: SparkSession, folder: str) -> DataFrame:
    """UMTSCELL master after merging both days' new rows, new values overriding stored ones."""
    return upsert_master(spark, folder, "UMTSCELL")


def derive_master_key(spark: SparkSession, folder: str) -> DataFrame:
    """Stored wide rows re-keyed by their pipe-joined master key."""
    hspa = spark.read.parquet(table_path(folder, "hspa_store"))
    umts = spark.read.parquet(table_path(folder, "umtscell_store"))
    return MS.keyed_store(hspa, CELL_FAMILY).select("family", "master_key").unionByName(
        MS.keyed_store(umts, "UMTSCELL").select("family", "master_key")
    )


def pm_master_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Master keys held by more than one stored row, and how many distinct rows they hold."""
    hspa = spark.read.parquet(table_path(folder, "hspa_store"))
    umts = spark.read.parquet(table_path(folder, "umtscell_store"))
    return MS.key_collisions(hspa, CELL_FAMILY).unionByName(MS.key_collisions(umts, "UMTSCELL"))


# -- reports --------------------------------------------------------------------


def _late_minutes() -> F.Column:
    lag = F.unix_timestamp("landed_at") - F.unix_timestamp(begin_instant(F.col("begin_raw")))
    return F.floor(lag / 60).cast("bigint")


def pm_late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Usable files that landed more than two hours after their period began."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    usable = M.usable_documents(docs).select(
        "source_file", "rnc_id", "begintime", "landed_at", _late_minutes().alias("lag_minutes")
    )
    return usable.where(F.col("lag_minutes") > LATE_AFTER_MINUTES)


def pm_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once with identical content under different paths.

    Files are grouped by a content digest (SHA-256 plus length), so the shuffle
    carries 40 bytes per file instead of the file; equal digests are confirmed
    equal only by digest, which for SHA-256 is the accepted standard.
    """
    files = spark.read.parquet(table_path(folder, "pm_files")).where(F.octet_length("content") > 0)
    digests = files.select(
        "source_file",
        "landed_at",
        F.sha2("content", 256).alias("digest"),
        F.octet_length("content").alias("n_bytes"),
    )
    groups = digests.groupBy("digest", "n_bytes").agg(
        F.count("*").alias("copies"),
        F.min("source_file").alias("first_file"),
        F.min("landed_at").alias("first_landed"),
    ).where(F.col("copies") >= 2)
    return digests.join(groups, ["digest", "n_bytes"]).select(
        "source_file", "first_file", "copies", "first_landed"
    )


def pm_period_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per RNC and day: usable files, distinct periods, first and last period, late files."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    usable = M.usable_documents(docs).select("rnc_id", "day", "begintime", _late_minutes().alias("lag"))
    return usable.groupBy("rnc_id", "day").agg(
        F.count("*").alias("files"),
        F.countDistinct("begintime").alias("periods"),
        F.min("begintime").alias("first_begin"),
        F.max("begintime").alias("last_begin"),
        F.count(F.when(F.col("lag") > LATE_AFTER_MINUTES, 1)).alias("late_files"),
    )


def pm_rnc_load_share(spark: SparkSession, folder: str) -> DataFrame:
    """Files and measured objects per RNC, and each RNC's share of all usable files."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    per_file = M.usable_documents(docs).select(
        "rnc_id", F.aggregate("groups", F.lit(0), lambda acc, g: acc + F.size(g["objects"])).alias("objects")
    )
    per_rnc = per_file.groupBy("rnc_id").agg(
        F.count("*").alias("files"), F.sum("objects").cast("bigint").alias("objects")
    )
    # The total is one number per RNC row: a window over the small per-RNC result.
    total = F.sum("files").over(Window.partitionBy(F.lit(1)))
    return per_rnc.select("rnc_id", "files", "objects", (F.col("files") / total).alias("file_share"))


def pm_cell_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue of HSPA cells: NodeB, site label and reporting span per (rnc_id, cell_id)."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    groups = M.explode_groups(M.usable_documents(docs)).where(F.col("family") == CELL_FAMILY)
    objects = M.with_cell_key(M.explode_objects(groups)).select(
        "rnc_id",
        "cell_id",
        "nodeb_id",
        "begintime",
        F.regexp_extract("ldn", r"\QLabel=\E([^-]*)", 1).alias("site"),
        F.instr("ldn", "Label=").alias("label_pos"),
    )
    objects = objects.withColumn("site", F.when(F.col("label_pos") > 0, F.col("site")))
    return objects.groupBy("rnc_id", "cell_id").agg(
        F.min("nodeb_id").alias("nodeb_id"),
        F.countDistinct("nodeb_id").alias("nodeb_ids"),
        F.min("site").alias("site"),
        F.min("begintime").alias("first_seen"),
        F.max("begintime").alias("last_seen"),
        F.countDistinct("begintime").alias("periods"),
    )


def pm_counter_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per family and counter: allowed?, declared?, how often reported and how often non-null."""
    inputs, lookups, docs = _prepared(spark, folder)
    pairs = M.cast_pairs(M.pair_rows(docs)).where(F.col("family").isNotNull())
    reported = pairs.groupBy("family", "counter").agg(
        F.count("*").alias("reported"), F.count("value").alias("non_null")
    )
    allowed = L.load_counter_allowlist(inputs.counter_lines).withColumn("allowed", F.lit(True))
    declared = spark.createDataFrame(
        [(fam, c) for fam, sch in lookups.schemas.items() for c in sch.counter_names],
        "family string, counter string",
    ).withColumn("in_schema", F.lit(True))
    joined = reported.join(allowed, ["family", "counter"], "full_outer").join(
        declared, ["family", "counter"], "full_outer"
    )
    return joined.select(
        "family",
        "counter",
        F.coalesce("allowed", F.lit(False)).alias("allowed"),
        F.coalesce("in_schema", F.lit(False)).alias("in_schema"),
        F.coalesce("reported", F.lit(0)).cast("bigint").alias("reported"),
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
    )


def pm_counter_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per allowed counter: tokens, missing, zeros, mean and maximum of its values."""
    _, _, docs = _prepared(spark, folder, with_schemas=False)
    vals = M.allowed_pairs(M.pair_rows(docs))
    return vals.groupBy("family", "counter").agg(
        F.count("*").alias("tokens"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("value") == 0, 1)).alias("zeros"),
        F.avg("value").alias("mean"),
        F.max("value").alias("max"),
    )


# -- reference SQL (DuckDB, over the input tables registered as views) --------

GROUP_LOOKUP_SQL = """
SELECT CAST(split_part(line, ',', 1) AS INTEGER) AS group_id,
       arg_max(split_part(line, ',', 2), line_no) AS family
FROM om_group_lines
WHERE len(string_split(line, ',')) >= 2
GROUP BY 1
"""

COUNTER_ALLOWLIST_SQL = """
SELECT DISTINCT split_part(head, '|', 1) AS family,
       substr(head, strpos(head, '|') + 1) AS counter
FROM (SELECT split_part(line, ',', 1) AS head FROM counter_lines)
WHERE strpos(head, '|') > 0
"""

MASTER_KEYS_SQL = """
SELECT 'HSPA' AS family,
       concat_ws('|', begintime, rnc_id, nodeb_id, cell_id) AS master_key
FROM hspa_store
UNION ALL
SELECT 'UMTSCELL',
       concat_ws('|', begintime, rnc_id, nodeb_id, cell_id, dest_rnc, dest_cellid, source_file)
FROM umtscell_store
"""

MASTER_KEY_COLLISIONS_SQL = """
WITH h AS (
  SELECT concat_ws('|', begintime, rnc_id, nodeb_id, cell_id) AS master_key, n
  FROM (SELECT *, count(*) AS n FROM hspa_store GROUP BY ALL)
), u AS (
  SELECT concat_ws('|', begintime, rnc_id, nodeb_id, cell_id, dest_rnc, dest_cellid, source_file) AS master_key, n
  FROM (SELECT *, count(*) AS n FROM umtscell_store GROUP BY ALL)
)
SELECT 'HSPA' AS family, master_key, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM h GROUP BY master_key HAVING sum(n) >= 2
UNION ALL
SELECT 'UMTSCELL', master_key, sum(n)::BIGINT, count(*)::BIGINT
FROM u GROUP BY master_key HAVING sum(n) >= 2
"""

REDELIVERED_FILES_SQL = """
WITH g AS (
  SELECT content, count(*) AS copies, min(source_file) AS first_file, min(landed_at) AS first_landed
  FROM pm_files WHERE octet_length(encode(content)) > 0
  GROUP BY content HAVING count(*) >= 2
)
SELECT f.source_file, g.first_file, g.copies::BIGINT AS copies, g.first_landed
FROM pm_files f JOIN g USING (content)
"""
