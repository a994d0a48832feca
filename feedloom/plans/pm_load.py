"""The daily PM load: XML files to per-family, per-day wide Parquet datasets.

One parse pass over the files feeds both the load and the quarantine list:
broken files travel through the same shuffles as one marker row each, and the
merged result is checkpointed to the shared folder before the datasets are
written, so each dataset write reads a small, reliable table instead of
parsing the XML again.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.pm_expr import CELL_FAMILY
from feedloom.operators import measurements as M
from feedloom.session import table_path
from feedloom.sinks import datasets as S
from feedloom.sources import lookups as L
from feedloom.sources.files import scan_whole_files, spread_documents

OUTPUTS = ("current", "previous")

#: Families that outputs have places for unless others are named.
FAMILIES = (CELL_FAMILY, "UMTSCELL")


@dataclass(frozen=True)
class PmInputs:
    """Inputs of a PM run: files, lookup lines, allow-list lines and declared schemas."""

    files: DataFrame
    group_lines: DataFrame
    counter_lines: DataFrame
    schemas: DataFrame


def inputs_from_tables(spark: SparkSession, folder: str) -> PmInputs:
    """Read PM inputs from a folder of Parquet tables (``pm_files``, ``om_group_lines``, ...)."""
    def read(name: str) -> DataFrame:
        return spark.read.parquet(table_path(folder, name))

    return PmInputs(
        files=spread_documents(read("pm_files"), "source_file", "content"),
        group_lines=read("om_group_lines"),
        counter_lines=read("counter_lines"),
        schemas=read("out_schemas"),
    )


def inputs_from_files(
    spark: SparkSession,
    input_dir: str,
    schema_path: str,
    group_lookup_path: str,
    counter_lookup_path: str,
    relative: bool = False,
) -> PmInputs:
    """Read PM inputs as the job's run arguments name them: a folder of XML files,
    an Avro schema file (or a folder of them, one per family) and two lookup files.

    With ``relative`` rows name their file by its path below ``input_dir``."""
    schema_files = spark.read.text(schema_path, wholetext=True).select(
        F.get_json_object("value", "$.name").alias("name"), F.col("value").alias("schema_text")
    )
    schemas = schema_files.select(F.upper("name").alias("family"), "schema_text")
    return PmInputs(
        files=scan_whole_files(spark, input_dir, relative),
        group_lines=L.read_lines(spark, group_lookup_path),
        counter_lines=L.read_lines(spark, counter_lookup_path),
        schemas=schemas,
    )


def lookups_of(inputs: PmInputs, with_schemas: bool = True) -> L.PmLookups:
    schemas = L.load_record_schemas(inputs.schemas) if with_schemas else {}
    return L.PmLookups.from_frames(
        L.load_group_lookup(inputs.group_lines), L.load_counter_allowlist(inputs.counter_lines), schemas
    )


def documents(inputs: PmInputs, lookups: L.PmLookups) -> DataFrame:
    return M.pm_documents(inputs.files, lookups)


def all_counters(lookups: L.PmLookups) -> list[str]:
    """Union of every family's declared counters, in a fixed order."""
    return lookups.output_counters()


def wide_by_family(
    docs: DataFrame, lookups: L.PmLookups, days: tuple[str, ...] | None = None, family: str | None = None
) -> DataFrame:
    """Merged wide rows (``MERGE_KEY`` plus declared counters) of every family, or of one alone."""
    keyed = M.keyed_objects(docs, days)
    if family is None:
        return M.wide_rows(keyed, all_counters(lookups)).drop("reason")
    wanted = lookups.counters_of(family)
    return M.wide_rows(keyed.where(F.col("family") == family), all_counters(lookups), wanted).drop("reason")


def family_rows(wide: DataFrame, lookups: L.PmLookups, family: str) -> DataFrame:
    """One family's wide rows in its declared schema: field order, types and defaults."""
    return conform(wide.where(F.col("family") == family), lookups.schemas[family])


def conform(df: DataFrame, schema: L.RecordSchema) -> DataFrame:
    """Project rows onto a declared record: its fields in order, cast to their types.

    A field the rows lack takes its declared default (null for counters).
    """
    cols: list[Column] = []
    for fld in schema.fields:
        if fld.name in df.columns:
            col = F.col(fld.name).cast(fld.data_type)
            if fld.default is not None:
                col = F.coalesce(col, F.lit(fld.default).cast(fld.data_type))
        else:
            col = F.lit(fld.default).cast(fld.data_type)
        cols.append(col.alias(fld.name))
    return df.select(*cols)


def _output_tags(cur_day: str, prev_day: str) -> Column:
    day = F.substring("begintime", 1, 10)
    return F.filter(
        F.array(F.when(day == cur_day, F.lit("current")), F.when(day == prev_day, F.lit("previous"))),
        lambda t: t.isNotNull(),
    )


def load_and_quarantine(docs: DataFrame, lookups: L.PmLookups, cur_day: str, prev_day: str) -> DataFrame:
    """Wide rows of both days and the quarantine list, from one parse of the files.

    Rows with a non-null ``reason`` are broken files (``source_file`` names
    them); all other rows are merged wide rows tagged with ``output``.
    """
    keyed = M.keyed_objects(docs, days=(cur_day, prev_day), with_broken=True)
    tags = F.when(F.col("reason").isNull(), _output_tags(cur_day, prev_day))
    return M.wide_rows(keyed, all_counters(lookups)).select("*", F.explode_outer(tags).alias("output"))


@dataclass(frozen=True)
class DailyOutputs:
    """Where a daily load writes: one dataset per family and day, plus the quarantine list."""

    current: dict[str, str]
    previous: dict[str, str]
    quarantine: str

    @staticmethod
    def under(root: str, families: Iterable[str] = FAMILIES) -> "DailyOutputs":
        return DailyOutputs(
            current={f: f"{root}/current/{f.lower()}" for f in families},
            previous={f: f"{root}/previous/{f.lower()}" for f in families},
            quarantine=f"{root}/quarantine",
        )

    def path(self, output: str, family: str) -> str:
        return (self.current if output == "current" else self.previous)[family]


def run_daily_load(
    inputs: PmInputs,
    cur_day: str,
    prev_day: str,
    outputs: DailyOutputs,
    resume: bool = False,
) -> dict[str, str]:
    """Run the daily load and write its datasets; returns what happened to each path.

    * every family of the group lookup must have a declared schema and a path for each day;
    * every allowed counter must be a column of its family's declared schema;
    * broken files are listed with their reason in the quarantine output and the
      remaining files load;
    * each family and day becomes its own Snappy Parquet dataset in schema column
      order; a family and day without rows writes nothing;
    * an existing dataset is never overwritten. With ``resume`` (a rerun after a
      stop) complete datasets are kept and partial ones are replaced.
    """
    lookups = lookups_of(inputs)
    lookups.check_allowed_in_schema()
    families = sorted(set(lookups.families.values()))
    for family in families:
        if not (family in lookups.schemas and family in outputs.current and family in outputs.previous):
            raise ValueError(f"family {family} of the group lookup has no schema or no output path")
    docs = documents(inputs, lookups)
    merged = load_and_quarantine(docs, lookups, cur_day, prev_day).checkpoint(eager=True)
    status: dict[str, str] = {}
    quarantine = merged.where(F.col("reason").isNotNull()).select("source_file", "reason")
    status[outputs.quarantine] = S.write_dataset_once(quarantine, outputs.quarantine, resume)
    present = {
        (r["output"], r["family"])
        for r in merged.where(F.col("reason").isNull()).select("output", "family").distinct().collect()
    }
    for output in OUTPUTS:
        for family in families:
            if (output, family) not in present:
                continue
            rows = family_rows(merged.where(F.col("output") == output), lookups, family)
            path = outputs.path(output, family)
            status[path] = S.write_dataset_once(rows, path, resume)
    return status


def read_daily_outputs(spark: SparkSession, outputs: DailyOutputs, lookups: L.PmLookups) -> DataFrame:
    """Read the written datasets back as ``output, family, key..., counters`` rows."""
    frames = []
    for output in OUTPUTS:
        for family in sorted(outputs.current):
            path = outputs.path(output, family)
            if not S.path_exists(spark, path):
                continue
            frames.append(as_counter_map(spark.read.parquet(path), family, lookups).select(
                F.lit(output).alias("output"), "*"
            ))
    if not frames:
        return spark.createDataFrame([], LOAD_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


LOAD_SCHEMA = (
    "output string, family string, begintime string, rnc_id int, nodeb_id int, cell_id int, "
    "dest_rnc int, dest_cellid int, source_file string, counters map<string,double>"
)


def as_counter_map(wide: DataFrame, family: str, lookups: L.PmLookups) -> DataFrame:
    """Family wide rows as ``family, key..., counters map`` (non-null counters only)."""
    counters = [c for c in lookups.counters_of(family) if c in wide.columns]
    pair = family != CELL_FAMILY
    return wide.select(
        F.lit(family).alias("family"),
        "begintime",
        "rnc_id",
        "nodeb_id",
        "cell_id",
        (F.col("dest_rnc") if pair else F.lit(None).cast("int")).alias("dest_rnc"),
        (F.col("dest_cellid") if pair else F.lit(None).cast("int")).alias("dest_cellid"),
        (F.col("source_file") if pair else F.lit(None).cast("string")).alias("source_file"),
        M.counters_map(counters).alias("counters"),
    )
