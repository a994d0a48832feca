"""Load one measurement family from every PM file held, one dataset a day.

Used when a family is newly listed in the lookups: the daily load only writes its two
processing days, and the datasets of other families stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.plans import pm_load as P
from feedloom.session import fresh_dir
from feedloom.sinks import datasets as S


def day_path(output_dir: str, family: str, day: str) -> str:
    return f"{output_dir.rstrip('/')}/{family.lower()}/{day}"


def backfill_family(inputs: P.PmInputs, family: str, output_dir: str, resume: bool = False) -> dict[str, str]:
    """Write ``family`` to ``output_dir``, one Snappy Parquet dataset for each day; returns what happened to each path.

    The run fails before it loads anything if the family is in no lookup, has no schema,
    or has an allowed counter that is no column of its schema. Broken files, as any load
    judges them under the same lookups, are skipped. An existing dataset is never
    overwritten: without ``resume`` none may exist, with it complete ones are kept.
    """
    spark = inputs.files.sparkSession
    lookups = P.lookups_of(inputs)
    if family not in lookups.families.values() or family not in lookups.schemas:
        raise ValueError(f"family {family} has no measurement group or no schema")
    lookups.check_allowed_in_schema()
    rows = P.family_rows(P.wide_by_family(P.documents(inputs, lookups), lookups, family=family), lookups, family)
    # The files are parsed once; each day then reads its own part of the result.
    path = fresh_dir(spark, f"backfill-{family.lower()}")
    rows.withColumn("day", F.substring("begintime", 1, 10)).write.partitionBy("day").parquet(path)
    loaded = spark.read.schema(f"{', '.join(f'{n} {t}' for n, t in rows.dtypes)}, day string").parquet(path)
    days = sorted(r["day"] for r in loaded.select("day").distinct().collect())
    targets = {day: day_path(output_dir, family, day) for day in days}
    if not resume:
        taken = [p for p in targets.values() if S.path_exists(spark, p)]
        if taken:
            raise FileExistsError(f"datasets already exist: {taken}")
    return {p: S.write_dataset_once(loaded.where(F.col("day") == day).drop("day"), p, resume) for day, p in targets.items()}


def read_backfill(inputs: P.PmInputs, family: str, output_dir: str) -> DataFrame:
    """All days of a backfilled family; no rows if none was written."""
    spark = inputs.files.sparkSession
    schema = P.lookups_of(inputs).schemas[family].struct_type()
    folder = f"{output_dir.rstrip('/')}/{family.lower()}"
    if not S.path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
