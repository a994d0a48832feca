"""Keep alert polygons in a typed table for analysts, partitioned by issue day and free of repeats.

A load only adds rows that the table lacks, in the partitions of their days. Loading the
same lines again therefore changes nothing, and no partition is ever rewritten: a load
that stops leaves the table as it was, and the next one adds what is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.alerts import normalized_event_type, utc_date
from feedloom.operators.geometry import RINGS_TYPE
from feedloom.sinks.datasets import path_exists

PARTITION = "issue_day"

#: Columns of the archive after the partition column: name, attribute, type.
COLUMNS = (
    ("object_id", "OBJECTID", "bigint"),
    ("alert_id", "ALERT_ID", "string"),
    ("sequence_number", "SEQUENCE_NUMBER", "bigint"),
    ("polygon_number", "POLYGON_NUMBER", "bigint"),
    ("client_id", "CLIENT_ID", "bigint"),
    ("client_name", "CLIENT_NAME", "string"),
    ("recipient_id", "RECIPIENT_ID", "bigint"),
    ("recipient_name", "RECIPIENT_NAME", "string"),
    ("issue_time", "ISSUE_DATE_TIME", "timestamp"),
    ("start_time", "START_DATE_TIME", "timestamp"),
    ("end_time", "END_DATE_TIME", "timestamp"),
    ("display_time", "DISPLAY_DATE_TIME", "timestamp"),
    ("event_type", "EVENT_TYPE", "string"),
    ("severity", "SEVERITY", "string"),
    ("client_event_type", "CLIENT_EVENT_TYPE", "string"),
    ("meteorologist_name", "METEOROLOGIST_NAME", "string"),
    ("text", "TEXT", "string"),
    ("contact_phone_number", "CONTACT_PHONE_NUMBER", "string"),
    ("rings", "rings", RINGS_TYPE),
)

#: Milliseconds that fit a timestamp, from the year 1 to the year 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _integer(text: Column) -> Column:
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))


def _instant(text: Column) -> Column:
    ms = _integer(text)
    return F.timestamp_millis(F.when(ms.between(FIRST_MS, LAST_MS), ms))


def _rings(text: Column) -> Column:
    """The rings, or null if a part of them is no list or no number. JSON nulls stay."""
    parsed = F.from_json(text, RINGS_TYPE)
    nulls = lambda t: F.regexp_count(t, F.lit("null"))
    return F.when(nulls(F.to_json(parsed)) == nulls(text), parsed)


_READ = {"bigint": _integer, "timestamp": _instant, RINGS_TYPE: _rings, "string": lambda text: text}


def typed_polygons(polys: DataFrame) -> DataFrame:
    """Polygon rows with the archive's columns, and ``fault``: the first column whose value can't be read, if any."""
    typed = polys.select("*", F.struct(*(_READ[kind](F.col(source)).alias(name) for name, source, kind in COLUMNS)).alias("typed"))
    faults = [F.when(F.col(source).isNotNull() & F.col("typed")[name].isNull(), F.lit(name)) for name, source, _ in COLUMNS]
    day = F.when(F.col("typed.issue_time").isNotNull(), utc_date(F.col("ISSUE_DATE_TIME")))
    return typed.select("*", F.coalesce(*faults).alias("fault"), day.alias(PARTITION))


def add_missing_rows(rows: DataFrame, path: str, partition: str | None = None) -> None:
    """Append the distinct ``rows`` that the Parquet table at ``path`` lacks; null equals null."""
    spark = rows.sparkSession
    new = rows.distinct()
    if path_exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path)
        if partition:
            # One value for each partition that the rows touch. Others are not read.
            touched = [r[0] for r in rows.select(partition).distinct().collect()]
            stored = stored.where(F.col(partition).isin([v for v in touched if v is not None]) | F.lit(None in touched) & F.col(partition).isNull())
        new = new.exceptAll(stored.select(*rows.columns))
    writer = new.write.mode("append").option("compression", "snappy")
    (writer.partitionBy(partition) if partition else writer).parquet(path)


def archive_polygons(polys: DataFrame, table: str, quarantine: str) -> None:
    """Add polygon rows to the archive at ``table``, and those with unreadable values to ``quarantine``.

    A quarantined row keeps its text and names the column at ``fault``.
    """
    path_columns = [name for name, *_ in COLUMNS if name != "event_type"]
    typed = typed_polygons(polys)
    good = typed.where("fault is null").select(
        PARTITION, *(F.col(f"typed.{name}") for name in path_columns), normalized_event_type(F.col("typed.event_type")).alias("event_type")
    )
    add_missing_rows(good.select(*(PARTITION, *(name for name, *_ in COLUMNS))), table, PARTITION)
    add_missing_rows(typed.where("fault is not null").select(*polys.columns, "fault"), quarantine)


def read_archive(spark: SparkSession, table: str) -> DataFrame:
    """The archive, partition column first."""
    types = ", ".join(f"{name} {kind}" for name, _, kind in COLUMNS)
    return spark.read.schema(f"{PARTITION} date, {types}").parquet(table).select(PARTITION, *(name for name, *_ in COLUMNS))
