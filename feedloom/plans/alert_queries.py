"""Alert jobs over a folder of input tables, each a function of ``(spark, folder)``.

``alert_lines`` holds the landed lines with the path of the file each came
from; a month's staging lines are those below ``wx_alerts/<month>-<dd>/<a>/<b>/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import alerts as A
from feedloom.operators import coverage as C
from feedloom.operators import geometry as GEO
from feedloom.operators import event_types as ET
from feedloom.operators.storms import storm_events
from feedloom.operators.versions import in_force
from feedloom.plans import polygon_archive as PA
from feedloom.session import fresh_dir, table_path
from feedloom.sinks import datasets as S

MONTH = "26-06"

#: Width of the time buckets of the overlap join, in milliseconds (one hour).
OVERLAP_BUCKET_MS = 3_600_000


def alert_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "alert_lines"))


def staged(spark: SparkSession, folder: str, month: str = MONTH) -> DataFrame:
    return A.staging_lines(alert_lines(spark, folder), month)


def extract_json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level ``layers``, ``feed`` and ``generatedAt`` of each staging line, as text."""
    return A.extract_fields(staged(spark, folder))


def explode_json_array(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each staging line's ``layers`` array."""
    return A.document_layers(staged(spark, folder).select("source_file", "value"))


def alert_layers_view(spark: SparkSession, folder: str) -> DataFrame:
    """One row per layer of each staging document, with its ``features`` list as text."""
    return A.layer_rows(staged(spark, folder))


def source_polygons(spark: SparkSession, folder: str, month: str = MONTH) -> DataFrame:
    """Polygon rows of a month's staging lines, each with the file it came from."""
    return A.polygons(staged(spark, folder, month)).select("source_file", *A.POLYGON_COLUMNS)


def alert_polygons_view(spark: SparkSession, folder: str) -> DataFrame:
    """Storm-alert documents flattened to one row per polygon: rings and eighteen attributes."""
    return source_polygons(spark, folder).select(*A.POLYGON_COLUMNS)


def alert_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The month's staging lines that yield no polygon, with the reason, also written out."""
    bad = A.quarantine_lines(staged(spark, folder)).select("source_file", "value", "reason")
    target = fresh_dir(spark, "alert-line-quarantine")
    S.write_parquet_dataset(bad, target)
    return spark.read.parquet(target)


def alert_counts_by_client_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct alerts and polygons per client, UTC issue day and normalised event type."""
    p = source_polygons(spark, folder).where(F.col("CLIENT_ID").isNotNull() & F.col("ISSUE_DATE_TIME").isNotNull())
    rows = p.select(
        F.col("CLIENT_ID").try_cast("bigint").alias("client_id"),
        A.utc_date(F.col("ISSUE_DATE_TIME")).alias("day"),
        A.normalized_event_type(F.col("EVENT_TYPE")).alias("event_type"),
        "ALERT_ID",
        "OBJECTID",
    )
    return rows.groupBy("client_id", "day", "event_type").agg(
        F.countDistinct("ALERT_ID").alias("alerts"), F.countDistinct("OBJECTID").alias("polygons")
    )


def alert_duplicate_features(spark: SparkSession, folder: str) -> DataFrame:
    """OBJECTIDs delivered in two or more polygon rows, with copy and file counts."""
    p = source_polygons(spark, folder).where(F.col("OBJECTID").isNotNull())
    rows = p.select(F.col("OBJECTID").try_cast("bigint").alias("object_id"), "source_file")
    return rows.groupBy("object_id").agg(
        F.count("*").alias("copies"), F.countDistinct("source_file").alias("files")
    ).where(F.col("copies") >= 2)


def alert_polygon_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Per polygon: ring and point counts, bounding box and whether every ring is closed."""
    return GEO.polygon_shapes(source_polygons(spark, folder))


def alert_polygon_area(spark: SparkSession, folder: str) -> DataFrame:
    """Per polygon: planar area in square degrees (shoelace formula), holes subtracted."""
    return GEO.polygon_areas(source_polygons(spark, folder))


def alert_recipients_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct recipients per client (HyperLogLog++ with 1% relative error)."""
    p = source_polygons(spark, folder).where(F.col("CLIENT_ID").isNotNull() & F.col("RECIPIENT_ID").isNotNull())
    return p.groupBy(F.col("CLIENT_ID").try_cast("bigint").alias("client_id")).agg(
        F.approx_count_distinct("RECIPIENT_ID", 0.01).cast("double").alias("approx_recipients")
    )


def alert_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Polygons whose landing-folder day is after their UTC issue day."""
    p = source_polygons(spark, folder).where(F.col("OBJECTID").isNotNull() & F.col("ISSUE_DATE_TIME").isNotNull())
    landing = F.to_date(
        F.concat(F.lit("20"), F.regexp_extract("source_file", r"/wx_alerts/([0-9]{2}-[0-9]{2}-[0-9]{2})/", 1)),
        "yyyy-MM-dd",
    )
    rows = p.select(
        "source_file",
        F.col("OBJECTID").try_cast("bigint").alias("object_id"),
        A.utc_date(F.col("ISSUE_DATE_TIME")).alias("issue_day"),
        landing.alias("landing_day"),
    ).where(F.col("landing_day") > F.col("issue_day"))
    per = rows.groupBy("source_file", "object_id").agg(
        F.min("issue_day").alias("issue_day"), F.first("landing_day").alias("landing_day")
    )
    return per.select(
        "source_file",
        "object_id",
        "issue_day",
        "landing_day",
        F.datediff("landing_day", "issue_day").cast("int").alias("days_late"),
    )


def alert_overlapping_alerts(spark: SparkSession, folder: str, bucket_ms: int = OVERLAP_BUCKET_MS) -> DataFrame:
    """Pairs of alerts of the same client whose active periods overlap.

    An interval join: each alert is listed under every time bucket its period
    touches, candidate pairs meet only within a (client, bucket), and a pair is
    kept in the single bucket where its overlap begins. Work grows with the
    number of alerts active together, not with the square of a client's alerts.
    """
    p = source_polygons(spark, folder).where(F.col("ALERT_ID").isNotNull())
    per_alert = p.groupBy("ALERT_ID").agg(
        F.min(F.col("START_DATE_TIME").try_cast("bigint")).alias("start"),
        F.max(F.col("END_DATE_TIME").try_cast("bigint")).alias("end"),
        F.max(F.col("CLIENT_ID").try_cast("bigint")).alias("client_id"),
    ).where(F.col("start").isNotNull() & F.col("end").isNotNull() & F.col("client_id").isNotNull())
    first = F.floor(F.col("start") / bucket_ms)
    last = F.greatest(first, F.floor((F.col("end") - 1) / bucket_ms))
    buckets = per_alert.select(
        "client_id",
        F.col("ALERT_ID").alias("alert"),
        "start",
        "end",
        F.explode(F.sequence(first, last)).alias("bucket"),
    )
    a = buckets.alias("a")
    b = buckets.alias("b")
    pairs = a.join(
        b,
        (F.col("a.client_id") == F.col("b.client_id"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.alert") < F.col("b.alert"))
        & (F.col("a.start") < F.col("b.end"))
        & (F.col("b.start") < F.col("a.end")),
    )
    overlap_start = F.greatest(F.col("a.start"), F.col("b.start"))
    pairs = pairs.where(F.floor(overlap_start / bucket_ms) == F.col("a.bucket"))
    return pairs.select(
        F.col("a.client_id").alias("client_id"),
        F.col("a.alert").alias("alert_a"),
        F.col("b.alert").alias("alert_b"),
        ((F.least(F.col("a.end"), F.col("b.end")) - overlap_start) / 60000.0).alias("overlap_minutes"),
    )


def latest_candidates(polys: DataFrame, *others: str) -> DataFrame:
    """Typed polygon versions with their version ordering (sequence, issue time, object id) and columns ``others``."""
    p = polys.where(
        F.col("ALERT_ID").isNotNull() & F.col("POLYGON_NUMBER").isNotNull() & F.col("SEQUENCE_NUMBER").isNotNull()
    )
    return p.select(
        F.col("ALERT_ID").alias("alert_id"),
        F.col("POLYGON_NUMBER").try_cast("bigint").alias("polygon_number"),
        F.col("SEQUENCE_NUMBER").try_cast("bigint").alias("sequence_number"),
        F.col("ISSUE_DATE_TIME").try_cast("bigint").alias("issue_ms"),
        F.col("OBJECTID").try_cast("bigint").alias("object_id"),
        F.col("CLIENT_ID").try_cast("bigint").alias("client_id"),
        A.normalized_event_type(F.col("EVENT_TYPE")).alias("event_type"),
        "rings",
        *others,
    )


LATEST_COLUMNS = ["alert_id", "polygon_number", "sequence_number", "issue_ms", "object_id", "client_id", "event_type", "rings"]


def latest_versions(candidates: DataFrame) -> DataFrame:
    """One row per (alert_id, polygon_number): the version with the largest ordering wins."""
    order = F.struct("sequence_number", "issue_ms", "object_id")
    row = F.struct(*LATEST_COLUMNS)
    best = candidates.groupBy("alert_id", "polygon_number").agg(F.max_by(row, order).alias("r"))
    return best.select("r.*")


def upsert_latest(spark: SparkSession, candidates: DataFrame, table: str) -> None:
    """Upsert polygon versions into a latest-version table; an older version never replaces a newer one."""
    merged = candidates.select(*LATEST_COLUMNS)
    S.finish_swap(spark, table)
    if S.path_exists(spark, table):
        merged = spark.read.parquet(table).select(*LATEST_COLUMNS).unionByName(merged)
    S.swap_in(latest_versions(merged), table)


def alert_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Latest issued version of every alert polygon, kept in an upserted table.

    Another upsert of the same month would change nothing.
    """
    table = fresh_dir(spark, "alert-latest")
    candidates = latest_candidates(source_polygons(spark, folder))
    upsert_latest(spark, candidates, table)
    return spark.read.parquet(table).select(
        "alert_id", "polygon_number", "sequence_number", "object_id", "client_id", "event_type", "rings"
    )


def alert_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each alert polygon that was ever in force, with the time from which and until which it was."""
    polys = source_polygons(spark, folder)
    times = polys.withColumns({
        "start_ms": F.col("START_DATE_TIME").try_cast("bigint"),
        "end_ms": F.col("END_DATE_TIME").try_cast("bigint"),
    })
    versions = latest_candidates(times, "start_ms", "end_ms").where(F.col("issue_ms").isNotNull())
    order = ["sequence_number", "issue_ms", "object_id", "client_id", "event_type", "start_ms", "end_ms"]
    return in_force(versions.drop("rings"), ["alert_id", "polygon_number"], "issue_ms", order).select(
        "alert_id",
        "polygon_number",
        F.timestamp_millis("issue_ms").alias("valid_from"),
        F.timestamp_millis("replaced").alias("valid_to"),
        "sequence_number",
        "object_id",
        "client_id",
        "event_type",
        F.timestamp_millis("start_ms").alias("start_time"),
        F.timestamp_millis("end_ms").alias("end_time"),
    )


def alert_event_type_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted event types for polygons whose event type is missing or blank."""
    return ET.fill_event_types(source_polygons(spark, folder))


def alert_storm_events(spark: SparkSession, folder: str) -> DataFrame:
    """Storms: alert polygons of all clients that meet in place and time, directly or through others."""
    return storm_events(source_polygons(spark, folder))


def alert_client_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and day, the box around the polygons active that day and the sum of their areas."""
    return C.client_coverage(source_polygons(spark, folder))


def alert_exposure_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, event type and cell of a 0.1-degree grid, the polygons and clients that cover its centre."""
    return C.exposure_grid(source_polygons(spark, folder))


def alert_polygon_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The month's alert polygons as typed rows without repeats, in a table partitioned by issue day."""
    path = fresh_dir(spark, "polygon-archive")
    PA.archive_polygons(source_polygons(spark, folder).select(*A.POLYGON_COLUMNS), f"{path}/polygons", f"{path}/quarantine")
    return PA.read_archive(spark, f"{path}/polygons")
