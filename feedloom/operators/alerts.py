"""Flattening of storm-alert JSON lines into layer and polygon rows.

Each landed line is one JSON document: ``layers[]`` > ``features[]`` >
``geometry.rings`` and ``attributes``. Values are pulled out as text the way a
JSON tuple function does: a JSON string unescaped, a number or boolean as its
JSON text, a nested value as JSON text, and JSON null or a missing key as null.
Explodes are inner, so an empty, missing or malformed list yields no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The eighteen alert attributes exported per polygon, in export order.
ALERT_ATTRIBUTES = (
    "OBJECTID",
    "CLIENT_NAME",
    "SEQUENCE_NUMBER",
    "ALERT_ID",
    "POLYGON_NUMBER",
    "RECIPIENT_NAME",
    "RECIPIENT_ID",
    "ISSUE_DATE_TIME",
    "START_DATE_TIME",
    "END_DATE_TIME",
    "DISPLAY_DATE_TIME",
    "CLIENT_ID",
    "EVENT_TYPE",
    "SEVERITY",
    "CLIENT_EVENT_TYPE",
    "METEOROLOGIST_NAME",
    "TEXT",
    "CONTACT_PHONE_NUMBER",
)

POLYGON_COLUMNS = ("rings", *ALERT_ATTRIBUTES)

#: Top-level document fields pulled out by ``extract_fields``: (JSON key, column).
DOCUMENT_FIELDS = (("layers", "layers"), ("feed", "feed"), ("generatedAt", "generated_at"))


def staging_filter(month: str) -> Column:
    """Lines of one month's landing folders: ``.../wx_alerts/<month>-<dd>/<a>/<b>/<file>``."""
    return F.col("source_file").rlike(r"/wx_alerts/\Q" + month + r"\E-[^/]*/[^/]+/[^/]+/[^/]+$")


def staging_lines(lines: DataFrame, month: str) -> DataFrame:
    return lines.where(staging_filter(month))


#: The JSON that counts as valid: double quotes and plain numbers only.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value, with nothing before or after it.

    As the only element of a list it can end neither the list nor bring a second
    element, and as a field of an object it cannot open a new list.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", STRICT_JSON)["v"]
    return F.coalesce((F.size(listed) == 1) & (F.get(listed, F.lit(0)).isNull() | field.isNotNull()), F.lit(False))


def array_field(text: Column, name: str) -> Column:
    """Elements of the array under ``name`` in a JSON object, each as text; null if it is anything but an array."""
    return F.from_json(text, f"{name} array<string>", STRICT_JSON)[name]


def json_array(text: Column) -> Column:
    """Elements of a JSON array held as text, each as text; null unless ``text`` is an array."""
    return F.from_json(text, "array<string>")


def extract_fields(lines: DataFrame, fields=DOCUMENT_FIELDS) -> DataFrame:
    """Named top-level fields of each line as text; invalid JSON or a non-object gives nulls."""
    keep = [c for c in lines.columns if c != "value"]
    valid = F.when(is_json(F.col("value")), F.col("value"))
    out = lines.select(*keep, F.json_tuple(valid, *[k for k, _ in fields]))
    return out.select(*keep, *[F.col(f"c{i}").alias(name) for i, (_, name) in enumerate(fields)])


def explode_array(df: DataFrame, column: str, pos_name: str, value_name: str) -> DataFrame:
    """One row per element of the JSON array in ``column`` (1-based position); inner explode."""
    keep = [c for c in df.columns if c != column]
    exploded = df.select(*keep, F.posexplode(json_array(F.col(column))).alias("_pos", value_name))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias(pos_name), value_name)


def document_layers(lines: DataFrame) -> DataFrame:
    """One row per element of each valid document's ``layers`` array: ``layer_pos`` from 1 and its JSON text."""
    keep = [c for c in lines.columns if c != "value"]
    layers = F.when(is_json(F.col("value")), array_field(F.col("value"), "layers"))
    exploded = lines.select(*keep, F.posexplode(layers).alias("_pos", "element"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("layer_pos"), "element")


def layer_rows(lines: DataFrame) -> DataFrame:
    """One row per layer of each document: ``layer_pos`` and its ``features`` list as JSON text."""
    layers = document_layers(lines)
    keep = [c for c in layers.columns if c != "element"]
    texts = layers.select("*", F.json_tuple("element", "features").alias("features"))
    # A string that holds a list is no list. As JSON text it has quotation marks.
    quoted = F.regexp_replace(F.to_json(F.array("features")), r"^\[|\]$", "")
    is_string = F.col("features").startswith("[") & array_field(F.col("element"), "features").isNull()
    return texts.select(*keep, F.when(is_string, quoted).otherwise(F.col("features")).alias("features"))


def polygon_rows(layers: DataFrame) -> DataFrame:
    """One row per feature of each layer: ``rings`` and the eighteen attributes as text."""
    feats = explode_array(layers.drop("layer_pos"), "features", "feature_pos", "feature")
    keep = [c for c in feats.columns if c not in ("feature", "feature_pos")]
    parts = feats.select(*keep, F.json_tuple("feature", "geometry", "attributes").alias("geometry", "attributes"))
    rings = parts.select(*keep, "attributes", F.json_tuple("geometry", "rings").alias("rings"))
    return rings.select(*keep, "rings", F.json_tuple("attributes", *ALERT_ATTRIBUTES).alias(*ALERT_ATTRIBUTES))


def polygons(lines: DataFrame) -> DataFrame:
    """Lines to polygon rows (any extra input columns, such as ``source_file``, are kept)."""
    return polygon_rows(layer_rows(lines))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that yield no polygon, with the first reason that applies.

    ``empty`` (only white space), ``invalid_json`` (not a complete JSON value),
    ``no_layers`` (not an object with a ``layers`` array) or ``no_features`` (no
    layer has a non-empty ``features`` array).
    """
    valid = is_json(F.col("value"))
    layers = F.when(valid, array_field(F.col("value"), "layers"))
    feature_counts = F.transform(
        layers, lambda l: F.coalesce(F.size(array_field(l, "features")), F.lit(0))
    )
    n_features = F.aggregate(feature_counts, F.lit(0), lambda acc, n: acc + F.greatest(n, F.lit(0)))
    reason = (
        F.when(F.trim(F.regexp_replace("value", r"\s", " ")) == "", F.lit("empty"))
        .when(~valid, F.lit("invalid_json"))
        .when(layers.isNull(), F.lit("no_layers"))
        .when(n_features == 0, F.lit("no_features"))
    )
    out = lines.select("*", reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())


def epoch_ms_to_timestamp(col: Column) -> Column:
    return F.timestamp_millis(col.try_cast("bigint"))


def utc_date(epoch_ms: Column) -> Column:
    """The UTC date of epoch milliseconds, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(epoch_ms.try_cast("bigint") / 86_400_000).cast("int"))


def normalized_event_type(col: Column) -> Column:
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))
