"""Configuration inputs of the PM loads: group lookup, counter allow-list, record schemas.

The lookup files are headerless text, one entry per line. They are read as a
DataFrame of ``(line_no, line)`` so that "the last listing wins" is defined by
position in the file, not by the order Spark happens to read lines in.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.pm_expr import CELL_FAMILY, is_integer_text

#: Upper bound on entries of one lookup that the loads compile into their
#: expressions. Lookups are configuration files (a few hundred groups, a few
#: thousand counters); a larger one is refused rather than shipped to every task.
MAX_LOOKUP_ENTRIES = 200_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a small text file as ``(line_no, line)``, numbering lines from 1.

    The file is read whole (one row per file) and split, so line numbers follow
    the file's own order. Trailing carriage returns are removed; the empty tail
    after a final newline is not a line.
    """
    whole = spark.read.text(path, wholetext=True)
    exploded = whole.select(F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
    return exploded.select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace("line", "\r$", "").alias("line"),
    ).where(F.col("line") != "")


def load_group_lookup(lines: DataFrame) -> DataFrame:
    """One family per measurement-group id; the listing with the largest line number wins.

    Lines are ``group_id,family[,extra...]`` with no header, quoting or trimming.
    """
    fields = F.split(F.col("line"), ",")
    parsed = lines.select(
        "line_no",
        F.element_at(fields, 1).cast("int").alias("group_id"),
        F.try_element_at(fields, F.lit(2)).alias("family"),
    ).where(F.col("family").isNotNull())
    return parsed.groupBy("group_id").agg(F.max_by("family", "line_no").alias("family"))


def load_counter_allowlist(lines: DataFrame) -> DataFrame:
    """Distinct allowed ``(family, counter)`` pairs from ``family|counter,int[,extra...]`` lines.

    The integer must parse (a bad one fails the load) but is otherwise unused.
    """
    fields = F.split(F.col("line"), ",")
    head = F.element_at(fields, 1)
    flag = F.coalesce(F.try_element_at(fields, F.lit(2)), F.lit(""))
    checked = lines.where(
        F.assert_true(is_integer_text(flag), F.concat(F.lit("bad allow-list line: "), "line")).isNull()
    ).select(head.alias("head")).where(F.col("head").contains("|"))
    return checked.select(
        F.substring_index("head", "|", 1).alias("family"),
        F.expr("substring(head, instr(head, '|') + 1)").alias("counter"),
    ).distinct()


_AVRO_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "bytes": T.BinaryType(),
}


@dataclass(frozen=True)
class RecordField:
    """One field of a declared output record."""

    name: str
    data_type: T.DataType
    nullable: bool
    default: object = None


@dataclass(frozen=True)
class RecordSchema:
    """A declared wide output record: key fields, then nullable double counters."""

    family: str
    fields: tuple[RecordField, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def key_names(self) -> list[str]:
        return [f.name for f in self.fields if f.name in key_columns(self.family)]

    @property
    def counter_names(self) -> list[str]:
        keys = set(key_columns(self.family))
        return [f.name for f in self.fields if f.name not in keys]

    def struct_type(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.data_type, f.nullable) for f in self.fields])


def key_columns(family: str) -> list[str]:
    """Key columns of a family's wide rows: the cell, or the neighbour pair and its file."""
    base = ["begintime", "rnc_id", "nodeb_id", "cell_id"]
    if family == CELL_FAMILY:
        return base
    return base + ["dest_rnc", "dest_cellid", "source_file"]


def parse_record_schema(family: str, schema_text: str) -> RecordSchema:
    """Turn an Avro record schema (JSON text) into a ``RecordSchema``."""
    doc = json.loads(schema_text)
    out = []
    for fld in doc["fields"]:
        declared = fld["type"]
        nullable = False
        if isinstance(declared, list):
            nullable = "null" in declared
            declared = next(t for t in declared if t != "null")
        if isinstance(declared, dict):
            declared = declared.get("type")
        if declared not in _AVRO_TYPES:
            raise ValueError(f"unsupported field type {declared!r} in {family} schema")
        out.append(RecordField(fld["name"], _AVRO_TYPES[declared], nullable, fld.get("default")))
    return RecordSchema(family, tuple(out))


def load_record_schemas(schemas: DataFrame) -> dict[str, RecordSchema]:
    """Read ``(family, schema_text)`` rows into one ``RecordSchema`` per family."""
    rows = schemas.select("family", "schema_text").limit(MAX_LOOKUP_ENTRIES + 1).collect()
    _check_size(len(rows), "record schemas")
    return {r["family"]: parse_record_schema(r["family"], r["schema_text"]) for r in rows}


def _check_size(n: int, what: str) -> None:
    if n > MAX_LOOKUP_ENTRIES:
        raise ValueError(f"{what} has more than {MAX_LOOKUP_ENTRIES} entries; it is not a lookup")


@dataclass(frozen=True)
class PmLookups:
    """The group lookup and allow-list, compiled into expressions for the parse stage.

    Both are configuration files of bounded size (checked), so they are held as
    literal maps inside the plan: every task resolves families and allowed
    counters while it parses a file, with no join and no shuffle.
    """

    families: dict[int, str]
    allowed: dict[str, tuple[str, ...]]
    schemas: dict[str, RecordSchema] = field(default_factory=dict)

    @staticmethod
    def from_frames(
        group_lookup: DataFrame,
        allowlist: DataFrame,
        schemas: dict[str, RecordSchema] | None = None,
    ) -> "PmLookups":
        groups = group_lookup.select("group_id", "family").limit(MAX_LOOKUP_ENTRIES + 1).collect()
        _check_size(len(groups), "group lookup")
        pairs = allowlist.select("family", "counter").limit(MAX_LOOKUP_ENTRIES + 1).collect()
        _check_size(len(pairs), "counter allow-list")
        allowed: dict[str, list[str]] = {}
        for r in pairs:
            allowed.setdefault(r["family"], []).append(r["counter"])
        return PmLookups(
            families={r["group_id"]: r["family"] for r in groups},
            allowed={k: tuple(sorted(v)) for k, v in sorted(allowed.items())},
            schemas=dict(schemas or {}),
        )

    def family_of(self, group_id: Column) -> Column:
        """The family listed for a group id, or null when the lookup does not list it."""
        if not self.families:
            return F.lit(None).cast("string")
        ids = sorted(self.families)
        table = F.map_from_arrays(
            F.lit(ids).cast("array<int>"), F.lit([self.families[i] for i in ids]).cast("array<string>")
        )
        return F.element_at(table, group_id)

    def is_allowed(self, family: Column, counter: Column) -> Column:
        """Whether the allow-list names ``counter`` for ``family`` (exact, case-sensitive)."""
        if not self.allowed:
            return F.lit(False)
        cond = None
        for fam, counters in self.allowed.items():
            test = (family == F.lit(fam)) & F.array_contains(F.lit(list(counters)).cast("array<string>"), counter)
            cond = test if cond is None else cond | test
        return F.coalesce(cond, F.lit(False))

    def counters_of(self, family: str) -> list[str]:
        """Output counters of a family: the declared schema's counter fields."""
        return self.schemas[family].counter_names

    def output_counters(self) -> list[str]:
        """Union of every family's declared counters, in a fixed order."""
        seen: list[str] = []
        for fam in sorted(self.schemas):
            for c in self.counters_of(fam):
                if c not in seen:
                    seen.append(c)
        return seen

    def check_allowed_in_schema(self) -> None:
        """Every allowed counter must be a column of its family's declared schema."""
        for fam, counters in self.allowed.items():
            if fam not in self.schemas:
                continue
            declared = set(self.schemas[fam].counter_names)
            missing = [c for c in counters if c not in declared]
            if missing:
                raise ValueError(f"allowed {fam} counters missing from its schema: {missing}")
