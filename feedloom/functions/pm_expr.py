"""Column expressions for performance-measurement (PM) XML content.

All of these are built-in Spark SQL expressions, so they run inside whole-stage
code generation on the executors; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The parts of a PM document (3GPP measCollecFile) that the loads read.
#: Every leaf is a string so that parsing never fails on a value; values are
#: validated and cast afterwards, where a bad one can be reported.
PM_GROUPS_TYPE = (
    "array<struct<_measInfoId: string, granPeriod: struct<_duration: string>, measTypes: string, "
    "measValue: array<struct<_measObjLdn: string, measResults: string>>>>"
)
PM_READ_SCHEMA = (
    "fileHeader struct<measCollec: struct<_beginTime: string>>, "
    f"measData array<struct<measInfo: {PM_GROUPS_TYPE}>>, "
    "_corrupt_record string"
)

#: Options for ``from_xml``: keep text exactly as written (leading spaces shift
#: positions in a value list) and mark unparsable documents instead of failing.
PM_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

#: Key markers inside a measured-object name (LDN) and a file path.
RNC_MARKER = "RNC"
NODEB_MARKER = "Label="
CELL_MARKER = "CellID="
DEST_RNC_MARKER = "UMTS:"
DEST_CELL_MARKER = "Cell ID"

#: Tokens that mean "not measured" in a value list (case-sensitive).
MISSING_TOKENS = ("NIL", "null")

#: A decimal number as written in a value list.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: A value list whose every token is ``NIL``, ``null`` or a decimal number,
#: single-space separated (trailing spaces allowed). Lists that match need no
#: token-by-token check. The repeat is possessive: without a way back to keep, it
#: needs no stack however long the list is.
_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
CLEAN_LIST_PATTERN = rf"^(?:(?:NIL|null|{_NUM})(?: (?:NIL|null|{_NUM}))*+)? *$"

#: The family whose key is the cell alone; every other family is keyed by the
#: neighbour pair and the file path.
CELL_FAMILY = "HSPA"


def delete_newlines(col: Column) -> Column:
    """Remove every line feed, as the loads do before parsing a file."""
    return F.replace(col, F.lit("\n"), F.lit(""))


def parse_pm_xml(content: Column) -> Column:
    """Parse whole-file text into the struct of ``PM_READ_SCHEMA``."""
    return F.from_xml(delete_newlines(content), PM_READ_SCHEMA, PM_XML_OPTIONS)


def is_one_document(content: Column) -> Column:
    """Whether nothing but comments follows the root element and every element's name space is declared.

    The parser stops at the end of the first root element and takes names as they are,
    so it accepts what other XML tools refuse.
    """
    root = F.regexp_extract(content, r"<([^\s<>/?!][^\s<>/]*)", 1)
    after = F.substring_index(content, "</", -1)
    ended = F.regexp_extract(after, r"(?s)^([^\s<>]+)\s*>(?:\s++|<!--(?:(?!-->).)*+-->|<\?(?:(?!\?>).)*+\?>)*\z", 1) == root
    # A second root of the same name closes once more.
    once = F.length(content) - F.length(F.replace(content, F.concat(F.lit("</"), root))) <= F.length(root) + 2
    prefixes = F.array_distinct(F.regexp_extract_all(content, F.lit(r"<([^\s<>/?!:]+):"), F.lit(1)))
    declared = F.forall(prefixes, lambda p: content.contains(F.concat(F.lit("xmlns:"), p, F.lit("="))))
    return (~content.contains("</") | (ended & once)) & declared


def seconds_of_duration(text: Column) -> Column:
    """The number of seconds in a duration written as ``PT<n>S``; null for any other."""
    return F.regexp_extract(text, r"^PT([0-9]+)S\z", 1).try_cast("bigint")


def normalize_begin_time(raw: Column) -> Column:
    """First ``T`` becomes a space; keep 19 characters. The UTC offset is dropped, not applied."""
    return F.substring(F.regexp_replace(raw, "^([^T]*)T", "$1 "), 1, 19)


def begin_instant(raw: Column) -> Column:
    """The header time as an instant, honouring its own offset ('Z' is UTC, fractions ignored)."""
    zone = r"([+-][0-9]{2}):?([0-9]{2})$"
    offset = F.when(
        F.regexp_extract(raw, zone, 0) == "", F.lit("+00:00")
    ).otherwise(F.concat(F.regexp_extract(raw, zone, 1), F.lit(":"), F.regexp_extract(raw, zone, 2)))
    return F.try_to_timestamp(
        F.concat(F.substring(raw, 1, 19), offset), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")
    )


def first_digits_after(text: Column, marker: str) -> Column:
    """First run of digits anywhere after the first ``marker``, as an int; null if none."""
    pattern = "\\Q" + marker + "\\E[^0-9]*([0-9]+)"
    digits = F.regexp_extract(text, pattern, 1)
    return F.when(digits != "", digits.try_cast("int"))


def split_list(text: Column) -> Column:
    """Split a space-separated list: trailing empty tokens dropped, leading and inner ones kept."""
    stripped = F.regexp_replace(F.coalesce(text, F.lit("")), " +$", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, " "))


def is_missing_token(token: Column) -> Column:
    return token.isin(*MISSING_TOKENS)


def is_number_token(token: Column) -> Column:
    return token.rlike(NUMBER_PATTERN)


def counter_value(token: Column) -> Column:
    """``NIL``/``null`` become null; decimal numbers become doubles; anything else is null."""
    return F.when(~is_missing_token(token) & is_number_token(token), token.cast("double"))


def has_digits_after(text: Column, marker: str) -> Column:
    """Whether digits that fit an int follow the first ``marker`` somewhere in ``text``."""
    return first_digits_after(text, marker).isNotNull()


def fast_counter_value(token: Column) -> Column:
    """Cast of a token already known to be ``NIL``, ``null`` or a decimal number."""
    return F.when(~is_missing_token(token), token.try_cast("double"))


def is_integer_text(text: Column) -> Column:
    return text.rlike(r"^[+-]?[0-9]+$") & text.try_cast("int").isNotNull()
