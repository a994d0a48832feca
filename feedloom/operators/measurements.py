"""Flattening of PM XML documents: parse, validate, explode, key and pair counters.

A PM file is one row ``(source_file, content)``. ``pm_documents`` parses it once
with Spark's ``from_xml`` and keeps a compact nested struct: the header time,
and per measurement group its id, family, counter ids and measured objects.
Everything downstream is a projection or explode of that struct, so a file is
parsed once and validated in the same task, with no join and no shuffle.

Positions (``group_pos``, ``object_pos``, ``token_pos``) are carried through
every explode; with ``source_file`` they define which value of a counter is
"the last one" deterministically, whatever order Spark reads files in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions import pm_expr as X
from feedloom.sources.lookups import PmLookups

#: Quarantine reasons, in the order the rules are applied.
QUARANTINE_REASONS = (
    "empty",
    "malformed",
    "no_begin_time",
    "no_rnc",
    "bad_group_id",
    "bad_key",
    "bad_value",
)


def _pairs(types: Column, allowed: Column, tokens: Column) -> Column:
    """Counter ids and value tokens paired by position, up to the shorter list."""
    n = F.least(F.size(types), F.size(tokens))
    return F.transform(
        F.slice(types, 1, n),
        lambda t, i: F.struct(
            (i + 1).alias("token_pos"),
            t.alias("counter"),
            F.element_at(tokens, i + 1).alias("token"),
            F.element_at(allowed, i + 1).alias("allowed"),
        ),
    )


def _object_key_bad(family: Column, ldn: Column) -> Column:
    cell_bad = X.first_digits_after(ldn, X.NODEB_MARKER).isNull() | X.first_digits_after(
        ldn, X.CELL_MARKER
    ).isNull()
    pair_bad = X.first_digits_after(ldn, X.DEST_RNC_MARKER).isNull() | X.first_digits_after(
        ldn, X.DEST_CELL_MARKER
    ).isNull()
    return cell_bad | ((family != F.lit(X.CELL_FAMILY)) & pair_bad)


def _token_bad(token: Column) -> Column:
    return ~(X.is_missing_token(token) | X.is_number_token(token))


def pm_documents(files: DataFrame, lookups: PmLookups) -> DataFrame:
    """One row per file: header fields, nested groups, and the quarantine reason.

    Input columns: ``source_file``, ``content`` (and optionally ``landed_at``).
    Output: ``source_file, landed_at, n_bytes, begin_raw, begintime, day,
    period_seconds, rnc_id, groups, reason``; ``period_seconds`` is the longest reporting
    period of a group, and ``reason`` is null for a usable file.
    """
    has_landed = "landed_at" in files.columns
    # The generator keeps the parse in one place: without it Catalyst copies the
    # from_xml call into every filter and projection that reads a parsed field.
    doc = files.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("source_file").alias("source_file"),
                    (F.col("landed_at") if has_landed else F.lit(None).cast("timestamp")).alias(
                        "landed_at"
                    ),
                    F.octet_length("content").alias("n_bytes"),
                    X.parse_pm_xml(F.col("content")).alias("doc"),
                    X.is_one_document(X.delete_newlines(F.col("content"))).alias("one_document"),
                )
            )
        )
    )
    groups = F.transform(
        F.flatten(F.transform(F.coalesce(F.col("doc.measData"), F.array()), lambda m: F.coalesce(
            m["measInfo"], F.array().cast(X.PM_GROUPS_TYPE)
        ))),
        lambda g, i: F.struct(
            (i + 1).alias("group_pos"),
            g["_measInfoId"].alias("group_id_raw"),
            F.when(X.is_integer_text(g["_measInfoId"]), g["_measInfoId"].cast("int")).alias("group_id"),
            X.seconds_of_duration(g["granPeriod"]["_duration"]).alias("seconds"),
            F.transform(X.split_list(g["measTypes"]), lambda t: F.concat(F.lit("C"), t)).alias("types"),
            F.coalesce(g["measValue"], F.array().cast(
                "array<struct<_measObjLdn:string,measResults:string>>")).alias("values"),
        ),
    )
    staged = doc.select(
        "source_file",
        "landed_at",
        "n_bytes",
        (F.col("doc._corrupt_record").isNotNull() | ~F.col("one_document")).alias("corrupt"),
        F.col("doc.fileHeader.measCollec._beginTime").alias("begin_raw"),
        groups.alias("groups"),
    )
    staged = staged.withColumn("period_seconds", F.array_max(F.transform("groups", lambda g: g["seconds"])))
    with_family = F.transform(
        F.col("groups"),
        lambda g: g.withField("family", lookups.family_of(g["group_id"])),
    )
    staged = staged.withColumn("groups", with_family)
    groups_full = F.transform(
        F.col("groups"),
        lambda g: F.struct(
            g["group_pos"].alias("group_pos"),
            g["group_id_raw"].alias("group_id_raw"),
            g["group_id"].alias("group_id"),
            g["family"].alias("family"),
            g["types"].alias("types"),
            F.transform(g["types"], lambda t: lookups.is_allowed(g["family"], t)).alias("allowed"),
            g["values"].alias("values"),
        ),
    )
    staged = staged.withColumn("groups", groups_full)
    counters = lookups.output_counters()

    def allowed_positions(g: Column) -> Column:
        marked = F.transform(g["allowed"], lambda a, i: F.when(a, i + 1))
        return F.filter(marked, lambda x: x.isNotNull())

    def counter_positions(g: Column) -> Column:
        # For each output counter, its last allowed position in the group's counter list.
        if not counters:
            return F.array().cast("array<int>")
        names = F.lit(counters).cast("array<string>")
        return F.transform(
            names,
            lambda c: F.array_max(
                F.transform(
                    g["types"], lambda t, i: F.when((t == c) & F.element_at(g["allowed"], i + 1), i + 1)
                )
            ),
        ).cast("array<int>")

    def repeats(g: Column) -> Column:
        allowed_types = F.filter(
            F.transform(g["types"], lambda t, i: F.when(F.element_at(g["allowed"], i + 1), t)),
            lambda x: x.isNotNull(),
        )
        return F.size(allowed_types) != F.size(F.array_distinct(allowed_types))

    groups_full = F.transform(
        F.col("groups"),
        lambda g: F.struct(
            g["group_pos"].alias("group_pos"),
            g["group_id_raw"].alias("group_id_raw"),
            g["group_id"].alias("group_id"),
            g["family"].alias("family"),
            g["types"].alias("types"),
            g["allowed"].alias("allowed"),
            allowed_positions(g).alias("allowed_pos"),
            counter_positions(g).alias("counter_pos"),
            repeats(g).alias("repeats"),
            F.transform(
                g["values"],
                lambda o, j: F.struct(
                    (j + 1).alias("object_pos"),
                    o["_measObjLdn"].alias("ldn"),
                    F.coalesce(o["measResults"], F.lit("")).alias("results"),
                ),
            ).alias("objects"),
        ),
    )
    staged = staged.withColumn("groups", groups_full)
    begintime = X.normalize_begin_time(F.col("begin_raw"))
    rnc_id = X.first_digits_after(F.col("source_file"), X.RNC_MARKER)

    def group_bad_key(g: Column) -> Column:
        def bad(o: Column) -> Column:
            ldn = o["ldn"]
            cell_ok = X.has_digits_after(ldn, X.NODEB_MARKER) & X.has_digits_after(ldn, X.CELL_MARKER)
            pair_ok = X.has_digits_after(ldn, X.DEST_RNC_MARKER) & X.has_digits_after(ldn, X.DEST_CELL_MARKER)
            return ~(cell_ok & ((g["family"] == F.lit(X.CELL_FAMILY)) | pair_ok))

        return g["family"].isNotNull() & F.exists(g["objects"], bad)

    def group_bad_value(g: Column) -> Column:
        def bad(o: Column) -> Column:
            tokens = X.split_list(o["results"])
            slow = F.exists(
                g["allowed_pos"],
                lambda i: (i <= F.size(tokens)) & _token_bad(F.element_at(tokens, i)),
            )
            return ~o["results"].rlike(X.CLEAN_LIST_PATTERN) & slow

        return g["family"].isNotNull() & (F.size(g["allowed_pos"]) > 0) & F.exists(g["objects"], bad)

    reason = (
        F.when(F.col("n_bytes") == 0, F.lit("empty"))
        .when(F.col("corrupt"), F.lit("malformed"))
        .when(F.col("begin_raw").isNull() | (F.length("begin_raw") < 19), F.lit("no_begin_time"))
        .when(rnc_id.isNull(), F.lit("no_rnc"))
        .when(F.exists("groups", lambda g: g["group_id"].isNull()), F.lit("bad_group_id"))
        .when(F.exists("groups", group_bad_key), F.lit("bad_key"))
        .when(F.exists("groups", group_bad_value), F.lit("bad_value"))
    )
    return staged.select(
        "source_file",
        "landed_at",
        "n_bytes",
        "begin_raw",
        begintime.alias("begintime"),
        F.substring(begintime, 1, 10).alias("day"),
        "period_seconds",
        rnc_id.alias("rnc_id"),
        "groups",
        reason.alias("reason"),
    )


def usable_documents(docs: DataFrame) -> DataFrame:
    """Files that pass every validation rule."""
    return docs.where(F.col("reason").isNull())


def quarantined_files(docs: DataFrame) -> DataFrame:
    """``(source_file, reason)`` of every broken file, with the first rule it fails."""
    return docs.where(F.col("reason").isNotNull()).select("source_file", "reason")


def parsed_headers(docs: DataFrame) -> DataFrame:
    """Per usable file: raw and normalised period start, day, group and object counts."""
    return usable_documents(docs).select(
        "source_file",
        "begin_raw",
        "begintime",
        "day",
        F.size("groups").cast("int").alias("n_groups"),
        F.aggregate("groups", F.lit(0), lambda acc, g: acc + F.size(g["objects"])).cast("int").alias(
            "n_objects"
        ),
    )


def filter_processing_days(docs: DataFrame, cur_day: str, prev_day: str) -> DataFrame:
    """Usable files whose local period day is either processing day (they need not be adjacent)."""
    return usable_documents(docs).where(F.col("day").isin(cur_day, prev_day))


def explode_groups(docs: DataFrame) -> DataFrame:
    """One row per measurement group of each file (mapped or not), with its file-level fields."""
    return docs.select(
        "source_file",
        "landed_at",
        "begintime",
        "day",
        "rnc_id",
        F.inline("groups"),
    )


def explode_objects(groups: DataFrame) -> DataFrame:
    """One row per measured object of each group."""
    keep = [c for c in groups.columns if c not in ("objects", "values")]
    return groups.select(*keep, F.inline("objects"))


def explode_pairs(objects: DataFrame) -> DataFrame:
    """One row per counter and value token of each object, paired by position up to the shorter list."""
    keep = [c for c in objects.columns if c not in ("types", "allowed", "results")]
    lists = objects.select(*keep, "types", "allowed", X.split_list(F.col("results")).alias("tokens"))
    paired = F.slice("types", F.lit(1), F.least(F.size("types"), F.size("tokens")))
    pairs = lists.select(*keep, "allowed", "tokens", F.posexplode(paired).alias("at", "counter"))
    return pairs.select(
        *keep,
        (F.col("at") + 1).alias("token_pos"),
        "counter",
        F.get("tokens", F.col("at")).alias("token"),
        F.get("allowed", F.col("at")).alias("allowed"),
    )


def with_cell_key(objects: DataFrame) -> DataFrame:
    """Add ``nodeb_id`` and ``cell_id`` from the object name (``rnc_id`` comes from the path)."""
    return objects.withColumn("nodeb_id", X.first_digits_after(F.col("ldn"), X.NODEB_MARKER)).withColumn(
        "cell_id", X.first_digits_after(F.col("ldn"), X.CELL_MARKER)
    )


def with_neighbor_key(objects: DataFrame) -> DataFrame:
    """Add the neighbour cell's ids (``dest_rnc``, ``dest_cellid``) to keyed objects."""
    return objects.withColumn(
        "dest_rnc", X.first_digits_after(F.col("ldn"), X.DEST_RNC_MARKER)
    ).withColumn("dest_cellid", X.first_digits_after(F.col("ldn"), X.DEST_CELL_MARKER))


def keyed_objects(docs: DataFrame, days: tuple[str, ...] | None = None, with_broken: bool = False) -> DataFrame:
    """Measured objects of mapped groups in usable files, with their full family key.

    ``HSPA`` rows carry null ``dest_rnc``, ``dest_cellid`` and ``key_file``; every
    other family is keyed by the neighbour pair and the file path as well.
    ``tokens`` is the object's value list split by position. With ``days`` only files of
    those days count.

    With ``with_broken`` every broken file adds one row without an object: its ``reason``
    and its path as ``key_file``. Files and markers come from the same two explodes, so
    that a job that needs both parses each file once.
    """
    loaded = F.col("reason").isNull()
    if days is not None:
        loaded = loaded & F.col("day").isin(*days)
    groups = docs.select(
        "source_file",
        "landed_at",
        "begintime",
        "day",
        "rnc_id",
        "reason",
        F.inline_outer(F.when(loaded, F.filter("groups", lambda g: g["family"].isNotNull()))),
    )
    keep = [c for c in groups.columns if c not in ("objects", "values")]
    objects = groups.select(*keep, F.inline_outer("objects"))
    has_object = F.col("object_pos").isNotNull()
    objects = objects.where(has_object | F.col("reason").isNotNull() if with_broken else has_object)
    objects = with_neighbor_key(with_cell_key(objects))
    pair_family = F.col("family") != F.lit(X.CELL_FAMILY)
    return objects.select(
        "source_file",
        "landed_at",
        "day",
        "family",
        "begintime",
        "rnc_id",
        "nodeb_id",
        "cell_id",
        F.when(pair_family, F.col("dest_rnc")).alias("dest_rnc"),
        F.when(pair_family, F.col("dest_cellid")).alias("dest_cellid"),
        F.when(pair_family | F.col("reason").isNotNull(), F.col("source_file")).alias("key_file"),
        "reason",
        "group_pos",
        "object_pos",
        "ldn",
        "results",
        X.split_list(F.col("results")).alias("tokens"),
        "types",
        "allowed",
        "counter_pos",
        "repeats",
    )


def allowed_pairs_of(types: Column, allowed: Column, tokens: Column) -> Column:
    """An object's allowed (counter, token) pairs, in token order."""
    return F.filter(_pairs(types, allowed, tokens), lambda p: p["allowed"])


def last_value_of(pairs: Column, counter: str) -> Column:
    """The last non-null value of ``counter`` among an object's allowed pairs."""
    return F.aggregate(
        pairs,
        F.lit(None).cast("double"),
        lambda acc, p: F.when(
            (p["counter"] == F.lit(counter)) & X.counter_value(p["token"]).isNotNull(),
            X.counter_value(p["token"]),
        ).otherwise(acc),
    )


def with_exact_values(keyed: DataFrame, all_counters: list[str]) -> DataFrame:
    """Add ``exact_values``: for objects of groups listing an allowed counter twice, the
    last non-null value of every output counter found by scanning the object's pairs
    (null for all other objects, which read values straight from their positions)."""
    pairs = allowed_pairs_of(F.col("types"), F.col("allowed"), F.col("tokens"))
    names = F.lit(list(all_counters)).cast("array<string>")
    exact = F.transform(
        names,
        lambda name: F.aggregate(
            pairs,
            F.lit(None).cast("double"),
            lambda acc, p: F.when(
                (p["counter"] == name) & X.counter_value(p["token"]).isNotNull(), X.counter_value(p["token"])
            ).otherwise(acc),
        ),
    )
    return keyed.withColumn("exact_values", F.when(F.col("repeats"), exact))


def counter_values(all_counters: list[str], wanted: list[str]) -> list[Column]:
    """Per object, the last non-null value of each wanted counter, as one column each.

    Needs the columns of ``with_exact_values``. ``all_counters`` is the counter
    order the parse stage resolved positions for. A counter listed once in its
    group is read straight from its position with plain, code-generated
    expressions.
    """
    tokens = F.col("tokens")
    cols = []
    for c in wanted:
        k = all_counters.index(c)
        pos = F.element_at(F.col("counter_pos"), k + 1)
        fast = F.when(pos.isNotNull(), X.fast_counter_value(F.try_element_at(tokens, pos)))
        exact = F.element_at(F.col("exact_values"), k + 1)
        cols.append(F.when(F.col("repeats"), exact).otherwise(fast).alias(c))
    return cols


#: Full key of a wide row in the merged, family-tagged form.
MERGE_KEY = ["family", "begintime", "rnc_id", "nodeb_id", "cell_id", "dest_rnc", "dest_cellid", "source_file"]


def _last_held(rows: Column, n: int) -> Column:
    """From rows of ``(place, values)`` in order, the last non-null value at each of ``n`` positions."""
    folded = F.aggregate(
        rows,
        F.array_repeat(F.lit(None).cast("double"), n),
        lambda acc, row: F.zip_with(row["values"], acc, lambda new, old: F.coalesce(new, old)),
    )
    return F.when(F.size(rows) == 1, F.element_at(rows, 1)["values"]).otherwise(folded)


def object_values(keyed: DataFrame, all_counters: list[str], counters: list[str] | None = None) -> DataFrame:
    """Per object its key, its ``place`` among all objects and its ``values`` of the wanted counters.

    An object's values travel as one array beside one copy of its path. ``all_counters`` is
    the order in which positions were resolved, ``counters`` those wanted (all by default).
    """
    counters = all_counters if counters is None else counters
    return with_exact_values(keyed, all_counters).select(
        *MERGE_KEY[:-1],
        F.col("key_file").alias("source_file"),
        "reason",
        F.struct(F.col("source_file").alias("path"), "group_pos", "object_pos").alias("place"),
        F.array(*counter_values(all_counters, counters)).cast("array<double>").alias("values"),
    )


def last_objects(objects: DataFrame) -> DataFrame:
    """Of a key's objects with values for the same counters, the last one, as no other can matter."""
    held = F.transform("values", lambda v: v.isNotNull())
    last = objects.groupBy(*MERGE_KEY, "reason", held.alias("held")).agg(F.max(F.struct("place", "values")).alias("last"))
    return last.select(*MERGE_KEY, "reason", "last.*")


def merged_objects(objects: DataFrame, counters: list[str]) -> DataFrame:
    """One row per key from rows of ``object_values`` or ``last_objects``: the last non-null value of each counter.

    Objects are reduced to the last ones before the shuffle. A key then meets in one task
    with at most one row for each set of counters that its objects held, however often its
    files were delivered.
    """
    keys = [*MERGE_KEY, "reason"]
    rows = F.array_sort(F.collect_list(F.struct("place", "values"))).alias("rows")
    merged = last_objects(objects).groupBy(*keys).agg(rows)
    merged = merged.select(*keys, _last_held(F.col("rows"), len(counters)).alias("values"))
    return merged.select(*keys, *[F.get("values", F.lit(k)).alias(c) for k, c in enumerate(counters)])


def wide_rows(keyed: DataFrame, all_counters: list[str], counters: list[str] | None = None) -> DataFrame:
    """One row per family and key, one double column per counter: the last non-null value wins.

    "Last" orders by ``source_file, group_pos, object_pos`` (and token position
    inside an object), so repeated counters are overwritten, never summed, and a
    later null never erases a value. Objects with no allowed value still yield
    their key. ``all_counters`` is the order in which positions were resolved,
    ``counters`` those wanted (all by default). ``reason`` of broken files stays.
    """
    counters = all_counters if counters is None else counters
    return merged_objects(object_values(keyed, all_counters, counters), counters)


def counters_map(counters: list[str]) -> Column:
    """The non-null counter columns of a wide row as ``map<string, double>``."""
    if not counters:
        return F.create_map().cast("map<string,double>")
    full = F.map_from_arrays(
        F.array(*[F.lit(c) for c in counters]), F.array(*[F.col(c) for c in counters])
    )
    return F.map_filter(full, lambda k, v: v.isNotNull())


# ---------------------------------------------------------------------------
# Operator views over usable files, one per flattening step.
# ---------------------------------------------------------------------------


def group_rows(docs: DataFrame) -> DataFrame:
    """One row per measurement group of each usable file, with id and list sizes."""
    groups = explode_groups(usable_documents(docs))
    return groups.select(
        "source_file",
        F.col("group_pos").cast("int").alias("group_pos"),
        "group_id",
        F.size("types").cast("int").alias("n_types"),
        F.size("objects").cast("int").alias("n_objects"),
    )


def mapped_group_rows(docs: DataFrame) -> DataFrame:
    """Groups whose id the lookup lists, with that family; unlisted groups are dropped."""
    groups = explode_groups(usable_documents(docs)).where(F.col("family").isNotNull())
    return groups.select("source_file", F.col("group_pos").cast("int").alias("group_pos"), "group_id", "family")


def object_rows(docs: DataFrame) -> DataFrame:
    """One row per measured object of every group, mapped or not, with its raw value list."""
    objects = explode_objects(explode_groups(usable_documents(docs)))
    return objects.select(
        "source_file",
        F.col("group_pos").cast("int").alias("group_pos"),
        "group_id",
        F.col("object_pos").cast("int").alias("object_pos"),
        "ldn",
        "results",
    )


def pair_rows(docs: DataFrame) -> DataFrame:
    """One row per positional (counter, token) pair of every object of every group."""
    pairs = explode_pairs(explode_objects(explode_groups(usable_documents(docs))))
    return pairs.select(
        "source_file",
        F.col("group_pos").cast("int").alias("group_pos"),
        "group_id",
        F.col("object_pos").cast("int").alias("object_pos"),
        F.col("token_pos").cast("int").alias("token_pos"),
        "counter",
        "token",
        "family",
        "allowed",
    )


def cast_pairs(pairs: DataFrame) -> DataFrame:
    """Paired tokens as nullable doubles: ``NIL``/``null`` are missing, zero is a value."""
    return pairs.withColumn("value", X.counter_value(F.col("token")))


def allowed_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs of mapped groups whose (family, counter) the allow-list names; nulls stay."""
    return cast_pairs(pairs).where(F.col("family").isNotNull() & F.col("allowed"))


def cell_key_rows(docs: DataFrame) -> DataFrame:
    """RNC, NodeB and cell ids of every measured object in a mapped group."""
    groups = explode_groups(usable_documents(docs)).where(F.col("family").isNotNull())
    objects = with_cell_key(explode_objects(groups))
    return objects.select(
        "source_file",
        F.col("group_pos").cast("int").alias("group_pos"),
        F.col("object_pos").cast("int").alias("object_pos"),
        "rnc_id",
        "nodeb_id",
        "cell_id",
    )


def neighbor_key_rows(docs: DataFrame) -> DataFrame:
    """Full neighbour-pair key of every measured object in a group of a non-cell family."""
    groups = explode_groups(usable_documents(docs)).where(
        F.col("family").isNotNull() & (F.col("family") != F.lit(X.CELL_FAMILY))
    )
    objects = with_neighbor_key(with_cell_key(explode_objects(groups)))
    return objects.select(
        "source_file",
        F.col("group_pos").cast("int").alias("group_pos"),
        F.col("object_pos").cast("int").alias("object_pos"),
        "rnc_id",
        "nodeb_id",
        "cell_id",
        "dest_rnc",
        "dest_cellid",
    )


def merged_fragments(docs: DataFrame) -> DataFrame:
    """Per family and key, all allowed (counter, value) pairs in file, group, object, token order.

    Repeats and nulls are kept and nothing is summed; a key with no allowed pair
    has an empty list. Each object travels as one row with its pairs in token order.
    """
    per_object = keyed_objects(docs).select(
        *MERGE_KEY[:-1],
        F.col("key_file").alias("source_file"),
        F.struct(
            F.col("source_file").alias("path"),
            "group_pos",
            "object_pos",
            F.transform(
                allowed_pairs_of(F.col("types"), F.col("allowed"), F.col("tokens")),
                lambda p: F.struct(p["counter"].alias("counter"), X.counter_value(p["token"]).alias("value")),
            ).alias("pairs"),
        ).alias("object"),
    )
    merged = per_object.groupBy(*MERGE_KEY).agg(F.array_sort(F.collect_list("object")).alias("objects"))
    return merged.select(*MERGE_KEY, F.flatten("objects.pairs").alias("pairs"))
