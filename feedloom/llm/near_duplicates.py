"""Link texts that share most of their word windows, and find the groups that links form.

A text stands for the set of its five-word windows. Two texts link when their sets
overlap by three quarters or more of their union. Such sets differ in few windows for
their size, which a sketch shows without comparing every pair of texts:

* Each window's hash goes into one of ``cells`` by its value, and a cell is the XOR of
  what falls into it. A window that only one of two sets has changes one cell, so the
  number of cells that differ is never more than the number of windows that do.
* Sets of similar size have so many cells that linked ones agree in several of them.
  A join on single cells therefore meets every linked pair.
* Very small sets have too few windows to fill cells. They meet on the smallest window
  hashes, of which linked sets always share one among the first quarter.

Equal sets link without a comparison, and only one of them has its cells joined. Every
other set is first compared, window by window, with one other: of the smallest doc_ids of
its cells, the one that most of them name. A large group of near copies so costs one
comparison for each member rather than one for each pair.

Texts built on a common passage share cells whether they link or not. Where this leaves
a cell's sets in several groups, all texts of these groups meet once more on single
windows: the rarest ones of each set, as many as must hold one that linked sets share.
The passage's windows are among these only where it makes up most of a text. Every pair
that meets so and can link by its sizes is compared, so no link is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm import words as W
from feedloom.llm.rows import listed, rows_with
from feedloom.llm.steps import step_settings
from feedloom.operators.graph import connected_components
from feedloom.session import fresh_dir

WINDOW = 5

#: Sets link when ``100 * shared >= PERCENT * united``.
PERCENT = 75

#: Largest set that meets others on single windows.
SMALL_SET = 64

#: Ratio of the largest to the smallest set of a size band.
BAND_RATIO = 1.5

#: Cells in which sets at the limit of linking are expected to agree.
AGREEING_CELLS = 16

#: Counters of window frequencies. Windows that share one count as equally frequent.
COUNTERS = 1 << 20

#: Ratio of the largest to the smallest set of a size class. A set links with those of two classes at most.
CLASS_RATIO = 100 / PERCENT

#: Fields of the parity sketch, 64 bits each.
PARITY = ("a", "b", "c", "d")

_SKETCH = (
    f"doc_id long, n_shingles long, digest binary, parity struct<{', '.join(f'{f}: long' for f in PARITY)}>, "
    "keys array<long>"
)


def window_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's set of window hashes, sorted. A text of one to four words has one for all of them."""
    for texts in W.slices(column):
        words = W.find_words(texts)
        hashes = W.word_hashes(texts, words)
        windows, at = W.window_hashes(hashes, words, WINDOW)
        edges = np.searchsorted(at, words.first)
        for i in range(len(texts)):
            first, last = words.first[i], words.first[i + 1]
            if 0 < last - first < WINDOW:
                yield W.whole_hash(hashes[first:last])
            else:
                yield np.unique(windows[edges[i] : edges[i + 1]])


def band(size: int) -> int:
    """The size band of a set; 0 holds the small ones."""
    return 0 if size <= SMALL_SET else 1 + int(math.log(size / (SMALL_SET + 1), BAND_RATIO) + 1e-9)


@lru_cache(maxsize=None)
def cells(of_band: int) -> int:
    """Cells for pairs whose smaller set is in a band.

    Linked sets of ``a <= b`` windows have at most ``(a + b) / 7 <= a / 3`` that only
    one of them has. These leave ``n * exp(-differing / n)`` of ``n`` cells untouched.
    """
    differing = (SMALL_SET + 1) * BAND_RATIO**of_band / 3
    n = 1
    while n < differing + 1 and n * math.exp(-differing / n) < AGREEING_CELLS:
        n += 1
    return n


def sketch_keys(windows: np.ndarray) -> np.ndarray:
    """What a set is joined on: its cells for each band that a set it links with can be the smaller one of."""
    n = len(windows)
    if not n:
        return np.zeros(0, np.int64)
    keys = []
    for b in range(band(-(-n * PERCENT // 100)), band(n) + 1):
        if b == 0:
            keys.append(windows[: n - -(-n * PERCENT // 100) + 1])
            continue
        cell = (windows >> np.uint64(32)) * np.uint64(cells(b)) >> np.uint64(32)
        # Sorted windows have sorted cells, so each cell is one run.
        starts = np.flatnonzero(np.diff(cell, prepend=np.uint64(1 << 40)))
        sums = np.bitwise_xor.reduceat(windows, starts)
        keys.append(W.mix(sums ^ W.mix(cell[starts] + np.uint64(b << 32))))
    return np.concatenate(keys).view(np.int64)


def parity_bits(windows: np.ndarray) -> np.ndarray:
    """One bit for each of 256 hash remainders: whether an odd number of windows has it."""
    odd = np.bincount((windows & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_link(a: Column, b: Column) -> Column:
    """Whether two documents can link by their ``n_shingles`` and ``parity``; true where these are null.

    Each window that only one of two sets has changes one bit, so the bits that differ
    are never more than such windows, and of these linked sets have few for their size.
    """
    differing = sum(F.bit_count(a["parity"][f].bitwiseXOR(b["parity"][f])) for f in PARITY)
    sizes = a["n_shingles"], b["n_shingles"]
    similar = 100 * F.least(*sizes) >= PERCENT * F.greatest(*sizes)
    return F.coalesce(similar & ((100 + PERCENT) * differing <= (100 - PERCENT) * (sizes[0] + sizes[1])), F.lit(True))


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, parity, keys`` for each row of ``docs(doc_id, text)``; equal sets have equal digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, parities, keys = [], [], [], []
            for windows in window_sets(batch.column(1)):
                sizes.append(len(windows))
                digests.append(np.array([windows.sum(), W.mix(windows).sum(), len(windows)], np.uint64).tobytes())
                parities.append(parity_bits(windows))
                keys.append(sketch_keys(windows))
            edges = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            values = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            bits = np.array(parities, np.int64).reshape(-1, len(PARITY))
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.StructArray.from_arrays([pa.array(bits[:, i]) for i in range(len(PARITY))], PARITY),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(values)),
                ],
                names=["doc_id", "n_shingles", "digest", "parity", "keys"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, _SKETCH)


def shared_keys(keys: DataFrame) -> DataFrame:
    """``key, id, centre`` for each row of ``keys(key, id)`` whose key may be another row's too.

    The rows are range-sorted by key and id, so that a frequent key spreads over as many
    tasks as it fills. ``centre`` is the smallest id that the row's task has of the key. A
    key at either end of a task is listed even if it stands alone, as another task may share it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(keys: np.ndarray, ids: np.ndarray, centre: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([pa.array(keys), pa.array(ids), pa.array(centre)], names=["key", "id", "centre"])

        last = None
        for batch in batches:
            if not len(batch):
                continue
            keys, ids = (np.asarray(c) for c in batch.columns)
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            counts = np.diff(np.append(starts, len(keys)))
            smallest = ids[starts]
            if last and last[0] == keys[0]:
                smallest[0] = last[1]
            listed = counts > 1
            listed[[0, -1]] = True
            of_row = np.repeat(listed, counts)
            yield rows(keys[of_row], ids[of_row], np.repeat(smallest, counts)[of_row])
            last = keys[-1], smallest[-1]

    ordered = keys.select("key", "id").repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    return ordered.mapInArrow(run, "key long, id long, centre long")


def with_centres(shared: DataFrame) -> DataFrame:
    """``id, other, keys``: every document of ``shared(key, id, centre)`` with the smallest one of each of its keys.

    ``keys`` is for how many of its keys that is so.
    """
    first = shared.where(F.col("id") == F.col("centre")).select("key", "id").distinct()
    smallest = first.groupBy("key").agg(F.min("id").alias("other"), F.count("*").alias("n")).where("n > 1")
    across = first.join(smallest, "key").select("id", "other")
    within = shared.select("id", F.col("centre").alias("other"))
    return within.union(across).where(F.col("id") != F.col("other")).groupBy("id", "other").agg(F.count("*").alias("keys"))


def likeliest_links(met: DataFrame, nodes: DataFrame) -> DataFrame:
    """``id, other``: of ``met(id, other, keys)``, each document with the one that it has most keys in common with."""
    best = F.max_by("other", F.struct("keys", -F.col("other"))).alias("other")
    return that_may_link(met, nodes).groupBy("id").agg(best)


def that_may_link(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those of ``pairs(id, other, ...)`` that can link by their ``nodes(id, n_shingles, parity)``."""
    figures = lambda name: nodes.select(F.col("id").alias(name), F.struct("n_shingles", "parity").alias(f"{name}_set"))
    pairs = pairs.join(figures("id"), "id").join(figures("other"), "other")
    return pairs.where(may_link(F.col("id_set"), F.col("other_set"))).drop("id_set", "other_set")


def in_open_groups(met: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``nodes(id, component, ...)`` whose group shares a key with another group.

    ``met(id, other)`` holds every document with the smallest one of each of its keys. A
    key's documents are all in one group unless one of these pairs is in two.
    """
    group = lambda name: nodes.select(F.col("id").alias(name), F.col("component").alias(f"{name}_group"))
    apart = met.join(group("id"), "id").join(group("other"), "other").where("id_group != other_group")
    open_groups = apart.select(F.explode(F.array("id_group", "other_group")).alias("component")).distinct()
    return nodes.join(open_groups, "component", "left_semi")


def window_counts(docs: DataFrame) -> np.ndarray:
    """How many sets of ``docs(id, text)`` have a window of each of the ``COUNTERS`` hash remainders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            windows = [np.zeros(0, np.uint64), *window_sets(batch.column(0))]
            remainders, n = np.unique(np.concatenate(windows) % np.uint64(COUNTERS), return_counts=True)
            counts[remainders.astype(np.int64)] += n
        (used,) = np.nonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["counter", "n"])

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(run, "counter long, n long")
    sums = rows.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(COUNTERS, np.int64)
    table[np.asarray(sums["counter"])] = np.asarray(sums["n"])
    return table


def rarest_windows(docs: DataFrame) -> DataFrame:
    """``id, size, windows`` for each row of ``docs(id, text)``: its set's size and rarest windows, rarest first.

    They are as many as must hold one of the windows that the set shares with any it links with.
    """
    counts = docs.sparkSession.sparkContext.broadcast(window_counts(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, rarest = [], []
            for windows in window_sets(batch.column(1)):
                n = len(windows)
                order = np.lexsort((windows, counts.value[(windows % np.uint64(COUNTERS)).astype(np.int64)]))
                sizes.append(n)
                rarest.append(windows[order[: n - -(-n * PERCENT // 100) + 1]].view(np.int64))
            lists = pa.array(rarest, pa.list_(pa.int64()))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), lists], names=["id", "size", "windows"])

    return docs.select("id", F.col("text").cast("binary")).mapInArrow(run, "id long, size long, windows array<long>")


def on_rarest_windows(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``id, other``: all pairs of ``nodes(id, component, n_shingles, parity)`` in different groups that may link.

    ``docs(id, text)`` holds their texts. Two sets meet on the first window that they
    share, rarest first. What comes before it is not shared, so its place bounds how large
    the other set can be, and a set is only joined with such sizes. Of each window's
    largest group, no two documents are joined.
    """
    nodes = nodes.checkpoint()
    path = fresh_dir(docs.sparkSession, "rarest-windows")
    (
        rarest_windows(rows_with(docs, nodes.select("id")))
        .join(nodes.select("id", "component", F.struct("n_shingles", "parity").alias("figures")), "id")
        .select("id", "component", "figures", "size", F.posexplode("windows").alias("place", "window"))
        .write.parquet(path)
    )
    rows = docs.sparkSession.read.parquet(path)
    largest = (
        rows.groupBy("window", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("window")
        .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("window", "largest")
        .checkpoint()
    )
    # Most windows are in one group only; the filter drops them before the shuffle.
    rows = rows.where(listed(rows, largest.select(F.col("window").alias("id")), "window")).join(largest, "window")

    # Linked sets of a and b windows share PERCENT * (a + b) / (100 + PERCENT) or more.
    left = F.col("size") - F.col("place")
    reach = F.floor(((100 + PERCENT) * left - PERCENT * F.col("size")) / PERCENT)
    least = F.ceil(F.col("size") * PERCENT / 100)
    size_class = lambda size: F.floor(F.log(size) / math.log(CLASS_RATIO))
    in_largest = F.col("component") == F.col("largest")
    own = F.struct("id", "component", "size", left.alias("left"), "figures")
    larger = (
        rows.where(reach >= least)
        .withColumn("class", F.explode(F.sequence(size_class(least), size_class(F.least("size", reach)))))
        .select("window", "class", in_largest.alias("of_largest"), own.alias("a"))
    )
    # Members of the largest group only meet the others, which meet all.
    meets = F.when(in_largest, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    smaller = (
        rows.where(reach >= F.col("size"))
        .withColumn("of_largest", F.explode(meets))
        .select("window", size_class(F.col("size")).alias("class"), "of_largest", own.alias("b"))
    )
    a, b = F.col("a"), F.col("b")
    enough = (100 + PERCENT) * F.least(a["left"], b["left"]) >= PERCENT * (a["size"] + b["size"])
    return (
        larger.join(smaller, ["window", "class", "of_largest"])
        .where((a["component"] != b["component"]) & (a["size"] >= b["size"]) & enough)
        .where(may_link(a["figures"], b["figures"]))
        .select(F.greatest(a["id"], b["id"]).alias("id"), F.least(a["id"], b["id"]).alias("other"))
        .distinct()
    )


def packed_sets(text: Column) -> Column:
    """A text's window hashes as sorted 64-bit integers in one binary."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([windows.tobytes() for windows in window_sets(texts)], pa.binary())

    return F.arrow_udf(run, "binary")(text.cast("binary"))


def linked(a: Column, b: Column) -> Column:
    """Whether two packed sets link."""

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]))
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= PERCENT * (len(both) - shared))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(run, "boolean")(a, b)


def confirmed_links(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``src, dst``: those of ``pairs(id, other)`` whose whole window sets link, by the texts of ``docs(id, text)``."""
    pairs = pairs.checkpoint()
    ids = pairs.select(F.explode(F.array("id", "other")).alias("id"))
    sets = rows_with(docs, ids).select("id", packed_sets(F.col("text")).alias("windows")).checkpoint()
    others = rows_with(sets, pairs.select(F.col("other").alias("id")))
    others = others.select(F.col("id").alias("other"), F.col("windows").alias("others"))
    return (
        pairs.join(rows_with(sets, pairs.select("id")), "id")
        .join(others, "other")
        .where(linked(F.col("windows"), F.col("others")))
        .select(F.col("id").alias("src"), F.col("other").alias("dst"))
        .checkpoint()
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``; other columns are ignored.

    ``component_id`` is the smallest doc_id that a document's links reach, its own
    included. Null texts and texts without words have an empty set and link with
    nothing. Rows without a doc_id are not linked and have no component. Rows that share
    a doc_id are one document, linked by any of its texts. An empty table gives no rows.
    """
    with step_settings(docs.sparkSession):
        sketched, components = _sketches_and_components(docs)
    # New frames, so that the settings above do not hold for what the caller runs.
    return (
        sketched.select("doc_id", "n_shingles")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def _sketches_and_components(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The written ``sketches`` of ``docs`` and, for each linked document, ``node, component``."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "window-sets")
    sketches(docs).write.parquet(f"{path}/sketches")
    sketched = spark.read.parquet(f"{path}/sketches")
    with_set = sketched.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    first = with_set.groupBy("digest").agg(F.min("doc_id").alias("dst"), F.count("*").alias("n")).checkpoint()
    keyed = with_set.select(F.col("doc_id").alias("id"), "keys")
    keyed = rows_with(keyed, first.select(F.col("dst").alias("id")))
    shared_keys(keyed.select("id", F.explode("keys").alias("key"))).write.parquet(f"{path}/keys")
    met = with_centres(spark.read.parquet(f"{path}/keys")).checkpoint()
    named = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("id"), "text")

    single = lambda c: F.when(F.count("*") == 1, F.first(c)).alias(c)
    nodes = (
        with_set.select(F.col("doc_id").alias("id"), "n_shingles", "parity")
        .join(met.select(F.explode(F.array("id", "other")).alias("id")), "id", "left_semi")
        .groupBy("id")
        .agg(single("n_shingles"), single("parity"))
        .checkpoint()
    )
    equal = with_set.select("doc_id", "digest").join(first.where("n > 1"), "digest").select(F.col("doc_id").alias("src"), "dst")
    found = confirmed_links(likeliest_links(met, nodes), named).union(equal)
    components = connected_components(found).checkpoint()
    grouped = nodes.join(components.withColumnRenamed("node", "id"), "id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "id"))
    links = confirmed_links(on_rarest_windows(in_open_groups(met, grouped), named), named)
    if not links.isEmpty():
        found = links.union(components.select(F.col("node").alias("src"), F.col("component").alias("dst")))
        components = connected_components(found).checkpoint()
    return sketched, components


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text links, over any number of links, to one with a smaller doc_id."""
    groups = near_duplicates(docs)
    dropped = groups.where(F.col("component_id") < F.col("doc_id")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
