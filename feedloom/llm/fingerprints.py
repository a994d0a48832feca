"""Fingerprint texts by winnowing, so that copies are recognised in part and after edits.

Every run of ``GRAM`` characters gets a hash. Of each ``WINDOW`` neighbouring runs the
one with the smallest hash is marked, the rightmost where several share it. Two texts
with ``GRAM + WINDOW - 1`` characters in common at a stretch therefore share a mark,
wherever the stretch stands. The marks' hashes and positions are the fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.words import mix, powers

#: Characters of a hashed run, and neighbouring runs of which one is marked (at most 255).
GRAM = 12
WINDOW = 40

#: Runs that are hashed at once, which bounds the memory that a long text takes.
BLOCK = 1 << 18

_POSITION = np.uint64(0xFFFFFFFF)
_HASH = np.uint64(32)
_MARK = np.dtype([("step", "u1"), ("hash", ">u4")])


def run_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of 32 bits for each run of ``width`` code points, from differences of a running polynomial."""
    up, down = powers(len(codes) + 1)
    running = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * up[: len(codes)], out=running[1:])
    n = len(codes) - width + 1
    return mix((running[width:] - running[:n]) * down[:n] + np.uint64(width)) >> _HASH


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values; of all values if there are fewer."""
    if len(values) <= width:
        return values.min(keepdims=True)
    n = len(values) - width + 1
    rows = np.full((-(-len(values) // width), width), ~np.uint64(0))
    rows.reshape(-1)[: len(values)] = values
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def marks(text: str) -> np.ndarray:
    """The marks of a text in order: hash in the upper 32 bits, complement of the position in the lower.

    A text shorter than a run has one mark for the whole of it, an empty one has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    if not len(codes):
        return codes
    gram = min(GRAM, len(codes))
    found = []
    for at in range(0, max(1, len(codes) - gram - WINDOW + 2), BLOCK):
        hashes = run_hashes(codes[at : at + BLOCK + WINDOW + gram - 2], gram)
        places = _POSITION - np.arange(at, at + len(hashes), dtype=np.uint64)
        smallest = window_minima(hashes << _HASH | places, WINDOW)
        # A mark is the smallest of windows that follow each other.
        found.append(smallest[np.flatnonzero(np.diff(smallest, prepend=found[-1][-1:] if found else ~smallest[:1]))])
    return np.concatenate(found)


def packed(of: np.ndarray) -> str:
    """Marks as text, ten hexadecimal digits each: two for the step from the last position, eight for the hash."""
    out = np.empty(len(of), _MARK)
    out["step"] = np.diff((_POSITION - (of & _POSITION)).astype(np.int64), prepend=0)
    out["hash"] = of >> _HASH
    return out.tobytes().hex()


def unpacked(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """The positions and hashes of a packed fingerprint."""
    of = np.frombuffer(bytes.fromhex(fingerprint), _MARK)
    return np.cumsum(of["step"], dtype=np.int64), of["hash"].astype(np.uint32)


def _numbered(of: np.ndarray) -> np.ndarray:
    """The hashes of marks, each with its number among equal ones, so that no two are the same."""
    hashes = np.sort(of >> _HASH)
    starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    return hashes << _HASH | (np.arange(len(hashes)) - np.repeat(starts, np.diff(starts, append=len(hashes)))).astype(np.uint64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of two texts' marked hashes that both have, from 0 to 1. Two empty texts are alike."""
    if not len(a) + len(b):
        return 1.0
    both = np.sort(np.concatenate([_numbered(a), _numbered(b)]))
    return 2 * int((both[1:] == both[:-1]).sum()) / len(both)


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, fingerprint`` for every row of ``docs(doc_id, text)``; other columns are ignored.

    A null text is empty and has an empty fingerprint. Texts of any length are read to
    their ends, and equal texts have equal fingerprints.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array([packed(marks(t)) for t in texts], pa.string())]
            yield pa.record_batch(columns, names=["doc_id", "n_chars", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_chars long, fingerprint string")


EDITS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _edit(row: tuple, following: tuple) -> tuple:
    """One row of ``EDITS`` from ``(doc_id, text, marks)`` of a document and of the one after it."""
    doc_id, text, own = row
    _, next_text, next_marks = following
    cut = len(text) // 4
    edited = text[: len(text) - cut] + next_text[:cut]
    changed = marks(edited)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return doc_id, len(text), digest, packed(own), packed(changed), likeness(own, changed), likeness(own, next_marks)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``EDITS`` of documents that come in order. Rows with ``guest`` stand after them and only serve the last one."""
    schema = pa.schema([(c.split()[0], {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}[c.split()[1]]) for c in EDITS.split(", ")])
    first = held = None
    for batch in batches:
        done = []
        for doc_id, text, guest in zip(*(column.to_pylist() for column in batch.columns)):
            if guest and held is None:
                continue
            row = doc_id, text or "", marks(text or "")
            if held is not None:
                done.append(_edit(held, row))
            first, held = first or row, None if guest else row
        yield pa.record_batch([list(c) for c in zip(*done)] or [[] for _ in schema], schema=schema)
    if held is not None:
        yield pa.record_batch([[value] for value in _edit(held, first)], schema=schema)


def _smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest doc_id of a task's rows, if it has any."""
    found = [pc.min(batch.column(0)) for batch in batches if len(batch)]
    if found:
        yield pa.record_batch([pa.array([min(v.as_py() for v in found)], pa.int64())], names=["doc_id"])


def edited_copies(docs: DataFrame) -> DataFrame:
    """How far fingerprints tell an edited copy of each row of ``docs(doc_id, text)`` from another text.

    The copy has the last quarter of a text's characters replaced by the first as many
    of the next document, or by all of it if that is shorter. ``near_edited`` is the
    likeness of a text to its copy and ``near_next`` that to the next document. Documents
    follow each other by doc_id, those without one last, rows with the same by their
    texts; after the last comes the first. A null text is empty, texts of any length are
    used in full, other columns are ignored, and an empty table gives no rows.

    Texts are shuffled once, into ranges of doc_id. The first document of each range
    goes to the range before it as well.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    # As many ranges as the table is read in. Left alone, Spark would merge them by the size of the ids, not the texts.
    n = rows.rdd.getNumPartitions()
    ids = rows.where("doc_id is not null").select("doc_id").repartitionByRange(n, "doc_id")
    firsts = np.sort(np.asarray(ids.mapInArrow(_smallest, "doc_id long").toArrow()["doc_id"], np.int64))
    shared = spark.sparkContext.broadcast(firsts)
    n = max(1, len(firsts))

    def places(doc_ids: pa.Array) -> pa.Array:
        at = np.searchsorted(shared.value, np.asarray(doc_ids.fill_null((1 << 63) - 1)), "right") - 1
        return pa.array(np.maximum(at, 0).astype(np.int32))

    def first_of(doc_ids: pa.Array) -> pa.Array:
        return pa.array(np.isin(np.asarray(doc_ids.fill_null((1 << 63) - 1)), shared.value) & np.asarray(doc_ids.is_valid()))

    part = F.arrow_udf(places, "int")("doc_id")
    opens = F.arrow_udf(first_of, "boolean")("doc_id")
    stay = F.struct(F.col("part"), F.lit(False).alias("guest"))
    visit = F.struct(((F.col("part") + n - 1) % n).cast("int").alias("part"), F.lit(True).alias("guest"))
    sent = (
        rows.select("*", part.alias("part"), opens.alias("opens"))
        .select("doc_id", "text", F.explode(F.when(F.col("opens"), F.array(stay, visit)).otherwise(F.array(stay))).alias("to"))
        .select("doc_id", "text", "to.guest", "to.part")
    )
    ordered = sent.repartitionById(n, F.col("part")).sortWithinPartitions("guest", F.col("doc_id").asc_nulls_last(), "text")
    return ordered.select("doc_id", "text", "guest").mapInArrow(_edits, EDITS)
