"""Store token ids in entropy-coded files and read them back.

A file holds segments of about two million ids, each a row of a Parquet folder. The
segments of one file follow each other in the order of the documents, as do the files. A segment keeps its frequency table once; its blocks are
coded against that table by a range asymmetric numeral system and do not depend on
each other. Inside a block many coder states take turns over the ids, so that numpy
moves all of them in one step. The states at each block's start are the points from
which decoding can begin, and a checksum guards each block's ids.

Coding: with ``n`` ids in a segment, of which an id occurs ``f`` times and smaller ids
``c`` times, a state ``x`` becomes ``x // f * n + c + x % f``. States stay between
``low`` and ``low * 2**32``, where ``low`` is a multiple of ``n``, by giving off their
lower 32 bits as one word of output.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.tokens import Vocabulary

SEGMENT_IDS = 1 << 21
BLOCK_IDS = 1 << 18
LANES = 1024

BLOCK = "struct<n: int, states: binary, words: binary, crc32: long>"
SEGMENTS = (
    "part long, start long, n_ids long, doc_ids array<long>, lengths array<long>, "
    f"symbols binary, counts binary, blocks array<{BLOCK}>"
)
_BLOCK = pa.struct([("n", pa.int32()), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())])
_SEGMENTS = pa.schema(
    [
        ("part", pa.int64()),
        ("start", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("symbols", pa.binary()),
        ("counts", pa.binary()),
        ("blocks", pa.list_(_BLOCK)),
    ]
)
DOCUMENTS = "part long, doc_id long, start long, n_tokens long, ids binary"
_DOCUMENTS = pa.schema(
    [
        (c.split()[0], pa.binary() if c.endswith("binary") else pa.int64())
        for c in DOCUMENTS.split(", ")
    ]
)

_WORD = np.uint64(32)


class FrequencyTable:
    """The ids of a segment and how often each occurs."""

    def __init__(self, symbols: np.ndarray, counts: np.ndarray):
        self.symbols = symbols
        self.counts = counts.astype(np.uint64)
        self.before = np.cumsum(self.counts) - self.counts
        self.n = np.uint64(counts.sum())
        self.low = self.n * np.uint64((1 << 31) // int(self.n))

    def encode(self, places: np.ndarray) -> dict:
        """Code one block, given each id's place in the table."""
        f, c = self.counts[places], self.before[places]
        limit = (self.low // self.n << _WORD) * f
        states = np.full(min(LANES, len(places)), self.low, np.uint64)
        words = []
        for at in range((len(places) - 1) // LANES * LANES, -1, -LANES):
            step = slice(at, at + LANES)
            fs = f[step]
            x = states[: len(fs)]
            full = x >= limit[step]
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> _WORD, x)
            whole = x // fs
            states[: len(fs)] = whole * self.n + c[step] + (x - whole * fs)
        return {"n": len(places), "states": states.astype("<u8").tobytes(), "words": np.concatenate(words[::-1]).tobytes()}

    def decode(self, block: dict, places_of: np.ndarray) -> np.ndarray:
        """The places of a block's ids; ``places_of`` lists each place as often as its id occurs."""
        out = np.empty(block["n"], places_of.dtype)
        states = np.frombuffer(block["states"], "<u8").copy()
        words = np.frombuffer(block["words"], "<u4").astype(np.uint64)
        used = 0
        for at in range(0, len(out), LANES):
            x = states[: len(out) - at]
            whole = x // self.n
            slot = x - whole * self.n
            place = places_of[slot]
            out[at : at + LANES] = place
            x = self.counts[place] * whole + slot - self.before[place]
            low = np.flatnonzero(x < self.low)
            x[low] = x[low] << _WORD | words[used : used + len(low)]
            used += len(low)
            states[: len(x)] = x
        return out


def _packed(numbers: np.ndarray) -> bytes:
    return zlib.compress(numbers.astype("<u4").tobytes(), 1)


def _unpacked(content: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(content), "<u4")


def encode_segment(ids: np.ndarray) -> dict:
    """The frequency table and coded blocks of a segment's ids (at least one)."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    table = FrequencyTable(symbols, counts[symbols])
    places = np.zeros(len(counts), np.int64)
    places[symbols] = np.arange(len(symbols))
    blocks = []
    for at in range(0, len(ids), BLOCK_IDS):
        part = ids[at : at + BLOCK_IDS]
        blocks.append(table.encode(places[part]) | {"crc32": zlib.crc32(part.astype("<u4").tobytes())})
    return {
        "symbols": _packed(np.diff(symbols, prepend=0)),
        "counts": _packed(counts[symbols]),
        "blocks": blocks,
    }


def decode_segment(segment: dict) -> np.ndarray:
    """A segment's ids; raises ValueError if a block's checksum does not fit."""
    symbols = np.cumsum(_unpacked(segment["symbols"]), dtype=np.int64).astype("<u4")
    table = FrequencyTable(symbols, _unpacked(segment["counts"]))
    places_of = np.repeat(np.arange(len(symbols), dtype=np.int32), table.counts.astype(np.int64))
    parts = []
    for block in segment["blocks"]:
        part = symbols[table.decode(block, places_of)]
        if zlib.crc32(part.tobytes()) != block["crc32"]:
            raise ValueError("token file is damaged: a block's checksum does not fit its ids")
        parts.append(part)
    return np.concatenate(parts)


def write_token_files(docs: DataFrame, vocabulary: Vocabulary, end_id: int, path: str) -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending doc_id order to a new folder.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text is stored as the end id alone. Rows without a doc_id come first; rows that
    share one stand together in no set order. An empty table gives an empty folder.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        end = end_id.to_bytes(4, "little")
        part, start = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        waiting: list[bytes] = []
        size = 0
        for batch in batches:
            for at in range(0, len(batch), 1024):
                some = batch.slice(at, 1024)
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    waiting.append(ids + end)
                    size += len(waiting[-1]) // 4
                    if size >= SEGMENT_IDS:
                        yield _segment(part, start, doc_ids, waiting)
                        doc_ids, waiting, size, start = [], [], 0, start + size
        if doc_ids:
            yield _segment(part, start, doc_ids, waiting)

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(run, SEGMENTS).write.parquet(path)


def _segment(part: int, start: int, doc_ids: list, waiting: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(waiting), "<u4")
    row = {
        "part": part,
        "start": start,
        "n_ids": len(ids),
        "doc_ids": doc_ids,
        "lengths": [len(w) // 4 for w in waiting],
    } | encode_segment(ids)
    return pa.RecordBatch.from_pylist([row], schema=_SEGMENTS)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every stored document, in no set order.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers, with the end id.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    # One row for each task that wrote the folder, so never more than the session's shuffle partitions.
    before = F.broadcast(parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                segment = batch.slice(i, 1).to_pylist()[0]
                lengths = np.array(segment["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = decode_segment(segment)
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                n = len(lengths)
                yield pa.record_batch(
                    [
                        pa.array(np.full(n, segment["part"])),
                        pa.array(segment["doc_ids"], pa.int64()),
                        pa.array(ends - lengths + segment["start"]),
                        pa.array(lengths),
                        pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                    ],
                    schema=_DOCUMENTS,
                )

    return (
        segments.mapInArrow(run, DOCUMENTS)
        .join(before, "part")
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
    )
