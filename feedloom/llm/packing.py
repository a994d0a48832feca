"""Pack documents into training sequences of one length with little padding.

A document's ids, with an end id, are cut into full windows; what is left over is
cut into pieces that share windows with those of other documents. Which pieces
share a window is decided by multiway differencing (Karmarkar and Karp): every
piece starts as a partition of its own into k windows, and the two partitions with
the largest differences between their windows are merged again and again, the
fullest window of one with the emptiest of the other. The k windows end nearly
equal. If one exceeds the sequence length, k rises by one and the merging repeats.

Groups of pieces are formed while a task reads its partition, so packing needs no
shuffle, keeps neighbouring documents near each other, and holds one group at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.tokens import Vocabulary

#: Ids of a sequence.
SEQUENCE_IDS = 2048

#: Longest piece that shares a window.
SHARED_IDS = 512

#: Windows' worth of pieces that are packed together.
GROUP_WINDOWS = 128

_NODE_BITS = 40
_NODE = (1 << _NODE_BITS) - 1


def difference(sizes: list[int], k: int) -> list[list[int]]:
    """Part items into ``k`` windows of nearly equal sums; returns each window's item numbers.

    A partition is its windows' loads in falling order, each in one integer with the
    number of a node that tells what the window holds; empty windows are left out.
    """
    held: list[tuple[int, int]] = []
    n = len(sizes)
    heap = [(-size, i, [size << _NODE_BITS | i]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    turn = n
    while len(heap) > 1:
        a = heapq.heappop(heap)[2]
        b = heapq.heappop(heap)[2]
        both = len(a) + len(b) - k
        if both > 0:
            merged = a[:-both] + b[:-both]
            for x, y in zip(a[-both:], reversed(b[-both:])):
                merged.append(((x >> _NODE_BITS) + (y >> _NODE_BITS)) << _NODE_BITS | (n + len(held)))
                held.append((x & _NODE, y & _NODE))
        else:
            merged = a + b
        merged.sort(reverse=True)
        least = merged[-1] >> _NODE_BITS if len(merged) == k else 0
        heapq.heappush(heap, (least - (merged[0] >> _NODE_BITS), turn, merged))
        turn += 1
    windows = []
    for window in heap[0][2] if heap else []:
        items, open_nodes = [], [window & _NODE]
        while open_nodes:
            node = open_nodes.pop()
            if node < n:
                items.append(node)
            else:
                open_nodes += held[node - n]
        windows.append(sorted(items))
    return windows


def near_equal_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest windows, counting up from the least possible, that differencing fills within ``capacity``."""
    k = max(1, -(-sum(sizes) // capacity))
    while True:
        windows = difference(sizes, k)
        if all(sum(sizes[i] for i in w) <= capacity for w in windows):
            return windows
        k += 1


@dataclass
class _Packer:
    """Collects pieces, and lays a group out in sequences once it is large enough."""

    next_sequence: int
    pieces: list[tuple] = field(default_factory=list)
    waiting: int = 0
    rows: list[tuple] = field(default_factory=list)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total = len(ids) // 4
        at = 0
        while total - at >= SEQUENCE_IDS:
            self._place(self.next_sequence, 0, (doc_id, at, SEQUENCE_IDS, ids[at * 4 : (at + SEQUENCE_IDS) * 4], total))
            self.next_sequence += 1
            at += SEQUENCE_IDS
        while at < total:
            parts = -(-(total - at) // SHARED_IDS)
            length = -(-(total - at) // parts)
            self.pieces.append((doc_id, at, length, ids[at * 4 : (at + length) * 4], total))
            self.waiting += length
            at += length
        if self.waiting >= GROUP_WINDOWS * SEQUENCE_IDS:
            self.lay_out()

    def lay_out(self) -> None:
        for window in near_equal_windows([p[2] for p in self.pieces], SEQUENCE_IDS) if self.pieces else []:
            offset = 0
            for i in window:
                self._place(self.next_sequence, offset, self.pieces[i])
                offset += self.pieces[i][2]
            self.next_sequence += 1
        self.pieces, self.waiting = [], 0

    def _place(self, sequence: int, offset: int, piece: tuple) -> None:
        self.rows.append((*piece, sequence, offset))

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_ARROW = pa.schema(
    [(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in SCHEMA.split(", ")]
)


def pack(docs: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    """Every document's pieces, with the sequence and offset each one takes.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``ids`` holds a
    piece's ids as little-endian unsigned 32-bit integers, ``start`` the number of
    its document's ids before it. A null or empty text is one piece with the end id
    alone. Rows that repeat a doc_id, or have none, are packed one by one. An empty
    table gives no rows. Sequence ids are unique, with gaps between tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        end = end_id.to_bytes(4, "little")
        packer = _Packer(TaskContext.get().partitionId() << 33)
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                texts = part.column(1).to_pylist()
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    packer.add(doc_id, ids + end)
                if packer.rows:
                    yield _batch(packer.take())
        packer.lay_out()
        yield _batch(packer.take())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(_ARROW)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)
