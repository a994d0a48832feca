"""Words and word-window hashes of whole Arrow batches of texts, computed with numpy.

A word is a run of characters other than space and the control characters tab to
carriage return. Letters A-Z hash like a-z, so comparisons ignore ASCII case.
Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked through in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_ODD = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_ODD, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_POWERS: list[np.ndarray] = []


def powers(n: int) -> list[np.ndarray]:
    """The first powers of the hash's factor and of its inverse, ``n`` at least."""
    if not _POWERS or len(_POWERS[0]) < n:
        up, down = np.full(max(SLICE_BYTES + 1, n), _ODD, np.uint64), np.full(max(SLICE_BYTES + 1, n), _INVERSE, np.uint64)
        up[0] = down[0] = 1
        _POWERS[:] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _POWERS


@dataclass
class Texts:
    """A slice of texts as one byte array. Text ``i`` is ``data[edges[i]:edges[i + 1]]``."""

    first: int
    data: np.ndarray
    edges: np.ndarray

    def __len__(self) -> int:
        return len(self.edges) - 1


@dataclass
class Words:
    """All words of a slice. The words of text ``i`` have numbers ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a column of texts into slices of about ``size`` bytes; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + size, "right")) - 1)
        yield Texts(at, whole[edges[at] : edges[to]], edges[at : to + 1] - edges[at])
        at = to


def find_words(texts: Texts, breaks: np.ndarray = _SPACE) -> Words:
    """The runs of bytes that ``breaks``, one boolean for each byte value, does not name."""
    inside = ~breaks[texts.data]
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    cuts = texts.edges[1:-1]
    before[cuts[cuts < len(inside)]] = False
    after[cuts[cuts > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, texts.edges))


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    """One hash for each word, from differences of a running polynomial over the bytes."""
    up, down = powers(len(texts.data) + 1)
    running = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum(_CODES[texts.data] * up[: len(texts.data)], out=running[1:])
    return mix((running[words.ends] - running[words.starts]) * down[words.starts])


def window_hashes(hashes: np.ndarray, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within one text, and the number of each run's first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_ODD) + hashes[k : k + n]
    counts = np.diff(words.first)
    room = np.repeat(words.first[1:], counts)[:n] - np.arange(n)
    at = np.flatnonzero(room >= width)
    return mix(total[at]), at


def whole_hash(hashes: np.ndarray) -> np.ndarray:
    """One hash for a whole (short) sequence of words, apart from those of full windows."""
    total = np.uint64(len(hashes) + 1)
    with np.errstate(over="ignore"):
        for h in hashes:
            total = total * np.uint64(_INVERSE) + h
    return mix(np.array([total], np.uint64))
