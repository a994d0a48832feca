"""Find the phrases of two to four words that occur together more often than their parts suggest.

Most runs of words are rare, and only frequent ones matter. So runs are first counted by
fingerprints of 64 bits: a running polynomial over the hashes of a text's words gives
the fingerprint of any run as a difference of two of its values. Runs of three and four
words are counted only where all pairs of neighbours in them are frequent.

A last reading of the texts writes out the runs whose fingerprint is frequent. Each task
holds, for every fingerprint, a pointer to one place where it occurs, compares all other
places with the text there, and sends the phrase with its count. What is counted in the
end are therefore texts: fingerprints that agree by chance cost a little time and never
change a number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm import words as W
from feedloom.llm.rows import FILTER_BITS, bit_table, has_bit
from feedloom.llm.steps import step_settings
from feedloom.session import fresh_dir

#: Most words of a phrase, and how often one has to occur.
LONGEST = 4
LEAST = 30

#: A phrase is dropped for a longer one around it that occurs at least this often, in percent of it.
COVERED = 80

#: Phrases reported for each language.
TOP = 2000

#: A phrase that occurs only as a whole has this score.
FULL_SCORE = 1_000_000

NO_LANGUAGE = "und"

#: Texts are worked through in slices of this many bytes, fingerprints counted in lots of this many.
SLICE_BYTES = 1 << 20
LOT = 1 << 21


def _byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Bytes that end a piece of text, over which no phrase reaches, and those that part words.
_ENDS = _byte_set(b".,;:!?\n\v\f\r")
_BREAKS = _ENDS | _byte_set(b" \t")

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Run:
    """The words of some texts in order, with what tells which of them are neighbours.

    ``language`` holds a hash of each word's language, ``piece`` a number that changes
    wherever a piece of text ends.
    """

    data: np.ndarray
    words: W.Words
    hashes: np.ndarray
    language: np.ndarray
    row: np.ndarray
    piece: np.ndarray

    def fingerprints(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word, the fingerprint of the ``n`` words from there on, and whether they are in one piece."""
        count = max(0, len(self.hashes) - n + 1)
        up, down = W.powers(len(self.hashes) + 1)
        running = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * up[: len(self.hashes)], out=running[1:])
        sums = (running[n:] - running[:count]) * down[:count] if count else running[:0]
        return W.mix(sums + self.language[:count] * np.uint64(2 * n + 1)), self.piece[n - 1 :][:count] == self.piece[:count]

    def frequent(self, n: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``n`` words start whose bit in ``table`` is set, and their fingerprints."""
        prints, whole = self.fingerprints(n)
        at = np.flatnonzero(whole & _in_table(table, prints))
        return at, prints[at]

    def strings(self, numbers: np.ndarray) -> pa.Array:
        """The words with these numbers, in lower case."""
        starts = self.words.starts[numbers]
        edges = np.concatenate([[0], np.cumsum(self.words.ends[numbers] - starts)])
        content = self.data[np.arange(edges[-1]) + np.repeat(starts - edges[:-1], np.diff(edges))]
        return pa.Array.from_buffers(pa.large_binary(), len(numbers), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(content)])

    def word_ids(self) -> np.ndarray:
        """A number for each word, the same for equal words only, whatever their hashes."""
        _, first, ids = np.unique(self.hashes, return_index=True, return_inverse=True)
        every = np.arange(len(ids))
        differs = np.flatnonzero(~np.asarray(pc.equal(self.strings(every), self.strings(first[ids]))))
        if len(differs):
            ids[differs] = len(first) + np.asarray(self.strings(differs).dictionary_encode().indices)
        return ids


def _in_table(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    return has_bit(table, (prints & np.uint64(FILTER_BITS - 1)).astype(np.int64))


def _runs(batch: pa.RecordBatch) -> Iterator[Run]:
    """The words of a batch with ``text`` and the hash of its language as its first columns."""
    languages = np.asarray(batch.column(1)).view(np.uint64)
    for texts in W.slices(batch.column(0), SLICE_BYTES):
        words = W.find_words(texts, _BREAKS)
        row = np.repeat(np.arange(len(texts)), np.diff(words.first))
        ends = np.cumsum(_ENDS[texts.data])
        yield Run(
            _LOWER[texts.data],
            words,
            W.word_hashes(texts, words),
            languages[texts.first + row],
            texts.first + row,
            ends[words.starts] + row,
        )


def _frequent_prints(docs: DataFrame, lengths: tuple[int, ...], pairs: np.ndarray | None = None) -> np.ndarray:
    """A bit table of the fingerprints of phrases that occur ``LEAST`` times or more.

    With ``pairs``, the table for two words, only phrases count whose neighbouring words are all in it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            prints, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.record_batch([pa.array(prints.view(np.int64)), pa.array(n)], names=["hash", "n"])

        waiting: list[np.ndarray] = []
        for batch in batches:
            for words in _runs(batch):
                near = None
                if shared.value is not None:
                    near, whole = words.fingerprints(2)
                    near = whole & _in_table(shared.value, near)
                for n in lengths:
                    prints, whole = words.fingerprints(n)
                    for k in range(n - 1 if near is not None else 0):
                        whole = whole & near[k : k + len(whole)]
                    waiting.append(prints[whole])
                if sum(map(len, waiting)) >= LOT:
                    yield counted()
                    waiting = []
        if waiting:
            yield counted()

    counts = docs.select("text", "language").mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return bit_table(counts.where(F.col("n") >= LEAST).select("hash"))


def phrase_counts(docs: DataFrame) -> DataFrame:
    """``lang, phrase, n_words, n`` of every frequent word and phrase of ``docs(lang, text)``.

    ``n`` counts all places where the words stand next to each other in one piece of
    text. A row without a phrase has the number of all words of its language.
    """
    lang = F.coalesce("lang", F.lit(NO_LANGUAGE))
    docs = docs.select(F.col("text").cast("binary"), F.xxhash64(lang).alias("language"), lang.alias("lang"))
    table = _frequent_prints(docs, (1, 2))
    table |= _frequent_prints(docs, tuple(range(3, LONGEST + 1)), table)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(of_rows: np.ndarray, phrases: pa.Array, n_words: int, n: np.ndarray) -> pa.RecordBatch:
            columns = [batch.column(2).take(pa.array(of_rows)), phrases.cast(pa.string()), pa.array(np.full(len(n), n_words, np.int32)), pa.array(n)]
            return pa.record_batch(columns, names=["lang", "phrase", "n_words", "n"])

        for batch in batches:
            for words in _runs(batch):
                of_rows, n = np.unique(words.row, return_counts=True)
                yield rows(of_rows, pa.array([""] * len(n), pa.string()), 0, n)
                ids = words.word_ids()
                for length in range(1, LONGEST + 1):
                    at, prints = words.frequent(length, shared.value)
                    _, first, group, n = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
                    pointer = at[first]
                    same = words.language[at] == words.language[pointer[group]]
                    for k in range(length):
                        same &= ids[at + k] == ids[pointer[group] + k]
                    if not same.all():
                        # Other texts with the fingerprint of the first are sent one by one.
                        n = np.concatenate([np.bincount(group[same], minlength=len(n)), np.ones((~same).sum(), np.int64)])
                        pointer = np.concatenate([pointer, at[~same]])
                    parts = [words.strings(pointer + k) for k in range(length)]
                    yield rows(words.row[pointer], pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())), length, n)

    counts = docs.mapInArrow(run, "lang string, phrase string, n_words int, n long")
    return counts.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where((F.col("n_words") == 0) | (F.col("n") >= LEAST))


def cut_score(whole: Column, left: Column, right: Column) -> Column:
    """``2 * whole / (left + right)`` in parts of ``FULL_SCORE``, rounded down. Its products may pass 64 bits."""
    exact = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", exact(whole) * F.lit(2 * FULL_SCORE).cast("decimal(7,0)"), exact(left) + exact(right))


def collocations(docs: DataFrame) -> DataFrame:
    """The ``TOP`` phrases of each language of ``docs(lang, text)``; other columns are ignored.

    Returns ``lang, rank, phrase, a, l, r, n, score``. Cutting a phrase in two, ``a`` is
    how often it occurs, ``l`` and ``r`` how often its parts do, and the score says how
    seldom a part occurs without the other. The cut with the lowest score counts, the
    first of several. ``n`` is the number of the language's words. A phrase that mostly
    occurs inside a longer one is left out.

    Letters A-Z count as lower case. A null lang is ``und``, a null text is empty, texts
    of any length are read to their ends, repeated rows count each time, and a table
    without frequent phrases gives no rows.
    """
    path = fresh_dir(docs.sparkSession, "phrases")
    with step_settings(docs.sparkSession):
        phrase_counts(docs).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    words = F.split("phrase", " ")
    candidates = counts.where("n_words > 1").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("right")
    )
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    weakest = F.min(F.struct(cut_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = [(i, j - i) for i, j in combinations(range(1, LONGEST + 2), 2) if 1 < j - i < LONGEST]
    inside = F.array(*(F.when((F.size("words") >= i + n - 1) & (F.size("words") > n), joined(i, n)) for i, n in inner))
    around = (
        candidates.where(F.size("words") > 2)
        .select("lang", F.explode(F.array_compact(inside)).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < COVERED * F.col("a"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("n_words = 0").select("lang", "n")
    return (
        kept.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= TOP)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )
