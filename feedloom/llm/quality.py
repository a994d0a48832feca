"""Quality rules that reject junk texts, run as a cascade that stops at the first failed rule.

Rules differ in cost and in how much they reject. Both are measured on a sample, and
the rules then run in the order that rejects most for each second spent. The order
changes how long a text takes, never whether it is kept.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
WINDOW = 3

#: Rows on which rules are measured. Only their order depends on the sample.
SAMPLE_ROWS = 1000

_SYMBOLS = b"#*$%&|<>"
_LETTER = re.compile(r"[^\W\d_]")

FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Text:
    """One text with the figures that rules ask for, each worked out when first needed."""

    def __init__(self, content: bytes):
        self.content = content

    @cached_property
    def words(self) -> list[bytes]:
        return self.content.split()

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).decode("utf-8", "replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.content) - len(self.content.translate(None, _SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.content.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words within three-word windows that occur twice or more in the text."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        counts = Counter(windows)
        covered = np.zeros(len(words), bool)
        at = np.flatnonzero(np.fromiter((counts[w] > 1 for w in windows), bool, len(windows)))
        for k in range(WINDOW):
            covered[at + k] = True
        return int(covered.sum())

    @cached_property
    def n_wordlike(self) -> int:
        return sum(map(bool, map(_LETTER.search, self.content.decode("utf-8", "replace").split())))


#: Each rule tells whether a text fails it.
RULES: dict[str, Callable[[Text], bool]] = {
    "few_words": lambda t: len(t.words) < MIN_WORDS,
    "repeated_windows": lambda t: 100 * t.n_repeat_words > 50 * len(t.words),
    "symbols": lambda t: 10 * t.n_symbols > 3 * len(t.words),
    "word_length": lambda t: not 2 * len(t.words) <= t.word_chars <= 20 * len(t.words),
    "repeated_lines": lambda t: 100 * t.n_dup_lines > 50 * (t.content.count(b"\n") + 1),
    "few_letters": lambda t: 2 * t.n_wordlike < len(t.words),
}


def first_failure(text: Text, order: list[str]) -> str | None:
    return next((name for name in order if RULES[name](text)), None)


def rule_order(docs: DataFrame) -> list[str]:
    """All rules, those that reject most of a sample of ``docs(text)`` per second first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = [c or b"" for c in batch.column(0).to_pylist()]
            for name, fails in RULES.items():
                texts = list(map(Text, contents))
                began = time.perf_counter()
                rejected = sum(map(fails, texts))
                took = time.perf_counter() - began
                yield pa.record_batch(
                    [pa.array([name]), pa.array([rejected], pa.int64()), pa.array([took])],
                    names=["rule", "rejected", "seconds"],
                )

    sample = docs.select(F.col("text").cast("binary")).limit(SAMPLE_ROWS)
    measured = sample.mapInArrow(run, "rule string, rejected long, seconds double")
    totals = measured.groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("rate")).collect()
    rate = {r["rule"]: r["rate"] or 0.0 for r in totals}
    return sorted(RULES, key=lambda name: -rate.get(name, 0.0))


def failed_rule(text: Column, order: list[str]) -> Column:
    """The first rule in ``order`` that a text fails, or null if it passes all. A null text is empty."""

    def judge(contents: pa.Array) -> pa.Array:
        return pa.array([first_failure(Text(c or b""), order) for c in contents.to_pylist()], pa.string())

    return F.arrow_udf(judge, "string")(text.cast("binary"))


def figures_and_failure(text: Column, order: list[str]) -> Column:
    """A struct of a text's figures (long) and ``failed``, its first failed rule. A null text is empty."""

    def judge(contents: pa.Array) -> pa.Array:
        rows = []
        for content in contents.to_pylist():
            t = Text(content or b"")
            figures = (len(t.words), t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words)
            rows.append(dict(zip(FIGURES, figures)) | {"failed": first_failure(t, order)})
        return pa.array(rows, pa.struct([*((f, pa.int64()) for f in FIGURES), ("failed", pa.string())]))

    fields = ", ".join(f"{f}: long" for f in FIGURES)
    return F.arrow_udf(judge, f"struct<{fields}, failed: string>")(text.cast("binary"))


def reject_junk(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes every rule, with all their columns.

    Null and empty texts have too few words and go. Repeated rows are judged one by
    one, and an empty table stays empty.
    """
    return docs.where(failed_rule(F.col("text"), rule_order(docs)).isNull())
