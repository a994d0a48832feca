"""Score texts for toxicity with a lexicon learned from labels, misspellings included.

Words and word beginnings that toxic documents use far more often than others form the
lexicon, a trie. To find misspelled terms, the trie is walked together with a
Levenshtein automaton: a state is the set of trie nodes that a word's letters can lead
to with at most one edit. States and their moves are kept once worked out, so a word
costs one table lookup per letter, and most words leave the trie after a few.

A match counts less where its surroundings show a quotation. Logistic regression turns
a text's exact and misspelled matches into a score from 0 to 1.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the lexicon and the regression are fitted on, at most.
TRAINING_ROWS = 10_000

#: Terms of the lexicon, at most; the strongest stay.
LEXICON_TERMS = 5_000

#: Logarithm of how many times more often toxic documents must use a term.
LEAST_ODDS = 2.0

#: Lengths of word beginnings that may become terms.
STEMS = (4, 5, 6)

#: Shortest whole word that is also looked for misspelled.
MISSPELLED_LETTERS = 5

#: Words on either side of a match that are searched for signs of quotation, and what a quoted match counts.
CONTEXT_WORDS = 8
QUOTED_WEIGHT = 0.2

#: Words whose matches a process remembers before it starts afresh.
KNOWN_WORDS = 300_000

_WORD = re.compile(r"[^\W\d_]+")
_OPENED = re.compile(r"[\"“„«](?=\w)[^\"“”„«»\n]*$")
_CLOSED = re.compile(r"^[^\"“”„«»\n]*[\"“”»]")


def terms_of(text: str) -> set[str]:
    """The distinct words of a text, and their beginnings marked with ``*``."""
    words = set(_WORD.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


class Lexicon:
    """Finds the term that a word matches best, by the walk described above.

    ``terms`` maps each term to its weight; one that ends in ``*`` stands for every word that starts so.
    """

    def __init__(self, terms: dict[str, float]):
        self.children: list[dict[str, int]] = [{}]
        self.depth = [0]
        self.whole: dict[int, float] = {}
        self.stem: dict[int, float] = {}
        for term, weight in terms.items():
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][letter]
            (self.stem if term.endswith("*") else self.whole)[node] = weight
        self.moves: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._skipping({(0, 0)})
        self.known: dict[str, tuple[int, float] | None] = {}

    def _skipping(self, places: set[tuple[int, int]]) -> frozenset:
        """Add the places reached by leaving out one letter of a term."""
        return frozenset(places | {(c, 1) for node, edits in places if not edits for c in self.children[node].values()})

    def _move(self, state: frozenset, letter: str) -> frozenset:
        places = set()
        for node, edits in state:
            children = self.children[node]
            if letter in children:
                places.add((children[letter], edits))
            if not edits:
                places.add((node, 1))
                places.update((child, 1) for child in children.values())
        return self._skipping(places)

    def match(self, word: str) -> tuple[int, float] | None:
        """The edits (0 or 1) and weight of a word's best term, or None. A term without edits comes first."""
        if word in self.known:
            return self.known[word]
        if len(self.known) >= KNOWN_WORDS:
            self.known.clear()
        self.known[word] = found = self._walk(word)
        return found

    def _walk(self, word: str) -> tuple[int, float] | None:
        state, exact = self.start, []
        for letter in word:
            if (move := (state, letter)) not in self.moves:
                self.moves[move] = self._move(state, letter)
            state = self.moves[move]
            if not state:
                break
            exact += [self.stem[node] for node, edits in state if not edits and node in self.stem]
        exact += [self.whole[node] for node, edits in state if not edits and node in self.whole]
        if exact:
            return 0, max(exact)
        near = [self.whole[n] for n, _ in state if n in self.whole and self.depth[n] >= MISSPELLED_LETTERS]
        return (1, max(near)) if near else None


def quoted(text: str, start: int, end: int) -> bool:
    """Whether quotation marks open shortly before a match and close shortly after it."""
    before = text[max(0, start - 12 * CONTEXT_WORDS) : start].split(" ")[-CONTEXT_WORDS - 1 :]
    after = text[end : end + 12 * CONTEXT_WORDS].split(" ")[: CONTEXT_WORDS + 1]
    return bool(_OPENED.search(" ".join(before)) and _CLOSED.search(" ".join(after)))


def _logistic(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


@dataclass
class Model:
    """A lexicon with the regression that weighs its matches."""

    terms: dict[str, float]
    weights: np.ndarray = field(default_factory=lambda: PRIOR.copy())

    def __post_init__(self) -> None:
        self._lexicon: Lexicon | None = None

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "weights": self.weights, "_lexicon": None}

    def features(self, text: str) -> tuple[float, float]:
        """Logarithms of the summed weights of exact and of misspelled matches, each reduced where it is quoted."""
        if self._lexicon is None:
            self._lexicon = Lexicon(self.terms)
        match = self._lexicon.match
        lower = text.lower()
        if not any(map(match, set(_WORD.findall(lower)))):
            return 0.0, 0.0
        found = [0.0, 0.0]
        for word in _WORD.finditer(lower):
            if term := match(word.group()):
                edits, weight = term
                found[edits] += weight * (QUOTED_WEIGHT if quoted(lower, *word.span()) else 1.0)
        return math.log1p(found[0]), math.log1p(found[1])

    def score(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.weights[0] + features @ self.weights[1:])


#: Regression weights before any label is seen: offset, exact matches, misspelled ones.
PRIOR = np.array([-4.0, 4.0, 2.0])


def _features(model: Model, text: Column) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        rows = [model.features(t or "") for t in texts.to_pylist()]
        return pa.array([list(r) for r in rows], pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(text)


def fit_weights(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression held near ``PRIOR``, by Newton's method with steps that never make the fit worse."""
    x = np.hstack([np.ones((len(features), 1)), features])
    sign = 2 * toxic - 1

    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, -sign * (x @ weights)).sum() + ((weights - PRIOR) ** 2).sum() / 2

    weights = PRIOR.copy()
    for _ in range(50):
        p = _logistic(x @ weights)
        slope = x.T @ (p - toxic) + (weights - PRIOR)
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(3), slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
    return weights


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``, on ``TRAINING_ROWS`` labels at most.

    Labels are drawn by a hash of doc_id. Null labels and null texts are left out. With
    no usable labels the lexicon is empty and every text scores low.
    """
    drawn = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("int"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(TRAINING_ROWS)
    )
    # The join keeps few documents; written once, they serve both passes.
    sample = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(drawn), "doc_id").checkpoint()
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return Model({})

    def distinct_terms(texts: pa.Array) -> pa.Array:
        return pa.array([list(terms_of(t)) for t in texts.to_pylist()], pa.list_(pa.string()))

    counts = (
        sample.select("toxic", F.explode(F.arrow_udf(distinct_terms, "array<string>")("text")).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .where("n > 1")
        .checkpoint()
    )
    share = toxic / total
    clean = F.col("n") - F.col("toxic")
    part = lambda k, expected: F.when(k > 0, k * F.log(k / (F.col("n") * expected))).otherwise(0.0)
    # How unlikely a term's split between toxic and other documents would be by chance.
    strength = part(F.col("toxic"), share) + part(clean, 1 - share)
    strong = (
        counts.withColumn("odds", F.log((F.col("toxic") + 0.5) / (clean + 0.5) * ((1 - share) / share)))
        .where((F.col("odds") > LEAST_ODDS) & (strength > math.log(counts.count() + 1)))
        .orderBy(strength.desc(), "term")
        .limit(LEXICON_TERMS)
        .collect()
    )
    model = Model({r["term"]: r["odds"] for r in strong})
    rows = sample.select("toxic", _features(model, F.col("text")).alias("features")).collect()
    model.weights = fit_weights(np.array([r["features"] for r in rows]), np.array([r["toxic"] for r in rows]))
    return model


def score_texts(model: Model, text: Column) -> Column:
    """Each text's toxicity from 0 to 1. Null and empty texts score as ones without matches."""

    def run(texts: pa.Array) -> pa.Array:
        features = np.array([model.features(t or "") for t in texts.to_pylist()]).reshape(-1, 2)
        return pa.array(model.score(features))

    return F.arrow_udf(run, "double")(text)
