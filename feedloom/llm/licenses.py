"""Find licence notices in texts by the places of their rarest words.

Every notice is a short run of words. An index lists, for the rarest words of each
notice, the places they take in it. A text is searched for those words only: each one
found says where in the text a notice would have to start. Words of the notice that do
stand in their places there count for it, rarer ones more, and the notice's key phrases
must all be complete. How rare a word is comes from the documents themselves.

All of this is one projection over each text, made of Spark's own functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rarest words of a notice that are looked up.
RARE_WORDS = 2

#: Weighted share of a notice's words that must stand in their places.
LEAST_SHARE = 0.8

_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A notice's words in lower case, and those runs of them that may not differ."""

    label: str
    text: str
    key_phrases: tuple[str, ...]
    #: Whether the places of this notice are counted.
    counted: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


def _phrase(label: str, text: str, counted: bool = False) -> Notice:
    return Notice(label, text, (text,), counted)


#: Short phrases that name a licence, whose places are counted, then the opening words of common licences.
NOTICES = (
    _phrase("mit", "under the mit license", counted=True),
    _phrase("apache-2", "apache license version 2", counted=True),
    _phrase("cc-by-nc", "cc by nc", counted=True),
    _phrase("gpl", "gnu general public license"),
    _phrase("lgpl", "gnu lesser general public license"),
    _phrase("agpl", "gnu affero general public license"),
    _phrase("mpl-2", "mozilla public license v 2"),
    _phrase("mpl-2", "mozilla public license version 2"),
    _phrase("cc-by-sa", "cc by sa"),
    _phrase("cc0", "cc0 1 0 universal"),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction",
        ("permission is hereby granted free of charge", "to deal in the software without restriction"),
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that"
        " the following conditions are met",
        ("redistribution and use in source and binary forms", "conditions are met"),
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
        " granted provided that the above copyright notice",
        ("distribute this software for any purpose with or without fee",),
    ),
    Notice(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ("free and unencumbered software",),
    ),
)


def text_words(text: Column) -> Column:
    """The words of a text, runs of digits, letters A-Z in lower case and characters beyond ASCII; null has none."""
    # Two letters beyond ASCII have lower-case forms within it; their look-alikes do not.
    kept = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    return F.array_remove(F.split(F.lower(kept), _BREAKS), "")


def word_rarity(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> dict[str, float]:
    """Inverse document frequency of every word of the notices, counted over all of ``docs(text)``.

    It is 0 for a word that no text has: looking it up finds nothing, and its absence tells nothing.
    """
    vocabulary = sorted({w for n in notices for w in n.words})
    found = docs.select(F.explode(F.array_intersect(text_words(F.col("text")), F.lit(vocabulary))).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    total = docs.count()
    return {w: math.log((total + 1) / (counts[w] + 0.5)) if w in counts else 0.0 for w in vocabulary}


def _place(words: list[str], phrase: list[str]) -> int:
    return next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)


def _catalogue(notices: tuple[Notice, ...], rarity: dict[str, float]) -> Column:
    """The notices as one constant array. A word's weight is its share in its notice's rarity."""
    rows = []
    for n in notices:
        whole = sum(rarity[w] for w in n.words) or 1.0
        words = [F.struct(F.lit(w).alias("word"), F.lit(rarity[w] / whole).alias("weight")) for w in n.words]
        phrases = [
            F.struct(F.lit(_place(n.words, p.split())).alias("at"), F.lit(p.split()).alias("words"))
            for p in n.key_phrases
        ]
        rows.append(
            F.struct(
                F.lit(n.label).alias("label"),
                F.lit(n.counted).alias("counted"),
                F.array(*words).alias("words"),
                F.array(*phrases).alias("phrases"),
            )
        )
    return F.array(*rows)


def _postings(notices: tuple[Notice, ...], rarity: dict[str, float]) -> dict[str, list[Column]]:
    """For each word that is looked up, the notices it is rare in and its places there."""
    postings: dict[str, list[Column]] = {}
    for number, n in enumerate(notices):
        for word in sorted(set(n.words), key=lambda w: (-rarity[w], w))[:RARE_WORDS]:
            places = [F.struct(F.lit(number).alias("notice"), F.lit(i).alias("at")) for i, w in enumerate(n.words) if w == word]
            postings.setdefault(word, []).extend(places)
    return postings


def possible_starts(words: Column, notices: tuple[Notice, ...], rarity: dict[str, float]) -> Column:
    """Where notices would have to start for their rare words to stand in place, as ``array<struct<notice, start>>``."""
    postings = _postings(notices, rarity)
    looked_up = sorted(postings)
    index = F.create_map(*[c for w in looked_up for c in (F.lit(w), F.array(*postings[w]))])
    numbered = F.transform(words, lambda word, i: F.struct(word.alias("word"), i.alias("i")))
    hits = F.filter(numbered, lambda hit: hit["word"].isin(looked_up))
    starts = F.flatten(
        F.transform(
            hits,
            lambda hit: F.transform(
                F.element_at(index, hit["word"]),
                lambda p: F.struct(p["notice"].alias("notice"), (hit["i"] - p["at"]).alias("start")),
            ),
        )
    )
    any_hit = F.arrays_overlap(words, F.lit(looked_up))
    return F.when(any_hit, F.filter(F.array_distinct(starts), lambda s: s["start"] >= 0))


def confirmed(words: Column, starts: Column, notices: tuple[Notice, ...], rarity: dict[str, float]) -> Column:
    """Those notices that stand at their possible starts, as ``array<struct<label, counted, start, share>>``."""
    catalogue = _catalogue(notices, rarity)

    def compare(s: Column) -> Column:
        notice = F.get(catalogue, s["notice"])
        here = F.slice(words, s["start"] + 1, F.size(notice["words"]))
        weights = F.zip_with(here, notice["words"], lambda w, n: F.when(w == n["word"], n["weight"]).otherwise(0.0))
        complete = F.forall(
            notice["phrases"],
            lambda p: F.slice(words, s["start"] + p["at"] + 1, F.size(p["words"])) == p["words"],
        )
        return F.struct(
            notice["label"].alias("label"),
            notice["counted"].alias("counted"),
            s["start"].cast("long").alias("start"),
            F.when(complete, F.aggregate(weights, F.lit(0.0), lambda total, w: total + F.coalesce(w, F.lit(0.0))))
            .otherwise(0.0)
            .alias("share"),
        )

    return F.filter(F.transform(starts, compare), lambda found: found["share"] >= LEAST_SHARE)


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``doc_id, n_words, notices`` for every row of ``docs(doc_id, text)``; other columns are ignored.

    ``notices`` lists each notice found with its ``label``, whether it is ``counted``,
    its ``start`` in words from 0 and the weighted ``share`` of its words in place. It
    is empty where none is found, as in null and empty texts. Repeated rows are scanned
    one by one, and an empty table gives no rows.
    """
    rarity = word_rarity(docs, notices)
    words = docs.select("doc_id", text_words(F.col("text")).alias("words"))
    starts = words.select("doc_id", "words", possible_starts(F.col("words"), notices, rarity).alias("starts"))
    found = confirmed(F.col("words"), F.col("starts"), notices, rarity)
    return starts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.coalesce(found, F.array()).alias("notices"),
    )
