"""Licences, quality figures, web addresses and toxicity against plain Python."""

import re
from collections import Counter

from feedloom.llm import queries as Q
from feedloom.llm import quality, url_filter

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_licenses(spark, root, documents):
    got = {r["doc_id"]: r for r in Q.document_licenses(spark, root).collect()}
    assert len(got) == len(documents)
    for row in documents:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(row["text"] or ""))
        hits = [
            (i, label)
            for phrase, label in PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        r = got[row["doc_id"]]
        starts = [i for i, _ in hits]
        assert (r["n_words"], r["n_base"]) == (len(words), len(hits))
        assert (r["first_word"], r["last_word"]) == ((min(starts), max(starts)) if hits else (None, None))
        assert r["base_labels"] == ",".join(sorted({x for _, x in hits}))
        assert {x for _, x in hits} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_long_notice_with_changed_words(spark, save):
    text = (
        "Copyright 2020. Permission is hereby granted, free of charge, to any person getting a copy of this software "
        "and associated documentation files (the Software), to deal in the Software without restriction"
    )
    broken = text.replace("free of charge", "for a charge")
    root = save([{"doc_id": i, "text": t, "source": None} for i, t in enumerate([text, broken])])
    assert [r["labels"] for r in Q.document_licenses(spark, root).orderBy("doc_id").collect()] == ["mit", ""]


def test_quality_figures(spark, root, documents):
    got = {r["doc_id"]: r for r in Q.document_quality(spark, root).collect()}
    assert len(got) == len(documents)
    for row in documents:
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want = (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        r = got[row["doc_id"]]
        assert tuple(r[c] for c in (*quality.FIGURES, "base_failed")) == want, row["doc_id"]
        assert not (failed and r["kept"])


def test_order_of_rules_never_changes_the_verdict(documents):
    orders = [list(quality.RULES), list(quality.RULES)[::-1]]
    for row in documents:
        text = (row["text"] or "").encode()
        assert len({quality.first_failure(quality.Text(text), o) is None for o in orders}) == 1


#: Made-up addresses with their host, path, rule and verdict.
ADDRESSES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("http://A.Example.NET/en/x?q=1", "a.example.net", "/en/x", "example.net/en/", "allow"),
    ("http://example.net/de/", "example.net", "/de/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://badexample.com/de/", "badexample.com", "/de/", None, "allow"),
    ("http://www.example.com/de/a#b", "www.example.com", "/de/a", "example.com/de/", "block"),
    ("https://x.org/fr/casino", "x.org", "/fr/casino", "org/fr/", "allow"),
    ("https://casino.io/", "casino.io", "/", None, "block"),
    ("https://casinos.io/essex", "casinos.io", "/essex", None, "allow"),
    ("https://a.io/free-maps", "a.io", "/free-maps", None, "allow"),
    ("https://a.io/free/free", "a.io", "/free/free", None, "allow"),
    ("https://a.io/free-bonus", "a.io", "/free-bonus", None, "block"),
    ("x://h\n/p\nq?r", "h\n", "/p\nq", None, "allow"),
]


def test_addresses(spark):
    pages = spark.createDataFrame(
        [(i, a[0], "x", "y") for i, a in enumerate(ADDRESSES)], "page_id long, url string, host string, rule string"
    )
    got = url_filter.filter_urls(pages).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [a[1:] for a in ADDRESSES]
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_toxicity_on_held_out_labels(spark, save):
    """Made-up insults, also misspelled and quoted, in one text of four."""
    rows, labels = [], []
    for i in range(600):
        toxic = int(i % 4 == 0)
        insult = ("grobnik", "grobnick", "vlapterd")[i // 4 % 3] if toxic else "neighbour"
        rows.append({"doc_id": i, "text": f"the {'red blue old new'.split()[i % 4 - i // 8 % 4]} house {i} and that {insult} over there", "source": None})
        labels.append((i, toxic))
    rows += [{"doc_id": 1000, "text": None, "source": None}, {"doc_id": 1001, "text": "", "source": None}]
    labels += [(1000, None), (5000, 1)]
    root = save(rows, labels=spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = Q.document_toxicity(spark, root).toPandas()
    assert len(got) == len(rows) and got.score.between(0, 1).all()
    known = dict(labels)
    held = got[got.held_out & (got.doc_id < 1000)]
    assert len(held) > 100 and (held.predicted == held.doc_id.map(known)).mean() > 0.97


def test_tables_without_rows_and_repeated_rows(spark, no_rows, repeated):
    for query in (Q.document_licenses, Q.document_quality):
        assert query(spark, no_rows).count() == 0
        assert query(spark, repeated).count() == 36
