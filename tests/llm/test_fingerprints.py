"""Winnowing against a plain search of every window, and edited copies against Python strings."""

import hashlib

import numpy as np

from feedloom.llm import fingerprints as P
from feedloom.llm import queries as Q


def plain_marks(text: str) -> list[tuple[int, int]]:
    gram = min(P.GRAM, len(text))
    codes = np.array([ord(c) for c in text], np.uint64)
    hashes = [int(P.run_hashes(codes[i : i + gram], gram)[0]) for i in range(len(text) - gram + 1)] if text else []
    found = []
    for i in range(max(1, len(hashes) - P.WINDOW + 1) if hashes else 0):
        window = hashes[i : i + P.WINDOW]
        place = i + max(k for k, h in enumerate(window) if h == min(window))
        if (place, hashes[place]) not in found[-1:]:
            found.append((place, hashes[place]))
    return found


def test_marks_are_the_rightmost_minima_of_all_windows(documents, monkeypatch):
    monkeypatch.setattr(P, "BLOCK", 100)
    for row in documents:
        text = (row["text"] or "")[:3000]
        places, hashes = P.unpacked(P.packed(P.marks(text)))
        assert list(zip(places.tolist(), hashes.tolist())) == plain_marks(text)


def test_texts_with_a_long_stretch_in_common_share_a_mark():
    shared = "".join(chr(97 + i * i % 23) for i in range(P.GRAM + P.WINDOW - 1))
    a, b = P.marks("Über den Fluss " + shared + " and on"), P.marks(shared + "0123456789" * 9)
    assert P.likeness(a, b) > 0


def check_edits(rows: list, documents: list[dict]) -> None:
    order = sorted(documents, key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["text"] is not None, r["text"] or ""))
    texts = [r["text"] or "" for r in order]
    want = []
    for i, text in enumerate(texts):
        following, cut = texts[(i + 1) % len(texts)], len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        near = [P.likeness(P.marks(text), P.marks(other)) for other in (edited, following)]
        digest = hashlib.sha256(edited.encode()).hexdigest()
        want.append((order[i]["doc_id"], len(text), digest, P.packed(P.marks(text)), P.packed(P.marks(edited)), *near))
    key = lambda r: tuple((v is None, v if v is not None else 0) for v in r)
    assert sorted(map(tuple, rows), key=key) == sorted(want, key=key)


def test_edited_copies(spark, root, documents):
    rows = Q.document_fingerprints(spark, root).collect()
    check_edits(rows, documents)
    # Texts that do not resemble the next one anyway.
    apart = [r for r in rows if 200 < r["n_chars"] < 10_000 and r["near_next"] < 0.3]
    assert len(apart) > 20 and all(r["near_edited"] > 0.4 for r in apart)


def test_edited_copies_of_odd_tables(spark, save, no_rows, documents):
    assert Q.document_fingerprints(spark, no_rows).count() == 0
    for rows in (documents[:12] * 2 + [{**r, "doc_id": None} for r in documents[:12]], [{**r, "doc_id": None} for r in documents[:9]], documents[7:8]):
        check_edits(Q.document_fingerprints(spark, save(rows)).collect(), rows)


def test_fingerprint_texts(spark, root, documents):
    rows = {r["doc_id"]: r["fingerprint"] for r in P.fingerprint_texts(spark.read.parquet(f"{root}/documents.parquet")).collect()}
    assert rows == {r["doc_id"]: P.packed(P.marks(r["text"] or "")) for r in documents}
