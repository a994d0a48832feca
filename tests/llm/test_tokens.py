"""Token counts, token files and packed sequences against the tokenizers library."""

import os
import random
import weakref
import zlib
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedloom.llm import queries as Q
from feedloom.llm import token_counts, token_files, tokens
from feedloom.llm.packing import near_equal_windows
from feedloom.llm.tokens import Encoder, default_vocabulary


@pytest.fixture(scope="module")
def ids(documents):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {r["doc_id"]: model.encode(r["text"] or "", add_special_tokens=False).ids for r in documents}


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_counts(spark, root, documents, ids):
    got = {r["doc_id"]: r for r in Q.document_token_counts(spark, root).collect()}
    assert len(got) == len(documents)
    for row in documents:
        n = len(ids[row["doc_id"]])
        want = (row["doc_id"], len((row["text"] or "").encode()), n, n > 1024)
        assert tuple(got[row["doc_id"]])[:4] == want


@pytest.fixture
def encoder(spark):
    vocabulary = default_vocabulary(spark)
    return Encoder(vocabulary.name, vocabulary.content.value)


def test_spare_memory_is_given_back(encoder, monkeypatch):
    pool, released = Mock(), []
    pool.release_unused.side_effect = lambda: released.append(len(encoder.known))
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    encoder.encode(["some words to encode"])
    assert released == [len(encoder.known)] and encoder.known


def test_pieces_join_up_to_the_ids_of_whole_texts(encoder):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(1)
    # Texts made up for the test, with every kind of white space beside words and marks.
    parts = ["The", "word", "'s", "7", "\u00e9", ".", ",", " ", " ", "\n", "\n", "\r\n", "\t", "\u3000", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(5000)]
    assert encoder.encode(texts) == [packed(model.encode(t, add_special_tokens=False).ids) for t in texts]


def test_known_words_are_not_encoded_again_beside_line_ends_and_marks(encoder):
    encoder.encode(["x some words here", "x\nsome\nwords\nhere"])
    batch, passed = encoder.batch, []
    encoder.batch = lambda texts: passed.extend(texts) or batch(texts)
    encoder.encode(["x some.\nwords here,\nsome words;\nhere"])
    assert not any(word in text for text in passed for word in ("some", "words", "here"))


def test_only_pieces_with_other_characters_than_letters_get_a_closer_look(encoder, monkeypatch):
    looked_at, look = [], tokens._in_run
    monkeypatch.setattr(tokens, "_in_run", lambda piece: looked_at.append(piece) or look(piece))
    encoder.encode(["The plain wörds, 7 of them\tend here"])
    assert sorted(looked_at) == ["7", "them\tend", "wörds,"]


def test_an_encoder_that_is_not_kept_ends_with_its_task(spark):
    vocabulary = default_vocabulary(spark, keep=False)
    encoder = vocabulary.encoder()
    assert encoder.encode(["some words"]) == default_vocabulary(spark).encoder().encode(["some words"])
    left = weakref.ref(encoder)
    del encoder
    assert left() is None


def test_later_runs_encode_only_new_texts(spark, root, tmp_path):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    vocabulary, cache = default_vocabulary(spark), str(tmp_path / "cache")
    first = token_counts.count_tokens(docs.where("doc_id < 100"), vocabulary, cache).count()
    stored = spark.read.parquet(cache).count()
    token_counts.count_tokens(docs.where("doc_id < 100"), vocabulary, cache)
    assert first == 33 and spark.read.parquet(cache).count() == stored
    assert token_counts.count_tokens(docs, vocabulary, cache).count() == docs.count()
    texts = docs.selectExpr("coalesce(text, '') AS text").distinct().count()
    assert spark.read.parquet(cache).count() == texts


def test_files_give_back_all_ids_in_order(spark, root, documents, ids):
    got = {r["doc_id"]: r for r in Q.document_token_files(spark, root).collect()}
    start = 0
    for doc_id in sorted(ids):
        own = [*ids[doc_id], Q.FILE_END_ID]
        assert tuple(got.pop(doc_id))[:4] == (doc_id, start, len(own), zlib.crc32(packed(own)))
        start += len(own)
    assert not got


@pytest.mark.parametrize("n", [1, 2, 1023, 1025, token_files.BLOCK_IDS + 1])
def test_coding_round_trip_and_damage(n):
    rng = np.random.default_rng(n)
    own = (rng.pareto(1, n) * 3).clip(0, 50_000).astype("<u4")
    segment = token_files.encode_segment(own)
    assert (token_files.decode_segment(segment) == own).all()
    segment["blocks"][0]["crc32"] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_segment(segment)


def test_packed_sequences(spark, root, documents, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in Q.packed_documents(spark, root).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(ids)
    for doc_id, own in ids.items():
        whole, at = packed([*own, Q.SEQUENCE_END_ID]), 0
        for r in sorted(pieces[doc_id], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(whole) // 4)
            assert r["ids_crc32"] == zlib.crc32(whole[4 * at : 4 * (at + r["length"])])
            at += r["length"]
        assert 4 * at == len(whole)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_windows_are_nearly_equal():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 513, 900).tolist()
    windows = near_equal_windows(sizes, 2048)
    loads = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(900))
    assert max(loads) <= 2048 and max(loads) - min(loads) <= 20 and len(windows) <= -(-sum(sizes) // 2048) + 1
    assert len(near_equal_windows([2000, 2000, 2000], 2048)) == 3


def test_tables_without_rows_and_repeated_rows(spark, no_rows, repeated):
    for query in (Q.document_token_counts, Q.document_token_files):
        assert query(spark, no_rows).count() == 0
        assert query(spark, repeated).count() == 36
    assert Q.packed_documents(spark, no_rows).count() == 0
    assert Q.packed_documents(spark, repeated).where("start = 0").count() == 36
