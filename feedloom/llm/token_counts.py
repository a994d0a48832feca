"""Count tokens with a cache of counts that grows from run to run.

The cache is a Parquet folder of ``digest, tokenizer, n_tokens``. A text is looked up
by the SHA-256 of its content and of the tokenizer file; only texts that the cache
lacks are encoded, each distinct one once, and their counts are appended. A changed
tokenizer file has another digest, so its counts never mix with older ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.tokens import Vocabulary
from feedloom.sinks.datasets import path_exists

CACHE = "digest binary, tokenizer string, n_tokens long"


def content_digest(text: str) -> Column:
    """What a text is looked up by. Null and empty texts have the same content."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


def encode_misses(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the tokens of ``texts(digest, text)``, as rows of the cache."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in batches:
            counts: list[int] = []
            for at in range(0, len(batch), 1024):
                ids = encoder.encode(batch.column(1).slice(at, 1024).to_pylist())
                counts += [len(x) // 4 for x in ids]
            yield pa.record_batch(
                [batch.column(0), pa.array([vocabulary.version] * len(batch), pa.string()), pa.array(counts, pa.int64())],
                names=["digest", "tokenizer", "n_tokens"],
            )

    return texts.select("digest", "text").mapInArrow(run, CACHE)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, cache_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs(doc_id, text)``; other columns are ignored.

    A null text counts as empty, with no tokens. Rows with the same doc_id are
    counted one by one. Begin, end and padding tokens are not counted. An empty table
    gives no rows. Runs that overlap may both append a text's count; reading takes one.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", "text", content_digest("text").alias("digest"))
    misses = keyed.select("digest", "text")

    def cached() -> DataFrame:
        stored = spark.read.schema(CACHE).parquet(cache_path)
        own = stored.where(F.col("tokenizer") == vocabulary.version)
        return own.groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))

    if path_exists(spark, cache_path):
        misses = misses.join(cached(), "digest", "left_anti")
    distinct = misses.groupBy("digest").agg(F.first("text").alias("text"))
    encode_misses(distinct, vocabulary).write.mode("append").parquet(cache_path)
    sizes = keyed.select(
        "doc_id", "digest", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    return sizes.join(cached(), "digest").select("doc_id", "n_bytes", "n_tokens")
