"""The corpus operators applied to whole tables, one function of (spark, folder of tables) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import (
    exact_duplicates,
    fingerprints,
    licenses,
    mixing,
    near_duplicates,
    packing,
    phrases,
    quality,
    token_counts,
    token_files,
    toxicity,
    url_filter,
    whitening,
)
from feedloom.llm.rows import with_row_id
from feedloom.llm.tokens import default_vocabulary
from feedloom.session import fresh_dir, table_path

#: Texts with more tokens than this are marked as over the limit.
TOKEN_LIMIT = 1024

#: Texts that score this much or more are taken for toxic.
TOXIC_SCORE = 0.7

#: Ids that end a document in token files and in packed sequences.
FILE_END_ID = 0
SEQUENCE_END_ID = 1


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document, with the places of the short phrases that name a licence."""
    found = licenses.scan_licenses(_table(spark, root, "documents"))
    counted = F.filter("notices", lambda n: n["counted"])
    found = found.withColumn("counted", counted)
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    starts = F.transform("counted", lambda n: n["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("counted").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("counted").alias("base_labels"),
        labels("notices").alias("labels"),
        F.least(F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)), F.lit(1.0)).alias("score"),
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document. The cache starts empty, so that each distinct text is encoded once."""
    docs = _table(spark, root, "documents")
    counts = token_counts.count_tokens(docs, default_vocabulary(spark), fresh_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, site rule and verdict of every page's address."""
    return url_filter.filter_urls(_table(spark, root, "pages"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to entropy-coded files, and report on what the files give back."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), default_vocabulary(spark), FILE_END_ID, path)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix in training order holds of every document, and where in it the document first stands."""
    placed = mixing.training_places(mixing.mix(_table(spark, root, "documents")))
    return placed.select("doc_id", "size", "source_size", "target", "taken", "first_time", "first_place")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest are held out to judge it."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.learn(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score_texts(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Figures on every document and whether the quality rules keep it."""
    docs = _table(spark, root, "documents")
    judged = docs.select(
        "doc_id", quality.figures_and_failure(F.col("text"), quality.rule_order(docs)).alias("judged")
    ).select("doc_id", "judged.*")
    few = F.col("n_words") < quality.MIN_WORDS
    repeated = 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    return judged.select(
        "doc_id", *quality.FIGURES, (few | repeated).alias("base_failed"), F.col("failed").isNull().alias("kept")
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    pieces = packing.pack(_table(spark, root, "documents"), default_vocabulary(spark), SEQUENCE_END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """The row that stays for every document, the number of its copies and its text's SHA-256."""
    docs = with_row_id(_table(spark, root, "documents"), "row_id")
    digests = docs.select("row_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return (
        exact_duplicates.equal_texts(docs)
        .join(digests, "row_id")
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how like it is to an edited copy's and to the next document's."""
    return fingerprints.edited_copies(_table(spark, root, "documents"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.collocations(_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the principal components of all of them."""
    return whitening.whitened_components(_table(spark, root, "embeddings"))
