"""Turn a table of raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the one before it
kept; all but the last return documents with the same columns. Every step's result is
written to the shared work folder before the next one reads it, so a lost executor or
a stopped run costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm import exact_duplicates, mixing, near_duplicates, packing, quality
from feedloom.llm.queries import SEQUENCE_END_ID
from feedloom.llm.steps import step_settings
from feedloom.llm.tokens import default_vocabulary
from feedloom.session import fresh_dir, table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail a quality rule."""
    return quality.reject_junk(docs)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out all but one document of each text."""
    return exact_duplicates.drop_copies(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out all but one document of each group of near duplicates."""
    return near_duplicates.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its weight, in training order."""
    return mixing.in_training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and lay them out in sequences of one length.

    Encoders end with their tasks, as other steps need the memory of the same processes.
    """
    return packing.pack(docs, default_vocabulary(spark, keep=False), SEQUENCE_END_ID)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_similar_texts),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    work = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    with step_settings(spark):
        for number, (_, stage) in enumerate(STAGES):
            path = f"{work}/{number}"
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
