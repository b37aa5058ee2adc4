"""Prepare a corpus of documents for training: filter, de-duplicate, redact, pack.

Each stage takes the session, the documents that the stage before it kept, and the folder
of tables. All but the last return the columns of ``documents``; the last returns the packed
pieces. ``run`` saves each stage's result as Parquet on shared storage before the next starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripclimate.llm import exact_dedup, line_frequency, packing, personal_data, simhash
from tripclimate.llm.subwords import vocabulary_path
from tripclimate.llm.tables import documents, save


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return line_frequency.keep_sound(spark, docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.keep_last(spark, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most two bits."""
    return simhash.keep_one_each(spark, docs, shingle_words=3, max_bits=2)


def personal_data_masked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data in their texts masked."""
    return personal_data.redact(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents as tokenised pieces, packed into sequences of at most 2048 tokens."""
    return packing.pack(spark, docs, vocabulary_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_duplicates),
    ("near dedup", near_duplicates),
    ("personal data", personal_data_masked),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the whole table of documents; returns the last stage's result."""
    result = documents(spark, root)
    for name, stage in STAGES:
        result = save(spark, stage(spark, result, root), name.replace(" ", "-"))
    return result
