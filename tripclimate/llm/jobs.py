"""Corpus jobs: each applies one operator to a whole table and returns one row per item.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclimate.llm import (
    byte_pairs, exact_dedup, lexical_search, license_scan, line_frequency, main_text, packing, perplexity,
    personal_data, prefix_trie, simhash, subword_lattice, toxicity,
)
from tripclimate.llm.subwords import vocabulary_path
from tripclimate.llm.tables import checkpoint, documents


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Per document: word, symbol and repetition figures, and whether it is worth keeping."""
    judged = line_frequency.judge(spark, documents(spark, root))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_common_chars")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the id that stays of its group of equal texts, and the group's size."""
    matches, _, _ = exact_dedup.match_copies(spark, documents(spark, root))
    return matches.select(F.col("id").alias("doc_id"), F.col("stays.id").alias("keep_id"),
                          F.col("n").alias("group_size"),
                          (F.col("locator") == F.col("stays.locator")).alias("kept"),
                          F.col("digest").alias("text_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the least id of its group of near-duplicates."""
    grouped = checkpoint(spark, simhash.near_duplicates(spark, documents(spark, root), ["doc_id"]))
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "root").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where."""
    found = personal_data.with_spans(documents(spark, root), ["doc_id"])
    kinds = personal_data.PATTERN_KINDS

    def of(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *map(of, kinds + personal_data.MODEL_KINDS),
                        F.sha2(personal_data.listed(base), 256).alias("base_sha256"),
                        personal_data.listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document: a digest of its ids, and its place in sequences of at most 2048 tokens."""
    packed = packing.pack(spark, documents(spark, root), vocabulary_path("byte_bpe_50k.tiktoken"), digest=True)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the probability that it is toxic; a quarter of the ids is never learned from."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.scores(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text decoded from them."""
    return byte_pairs.round_trip(documents(spark, root), vocabulary_path("byte_bpe_multi_50k.tiktoken"), ["doc_id"])


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Per document: places that name a license, and the labels of all licenses found."""
    found = license_scan.scan(spark, documents(spark, root))
    named, starts = F.transform("places", lambda p: p["label"]), F.transform("places", lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.col("matched"))), ",").alias("labels"), "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per web page: its main text and the text's length."""
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet")
    return main_text.main_texts(pages, ["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its perplexity under a model of trusted text, and whether it is kept."""
    return perplexity.judge(spark, documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per benchmark item: the 50 documents that match its words best, with rank and score."""
    items = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return lexical_search.search(spark, documents(spark, root), items)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its log10 probability under models of the corpus; a tenth of the ids is never learned from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    docs = documents(spark, root).withColumn("held_out", held_out)
    return subword_lattice.scores(spark, docs, docs.where(~held_out), vocabulary_path("piece_bpe_32k.model"), ["doc_id", "held_out"])


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Per shared beginning of conversations: its members, branches and the words saved by storing it once.

    Every conversation takes over up to three first turns of the conversation that opens its group of twenty.
    """
    turns = spark.read.parquet(f"{root.rstrip('/')}/conversations.parquet")
    taken = F.crc32(F.col("conv_id").cast("string")) % 4
    opener = F.col("conv_id") - F.col("conv_id") % 20
    paths = prefix_trie.with_borrowed_turns(prefix_trie.turn_paths(turns), opener, taken, most=3)
    return prefix_trie.summarise(spark, paths)
