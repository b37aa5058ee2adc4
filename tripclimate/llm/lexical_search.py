"""Ranked lexical search: the best documents for each item of a query set, scored once per bag of terms.

A document takes part only through the terms that occur in some item. Its bag (those terms with
their frequencies, and its length measure) decides every score, so documents with equal bags form
a class: they meet by the bag's hash and are told apart by the bag itself. Each class is scored once
against all items, and only the classes that reach an item's best are expanded into their documents.

Scores are whole numbers: with ``w = floor(1000 ln((2N + 2) / (2 df + 1)))`` for a term and
``m = 50 + (50 n N) div L`` for a document of ``n`` terms, a document scores the sum of
``w * ((10^9 tf) div (1000 tf + 20 m))`` over the item's different terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripclimate.llm.tables import save

#: ASCII letters and digits and all bytes of other characters form terms; the rest separates them.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Terms of items that are searched in one go; a larger query set is searched in several.
TERMS_AT_ONCE = 2_000_000
#: Pairs of a document's term and an item that are added up at once.
PAIRS_AT_ONCE = 1_000_000


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, with repeats; only A-Z are lower-cased."""
    return (text or "").encode().translate(TERM_BYTES).split()


def bags(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with any term: id, number of terms ``n``, and the known terms with their frequencies."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, found, times = [], [], []
            for text in batch.column("text"):
                own = terms(text.as_py())
                ids, n = np.unique([known[t] for t in own if t in known], return_counts=True)
                sizes.append(len(own))
                found.append(ids.astype(np.int32))
                times.append(n.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int32()))], names=["doc_id", "n", "terms", "times"])

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = named.selectExpr("doc_id", "0L n", "array(0) terms", "array(0) times").schema
    return named.mapInArrow(count, schema).where("n > 0")


class Best:
    """The highest scores of each item so far, with the classes that have them."""

    def __init__(self, items: int, limit: int):
        self.limit, self.least = limit, np.zeros(items)
        self.held = pd.DataFrame({"item": [], "score": [], "doc_id": [], "class": []})

    def add(self, scores: np.ndarray, ids: np.ndarray, classes: np.ndarray) -> None:
        row, item = np.nonzero((scores >= self.least) & (scores > 0))
        new = pd.DataFrame({"item": item, "score": scores[row, item], "doc_id": ids[row], "class": classes[row]})
        held = pd.concat([self.held, new]) if len(self.held) else new
        held = held.sort_values(["item", "score", "doc_id"], ascending=[True, False, True])
        self.held = held[held.groupby("item").cumcount() < self.limit]
        full = self.held.groupby("item").score.agg(["size", "min"])
        full = full[full["size"] == self.limit]
        self.least[full.index.to_numpy(np.int64)] = full["min"]


def best_classes(classes: DataFrame, postings: tuple[np.ndarray, np.ndarray], weights: np.ndarray, items: int,
                 limit: int) -> DataFrame:
    """For each item and partition, the ``limit`` classes with the highest scores above 0.

    ``postings`` lists the items of each term: where its items start, and the items.
    """
    shared = classes.sparkSession.sparkContext.broadcast((*postings, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, held_by, weight = shared.value
        best = Best(items, limit)
        for batch in batches:
            sizes = np.diff(batch.column("terms").offsets.to_numpy())
            term, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            row = np.repeat(np.arange(len(sizes)), sizes)
            m = batch.column("m").to_numpy()[row]
            part = weight[term] * (10 ** 9 * tf // (1000 * tf + 20 * m))
            fan = starts[term + 1] - starts[term]
            ids, keys = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("class").to_numpy()
            block = np.cumsum(np.bincount(row, fan, len(sizes))) // PAIRS_AT_ONCE
            for at in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(block)) + 1):
                own = slice(*np.searchsorted(row, [at[0], at[-1] + 1]))
                many = fan[own]
                place = np.arange(many.sum()) + np.repeat(starts[term[own]] - (np.cumsum(many) - many), many)
                cell = np.repeat((row[own] - at[0]) * items, many) + held_by[place]
                # sums of whole numbers far below 2 ** 53 are exact
                sums = np.bincount(cell, np.repeat(part[own], many), len(at) * items).reshape(len(at), items)
                best.add(sums, ids[at], keys[at])
        held = best.held
        yield pa.RecordBatch.from_arrays(
            [pa.array(held["item"], pa.int64()), pa.array(held["class"], pa.int64()), pa.array(held["score"], pa.float64()).cast(pa.int64())],
            names=["item", "class", "score"])

    return classes.select("doc_id", "class", "m", "terms", "times").mapInArrow(score, "item long, class long, score long")


def search(spark: SparkSession, docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", query_col: str = "text", limit: int = 50) -> DataFrame:
    """Per item: its ``limit`` highest-scoring documents with their ``rank`` and ``score``, equal scores by id.

    ``items`` is a query set that fits in the driver's memory; one with many terms is searched in
    several goes. Null and empty texts have no terms, so they neither find nor are found. Items are
    taken row by row, also repeated ones. Documents without an id count in all statistics but
    aren't found; repeated documents are found as often as they occur. Ids are whole numbers. Empty
    tables give an empty result.
    """
    queries = [(r[0], sorted(set(terms(r[1])))) for r in items.select(item_col, query_col).toLocalIterator()]
    sizes = np.cumsum([len(q) for _, q in queries])
    goes = np.split(np.arange(len(queries)), np.flatnonzero(np.diff(sizes // TERMS_AT_ONCE)) + 1)
    results = [search_once(spark, docs, [queries[i] for i in go], id_col, text_col, limit) for go in goes]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.withColumnRenamed("item_id", item_col).withColumnRenamed("doc_id", id_col)


def search_once(spark: SparkSession, docs: DataFrame, queries: list, id_col: str, text_col: str, limit: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, q in queries for t in q}))}
    found = save(spark, bags(docs, id_col, text_col, vocabulary), "bags")
    total = found.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * holding.get(i, 0) + 1)))
                        for i in range(len(vocabulary))], np.int64)
    pairs = np.array([(vocabulary[t], i) for i, (_, q) in enumerate(queries) for t in q], np.int64).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    postings = np.searchsorted(pairs[:, 0], np.arange(len(vocabulary) + 1)), pairs[:, 1]

    # equal bags meet by their hash and are compared in full; a class needs no more members than an item returns
    m = F.lit(50) + F.expr(f"(50L * n * {total.docs}L) div {max(total.terms, 1)}L")
    bag = ["bag", "m", "terms", "times"]
    order = Window.partitionBy(*bag).orderBy("doc_id", "row")
    members = (found.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0)).withColumn("m", m)
               .withColumn("bag", F.xxhash64("m", "terms", "times")).withColumn("row", F.monotonically_increasing_id())
               .withColumn("place", F.row_number().over(order)).withColumn("class", F.first("row").over(order))
               .where(F.col("place") <= limit).drop("row", "n"))
    members = save(spark, members, "bag-classes")

    def ranked(*by) -> Window:
        return F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), *by))

    top = best_classes(members.where("place = 1"), postings, weights, len(queries), limit)
    hits = (top.join(members.select("class", "doc_id", "place"), "class")
            .withColumn("rank", ranked("doc_id", "class", "place")).where(F.col("rank") <= limit))
    names = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(queries)], "item long, item_id long")
    return hits.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
