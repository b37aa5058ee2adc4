"""Text quality by the perplexity of a modified Kneser-Ney model of trusted text.

The model predicts a character from the three before it. Its tables of n-gram counts grow
with the corpus and stay distributed: joins with them give every n-gram that occurs in the
documents its cost in bits, once. The most frequent n-grams (at most ``FREQUENT``) then go to
every task, which adds up the costs of whole texts; the costs of all others are joined to the
documents that hold them. A document is kept if its perplexity is at most a high quantile of
that of trusted documents in the same language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclimate.llm.tables import save

#: An n-gram is four UTF-16 units of 16 bits, the latest lowest: one 64-bit number.
ORDER = 4
#: N-grams whose costs are sent to every task; a memory bound, without effect on results.
FREQUENT = 1 << 20
#: Characters that a task reads before it passes its counts on.
HELD = 1 << 22
SLOT_BITS = 21


def grams(text: str) -> np.ndarray:
    """The number of each n-gram of the text, which is read as if line breaks stood before it."""
    units = np.frombuffer(("\n" * (ORDER - 1) + text).encode("utf-16-le", "surrogatepass"), "<u2").astype(np.int64)
    found = units[:len(units) - ORDER + 1].copy()
    for i in range(1, ORDER):
        found = found << 16 | units[i:len(units) - ORDER + 1 + i]
    return found


def gram_counts(docs: DataFrame) -> DataFrame:
    """``gram``, ``n`` (in all texts) and ``trusted`` (in texts whose flag of that name is set)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {True: [], False: []}, 0

        def shares() -> Iterator[pa.RecordBatch]:
            for trusted, parts in held.items():
                if parts:
                    seen, times = np.unique(np.concatenate(parts), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(seen), pa.array(times), pa.array(times * trusted)], names=["gram", "n", "trusted"])
                    parts.clear()

        for batch in batches:
            for text, trusted in zip(batch.column(0), batch.column(1).to_pylist()):
                found = grams(text.as_py() or "")
                held[trusted].append(found)
                size += len(found)
                if size > HELD:
                    yield from shares()
                    size = 0
        yield from shares()

    return (docs.mapInArrow(count, "gram long, n long, trusted long").groupBy("gram")
            .agg(F.sum("n").alias("n"), F.sum("trusted").alias("trusted")))


def discounts(table: DataFrame) -> list[float]:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2, and 3 or more."""
    found = table.agg(*[F.count_if(F.col("times") == k) for k in (1, 2, 3, 4)]).first()
    n1, n2, n3, n4 = (max(1, n) for n in found)
    y = n1 / (n1 + 2 * n2)
    raw = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [0.0, *(float(np.clip(cut, 0.1, k)) for k, cut in enumerate(raw[1:], 1))]


def costs(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """``gram``, ``n`` and ``bits``: the cost of every n-gram in :func:`gram_counts` under the trusted ones."""
    tables = [counts.where("trusted > 0").select("gram", F.col("trusted").alias("times"))]
    for order in range(ORDER - 1, 0, -1):  # lower orders count the different characters seen before
        tables.append(tables[-1].groupBy(last("gram", order).alias("gram")).agg(F.count("*").alias("times")))
    priced = counts.select("gram", "n", F.lit(2.0 ** -16).alias("p"))
    for order, table in enumerate(reversed(tables), 1):
        table = save(spark, table, f"grams-{order}")
        cuts = F.array(*map(F.lit, discounts(table)))
        cut = F.get(cuts, F.least("times", F.lit(3)).cast("int"))
        seen = table.select(F.col("gram").alias("key"), (F.col("times") - cut).alias("left"))
        before = table.groupBy(F.shiftrightunsigned("gram", 16).alias("context")).agg(
            F.sum("times").alias("total"), F.sum(cut).alias("cut"))
        if order == 1:  # a row per character at most
            seen = F.broadcast(seen)
        if order <= 2:
            before = F.broadcast(before)
        priced = (priced.withColumn("key", last("gram", order))
                  .withColumn("context", F.shiftrightunsigned("key", 16))
                  .join(seen, "key", "left").join(before, "context", "left")
                  .select("gram", "n", F.when(F.col("total").isNull(), F.col("p")).otherwise(
                      (F.coalesce("left", F.lit(0.0)) + F.col("cut") * F.col("p")) / F.col("total")).alias("p")))
    return save(spark, priced.select("gram", "n", (-F.log2("p")).alias("bits")), "gram-costs")


def last(gram: str, units: int) -> Column:
    """The n-gram's last characters."""
    return F.col(gram) if units == ORDER else F.col(gram).bitwiseAND(F.lit((1 << 16 * units) - 1))


def slots(found: np.ndarray) -> np.ndarray:
    return (found.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def perplexities(spark: SparkSession, docs: DataFrame, priced: DataFrame, keep: list[str], text_col: str = "text",
                 frequent: int = FREQUENT) -> DataFrame:
    """Columns ``keep`` of every row and the whole text's ``perplexity``; null without any text."""
    top = priced.orderBy(F.desc("n"), "gram").limit(frequent).select("gram", "bits").toPandas()
    shared = spark.sparkContext.broadcast((top["gram"].to_numpy(np.int64), top["bits"].to_numpy(np.float64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, bits = shared.value
        held = np.full(1 << SLOT_BITS, -1)  # of n-grams that share a slot, the most frequent has it
        held[slots(known[::-1])] = np.arange(len(known))[::-1]
        order = np.argsort(known)
        known, bits = np.append(known, 0), np.append(bits, 0.0)
        for batch in batches:
            sums, sizes, others = [], [], []
            for text in batch.column("text"):
                found = grams(text.as_py() or "")
                at = held[slots(found)]
                hit = known[at] == found
                hit &= at >= 0
                total, rest = bits[at[hit]].sum(), found[~hit]
                if len(rest) and len(order):
                    at = order[np.minimum(np.searchsorted(known[:-1], rest, sorter=order), len(order) - 1)]
                    hit = known[at] == rest
                    total, rest = total + bits[at[hit]].sum(), rest[~hit]
                sums.append(total)
                sizes.append(len(found))
                others.append(rest)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sums, pa.float64()), pa.array(sizes, pa.int64()),
                 pa.array(others, pa.list_(pa.int64()))], names=[*keep, "bits", "size", "others"])

    schema = docs.select(*keep).selectExpr("*", "0D bits", "0L size", "array(0L) others").schema
    scored = docs.select(*keep, F.col(text_col).alias("text")).mapInArrow(score, schema)
    scored = save(spark, scored.withColumn("row", F.monotonically_increasing_id()), "text-costs")
    rare = (scored.select("row", F.explode("others").alias("gram")).groupBy("row", "gram").agg(F.count("*").alias("times"))
            .join(priced.select("gram", F.col("bits").alias("each")), "gram")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("each")).alias("more")))
    total = F.col("bits") + F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        *keep, F.when(F.col("size") > 0, F.pow(F.lit(2.0), total / F.col("size"))).alias("perplexity"))


def judge(spark: SparkSession, docs: DataFrame, labels: DataFrame, quantile: float = 0.995) -> DataFrame:
    """Per document: ``doc_id``, ``lang``, ``perplexity`` and ``kept``.

    Trusted are documents whose ``quality`` label is 1. A language without trusted documents
    takes the limit of all of them. Texts that are null or empty are not kept; repeated rows
    are judged one by one; without trusted documents every text is kept.
    """
    trusted = labels.where(F.col("quality") == 1).select("doc_id").distinct().withColumn("trusted", F.lit(True))
    flagged = docs.select("doc_id", "text").join(trusted.hint("merge"), "doc_id", "left")
    counts = save(spark, gram_counts(flagged.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))), "grams")
    scored = save(spark, perplexities(spark, docs, costs(spark, counts), ["doc_id", "lang"]), "perplexities")
    good = scored.join(trusted, "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    every = good.agg(limit.alias("l")).first()["l"]
    # one row per language, saved so that Spark sees how small it is and needn't shuffle documents by language
    own = save(spark, good.where(F.col("lang").isNotNull()).groupBy("lang").agg(limit.alias("limit")), "limits")
    return scored.join(own, "lang", "left").select(
        "doc_id", "lang", "perplexity", (F.col("perplexity").isNotNull() & F.coalesce(
            F.col("perplexity") <= F.coalesce("limit", F.lit(every).cast("double")), F.lit(True))).alias("kept"))
