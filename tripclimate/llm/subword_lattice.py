"""Language-model scores of whole texts from the lattice of all their subword segmentations.

An existing vocabulary of subwords gives the units. Their weights are learned from the corpus: how
often each occurs in the vocabulary's own segmentation of the training words, with its published
rank as a weak prior. A text's probability sums over every way to cut its words into units. Units
don't cross words, so a forward recursion prices each different word once.

Word counts and prices are a distributed table that grows with the corpus. The most frequent words
travel to every task; documents meet all other words in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripclimate.llm.subwords import read_file
from tripclimate.llm.tables import save

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Closes every text. White space can't be a word.
END = b"\n"
#: Number of most frequent words that are sent to every task, and of words that a worker remembers.
FREQUENT, REMEMBERED = 200_000, 500_000
#: Marks the start of a word in the vocabulary.
START = "▁"
#: Training tokens that the prior of all units together counts as.
PRIOR = 1000


def tokens(text: str | None) -> list[bytes]:
    """The words of a text between ASCII white space, A-Z in lower case, then one end."""
    return [*(text or "").encode().translate(LOWER).split(), END]


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each ``word`` occurs in all texts: ``n``. The end counts once per text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(tokens(text.as_py()))
                if len(found) > REMEMBERED:
                    yield listed(found)
                    found = Counter()
        yield listed(found)

    def listed(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def unit_counts(counts: DataFrame, vocabulary: bytes) -> np.ndarray:
    """How often each unit of the vocabulary occurs in its own segmentation of all counted words."""
    shared = counts.sparkSession.sparkContext.broadcast(vocabulary)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        total = np.zeros(model.vocab_size(), np.int64)
        for batch in batches:
            words = [w.decode() for w in batch.column("word").to_pylist()]
            for ids, n in zip(model.encode(words, num_threads=1), batch.column("n").to_pylist()):
                for i in ids:
                    total[i] += n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["unit", "n"])

    found = counts.where(F.col("word") != F.lit(END)).mapInArrow(segment, "unit long, n long").groupBy("unit").agg(F.sum("n"))
    total = np.zeros(sentencepiece.SentencePieceProcessor(model_proto=vocabulary).vocab_size())
    for unit, n in found.toLocalIterator():
        total[unit] = n
    return total


def frequent_words(counts: DataFrame, most: int) -> dict[bytes, tuple[int, float]]:
    """The words that occur most often, with their counts and ``ways``: as many as fit into ``most`` without cutting ties."""
    rarer = Window.orderBy(F.desc("n"))
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("words", F.sum("words").over(rarer))
    least = sizes.where(F.col("words") <= most).agg(F.min("n")).first()[0]
    return {} if least is None else {bytes(r.word): (r.n, r.ways) for r in counts.where(F.col("n") >= least).toLocalIterator()}


class Lattice:
    """Log10 probabilities of words and of the end, over all segmentations into weighted units."""

    def __init__(self, vocabulary: bytes, counts: np.ndarray, ends: int):
        model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        usable = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i))]
        prior = np.array([1 / model.vocab_size() if model.is_byte(i) else 1 / (10 - model.get_score(i)) for i in usable])
        weight = counts[usable] + PRIOR * prior / prior.sum()
        total = weight.sum() + ends + 1
        logs = np.log(weight / total).tolist()
        self.end = math.log10((ends + 1) / total)
        self.units = {model.id_to_piece(i): p for i, p in zip(usable, logs) if not model.is_byte(i)}
        spelled = {model.id_to_piece(i): p for i, p in zip(usable, logs) if model.is_byte(i)}
        self.bytes = [spelled[f"<0x{b:02X}>"] for b in range(256)]
        self.longest = max(map(len, self.units))

    @cached_property
    def endings(self) -> dict[str, float]:
        """The probability of each unit, and 0 for endings of units that aren't units themselves."""
        found = {unit[i:]: 0.0 for unit in self.units for i in range(1, len(unit))}
        return found | {unit: math.exp(p) for unit, p in self.units.items()}

    @cached_property
    def spelled(self) -> dict[str, float]:
        """The probability of each character met so far when it is spelled in bytes."""
        return {}

    def log10(self, word: bytes) -> float:
        """The word's probability summed over all segmentations; any character can be spelled in bytes."""
        if word == END:
            return self.end
        text, endings, spelled = START + word.decode(), self.endings, self.spelled
        reached = [1.0]
        for j, char in enumerate(text, 1):
            if char not in spelled:
                spelled[char] = math.exp(sum(self.bytes[b] for b in char.encode()))
            total = reached[-1] * spelled[char]
            for i in range(j - 1, -1, -1):
                unit = endings.get(text[i:j])
                if unit is None:
                    break
                total += reached[i] * unit
            reached.append(total)
        # What is lost below the smallest float can't count beside a much larger sum.
        return math.log10(total) if total > 1e-200 else self.log10_of_long(text)

    def log10_of_long(self, text: str) -> float:
        """The same sum in log space, for probabilities too small for a float."""
        units = self.units
        reached = [0.0]
        for j in range(1, len(text) + 1):
            ways = [reached[j - 1] + sum(self.bytes[b] for b in text[j - 1].encode())]
            for i in range(max(0, j - self.longest), j):
                unit = units.get(text[i:j])
                if unit is not None:
                    ways.append(reached[i] + unit)
            most = max(ways)
            reached.append(most + math.log(sum(math.exp(w - most) for w in ways)))
        return reached[-1] / math.log(10)


def word_prices(counts: DataFrame, lattice: Broadcast) -> DataFrame:
    """``word``, ``n`` and ``ways``: the log10 probability of each counted word."""
    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = lattice.value
        for batch in batches:
            ways = pa.array(map(model.log10, batch.column("word").to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, ways], names=["word", "n", "ways"])

    return counts.select("word", "n").mapInArrow(price, "word binary, n long, ways double")


def scores(spark: SparkSession, docs: DataFrame, training: DataFrame, vocabulary_path: str, keep: list[str],
           text_col: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """Columns ``keep`` of every row of ``docs``, and its scores under models of the ``training`` rows.

    ``n_tokens``: words and one end. ``n_known``: those that the training texts hold. ``train_tokens``:
    all tokens there. ``base_score``: the sum of log10 probabilities by smoothed word counts. ``score``:
    log10 of the text's probability over all segmentations.

    Null and empty texts are one end. Repeated rows are scored one by one. Without training rows,
    the vocabulary's prior alone decides. An empty table gives an empty result.
    """
    counts = save(spark, word_counts(training, text_col), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    vocabulary = read_file(vocabulary_path)
    ends = counts.where(F.col("word") == F.lit(END)).first()
    lattice = spark.sparkContext.broadcast(Lattice(vocabulary, unit_counts(counts, vocabulary), ends.n if ends else 0))
    counts = save(spark, word_prices(counts, lattice), "word-prices")
    space = math.log10(total.n + 0.1 * (total.v + 1))
    shared = spark.sparkContext.broadcast(
        {word: (math.log10(n + 0.1) - space, ways) for word, (n, ways) in frequent_words(counts, frequent).items()})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prices = shared.value
        for batch in batches:
            rows, rare, times = [], [], []
            for text in batch.column("text"):
                own, others = Counter(tokens(text.as_py())), []
                found = base = score = 0
                for word, n in own.items():
                    price = prices.get(word)
                    if price is None:
                        others.append(word)
                        continue
                    found, base, score = found + n, base + n * price[0], score + n * price[1]
                rows.append((own.total(), found, base, score))
                rare.append(others)
                times.append([own[w] for w in others])
            figures = zip(*rows) if rows else ((),) * 4
            types = pa.int64(), pa.int64(), pa.float64(), pa.float64()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(f, t) for f, t in zip(figures, types)),
                 pa.array(rare, pa.list_(pa.binary())), pa.array(times, pa.list_(pa.int64()))],
                names=[*keep, "n_tokens", "found", "base", "ways", "rare", "times"])

    def price_unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, cost = None, 0.0
        for batch in batches:
            costs = batch.column("ways").to_numpy(zero_copy_only=False).copy()
            unseen = np.flatnonzero(batch.column("ways").is_null())
            for i, word in zip(unseen, batch.column("word").take(pa.array(unseen)).to_pylist()):  # equal words come one after the other
                if word != last:
                    last, cost = word, lattice.value.log10(word)
                costs[i] = cost
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("times"), batch.column("n"), pa.array(costs)],
                                             names=["row", "times", "n", "ways"])

    schema = docs.select(*keep).selectExpr("*", "0L n_tokens", "0L found", "0D base", "0D ways", "array(X'') rare", "array(0L) times").schema
    summed = docs.select(*keep, F.col(text_col).alias("text")).mapInArrow(add_up, schema)
    summed = save(spark, summed.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    pairs = summed.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", "x.rare", "x.times")
    met = (pairs.withColumnRenamed("rare", "word").join(counts.hint("merge"), "word", "left").sortWithinPartitions("word")
           .select("word", "row", "times", F.coalesce("n", F.lit(0)).alias("n"), "ways")
           .mapInArrow(price_unseen, "row long, times long, n long, ways double"))
    more = met.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_found"),
        F.sum(F.col("times") * (F.log10(F.col("n") + 0.1) - space)).alias("more_base"),
        F.sum(F.col("times") * F.col("ways")).alias("more_ways"))

    def both(own: str):
        return F.col(own) + F.coalesce(F.col(f"more_{own}"), F.lit(0))

    return summed.join(more, "row", "left").select(
        *keep, "n_tokens", both("found").alias("n_known"), F.lit(total.n).cast("long").alias("train_tokens"),
        both("base").alias("base_score"), both("ways").alias("score"))
