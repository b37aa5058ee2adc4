"""Toxicity scores: logistic regression over hashed word n-grams, trained by FTRL-proximal.

Features are single words, their stems (the first letters, so that endings not seen in training
count too), pairs of neighbours and pairs with one word between, hashed to ``2 ** BITS`` places. Each coordinate has its own learning rate, and the L1 penalty leaves few
weights, so the model is small enough to send to every task at any input size.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 20
#: The model is fitted to about this many labelled texts at most, chosen by a hash of their ids.
MAX_TRAINING_TEXTS = 20_000
WORD = re.compile(r"[^\W\d_]+")
REMEMBERED = 500_000


class WordHashes(dict):
    """32-bit hashes of words or of their first letters, remembered."""

    def __init__(self, letters: int | None = None):
        super().__init__()
        self.letters = letters

    def __missing__(self, word: str) -> int:
        value = zlib.crc32(word[:self.letters].encode("utf-8", "surrogatepass"))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value
        return value


HASHES, STEMS = WordHashes(), WordHashes(letters=5)


def features(text: str | None) -> np.ndarray:
    """Places of the text's words, stems, neighbours and skip pairs, repeats included."""
    found = WORD.findall((text or "").lower())
    words = np.fromiter(map(HASHES.__getitem__, found), np.uint64, len(found))
    stems = np.fromiter(map(STEMS.__getitem__, found), np.uint64, len(found)) * np.uint64(0xD6E8FEB86659FD93)
    mixed = words * np.uint64(0x9E3779B97F4A7C15)
    pairs = mixed[:-1] * np.uint64(3) + words[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    skips = mixed[:-2] * np.uint64(5) + words[2:] * np.uint64(0x165667B19E3779F9)
    return (np.concatenate([mixed, stems, pairs, skips]) >> np.uint64(64 - BITS)).astype(np.int64)


def fit(texts: list[str], labels: list[int], passes: int = 2, alpha: float = 0.3, beta: float = 1.0,
        l1: float = 1.5, l2: float = 0.5) -> tuple[np.ndarray, np.ndarray, float]:
    """Places and values of the weights that aren't zero, and the constant."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    found = [np.unique(features(t)) for t in texts]
    constant = -2.0

    def weights(places: np.ndarray) -> np.ndarray:
        at = z[places]
        return np.where(np.abs(at) <= l1, 0.0, (np.sign(at) * l1 - at) / ((beta + np.sqrt(n[places])) / alpha + l2))

    for turn in range(passes):
        for k in np.random.default_rng(turn).permutation(len(found)):
            places = found[k]
            now = weights(places)
            error = 1 / (1 + np.exp(-np.clip(constant + now.sum(), -30, 30))) - labels[k]
            sigma = (np.sqrt(n[places] + error ** 2) - np.sqrt(n[places])) / alpha
            z[places] += error - sigma * now
            n[places] += error ** 2
            constant -= 0.01 * error
    places = np.flatnonzero(np.abs(z) > l1)
    return places, weights(places), constant


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_texts: int = MAX_TRAINING_TEXTS) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the model to the labelled documents, or to about ``max_texts`` of them.

    Rows without a label or an id are left out; without any labelled row all scores are equal.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    share = max_texts / max(max_texts, known.count())
    chosen = (known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)
              .groupBy(id_col).agg(F.max(label_col).cast("int").alias("label")))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame({"text": [], "label": [], "id": []})]).sort_values(["id", "text"])
        places, values, constant = fit(rows["text"].tolist(), rows["label"].tolist())
        yield pd.DataFrame({"place": np.append(places, -1), "weight": np.append(values, constant)})

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen.withColumnRenamed(id_col, "id")), "id").select("id", "text", "label")
    model = rows.repartition(1).mapInPandas(learn, "place long, weight double").toPandas()
    if model.empty:
        return np.zeros(0, np.int64), np.zeros(0), 0.0
    real = model["place"] >= 0
    return model["place"][real].to_numpy(), model["weight"][real].to_numpy(), float(model["weight"][~real].iloc[0])


def scores(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], keep: list[str],
           text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of every row and ``score``, the probability that the whole text is toxic.

    Null and empty texts get the score of a text without known words.
    """
    places, values, constant = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BITS, np.float32)
        weights[places] = values
        for batch in batches:
            totals = []
            for text in batch.column("text"):
                found = features(text.as_py())
                totals.append(weights[np.unique(found[weights[found] != 0])].sum(dtype=float))
            chance = 1 / (1 + np.exp(-np.clip(constant + np.array(totals), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(chance)], names=[*keep, "score"])

    schema = docs.select(*keep).withColumn("score", F.lit(0.0)).schema
    return docs.select(*keep, F.col(text_col).alias("text")).mapInArrow(score, schema)
