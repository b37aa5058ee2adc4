"""Pack documents into sequences of fixed length with a grouping genetic algorithm.

Documents are tokenised and cut into pieces of at most ``capacity`` tokens. Full pieces fill a
sequence each. The others are dealt at random into blocks of about ``BLOCK`` pieces. Each block
is packed on several islands: an island keeps a few packings, crosses them, and after each era
sends its best to the next island. Crossing injects whole well-filled sequences of one packing
into another, takes out the sequences that hold the same pieces, and puts displaced pieces
where they fit best. A block's best packing wins. Only lengths take part in this; the pieces'
tokens join their places afterwards.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripclimate.llm import subwords
from tripclimate.llm.tables import checkpoint, save, texts_in_small_batches

BLOCK = 4096
ISLANDS, ERAS, CROSSINGS, POPULATION = 3, 2, 24, 6
#: Documents whose tokens are handed on at once.
DOCUMENTS_AT_ONCE = 1000


def place(lengths: np.ndarray, bins: np.ndarray, items: np.ndarray, capacity: int) -> np.ndarray:
    """Put ``items``, longest first, into the fullest bin with room for each, or into a new one."""
    bins, new = bins.copy(), int(bins.max(initial=-1)) + 1
    held = bins >= 0
    free = capacity - np.bincount(bins[held], lengths[held], new).astype(np.int64)
    scale = len(lengths) + new + 1
    room = sorted((free[free > 0] * scale + np.flatnonzero(free > 0)).tolist())
    for item in items[np.argsort(-lengths[items], kind="stable")].tolist():
        length = int(lengths[item])
        at = bisect_left(room, length * scale)
        if at < len(room):
            left, chosen = divmod(room.pop(at), scale)
        else:
            left, chosen, new = capacity, new, new + 1
        bins[item] = chosen
        if left > length:
            insort(room, (left - length) * scale + chosen)
    return np.unique(bins, return_inverse=True)[1]


def cross(lengths: np.ndarray, host: np.ndarray, donor: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """``host`` with some of the best-filled bins of ``donor``, and displaced items put back."""
    fill = np.bincount(donor, lengths)
    chosen = (fill >= np.quantile(fill, 0.5)) & (rng.random(len(fill)) < 0.5)
    injected = chosen[donor]
    worst = np.bincount(host, lengths) < 0.98 * capacity
    broken = worst[host] | np.isin(host, host[injected])
    child = np.where(broken, -1, host)
    child[injected] = host.max() + 1 + donor[injected]
    return place(lengths, child, np.flatnonzero(broken & ~injected), capacity)


def cost(lengths: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    """Fewer bins are better; then fuller and emptier ones rather than even ones."""
    fill = np.bincount(bins, lengths)
    return len(fill), -float((fill ** 2).sum())


def evolve(lengths: np.ndarray, packings: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """One era of an island: the best packing after some crossings of ``packings`` and new ones."""
    rng, everything = np.random.default_rng(seed), np.arange(len(lengths))
    packings = list(packings)
    while len(packings) < POPULATION:
        start = np.full(len(lengths), -1)
        if packings:  # after the first, start from pairs at random, so that packings differ
            early = rng.permutation(len(lengths))[:len(lengths) // 4]
            start[early] = place(lengths[early], np.full(len(early), -1), np.arange(len(early)), capacity)
        packings.append(place(lengths, start, everything[start < 0], capacity))
    for _ in range(CROSSINGS):
        host, donor = rng.choice(len(packings), 2, replace=False)
        packings.append(cross(lengths, packings[host], packings[donor], capacity, rng))
        packings = sorted(packings, key=lambda bins: cost(lengths, bins))[:POPULATION]
    return packings[0]


def cut(docs: DataFrame, keep: list[str], text_col: str, capacity: int, ranks: bytes, end_id: int,
        digest: bool = False) -> DataFrame:
    """The pieces of every document: columns ``keep``, piece, start, length and ids (or their CRC-32)."""
    texts_in_small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = subwords.encoder(shared.value).encode
        end = np.array([end_id], "<u4").tobytes()
        for batch in (b.slice(at, DOCUMENTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, DOCUMENTS_AT_ONCE)):
            rows, pieces = [], []
            for row, text in enumerate(batch.column("text")):
                ids = encode(text.as_py() or "") + end
                size = len(ids) // 4
                starts = [0, *range((size - 1) % capacity + 1, size, capacity)]
                for k, (i, j) in enumerate(zip(starts, [*starts[1:], size])):
                    rows.append((row, k, i, j - i))
                    pieces.append(crc32(ids[4 * i:4 * j]) if digest else ids[4 * i:4 * j])
            row, piece, start, length = np.array(rows, np.int64).T
            columns = [c.take(pa.array(row)) for c in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                 pa.array(pieces, pa.int64() if digest else pa.binary())],
                names=[*keep, "piece", "start", "length", content])

    content = "ids_crc32" if digest else "ids"
    schema = docs.select(*keep).selectExpr("*", "0 piece", "0L start", "0L length", "0L ids_crc32" if digest else "X'' ids").schema
    return docs.select(*keep, F.col(text_col).alias("text")).mapInArrow(tokenise, schema)


def pack(spark: SparkSession, docs: DataFrame, ranks_path: str, keep: list[str] | None = None, text_col: str = "text",
         capacity: int = 2048, end_id: int = 0, digest: bool = False) -> DataFrame:
    """One row per piece: columns ``keep`` (default ``doc_id``), its figures, ids, sequence and offset there.

    ``ids`` holds the piece's tokens as little-endian unsigned numbers of 32 bits. A sequence is
    the ids of its pieces, joined in the order of their offsets. With ``digest``, ``ids_crc32``
    takes the place of ``ids``, and no tokens are stored.
    Only documents longer than ``capacity`` are cut; their first piece takes the remainder.
    ``end_id`` closes every document, so null and empty texts are pieces of one token.
    Repeated rows are packed as often as they occur; an empty table gives an empty result.
    """
    keep = keep or ["doc_id"]
    pieces = save(spark, cut(docs, keep, text_col, capacity, subwords.read_file(ranks_path), end_id, digest)
                  .withColumn("row", F.monotonically_increasing_id()), "pieces")
    partial = pieces.where(F.col("length") < capacity)
    blocks = max(1, round(partial.count() / BLOCK))
    dealt = (partial.groupBy(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"))
             .agg(F.sort_array(F.collect_list(F.struct("row", "length"))).alias("items")))
    dealt = checkpoint(spark, dealt)
    islands = dealt.select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                           F.col("items.length").alias("lengths"), F.array().cast("array<array<int>>").alias("packings"))

    for era in range(ERAS):
        def live(batches: Iterator[pd.DataFrame], era: int = era) -> Iterator[pd.DataFrame]:
            for batch in batches:
                best = [evolve(np.array(r.lengths), [np.array(p) for p in r.packings], capacity,
                               int(1000 * r.block + 10 * r.island + era)) for r in batch.itertuples()]
                costs = [cost(np.array(n), b) for n, b in zip(batch["lengths"], best)]
                yield batch[["block", "island", "lengths"]].assign(
                    bins=best, n_bins=[c[0] for c in costs], evenness=[c[1] for c in costs])

        evolved = checkpoint(spark, islands.repartition(max(1, blocks * ISLANDS // 4), "block", "island").mapInPandas(
            live, "block long, island int, lengths array<long>, bins array<int>, n_bins long, evenness double"))
        # the best packing of each island stays there and also goes to the next one
        travels = F.explode(F.array("island", (F.col("island") + 1) % ISLANDS)).alias("island")
        islands = (evolved.select("block", travels, "lengths", "bins").groupBy("block", "island")
                   .agg(F.first("lengths").alias("lengths"), F.collect_list("bins").alias("packings")))
    best = evolved.groupBy("block").agg(F.min_by("bins", F.struct("n_bins", "evenness", "island")).alias("bins"))
    return laid_out(pieces, dealt, best, capacity)


def laid_out(pieces: DataFrame, dealt: DataFrame, best: DataFrame, capacity: int) -> DataFrame:
    """Every piece with its sequence and its offset there, from the blocks' items and packings."""
    figures = [c for c in pieces.columns if c != "row"]
    packed = (dealt.join(best, "block").select("block", F.explode(F.arrays_zip("items", "bins")).alias("x"))
              .select("block", "x.bins", "x.items.row", "x.items.length"))
    order = Window.partitionBy("block", "bins").orderBy("row")
    offset = F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")
    places = packed.withColumn("offset", offset).select(
        "row", (F.col("block") * (1 << 20) + F.col("bins")).alias("sequence_id"), "offset")
    partial = pieces.where(F.col("length") < capacity).join(places, "row").select(*figures, "sequence_id", "offset")
    full = pieces.where(F.col("length") == capacity).select(
        *figures, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return partial.unionByName(full)
