"""Near-duplicates by SimHash: fingerprints, a trie self-join within a bit distance, components.

Distinct fingerprints form a binary trie. The join walks pairs of trie nodes together,
counts the bits in which their paths differ, and drops a pair as soon as the count exceeds
the budget. Spark deals out the pairs of nodes at one depth: every node's task gets its own
fingerprints and those of the nodes it can still be paired with. Below that depth a task
walks on in numpy, one level for all its pairs at a time.

Copies share one fingerprint and are joined once. Within a task, first the fingerprints one
bit apart are linked; pairs of nodes that lie in one and the same component are then dropped
too, since they can add nothing. So a dense group costs neither its square in time nor in links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclimate.llm.components import connected_components
from tripclimate.llm.tables import checkpoint, texts_in_small_batches, with_locator, without_rows

#: Hashes are counted in slices of this many, so that a very long text needs little memory.
SLICE = 1 << 16
#: A trie node at the depth where Spark deals out pairs holds about so many fingerprints.
NODE_SIZE = 2048


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles; zero without words.

    Words are runs between ASCII white space, with A-Z lowered. A bit is set if more than
    half of the shingles' XXH64 hashes (seed 42) have it; repeated shingles count each time.
    """
    joined = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()][:max(1, len(gaps) + 2 - shingle_words)]
    ends = [*gaps.tolist(), len(joined)][shingle_words - 1:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, ends)], ">u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SLICE):
        counts += np.unpackbits(hashes[i:i + SLICE].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, text_col: str, keep: list[str], shingle_words: int = 3) -> DataFrame:
    """Columns ``keep`` of ``docs`` and ``fingerprint`` (the 64 bits as a signed number)."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            columns = [batch.column(i) for i in range(len(keep))] + [pa.array(bits.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "fingerprint"])

    texts_in_small_batches(docs.sparkSession)
    chosen = docs.select(*keep, F.col(text_col).alias("text"))
    schema = docs.select(*keep).withColumn("fingerprint", F.lit(0).cast("long")).schema
    return chosen.mapInArrow(compute, schema)


def components_of(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` nodes and links ``a[i]``-``b[i]``: the least node of each node's component."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        if not open_.any():
            break
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])
        while (root[root] != root).any():
            root = root[root]
    return root


def walk_trie(values: np.ndarray, budget: int, component: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between the sorted distinct ``values`` (uint64) that differ in at most ``budget`` bits.

    Pairs of trie nodes whose fingerprints all lie in one ``component`` already are left out.
    """
    changes = np.concatenate([[0], np.cumsum(component[1:] != component[:-1])])
    # a pair of nodes: two ranges of values and the number of differing bits on their paths
    pairs = np.array([[0], [len(values)], [0], [len(values)], [0]], np.int64)
    found_a, found_b = [], []
    for level in range(64):
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(63 - level)) & np.uint64(1)).astype(np.int64)])
        s, e, t, f, bits = pairs
        middle_a, middle_b = e - (ones[e] - ones[s]), f - (ones[f] - ones[t])
        apart = s != t
        pairs = np.concatenate([
            np.stack([s, middle_a, t, middle_b, bits]), np.stack([middle_a, e, middle_b, f, bits]),
            np.stack([s, middle_a, middle_b, f, bits + 1]),
            np.stack([middle_a, e, t, middle_b, bits + 1])[:, apart]], axis=1)
        s, e, t, f, bits = pairs
        one = (component[np.minimum(s, len(values) - 1)] == component[np.minimum(t, len(values) - 1)])
        one &= (changes[np.maximum(e - 1, 0)] == changes[np.minimum(s, len(values) - 1)])
        one &= (changes[np.maximum(f - 1, 0)] == changes[np.minimum(t, len(values) - 1)])
        pairs = pairs[:, (s < e) & (t < f) & (bits <= budget) & ~one]
        s, e, t, f, bits = pairs
        single = (e - s == 1) & (f - t == 1)
        a, b = s[single], t[single]
        near = np.bitwise_count(values[a] ^ values[b]) <= budget
        found_a.append(a[near])
        found_b.append(b[near])
        pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            break
    return np.concatenate(found_a), np.concatenate(found_b)


def near_links(values: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Each value (sorted, distinct) with the least value of its component, where that is another."""
    if not len(values):
        return values, values
    component = np.arange(len(values))
    for bits in range(1, budget + 1):
        a, b = walk_trie(values, bits, component)
        component = components_of(len(values), np.concatenate([np.arange(len(values)), a]),
                                  np.concatenate([component, b]))
    moved = component != np.arange(len(values))
    return values[moved], values[component[moved]]


def link_fingerprints(spark: SparkSession, distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints at most ``max_bits`` apart.

    ``distinct`` has one row per ``fingerprint``. A node's task also gets the fingerprints of
    greater nodes whose paths differ from its own within the budget.
    """
    depth = max(1, (distinct.count() // NODE_SIZE).bit_length())
    masks = [0] + [1 << i for i in range(depth)] if max_bits else [0]
    for _ in range(max_bits - 1):
        masks = sorted({m | (1 << i) for m in masks for i in range(depth)} | set(masks))
    node = F.shiftrightunsigned("fingerprint", 64 - depth)
    dealt = (distinct.select("fingerprint", node.alias("own"), F.explode(F.array(*map(F.lit, masks))).alias("mask"))
             .select("fingerprint", F.col("own").bitwiseXOR(F.col("mask")).alias("node"), "own")
             .where(F.col("node") <= F.col("own")).select("node", "fingerprint"))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(group["fingerprint"].to_numpy().view(np.uint64))
        a, b = near_links(values, max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("node").applyInPandas(join, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, keep: list[str], text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Columns ``keep`` of every row, its ``fingerprint`` and ``root``, its group's common fingerprint.

    Rows are in one group if a chain of fingerprints connects them, each at most ``max_bits``
    from the next. Texts without words (null, empty, blank) have fingerprint zero and are
    linked like any other. Null and repeated ids are kept row by row; an empty table gives none.
    """
    marked = checkpoint(spark, fingerprints(docs, text_col, keep, shingle_words))
    distinct = checkpoint(spark, marked.select("fingerprint").distinct())
    roots = connected_components(spark, link_fingerprints(spark, distinct, max_bits))
    return (marked.join(roots, F.col("fingerprint") == F.col("node"), "left")
            .withColumn("root", F.coalesce("root", "fingerprint")).drop("node"))


def keep_one_each(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without all but one of each group: the least id, and its first stored row."""
    stored, name = with_locator(spark, docs)
    rows = stored.select(F.col(id_col).alias("id"), F.col(name).alias("place"), F.col(text_col).alias("text"))
    grouped = near_duplicates(spark, rows, ["id", "place"], "text", shingle_words, max_bits)
    grouped = grouped.select("root", F.struct(F.col("id").isNull().alias("none"), "id", "place").alias("row"))
    grouped = checkpoint(spark, grouped)
    first = grouped.groupBy("root").agg(F.min("row").alias("first"), F.count("*").alias("n")).where(F.col("n") > 1)
    dropped = grouped.join(first, "root").where(F.col("row") != F.col("first"))
    return without_rows(spark, stored, name, dropped.select(F.col("row.place").alias(name)))
