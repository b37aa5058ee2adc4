"""The trie of shared beginnings of conversations, summed up from the leaves by time-forward processing.

Conversations become paths of turn digests. Sorted by path, they are dealt to shards in equal
ranges, so neither a common first turn nor a much copied conversation fills one shard. Each shard
lists the nodes of its own part of the trie. Nodes are then sorted by level, deepest first, and each
passes its subtree's totals to its parent through a priority queue that spills to disk.

Only nodes on a shard's first or last path can reach into other shards. They keep what they were
given, and are processed once more across all shards, in the same way. There are at most two such
paths per shard.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclimate.llm.tables import save

#: Messages that the queue holds in memory, and rows that are handed on at once.
HELD, AT_ONCE = 200_000, 5_000
NODE = ("shard int, depth long, node string, parent string, words long, n_convs long, conv_id long, n_children long, "
        "n_leaves long, saved_tokens long, ends string, key string, parent_key string")


def turn_paths(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
               text_col: str = "text") -> DataFrame:
    """Per conversation: ``conv_id`` and its ``turns`` in order, each a digest and a number of words.

    Null turn numbers come first; equal ones are ordered by role, then digest. A null role or text
    counts as empty. Repeated rows are turns of their own; rows without a conversation are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)), 1, 16)
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), digest.alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    own = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("conv_id"), turn.alias("turn"))
    return own.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["digest"], t["words"])).alias("turns"))


def with_borrowed_turns(paths: DataFrame, lender: Column, taken: Column, most: int) -> DataFrame:
    """``paths`` with the first ``taken`` turns of each (``most`` at most) replaced by those of its ``lender``.

    A lender with fewer turns gives all it has; one that doesn't exist gives none.
    """
    heads = paths.select(F.col("conv_id").alias("lender"), F.slice("turns", 1, most).alias("head"))
    lent = F.slice(F.coalesce("head", F.slice("turns", 1, 0)), F.lit(1), F.col("taken"))
    own = F.slice("turns", F.col("taken") + 1, F.size("turns"))
    return (paths.withColumn("taken", taken.cast("int")).withColumn("lender", lender).join(heads, "lender", "left")
            .select("conv_id", F.concat(lent, own).alias("turns")))


def batches_of(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while block := list(islice(rows, AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def prefix_keys(path: list[bytes]) -> list[str]:
    """A name for every beginning of ``path``, from the empty one on."""
    running, names = hashlib.sha256(), []
    for digest in [b"", *path]:
        running.update(digest)
        names.append(running.hexdigest())
    return names


def grow(shard: int, conversations: Iterable[tuple[int, list[bytes], list[int]]]) -> Iterator[tuple]:
    """The nodes of a shard's part of the trie, from conversations sorted by path, then id.

    A node that may go on in another shard has a ``key``, which is the same in all of them.
    """
    open_nodes, current, made, first_keys = [], None, 0, []

    def close(keys: list[str]) -> tuple:
        node, parent, words, ids, opened_first = open_nodes.pop()
        depth = len(open_nodes)
        keys = first_keys if opened_first else keys
        ends = ",".join(map(str, ids))
        if not keys:
            ends = hashlib.sha256(ends.encode()).hexdigest()
        return (shard, depth, node, parent, words, len(ids), ids[0] if ids else None, 0, 0, 0, ends,
                keys[depth] if keys else None, keys[depth - 1] if keys and depth else None)

    for conv_id, path, words in conversations:
        shared = -1
        if current is None:
            first_keys = prefix_keys(path)
        else:
            shared = next((i for i, (a, b) in enumerate(zip(current, path)) if a != b), min(len(current), len(path)))
        while len(open_nodes) > shared + 1:
            yield close([])
        for depth in range(shared + 1, len(path) + 1):
            parent = open_nodes[-1][0] if open_nodes else None
            open_nodes.append((str(made), parent, words[depth - 1] if depth else 0, [], current is None))
            made += 1
        open_nodes[-1][3].append(conv_id)
        current = path
    last_keys = prefix_keys(current or [])
    while open_nodes:
        yield close(last_keys)


class Messages:
    """A priority queue of totals on their way to parents; what doesn't fit in memory waits on disk, sorted."""

    def __init__(self, held: int = HELD):
        self.heap, self.runs, self.held = [], [], held

    def push(self, message: tuple) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.held:
            file = tempfile.TemporaryFile()
            for entry in sorted(self.heap):
                pickle.dump(entry, file)
            file.seek(0)
            self.heap = []
            self.advance(file)

    def advance(self, file) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def take(self, address: tuple) -> Iterator[tuple]:
        """Remove and return what was sent to ``address``, the least one that messages wait for."""
        while self.heap and self.heap[0][0] == address:
            yield heapq.heappop(self.heap)[1]
        while self.runs and self.runs[0][0][0] == address:
            message, _, file = heapq.heappop(self.runs)
            self.advance(file)
            yield message[1]


def pass_up(rows: Iterable[tuple], across: bool, held: int = HELD) -> Iterator[tuple]:
    """Add up subtrees over nodes that come shard by shard, deepest first.

    Nodes with a key keep their totals for the pass ``across`` shards, where the rows of one
    node follow each other and count together.
    """
    queue = Messages(held)
    for address, same in groupby(rows, lambda r: (r[0], -r[1], r[2])):
        shard, depth, node, parent, words, *sums, ends, key, parent_key = next(same)
        n_convs, conv_id, n_children, n_leaves, saved = sums
        digest = hashlib.sha256(ends.encode()) if across else None
        some = bool(ends)
        for row in same:
            n_convs, n_children, n_leaves, saved = n_convs + row[5], n_children + row[7], n_leaves + row[8], saved + row[9]
            conv_id = min((c for c in (conv_id, row[6]) if c is not None), default=None)
            if row[10]:
                digest.update(("," * some + row[10]).encode())
                some = True
        for convs, least, leaves, tokens in queue.take(address):
            n_convs, n_leaves, saved, n_children = n_convs + convs, n_leaves + leaves, saved + tokens, n_children + 1
            conv_id = least if conv_id is None else min(conv_id, least)
        if across or key is None:
            n_leaves, saved = n_leaves if n_children else 1, saved + (n_convs - 1) * words
            if parent is not None:
                queue.push(((shard, 1 - depth, parent), (n_convs, conv_id, n_leaves, saved)))
        yield (shard, depth, node, parent, words, n_convs, conv_id, n_children, n_leaves, saved,
               digest.hexdigest() if across else ends, key, parent_key)


def summarise(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """One row per different beginning of the conversations in ``paths``, the empty one included.

    ``conv_id``: the smallest member, which names the node together with its ``depth``.
    ``parent_conv_id``: the same of the beginning that is one turn shorter. ``n_convs``: members.
    ``n_children``, ``n_leaves``: longer beginnings by one turn, and ends of the subtree.
    ``saved_tokens``: words that needn't be stored again in the subtree. ``ends_sha256``: a digest
    of the ids (ascending, joined by commas) of the conversations that end here.

    Conversations without turns are members of the empty beginning. No conversations give no rows.
    """
    schema = pa.schema([(name, {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}[kind])
                        for name, kind in (field.split() for field in NODE.split(", "))])

    def list_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(grow(TaskContext.get().partitionId(), rows_of(batches)), schema)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(pass_up(rows_of(batches), across=False), schema)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(pass_up((row[:-1] for row in rows_of(batches)), across=True), schema)

    split = paths.select("conv_id", F.col("turns.digest").alias("path"), F.col("turns.words").alias("words"))
    ordered = split.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = save(spark, ordered.mapInArrow(list_nodes, NODE), "trie-nodes")
    by_level = nodes.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node")
    summed = save(spark, by_level.mapInArrow(within, NODE), "trie-totals")

    inner, edges = summed.where(F.col("key").isNull()), summed.where(F.col("key").isNotNull())
    columns = {"shard": F.lit(0), "node": F.col("key"), "parent": F.col("parent_key"), "origin": F.col("shard")}
    shared = edges.select(*(columns.get(c, F.col(c)).alias(c) for c in [*edges.columns, "origin"]))
    shared = shared.coalesce(1).sortWithinPartitions(F.desc("depth"), "node", "origin")
    top = save(spark, shared.mapInArrow(across, NODE), "trie-top")

    known = inner.select("shard", "node", "conv_id").unionByName(
        edges.select("shard", "node", "key").join(top.select("key", "conv_id"), "key").select("shard", "node", "conv_id"))
    above = known.select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    top_above = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    figures = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.col("ends").alias("ends_sha256")]
    return inner.join(above, ["shard", "parent"]).select(*figures).unionByName(
        top.join(top_above, "parent", "left").select(*figures))
