"""Byte-level BPE encoding as recursive DuckDB queries inside each partition, and decoding of the ids.

A text is cut at single spaces, and only words that a worker hasn't seen are encoded. They go
into DuckDB as one row per word: the list of its tokens, first a token per byte, and the list
of the ranks at which neighbours merge. Each step of the recursion merges each word's leftmost
pair of least rank and looks up the two pairs that the new token forms. Words without a known
pair leave the recursion. A word takes as many steps as it has merges; ordinary words are short.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclimate.llm.subwords import SPLIT, parse_ranks, parts, read_file

#: Words and parts that a worker remembers before it starts anew, and parts encoded by one query.
REMEMBERED, AT_ONCE = 1_000_000, 50_000

#: Stands for "no token" at a word's edges, and for "no merge" among ranks: above all of them.
EDGE, NONE = -1, 2**31 - 1

ENCODE_SQL = f"""
WITH RECURSIVE steps(word, ids, ranks) AS (
    SELECT word, ids, ranks FROM start
    UNION ALL (
        WITH least AS (
            SELECT *, list_min(ranks) AS new FROM steps
        ), pairs AS (
            SELECT *, list_position(ranks, new) AS p FROM least WHERE new < {NONE}
        )
        SELECT word, ids[:p - 1] || [new] || ids[p + 2:],
               ranks[:p - 2] || [coalesce(l.merged, {NONE}), coalesce(r.merged, {NONE})] || ranks[p + 2:]
        FROM pairs LEFT JOIN merges l ON l.a = ids[p - 1] AND l.b = new LEFT JOIN merges r ON r.a = new AND r.b = ids[p + 2]
    )
)
SELECT word, ids[2:len(ids) - 1] AS ids FROM steps WHERE list_min(ranks) = {NONE}
"""


class PairEncoder(dict):
    """Maps words and other parts of texts to (number of ids, ids joined by commas, decoded bytes)."""

    def __init__(self, content: bytes):
        super().__init__()
        self.ranks, self.split = parse_ranks(content), regex.compile(SPLIT)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.single = np.array([*(self.ranks[bytes([b])] for b in range(256)), EDGE], np.int32)
        self.double = np.full((257, 257), NONE, np.int32)  # the last row and column are a word's edges
        for token, rank in self.ranks.items():
            if len(token) == 2:
                self.double[token[0], token[1]] = rank
        merges = [(self.ranks[t[:i]], self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self.table("merges", zip("a b merged".split(), np.array(merges, np.int32).reshape(-1, 3).T))

    def table(self, name: str, columns) -> None:
        """(Re)create a DuckDB table from named columns."""
        rows = pa.table({k: pa.array(v) for k, v in columns})
        self.db.register("rows", rows)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM rows")
        self.db.unregister("rows")

    def merge(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """The position in ``words`` and the ids of each word, in any order."""
        sizes = np.array([len(w) + 2 for w in words])
        ends = np.cumsum(sizes)
        inner = np.ones(ends[-1], bool)
        inner[ends - 1] = inner[ends - sizes] = False
        codes = np.full(ends[-1], 256)
        codes[inner] = np.frombuffer(b"".join(words), np.uint8)
        ranks = np.delete(self.double[codes[:-1], codes[1:]], ends[:-1] - 1)  # without pairs across words
        starts = np.append(0, ends).astype(np.int32)
        self.table("start", {
            "word": np.arange(len(words), dtype=np.int32), "ids": pa.ListArray.from_arrays(starts, self.single[codes]),
            "ranks": pa.ListArray.from_arrays(starts - np.arange(len(starts), dtype=np.int32), ranks)}.items())
        return self.db.execute(ENCODE_SQL).fetchall()

    def learn(self, new: list[str]) -> None:
        """Encode ``new`` parts and decode their ids, and remember them and their words."""
        split = [self.split.findall(part) for part in new]
        words = [(word, word.encode()) for word in {w for pieces in split for w in pieces} if word not in self]
        longer = [w for w in words if w[1] not in self.ranks]
        found = [(word, [self.ranks[b]]) for word, b in words if b in self.ranks]
        if longer:
            found += [(longer[w][0], ids) for w, ids in self.merge([b for _, b in longer])]
        for word, ids in found:
            self[word] = len(ids), ",".join(map(str, ids)), b"".join([self.tokens[i] for i in ids])
        for part, pieces in zip(new, split):
            if len(pieces) > 1:
                counts, ids, decoded = zip(*map(self.__getitem__, pieces))
                self[part] = sum(counts), ",".join(ids), b"".join(decoded)

    def encode(self, texts: list[str]) -> Iterator[list[tuple[int, str, bytes]]]:
        """For each text, the entries of its parts in order."""
        cut = [[first, *(" " + p for p in others)] for first, *others in map(parts, texts)]
        new = list({p for own in cut for p in own if p and p not in self})
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = list({p for own in cut for p in own if p})
        for i in range(0, len(new), AT_ONCE):
            self.learn(new[i:i + AT_ONCE])
        for own in cut:
            yield [self[p] for p in own if p]


@lru_cache(maxsize=1)
def pair_encoder(content: bytes) -> PairEncoder:
    """One encoder per worker process."""
    return PairEncoder(content)


def round_trip(docs: DataFrame, ranks_path: str, keep: list[str], text_col: str = "text",
               chars_at_once: int = 2_000_000) -> DataFrame:
    """Columns ``keep``, ``ids`` (array) and ``decoded`` (binary) replaced by their digests.

    ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas) and ``decoded_sha256`` cover the
    whole text. Null and empty texts have no tokens; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(ranks_path))

    def slices(texts: list[str]) -> Iterator[list[str]]:
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size > chars_at_once:
                yield some
                some, size = [], 0
        yield some

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(shared.value)
        for batch in batches:
            counts, ids, decoded = [], [], []
            for texts in slices([t or "" for t in batch.column("text").to_pylist()]):
                for entries in encoder.encode(texts):
                    counts.append(sum(e[0] for e in entries))
                    ids.append(hashlib.sha256(",".join([e[1] for e in entries]).encode()).hexdigest())
                    decoded.append(hashlib.sha256(b"".join([e[2] for e in entries])).hexdigest())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)],
                                             names=[*keep, "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = docs.select(*keep).selectExpr("*", "0L n_tokens", "'' ids_sha256", "'' decoded_sha256").schema
    return docs.select(*keep, F.col(text_col).alias("text")).mapInArrow(encode, schema)
