"""What the corpus jobs return, against plain versions on whole tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripclimate.llm import jobs, prefix_trie, subword_lattice
from tripclimate.llm.subwords import vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


def table(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet").collect()


def test_best_documents_match_a_plain_search(spark, root):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    bags = {r.doc_id: Counter(term.findall(lower(r.text))) for r in table(spark, root, "documents")}
    bags = {i: b for i, b in bags.items() if b}
    N, L = len(bags), sum(b.total() for b in bags.values())
    df = Counter(t for b in bags.values() for t in b)
    want = set()
    for item in table(spark, root, "benchmark"):
        own = set(term.findall(lower(item.text)))
        w = {t: math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) for t in own}
        found = []
        for i, b in bags.items():
            m = 100 - 50 + 50 * b.total() * N // L
            score = sum(w[t] * (10 ** 9 * b[t] // (1000 * b[t] + 20 * m)) for t in own if t in b)
            if score > 0:
                found.append((-score, i))
        want |= {(item.item_id, k, i, -s) for k, (s, i) in enumerate(sorted(found)[:50], 1)}
    got = jobs.best_documents(spark, root)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == want


def test_language_model_base_scores_match_plain_counts(spark, root, monkeypatch):
    monkeypatch.setattr(subword_lattice.scores, "__defaults__", ("text", 500))  # leaves most words to the join
    texts = {r.doc_id: WORD.findall(lower(r.text)) + ["\n"] for r in table(spark, root, "documents")}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(w for i, own in texts.items() if not held[i] for w in own)
    N, V = counts.total(), len(counts)
    rows = jobs.language_model_scores(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = texts[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (N + 0.1 * (V + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(w in counts for w in own), N)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_training_makes_unseen_texts_likelier(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    unseen, training = docs.where("doc_id % 5 = 0"), docs.where("doc_id % 5 > 0")

    def total(training):
        path = vocabulary_path("piece_bpe_32k.model")
        return subword_lattice.scores(spark, unseen, training, path, ["doc_id"]).agg(F.sum("score")).first()[0]

    assert total(training) > 0.8 * total(training.limit(0))


def test_lattice_sums_over_all_segmentations(spark):
    lattice = object.__new__(subword_lattice.Lattice)
    lattice.units = {u: math.log(p) for u, p in {"▁": .1, "▁a": .2, "a": .05, "b": .1, "ab": .04, "▁ab": .01}.items()}
    lattice.bytes, lattice.longest, lattice.end = [math.log(.001)] * 256, 3, -1.0

    def plain(text):
        if not text:
            return 1.0
        ways = .001 ** len(text[0].encode()) * plain(text[1:])
        return ways + sum(math.exp(p) * plain(text[len(u):]) for u, p in lattice.units.items() if text.startswith(u))

    for word in ("a", "ab", "abba", "zé", "aabab"):
        assert lattice.log10(word.encode()) == pytest.approx(math.log10(plain("▁" + word)))
        assert lattice.log10_of_long("▁" + word) == pytest.approx(lattice.log10(word.encode()))
    assert lattice.log10(b"z" * 500) == pytest.approx(math.log10(.1 + .001 ** 3) - 1500)  # far below the smallest float


def test_each_counted_word_has_one_price(spark):
    """Invented texts of the same few words, dealt over several tasks."""
    docs = spark.range(40, numPartitions=4).select(F.lit("one two three").alias("text"))
    with open(vocabulary_path("piece_bpe_32k.model"), "rb") as file:
        lattice = subword_lattice.Lattice(file.read(), np.ones(32_000), 40)
    prices = subword_lattice.word_prices(subword_lattice.word_counts(docs), spark.sparkContext.broadcast(lattice)).collect()
    assert sorted((bytes(r.word), r.n, r.ways) for r in prices) == [
        (word, 40, lattice.log10(word)) for word in (b"\n", b"one", b"three", b"two")]


def plain_trie(turns):
    own = defaultdict(list)
    for r in turns:
        own[r.conv_id].append(((r.turn is not None, r.turn or 0), r.role or "", r.text or ""))

    def digest(t):
        return hashlib.sha256(f"{len(t[1])}:{t[1]}:{t[2]}".encode()).digest()[:16]

    own = {c: [t[1:] for t in sorted(ts, key=lambda t: (t[0], t[1], digest(t)))] for c, ts in own.items()}
    rebuilt = {c: own.get(c - c % 20, [])[:zlib.crc32(str(c).encode()) % 4] + ts[zlib.crc32(str(c).encode()) % 4:]
               for c, ts in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, ts in sorted(rebuilt.items()):
        ends[tuple(ts)].append(str(c))
        for d in range(len(ts) + 1):
            members[tuple(ts[:d])].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node in members:
        worth = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += worth
    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), children[n], leaves[n], saved[n],
             hashlib.sha256(",".join(ends[n]).encode()).hexdigest()) for n in members}


def test_conversation_prefixes_match_a_plain_trie(spark, root):
    got = jobs.conversation_prefixes(spark, root)
    assert {tuple(r) for r in got.collect()} == plain_trie(table(spark, root, "conversations"))


def test_copies_across_shards_and_spilled_messages(spark, monkeypatch):
    """Invented turns: many copies, a common beginning and a turnless conversation over many small shards."""
    rows = [(c, t, "user", f"t{t} {c % 7 if t > 2 else ''}") for c in range(300) for t in range(1 + c % 5)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    want = plain_trie(turns.collect())
    monkeypatch.setattr(prefix_trie, "HELD", 3)
    monkeypatch.setattr(prefix_trie.pass_up, "__defaults__", (3,))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        taken, opener = F.crc32(F.col("conv_id").cast("string")) % 4, F.col("conv_id") - F.col("conv_id") % 20
        paths = prefix_trie.with_borrowed_turns(prefix_trie.turn_paths(turns), opener, taken, most=3)
        assert {tuple(r) for r in prefix_trie.summarise(spark, paths).collect()} == want
        assert prefix_trie.summarise(spark, paths.limit(0)).count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
