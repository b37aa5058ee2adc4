"""Corpus operators against brute force, on small tables with odd rows and on the odd test tables."""

from __future__ import annotations

import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tripclimate.llm import (
    byte_pairs, components, exact_dedup, license_scan, line_frequency, main_text, packing, perplexity,
    simhash, subwords, toxicity,
)

LONG = "one two three four five six seven eight nine ten " * 3000
#: Invented rows: null id and text, an empty and a very long text, repeats and ties, clashing extra columns.
ROWS = [(1, "A b c d", "en", "s", 7, "x"), (2, "A b c d", "en", "s", 7, "y"), (2, "A b c d", "en", "s", 7, "y"),
        (3, None, None, None, None, None), (None, "", "de", "s", 0, "z"), (4, LONG, "en", "t", len(LONG), "w"),
        (5, "Write to jo@mail.example.com or 10.0.0.1", "en", "s", 40, "v")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("locator", F.lit(1)).withColumn("kept", F.lit("no"))


def odd_texts(spark):
    rows = spark.read.parquet(data_dir("odd") + "/documents.parquet").select("doc_id", "text")
    return rows, {r.doc_id: r.text or "" for r in rows.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_quality_figures_match_brute_force(spark):
    _, texts = odd_texts(spark)
    rows = line_frequency.judge(spark, spark.read.parquet(data_dir("odd") + "/documents.parquet")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = words(texts[row.doc_id])
        seen = Counter(zip(own, own[1:], own[2:]))
        covered = {i + k for i in range(len(own) - 2) if seen[tuple(own[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in texts[row.doc_id].split("\n") if words(x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(covered))


def test_common_lines_deplete_all_texts_but_one(spark):
    rows = [(i, f"{'word ' * 60}\nown {i}", "host") for i in range(6)] + [(9, " ".join(map(str, range(60))), "host")]
    judged = line_frequency.judge(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                  max_documents=5, least_words=1)
    common = {r.doc_id: r.n_common_chars for r in judged.collect()}
    assert sorted(common.values()) == [0, 0] + [300] * 5 and common[9] == 0


def test_the_size_of_a_host_does_not_change_what_is_common_there(spark):
    shared = " ".join(f"s{k}" for k in range(90))

    def text(i):  # a third of the texts are little more than a shared line; one in 200 hold another
        own = " ".join(f"w{i}x{k}" for k in range(9 if i % 3 == 0 else 60))
        return own + "\n" + (shared if i % 3 == 0 else "rare line" if i % 200 == 1 else f"end {i}")

    rows = [(i, text(i), f"host{n}") for n in (60, 600, 6000) for i in range(n)]
    judged = line_frequency.judge(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = {r.host: (r.rejected, r.touched) for r in judged.groupBy("host").agg(
        F.count_if(~F.col("kept")).alias("rejected"), F.count_if(F.col("n_common_chars") > 0).alias("touched")).collect()}
    assert found == {f"host{n}": (n // 3 - 1, n // 3 - 1) for n in (60, 600, 6000)}


def test_common_lines_are_taken_out_of_kept_texts(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(7)]
    rows = [(i, f"{own[i]}\n\n All rights RESERVED \nend {i}", "host", -1) for i in range(6)] + [(6, own[6], "host", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    kept = line_frequency.keep_sound(spark, docs, max_documents=5)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    found = {r.doc_id: r for r in kept.collect()}
    holders = [i for i in range(6) if found[i].text == rows[i][1]]
    assert len(found) == 7 and len(holders) == 1 and found[6].text == own[6]
    for i in set(range(6)) - set(holders):
        assert found[i].text == f"{own[i]}\n\nend {i}" and found[i].n_chars == len(found[i].text)


def test_short_lines_stay_and_broadcasts_change_nothing(spark):
    code = [(i, "\n".join([f"w{i}x{k} = {k}\n}}" for k in range(60)] + ["Copyright of the example host"]), f"h{i % 2}", 0)
            for i in range(30)]
    docs = spark.createDataFrame(code, "doc_id long, text string, source string, n_chars int")
    texts = {r.doc_id: r.text for r in line_frequency.keep_sound(spark, docs).collect()}
    assert len(texts) == 30 and all(t.count("}") == 60 for t in texts.values())
    assert sum("Copyright" in t for t in texts.values()) == 2  # one text of each host keeps the line
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for key in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
        spark.conf.set(key, "-1")
    try:
        assert {r.doc_id: r.text for r in line_frequency.keep_sound(spark, docs).collect()} == texts
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_exact_copies_keep_the_greatest_id_once(spark, docs):
    kept = exact_dedup.keep_last(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]


def test_clashing_digests_are_told_apart_by_full_text(spark):
    rows = spark.createDataFrame([(1, "ab"), (2, "ab"), (3, "ac"), (4, "b")], "doc_id long, text string")
    found, _, _ = exact_dedup.match_copies(spark, rows, digest=lambda t: F.substring(t, 1, 1))
    assert {(r.id, r.stays.id, r.n) for r in found.collect()} == {(1, 2, 2), (2, 2, 2), (3, 3, 1), (4, 4, 1)}


def test_state_remembers_earlier_deliveries(spark, scratch):
    for ids in ([1, 2], [3]):
        rows = spark.createDataFrame([(i, "same") for i in ids], "doc_id long, text string")
        found, _, _ = exact_dedup.match_copies(spark, rows, state_dir=scratch + "/state")
    assert [(r.id, r.stays.id, r.n) for r in found.collect()] == [(3, 3, 3)]


def test_clashing_digests_of_two_deliveries_keep_both_texts(spark, scratch):
    """Digests cut to one letter clash; a repeated delivery gives the same result again."""
    deliveries = [[(1, "ab"), (2, "b")], [(3, "ac"), (4, "b")], [(5, "ab"), (0, "ac"), (6, None)]]
    want = [{(1, 1, 1), (2, 2, 1)}, {(3, 3, 1), (4, 4, 2)}, {(5, 5, 2), (0, 3, 2), (6, 6, 1)}]

    def deliver(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        options = {"digest": lambda t: F.substring(t, 1, 1), "state_dir": scratch + "/state"}
        found, _, _ = exact_dedup.match_copies(spark, docs, **options)
        return {(r.id, r.stays.id, r.n) for r in found.collect()}

    for rows, expected in zip(deliveries, want):
        assert deliver(rows) == expected
        assert deliver(rows[::-1]) == expected


def test_a_repeated_delivery_keeps_its_rows(spark, docs, scratch):
    kept = [sorted(r.doc_id for r in exact_dedup.keep_last(spark, docs, state_dir=scratch + "/state").collect()) for _ in range(2)]
    assert kept == [[2, 3, 4, 5]] * 2


def test_fingerprints_match_brute_force(spark):
    _, texts = odd_texts(spark)
    for text in [*list(texts.values())[:60], "a", "a b", " A\tb\nC ", ""]:
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(own[i:i + 3]) for i in range(len(own) - 2)] or [" ".join(own)] * bool(own)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("seed", range(3))
def test_trie_join_finds_the_components_of_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(simhash, "NODE_SIZE", 16)
    rng = np.random.default_rng(seed)
    values = list(rng.integers(0, 2 ** 63, 20, np.uint64))
    for _ in range(200):
        values.append(values[rng.integers(len(values))] ^ np.uint64(1 << int(rng.integers(64))) ^ np.uint64(1 << int(rng.integers(64))))
    values = np.unique(values)
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None]) <= 2)
    want = simhash.components_of(len(values), near[:, 0], near[:, 1])
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    roots = components.connected_components(spark, simhash.link_fingerprints(spark, table, 2)).collect()
    root = {r.node: r.root for r in roots}
    got = [root.get(int(v), int(v)) for v in values.view(np.int64)]
    assert len(set(zip(want.tolist(), got))) == len(set(got)) == len(set(want.tolist()))


def test_near_duplicates_keep_one_row_each(spark, docs):
    assert sorted(r.doc_id or 0 for r in simhash.keep_one_each(spark, docs).collect()) == [1, 3, 4, 5]


def test_packing_is_gapless_and_covers_every_token(spark, docs):
    packed = packing.pack(spark, docs, subwords.vocabulary_path("byte_bpe_50k.tiktoken")).toPandas()
    own = packed[packed.doc_id == 4].sort_values("piece")
    assert (own.length.iloc[1:] == 2048).all() and own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    filled = packed.sort_values(["sequence_id", "offset"])
    assert (filled.groupby("sequence_id").length.cumsum() - filled.length == filled.offset).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 2048 and len(packed.doc_id.dropna().unique()) == 5


def test_crossing_packings_saves_sequences():
    lengths = np.random.default_rng(0).integers(300, 1000, 300)
    first = packing.place(lengths, np.full(300, -1), np.arange(300), 2048)
    best = packing.evolve(lengths, [], 2048, seed=1)
    assert np.bincount(best, lengths).max() <= 2048
    assert packing.cost(lengths, best)[0] == 102 < packing.cost(lengths, first)[0]


def test_packed_pieces_hold_the_tokens_of_their_texts(spark, docs):
    path = subwords.vocabulary_path("byte_bpe_50k.tiktoken")
    packed = packing.pack(spark, docs, path, keep=["doc_id", "digest"]).toPandas()
    token = {rank: part for part, rank in subwords.parse_ranks(subwords.read_file(path)).items()}
    assert (packed.ids.map(len) == 4 * packed.length).all()
    for doc_id, text, *_, digest in ROWS:
        own = packed[packed.digest.isna() if digest is None else packed.digest == digest]
        own = own[~own.duplicated("piece")].sort_values("piece")  # one of the repeated rows
        *ids, end = np.frombuffer(b"".join(map(bytes, own.ids)), "<u4").tolist()
        assert b"".join(map(token.get, ids)).decode() == (text or "") and end == 0


def test_byte_pairs_match_the_public_tokenizer():
    encoder = byte_pairs.PairEncoder(subwords.read_file(subwords.vocabulary_path("byte_bpe_multi_50k.tiktoken")))
    public = tiktoken.Encoding("same", pat_str=subwords.SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})
    texts = ["", " a  b\n\n c ", "it's I'll 12345 ½²", "żółć 你好 🤯🤯", "abab" * 40, LONG]
    for text, entries in zip(texts, encoder.encode(texts)):
        assert ",".join(e[1] for e in entries) == ",".join(map(str, public.encode_ordinary(text)))
        assert b"".join(e[2] for e in entries).decode() == text


def test_a_word_is_merged_once(monkeypatch):
    encoder = byte_pairs.PairEncoder(subwords.read_file(subwords.vocabulary_path("byte_bpe_multi_50k.tiktoken")))
    merged, merge = [], encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda words: merged.extend(words) or merge(words))
    for text in ("of zyxwvut, zyxwvut", "a zyxwvut. zyxwvut!", "zyxwvut"):
        list(encoder.encode([text]))
    assert sorted(merged) == [b" zyxwvut", b"zyxwvut"]


def test_toxicity_is_learned_from_labels(spark):
    rows = [(i, f"plain words number {'idiotic' if i % 3 == 0 else 'friendly'} here") for i in range(90)]
    table = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    found = toxicity.scores(table, toxicity.train(table, labels), ["doc_id"]).collect()
    assert all((r.score > 0.5) == (r.doc_id % 3 == 0) for r in found if r.doc_id is not None and r.doc_id >= 60)


def test_licenses_by_name_and_by_template(spark):
    rows = [(1, "x\n\nLicensed under CC BY-NC 4.0.\n\ny"), (2, "the MIT License, mit license"), (3, None), (4, "a license")]
    found = {r.doc_id: r for r in license_scan.scan(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].matched == ["cc-by-nc"] and found[1].score == 1 and not found[1].places
    assert [p.start for p in found[2].places] == [1, 3] and found[3].n_words == 0 and not found[4].places


def test_scattered_words_are_no_notice_and_conditions_are_told_apart(spark):
    rows = ["The band released their album under the bridge and a license from MIT was needed",
            "Released under the terms of the MIT license",
            "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
            "This work is licensed under a Creative Commons Attribution 4.0 International License.",
            "permission " + "the of and to " * 20000]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.matched for r in license_scan.scan(spark, docs.unionByName(docs)).collect()}
    assert [found[i] for i in range(5)] == [[], ["mit"], ["cc-by-nc"], ["cc-by"], []]
    assert license_scan.scan(spark, docs.limit(0)).count() == 0


def test_main_text_leaves_out_what_surrounds_the_article():
    page = ("<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav><script>var a='</p>'</script>"
            "<div class='main'><h1>Title</h1><p>One, two &amp;\n three.<p>Four<br>five</div>"
            "<div class='comments'><p>No, no, no, never.</p></div><footer>End</footer>")
    assert main_text.extract(page) == "Title\n\nOne, two & three.\n\nFour five"
    assert main_text.extract(None) == "" and main_text.extract("<p>cut <b off") == "cut"


def test_main_text_keeps_all_of_an_article_with_inner_containers():
    long = "A sentence, with a comma, that goes on for a while. " * 6
    body = "".join(f"<p>{i} {long}</p>" for i in range(10))
    want = ["Title", "Short lead.", *(f"{i} {long}".strip() for i in range(10)), "Last words."]
    inner = f"<h1>Title</h1><p>Short lead.</p><div>{body}</div><section><p>Last words.</p></section>"
    wrapped = f"<div><h1>Title</h1></div><div><p>Short lead.</p><div>{body}</div></div><section><p>Last words.</p></section>"
    menu = "<div><a href='/'>Home</a> <a href='/b'>More</a></div>"
    for part in (inner, wrapped):
        for page in (f"<article>{part}</article>", f"<main>{part}</main>", f"<div>{part}</div>"):
            assert main_text.extract(f"<body>{menu}{page}{menu}</body>").split("\n\n") == want


PROSE = "".join(f"<p>Sentence {i}, with a comma, that goes on for a while, as sentences do.</p>" for i in range(6))
TEXT = PROSE.replace("</p><p>", "\n\n")[3:-4]


@pytest.mark.parametrize("page", [
    f'<div class="content has-sidebar">{PROSE}</div><div class="sidebar"><p>Aside, aside.</p></div>',
    f'<article class="post comments-open">{PROSE}</article><ol class="comment-list"><li><article class="comment"><p>No, never, no.</p></article></ol>',
    f'<form id="page"><div>{PROSE}</div></form><footer><p>End</p></footer>',
    f'<form><div class="header">Top</div><article>{PROSE}</article></form>',
    f'<article>{PROSE}</article><div>Copyright by Example</div><p>Buy this, now.</p><section><p>Readers say, well, a lot.</p></section>',
    f'<div>{PROSE}</div><div>Copyright by Example</div>',
    f'<div title="a > b" data-x=\'<p>"\'>{PROSE}</div>',
])
def test_main_text_of_common_layouts(page):
    assert main_text.extract(f"<html><body>{page}</body></html>") == TEXT


def test_deeply_nested_pages_are_read_quickly():
    started = time.process_time()
    assert main_text.extract('<div class="sidebar">' * 25_000 + "<div>" * 25_000 + PROSE) == TEXT
    assert time.process_time() - started < 3


def plain_cost(texts):
    """A plain recursive version of the smoothed model: the cost in bits of each text's characters."""
    tables = {4: Counter(t[i:i + 4] for t in texts for i in range(len(t) - 3))}
    for k in (3, 2, 1):
        tables[k] = Counter(g[1:] for g in tables[k + 1])
    cuts = {}
    for k, table in tables.items():
        n = [max(1, sum(v == i for v in table.values())) for i in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        cuts[k] = [0] + [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i) for i in (1, 2, 3)]

    def chance(gram):
        k = len(gram)
        if k == 0:
            return 2 ** -16
        after = {g: v for g, v in tables[k].items() if g[:-1] == gram[:-1]}
        if not after:
            return chance(gram[1:])
        rest = sum(cuts[k][min(v, 3)] for v in after.values())
        own = after.get(gram, 0)
        return (own - cuts[k][min(own, 3)] + rest * chance(gram[1:])) / sum(after.values())

    return lambda t: -np.mean([np.log2(chance(t[i:i + 4])) for i in range(len(t) - 3)])


def test_perplexity_equals_a_plain_model(spark):
    trusted, others = ["the cat sat on the mat", "a hat on a cat, a cat on a mat"], ["the hat", "zq\u4e2d!", None, ""]
    rows = [(i, t, i < len(trusted)) for i, t in enumerate(trusted + others)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trusted boolean")
    priced = perplexity.costs(spark, perplexity.gram_counts(docs.select("text", "trusted")))
    cost = plain_cost(["\n\n\n" + t for t in trusted])
    for frequent in (1 << 20, 5):  # the second leaves most n-grams to the join
        for row in perplexity.perplexities(spark, docs, priced, ["doc_id"], frequent=frequent).collect():
            text = rows[row.doc_id][1]
            assert row.perplexity == (pytest.approx(2 ** cost("\n\n\n" + text)) if text else None)


def test_pipeline_keeps_columns_and_handles_odd_and_empty_tables(spark, docs):
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, "").columns == docs.columns, name
        corpus_pipeline.STAGES[-1][1](spark, table, "").count()
