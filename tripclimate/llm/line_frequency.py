"""Quality rules: lines that many documents of a host share, and rules on each text's own words.

A line (lower case, trimmed) that stands in more than a share
``max_share`` of the different texts of one host is boilerplate there, whatever the host's size,
unless no more than ``max_documents`` texts hold it. It is taken away from every text but one (the
one with the smallest content hash), and a document that loses most of its characters by that is
rejected. Exact copies count as one text, so copying a document doesn't turn its own lines into
boilerplate.

Only DataFrame functions run. A frequent line is counted per (host, line, text) before the
counts meet, so neither a large host nor a common line lands in one task. Documents then meet one
small row per host, so their texts are neither stored again nor shuffled while that table can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclimate.llm.tables import free_name, save

WHITE = " \t\n\x0b\f\r"
SYMBOL = r"[#*$%&|<>]"


def spaced(text: Column) -> Column:
    """``text`` with every ASCII white-space character turned into a space."""
    for c in WHITE[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return text


def line_key(line: Column) -> Column:
    """The hash by which equal lines find each other."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(WHITE))))


def with_repeated_words(df: DataFrame) -> DataFrame:
    """Replace ``words`` by ``n_repeat_words``: words in three-word windows that occur twice or more.

    A window's key is its hash with the lowest bits replaced by the window's place, so
    sorting plain numbers puts equal windows side by side and in order. Neighbours with
    equal hashes are then compared word by word.
    """
    words, keys, pairs, places, mask = (F.col(c) for c in ("words", "keys", "pairs", "places", "mask"))

    def window(word: Column, i: Column) -> Column:
        return F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))

    def pair(a: Column, b: Column) -> Column:
        return F.when(a.bitwiseOR(mask) == b.bitwiseOR(mask), F.array(a.bitwiseAND(mask), b.bitwiseAND(mask)))

    def same_words(places: Column) -> Column:
        a, b = F.get(places, F.lit(0)).cast("int"), F.get(places, F.lit(1)).cast("int")
        return F.slice(words, a + 1, F.lit(3)) == F.slice(words, b + 1, F.lit(3))

    all_but_two = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    all_but_first = F.slice(keys, F.lit(2), F.greatest(F.size(keys) - 1, F.lit(0)))
    return (df.withColumn("mask", F.expr("shiftleft(1L, length(bin(n_words))) - 1"))
            .withColumn("keys", F.transform(all_but_two, window))
            .withColumn("keys", F.sort_array(F.transform(keys, lambda h, i: h.bitwiseOR(mask) - mask + i)))
            .withColumn("pairs", F.filter(F.zip_with(keys, all_but_first, pair), lambda p: p.isNotNull()))
            .withColumn("places", F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, same_words)))))
            .withColumn("n_repeat_words", F.aggregate(
                F.transform(places, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(places, j + 1) - p, F.lit(3)))),
                F.lit(0).cast("long"), lambda total, x: total + x))
            .drop("words", "keys", "pairs", "places", "mask"))


def text_measures(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """One pass over the texts: id, host, content hash, word and line figures, and the hashed lines."""
    text, lines = F.col("text"), F.col("lines")
    hashed = F.transform(lines, lambda line: F.struct(line_key(line).alias("line"), F.length(line).alias("chars")))
    measured = (
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(host_col), F.lit("")).alias("host"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .withColumn("spaced", spaced(text))
        .withColumn("words", F.array_remove(F.split("spaced", " "), ""))
        .withColumn("lines", F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != ""))
        .select("doc_id", "host", "words", F.xxhash64(text).alias("content"), F.length(text).alias("n_chars"),
                F.size("words").cast("long").alias("n_words"),
                F.length(F.replace("spaced", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                hashed.alias("lines")))
    return with_repeated_words(measured)


def host_lines(spark: SparkSession, docs: DataFrame, text_col: str, host_col: str, max_documents: int,
               max_share: float, least_line: int) -> DataFrame:
    """Per ``host`` that has any: its ``common`` lines, each with the text that keeps it.

    A line must stand in over a share ``max_share`` of a host's texts, so a host has at most
    ``1 / max_share`` times as many of them as its average text has lines, however many texts it has.
    Each text also counts once under the line NULL, which gives the number of texts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE))) >= least_line)
    keys = F.concat(F.array(F.lit(None).cast("long")), F.array_distinct(F.transform(lines, line_key)))
    held = docs.select(F.coalesce(F.col(host_col), F.lit("")).alias("host"), F.xxhash64(text).alias("content"),
                       F.explode(keys).alias("line"))
    counts = save(spark, held.distinct().groupBy("host", "line").agg(
        F.count("*").alias("texts"), F.min("content").alias("holder"))
        .where(F.col("line").isNull() | (F.col("texts") > max_documents)), "line-counts")
    totals = counts.where(F.col("line").isNull()).select("host", F.col("texts").alias("host_texts"))
    common = (counts.where(F.col("line").isNotNull()).join(totals, "host")
              .where(F.col("texts") > max_share * F.col("host_texts")))
    return save(spark, common.groupBy("host").agg(F.collect_list(F.struct("line", "holder")).alias("common")), "common-lines")


def with_common_lines(measured: DataFrame, hosts: DataFrame) -> DataFrame:
    """``measured`` plus the keys of the ``removed`` lines of each text, and the characters on them.

    Only the table of hosts travels if it is small enough to broadcast.
    """
    mine = F.array_intersect(F.col("lines.line"), F.col("common.line"))
    away = F.filter("common", lambda c: F.array_contains("mine", c["line"]) & (c["holder"] != F.col("content")))
    lost = F.filter("lines", lambda line: F.array_contains("removed", line["line"]))
    return (measured.join(hosts, "host", "left").withColumn("mine", mine)
            .withColumn("removed", F.when(F.size("mine") > 0, F.transform(away, lambda c: c["line"])))
            .withColumn("n_common_chars", F.when(F.size("removed") > 0, F.aggregate(
                lost, F.lit(0).cast("long"), lambda total, line: total + line["chars"])).otherwise(0))
            .drop("common", "mine"))


def fails_alone(least_words: int) -> Column:
    """Too few words, or more than half of them in repeated three-word windows."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def depleted(least_left: float) -> Column:
    """Too little text is left without the common lines."""
    return F.col("n_chars") - F.col("n_common_chars") < least_left * F.col("n_chars")


def judge(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          host_col: str = "source", max_documents: int = 5, max_share: float = 0.01, least_left: float = 0.2,
          least_words: int = 50, least_line: int = 15) -> DataFrame:
    """One row per document with its figures and whether it is kept.

    ``base_failed``: fewer than ``least_words`` words, or more than half of them in repeated
    three-word windows. ``n_common_chars``: characters on lines that more than ``max_documents``
    different texts of the host, and more than a share ``max_share`` of them, hold. Lines of fewer than
    ``least_line`` characters, such as a lone brace, never count as common. A document is rejected if
    ``base_failed``, or if less than ``least_left`` of its characters are left without those lines.

    A null text has no words and fails; documents without a host form one host; repeated
    rows and ids are judged row by row; an empty table gives an empty result.
    """
    hosts = host_lines(spark, docs, text_col, host_col, max_documents, max_share, least_line)
    return (with_common_lines(text_measures(docs, id_col, text_col, host_col), hosts)
            .withColumn("base_failed", fails_alone(least_words))
            .withColumn("kept", ~F.col("base_failed") & ~depleted(least_left)).drop("lines", "removed"))


def keep_sound(spark: SparkSession, docs: DataFrame, text_col: str = "text", host_col: str = "source",
               max_documents: int = 5, max_share: float = 0.01, least_left: float = 0.2, least_words: int = 50,
               least_line: int = 15, length_col: str = "n_chars") -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with all their columns and without their common lines.

    Where lines are taken away, the text's length (if there is such a column) is updated.
    """
    hosts = host_lines(spark, docs, text_col, host_col, max_documents, max_share, least_line)
    whole = free_name(docs, "whole")
    measured = text_measures(docs.withColumn(whole, F.struct(*docs.columns)), whole, text_col, host_col)
    # a filter would be moved below the figures and compute them anew for every place in a text
    sound = F.when(~fails_alone(least_words) & ~depleted(least_left), F.array(F.struct("doc_id", "removed")))
    row, changed = F.col("doc_id"), F.size("removed") > 0
    others = F.filter(F.split(row[text_col], "\n"), lambda line: ~F.array_contains("removed", line_key(line)))
    columns = {text_col: F.col("text")}
    if length_col in docs.columns:
        length = F.length("text").cast(docs.schema[length_col].dataType)
        columns[length_col] = F.when(changed, length).otherwise(row[length_col])
    return (with_common_lines(measured, hosts).select(F.inline(sound))
            .select("doc_id", "removed", F.when(changed, F.array_join(others, "\n")).otherwise(row[text_col]).alias("text"))
            .select(*(columns.get(c, row[c]).alias(c) for c in docs.columns)))
