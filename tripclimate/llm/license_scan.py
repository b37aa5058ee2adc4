"""License notices in texts, found by an exact set-similarity join with notice templates.

A block (text between blank lines) matches a template if it holds at least ``threshold`` of the
template's distinct words. Words are ordered by how many blocks of the whole corpus hold them,
rarest first. Then a match must share one of the template's first few words (prefix filter),
must be long enough (length filter), and at the shared word's place enough words must be left
on both sides (positional filter). What passes is counted exactly, so no match is lost. Words
scattered over a long block are no notice: enough of them must stand within half as much again as
the template's length.

Only DataFrame functions run. Texts are read once; the templates are a small fixed table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclimate.llm.tables import save

#: Standard notices, by the label that they stand for.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-nc", "creative commons attribution non commercial"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc-by-nd", "creative commons attribution noderivatives"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]
#: Two-word phrases that name a license, and the label of "general public license".
NAMES = ["mit", "apache"]
#: What lies between words in lower-case text: ASCII characters but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLANK_LINE = r"\n[ \t\r]*\n"


def phrase_places(words: Column) -> Column:
    """Start and label of every "mit license", "apache license" and "general public license"."""
    def at(word: Column, i: Column) -> Column:
        one, two = F.get(words, i - 1), F.get(words, i - 2)
        named = F.when(one.isin(NAMES), F.struct((i - 1).alias("start"), one.alias("label")))
        return F.when(word == "license", named.when((one == "public") & (two == "general"), F.struct(
            (i - 2).alias("start"), F.lit("gpl").alias("label"))))

    found = F.filter(F.transform(words, at), lambda x: x.isNotNull())
    return F.when(F.array_contains(words, "license"), found)


def scan(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.9) -> DataFrame:
    """One row per document: its words, the named licenses' places, matched labels and best score.

    Columns: ``doc_id``, ``n_words``, ``places`` (start and label of each phrase), ``matched``
    (labels whose templates match a block; there, "cc-by" gives way to "cc-by-nc" and the like) and ``score`` (the greatest share of a template in a
    block, if it matches, else 0). Null texts have no words; repeated rows are scanned one by
    one; an empty table gives an empty result.
    """
    sets = [(label, sorted(set(text.split())), len(text.split()) * 3 // 2 + 1) for label, text in templates]
    vocabulary = sorted({w for _, words, _ in sets for w in words})
    text = F.lower(F.coalesce(text_col, F.lit("")))
    blocks = F.transform(F.split(text, BLANK_LINE), lambda b: F.array_remove(F.split(b, GAP), ""))
    known = F.transform("blocks", lambda b: F.filter(F.transform(b, lambda w, i: F.when(
        w.isin(vocabulary), F.struct(w.alias("word"), i.alias("at")))), lambda spot: spot.isNotNull()))
    read = save(spark, docs.select(F.col(id_col).alias("doc_id"), blocks.alias("blocks"))
                .withColumn("words", F.flatten("blocks"))
                .select("doc_id", F.size("words").cast("long").alias("n_words"),
                        phrase_places(F.col("words")).alias("places"), known.alias("blocks"),
                        F.monotonically_increasing_id().alias("row")), "license-words")

    held = read.select("row", F.posexplode("blocks").alias("block", "spots"))
    held = held.withColumn("words", F.array_distinct("spots.word"))
    # at most one row per word of the templates
    counts = dict(held.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    prefixes = []
    for label, words, reach in sets:
        need = math.ceil(threshold * len(words) - 1e-9)
        ranked = sorted(words, key=order.index)
        prefixes += [(w, label, ranked, need, reach, at) for at, w in enumerate(ranked[:len(words) - need + 1])]
    prefixes = spark.createDataFrame(prefixes, "word string, label string, wanted array<string>, need int, reach int, at int")

    ordered = held.withColumn("words", F.array_intersect(F.array(*map(F.lit, order)), "words"))
    shared = ordered.select("row", "block", "spots", "words", F.posexplode("words").alias("place", "word"))
    left = F.least(F.size("wanted") - F.col("at"), F.size("words") - F.col("place"))
    overlap = F.size(F.array_intersect("words", "wanted"))

    def starts_notice(spot: Column, i: Column) -> Column:
        near = F.filter(F.slice("spots", i + 1, F.col("reach")), lambda s: s["at"] < spot["at"] + F.col("reach"))
        return F.size(F.array_intersect("wanted", F.transform(near, lambda s: s["word"]))) >= F.col("need")

    narrower = F.filter("labels", lambda a: ~F.exists("labels", lambda b: b.startswith(F.concat(a, F.lit("-")))))
    matches = (shared.join(F.broadcast(prefixes), "word")
               .where((F.size("words") >= F.col("need")) & (left >= F.col("need") - F.least("at", "place")))
               .where(overlap >= F.col("need")).where(F.size(F.filter("spots", starts_notice)) > 0)
               .groupBy("row", "block").agg(F.collect_set("label").alias("labels"), F.max(overlap / F.size("wanted")).alias("score"))
               .groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list(narrower))).alias("matched"), F.max("score").alias("score")))
    return (read.drop("blocks").join(matches, "row", "left").drop("row")
            .withColumn("matched", F.coalesce("matched", F.array().cast("array<string>")))
            .withColumn("places", F.coalesce("places", F.expr("array()").cast(read.schema["places"].dataType)))
            .fillna(0.0, "score"))
