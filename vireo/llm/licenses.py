"""Find license notices in texts by an exact set-similarity join, with SQL expressions only.

A text is cut into overlapping blocks of words, and each template is a set of words. Both are put
in the order of how few documents have a word. A block that holds enough of a template must then
share one of the template's first, rarest words with it, so blocks and templates are joined on
these alone. How many words either has left from there on rules out most of the other pairs; the
shared words of the rest are counted. No block that meets the threshold is missed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocks start every STEP words and are twice as long: a passage of up to STEP words lies within one.
STEP = 64
BETWEEN_WORDS = r"[\x00-/:-@\[-`{-\x7F]+"
FOUND = "struct<label:string,template:string,start:long,share:double>"


@dataclass(frozen=True)
class Template:
    """Words that stand for a license: as a phrase in just this order, or else a share of them close together."""

    label: str
    text: str
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


NAMES = tuple(Template(label, text, phrase=True) for text, label in (
    ("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit")))
# Further names, and the opening sentences of common license notices.
NOTICES = (
    *(Template(label, text, phrase=True) for text, label in (
        ("gnu lesser general public license", "lgpl"), ("gnu affero general public license", "agpl"), ("mozilla public license", "mpl"),
        ("bsd license", "bsd"), ("cc by nc", "cc-by-nc"), ("cc by sa", "cc-by-sa"), ("cc by nd", "cc-by-nd"), ("cc0", "cc0"))),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                    "documentation files to deal in the software without restriction"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
                    "the following conditions are met"),
    Template("apache", "unless required by applicable law or agreed to in writing software distributed under the license is "
                       "distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
                    "public license as published by the free software foundation"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                    "granted provided that the above copyright notice and this permission notice appear in all copies"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
    Template("cc-by", "this work is licensed under the creative commons attribution international license"),
)


def split_words(text: Column) -> Column:
    """Lower-case words: ASCII letters and digits and all characters beyond ASCII. None for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def words_by_rarity(docs: DataFrame, text: str, words: list[str]) -> list[str]:
    """The given words in the order of how many documents have them, ties by the words themselves."""
    seen = docs.select(F.explode(F.array_intersect(_strings(words), split_words(F.col(text)))).alias("word"))
    counts = {r.word: r.n for r in seen.groupBy("word").agg(F.count("*").alias("n")).collect()}  # no more than the given words
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = NAMES + NOTICES, threshold: float = 0.8,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, ``n_words`` and ``licenses``: an array of label, template, start and share.

    A phrase is listed once for each place where its words follow each other, and ``start`` is the
    place of its first word, from 0. Of any other template, each block of 128 words that holds
    ``threshold`` of its distinct words is listed with its own start, and ``share`` is what it
    holds. Rows that repeat a key stay apart. A null or empty text has no words and no licenses.
    """
    if longest := [t.text for t in templates if len(t.words) > STEP]:
        raise ValueError(f"templates of more than {STEP} words: {longest}")
    order = words_by_rarity(docs, text, sorted({w for t in templates for w in t.words}))
    place = {w: i for i, w in enumerate(order)}

    index, first_words = [], set()  # a block must have one of the first words of a template
    for t in templates:
        own = sorted(set(t.words), key=place.get)
        need = len(own) if t.phrase else math.ceil(threshold * len(own))
        for i, word in enumerate(own[: len(own) - need + 1]):
            first_words.add(word)
            index.append(F.struct(F.lit(word).alias("first"), F.lit(len(own) - i).alias("rest"), F.lit(need).alias("need"), F.lit(t.label).alias("label"),
                                  F.lit(t.text).alias("template"), F.lit(t.phrase).alias("phrase"), _strings(own).alias("own")))
    firsts = docs.sparkSession.range(1).select(F.inline(F.array(*index)))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), split_words(F.col(text)).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STEP))
    blocks = rows.select("row", "key", F.size("words").alias("n_words"), "words", F.explode(starts).alias("start"))
    blocks = blocks.select("row", "key", "n_words", "start", F.slice("words", F.col("start") + 1, F.lit(2 * STEP)).alias("block"))
    blocks = blocks.withColumn("known", F.array_intersect(_strings(order), "block"))
    blocks = blocks.withColumn("hits", F.array_intersect(_strings([w for w in order if w in first_words]), "known"))
    hits = blocks.where("start = 0 OR size(hits) > 0").withColumn("word", F.explode_outer("hits"))  # the first block keeps the row

    left = F.size("known") - F.array_position("known", F.col("word")) + 1  # known words of the block from this one on
    pairs = hits.join(firsts, (F.col("word") == F.col("first")) & (F.least(left, F.col("rest")) >= F.col("need")), "left")
    shared = F.array_intersect("known", "own")
    pairs = pairs.withColumn("shared", F.when((F.get(shared, F.lit(0)) == F.col("word")) & (F.size(shared) >= F.col("need")), F.size(shared)))

    words = F.split("template", " ")
    places = F.filter(F.sequence(F.lit(0), F.lit(STEP - 1)), lambda i: F.slice("block", i + 1, F.size(words)) == words)
    found = lambda start, share: F.struct(F.col("label"), F.col("template"), (F.col("start") + start).cast("long").alias("start"), share.alias("share")).cast(FOUND)
    here = (F.when(F.col("shared").isNull(), F.array().cast(f"array<{FOUND}>"))
            .when(F.col("phrase"), F.transform(places, lambda i: found(i, F.lit(1.0))))
            .otherwise(F.array(found(F.lit(0), F.col("shared") / F.size("own")))))
    return (pairs.select("row", "key", "n_words", here.alias("here")).groupBy("row")
            .agg(F.first("key").alias(key), F.first("n_words").cast("long").alias("n_words"), F.flatten(F.collect_list("here")).alias("licenses"))
            .drop("row"))
