"""License notices in texts, by an exact set-similarity join with license templates.

A text is cut into overlapping blocks of words, long enough that every stretch
of a template's length lies in one of them. A block matches a template when it
contains the wanted share of the template's different words. The join finds
all such pairs without comparing each block with each template:

- Prefix filter: words are ordered by how many documents hold them, rarest
  first. A match must contain one of the rarest words of the template, so only
  blocks with such a word are looked at.
- Length and positional filters: the places of the first shared word in both
  ordered lists limit how many more words can be shared.

Templates of a few words, such as ``mit license``, must also stand word by
word in the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What parts words: ASCII characters other than letters and digits.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# New blocks begin every so many words, or a template's length if that is more.
STRIDE = 64


class Template(NamedTuple):
    """A license text to look for.

    ``share`` of its different words must be in a block. With ``in_order`` the
    words must stand one after another.
    """

    label: str
    text: str
    share: float = 0.8
    in_order: bool = False

    @property
    def words(self) -> list[str]:
        return [w for w in re.split(BREAKS, self.text.lower()) if w]


# Names of licenses.
PHRASES = (
    Template("gpl", "GNU General Public License", 1.0, True),
    Template("apache", "Apache License", 1.0, True),
    Template("cc-by", "CC BY", 1.0, True),
    Template("mit", "MIT License", 1.0, True),
)
# Variants, and sentences by which the texts of the licenses are known.
NOTICES = (
    Template("cc-by-nc", "CC BY-NC", 1.0, True),
    Template("cc-by-nd", "CC BY-ND", 1.0, True),
    Template("cc-by-sa", "CC BY-SA", 1.0, True),
    Template("apache", "Licensed under the Apache License; you may not use this file except in compliance with "
                       "the License. You may obtain a copy of the License at"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
                    "permitted provided that the following conditions are met"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of "
                    "the GNU General Public License as published by the Free Software Foundation"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                    "software and associated documentation files"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
)


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BREAKS), "")


def _list(words: Sequence[str]) -> Column:
    return F.array(*map(F.lit, words))


def rarest_first(docs: DataFrame, words: Sequence[str]) -> list[str]:
    """``words`` by the number of documents that hold them; equal numbers by the word itself.

    The result is as long as ``words``, whatever the size of ``docs``.
    """
    found = docs.select(F.explode(F.array_intersect(_words("text"), _list(words))).alias("word"))
    times = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return sorted(set(words), key=lambda w: (times.get(w, 0), w))


def _index(docs: DataFrame, templates: Sequence[Template], order: dict[str, int]) -> DataFrame:
    """The rare words that lead to each template: a few rows per template."""
    rows = []
    for number, t in enumerate(templates):
        ordered = sorted(set(t.words), key=order.__getitem__)
        least = max(1, math.ceil(t.share * len(ordered) - 1e-9))
        rows += [F.struct(
            F.lit(word).alias("word"), F.lit(number).alias("template"), F.lit(t.label).alias("label"),
            _list(t.words).alias("phrase"), F.lit(t.in_order).alias("in_order"), _list(ordered).alias("wanted"),
            F.lit(least).alias("least"), F.lit(place).alias("place"),
        ) for place, word in enumerate(ordered[:len(ordered) - least + 1])]
    return docs.sparkSession.range(1).select(F.inline(F.array(*rows)))


def license_matches(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """Every block of words that matches a template, and one row for each document without any.

    Reads the columns ``doc_id`` and ``text`` of ``docs``; others are left out.
    Columns: ``row`` (parts documents with equal or missing ids), ``doc_id``,
    ``n_words``, and per match ``template`` (its place in ``templates``),
    ``label``, ``containment`` (share of the template's different words that
    the block holds), ``block_start`` and, for templates in order, ``starts``:
    the word numbers, from 0, at which the phrase begins. A phrase belongs to
    one block only, while overlapping blocks can both hold a notice. Without a
    match the columns from ``template`` on are null. A null text counts as empty.
    """
    order = rarest_first(docs, sorted({w for t in templates for w in t.words}))
    index = _index(docs, templates, {w: k for k, w in enumerate(order)})
    longest = max(len(t.words) for t in templates)
    stride = max(STRIDE, longest)
    rare = sorted({r["word"] for r in index.select("word").collect()})

    # A word belongs to the block that begins last before it, and to the one before if that reaches so far.
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), i)),
                      lambda i: i.isNotNull())
    last = F.transform(places, lambda i: (i / stride).cast("int"))
    earlier = F.transform(F.filter(places, lambda i: (i % stride < longest - 1) & (i >= stride)),
                          lambda i: (i / stride).cast("int") - 1)
    known = ["row", "doc_id", "n_words"]
    blocks = (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _words("text").alias("words"))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("numbers", F.when(F.arrays_overlap("words", _list(rare)), F.array_union(last, earlier)))
        .select(*known, F.explode_outer("numbers").alias("number"), "words")
        .select(*known, (F.col("number") * stride).alias("block_start"),
                F.slice("words", F.col("number") * stride + 1, F.lit(stride + longest - 1)).alias("block"))
        .withColumn("held", F.array_intersect(_list(order), F.col("block")))
    )
    shared = F.array_intersect("wanted", "held")
    # The first shared word finds the pair; what follows it in both lists bounds how many words are shared.
    bound = 1 + F.least(F.size("wanted") - F.col("place") - 1,
                        F.size("held") - F.array_position("held", F.col("word")).cast("int"))
    pairs = (
        blocks.select("*", F.explode_outer(F.array_intersect("held", _list(rare))).alias("word"))
        .join(F.broadcast(index), "word", "left")
        .withColumn("hit", F.col("template").isNotNull() & (F.size("held") >= F.col("least"))
                    & (bound >= F.col("least")) & (F.get(shared, F.lit(0)) == F.col("word"))
                    & (F.size(shared) >= F.col("least")))
        .withColumn("starts", F.when(F.col("hit") & F.col("in_order"), F.expr(
            f"transform(filter(sequence(0, {stride - 1}), i -> slice(block, i + 1, size(phrase)) = phrase), "
            "i -> block_start + i)")))
        .withColumn("hit", F.col("hit") & (~F.col("in_order") | (F.size("starts") > 0)))
    )
    found = {"template": F.col("template"), "label": F.col("label"), "block_start": F.col("block_start"),
             "containment": F.size(shared) / F.size("wanted"), "starts": F.col("starts")}
    return pairs.select(*known, *[F.when(F.col("hit"), c).alias(n) for n, c in found.items()])


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(labels)), ",")


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: its license names and notices.

    ``n_base``, ``first_word`` and ``last_word`` count and place the names in
    ``PHRASES``, whose labels are ``base_labels``; ``labels`` has those of
    ``NOTICES`` too. ``score`` is the highest share of a template's words
    found, 0 without a match.
    """
    matches = license_matches(docs)
    base = F.col("template") < len(PHRASES)
    starts = F.when(base, F.col("starts"))
    return matches.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.coalesce(F.sum(F.when(base, F.size("starts"))), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.array_min(starts)).cast("long").alias("first_word"),
        F.max(F.array_max(starts)).cast("long").alias("last_word"),
        _joined(F.when(base, F.col("label"))).alias("base_labels"),
        _joined(F.col("label")).alias("labels"),
        F.coalesce(F.max("containment"), F.lit(0.0)).alias("score"),
    ).drop("row")
