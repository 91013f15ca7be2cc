"""Finding licence notices: phrases by place, and templates by exact set similarity.

A template is the set of words of a licence notice. A block of text matches if it holds at
least ``CONTAINMENT`` of them. Blocks are lines, and for notices wrapped over several lines
the words around each place where a notice may stand. All matches are found without comparing every block
with every template: words are ordered by how rare they are in the corpus, and a block that
matches must share one of the template's rarest words, must hold enough template words at
all, and must still have enough of them from that word on.

Texts are cut into words once. That pass finds the phrases, and keeps the few texts that hold
enough words of any template for the search in blocks. Only DataFrame functions are used, so
everything runs inside the JVM.
"""

from __future__ import annotations

import functools
import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import WORD_PATTERN
from eventlens.session import scratch_path

# Phrases that name a licence wherever their words stand one after the other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# The part of a template's different words that a block must hold.
CONTAINMENT = 0.9
# Words that may stand between those of a wrapped notice, such as comment marks of each line.
SLACK = 4
# Sentences that name or open common licences.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "Creative Commons Attribution International License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights"),
    ("gpl", "Licensed under the GNU General Public License"),
    ("isc", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License"),
)
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column) -> Column:
    """The words of a text after A-Z were lower-cased; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), BETWEEN_WORDS), "")


def _different_words(text: str) -> list[str]:
    return sorted(set(re.findall(WORD_PATTERN, text.lower())))


def _reach(text: str) -> int:
    """How far from any of its words a template's notice may extend, in words."""
    return len(re.findall(WORD_PATTERN, text.lower())) + SLACK


def _needed(template: list[str], containment: float) -> int:
    return math.ceil(containment * len(template) - 1e-9)


def phrase_places(phrase: str) -> Column:
    """The first word's number, from 0, of each place in ``words`` where the phrase's words stand in a row."""
    parts = phrase.split()
    here = F.transform("words", lambda word, i: F.when(
        functools.reduce(Column.__and__, [word == parts[0], *(F.get("words", i + k) == part for k, part in enumerate(parts[1:], 1))]), i))
    held = functools.reduce(Column.__and__, (F.array_contains("words", part) for part in parts))
    return F.when(held, F.array_compact(here)).otherwise(F.array().cast("array<int>"))


def scanned(documents: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, n_words, a column of places per phrase label, held, text) from one pass over the texts.

    ``held`` lists the template words of a text. ``text`` is null unless some template could match.
    """
    templates = [_different_words(text) for _, text in TEMPLATES]
    every = sorted({word for template in templates for word in template})
    cut = documents.select("doc_id", "text", text_words(F.col("text")).alias("words"))
    found = cut.select("doc_id", "text", F.size("words").cast("long").alias("n_words"), F.array_intersect(F.lit(every), "words").alias("held"),
                       *(phrase_places(phrase).alias(label) for phrase, label in PHRASES.items()))
    enough = functools.reduce(Column.__or__, (
        F.size(F.array_intersect(F.lit(template), "held")) >= _needed(template, containment) for template in templates))
    return found.withColumn("text", F.when(enough, F.col("text")))


def template_index(texts: DataFrame, containment: float = CONTAINMENT) -> tuple[list[str], DataFrame]:
    """All template words from rare to common, and the rows by which blocks find templates.

    Words are ordered by the number of ``texts`` (held) that hold them. A block that misses none but
    the allowed words must share one of as many rarest ones and one more: the prefix. The
    index has a row per template and prefix word, so its size depends on the templates only.
    """
    every = sorted({w for _, text in TEMPLATES for w in _different_words(text)})
    frequency = {r.word: r["count"] for r in texts.select(F.explode("held").alias("word")).groupBy("word").count().collect()}
    ordered = sorted(every, key=lambda w: (frequency.get(w, 0), w))
    rows = []
    for label, text in TEMPLATES:
        template = sorted(_different_words(text), key=ordered.index)
        needed = _needed(template, containment)
        rows += [F.struct(F.lit(word).alias("word"), F.lit(place).alias("template_place"), F.lit(label).alias("label"),
                          F.lit(needed).alias("needed"), F.lit(_reach(text)).alias("reach"), F.lit(template).alias("template"))
                 for place, word in enumerate(template[:len(template) - needed + 1])]
    return ordered, texts.sparkSession.range(1).select(F.inline(F.array(*rows)))


def template_matches(texts: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, label, containment) for every template that a line or a wrapped notice of ``scanned`` texts matches."""
    ordered, index = template_index(texts, containment)
    possible = texts.filter("text is not null").select("doc_id", "text")
    blocks = possible.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "block"))
    # The block's template words, in the common order.
    tokens = blocks.select("doc_id", "line", F.array_intersect(F.lit(ordered), text_words(F.col("block"))).alias("held"))
    found = tokens.select("*", F.posexplode("held").alias("place", "word")).join(F.broadcast(index), "word")
    size, length = F.size("template"), F.size("held")
    # Words shared before this one, and those that still can be shared after it.
    most = F.least("place", "template_place") + 1 + F.least(length - F.col("place"), size - F.col("template_place")) - 1
    shared = F.size(F.array_intersect("template", "held"))
    lines = (found.filter((length >= F.col("needed")) & (most >= F.col("needed"))).filter(shared >= F.col("needed"))
             .select("doc_id", "label", (shared / size).alias("containment")))
    return lines.union(wrapped_notices(possible, index)).distinct()


def matching_blocks(documents: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, label, containment) for every template that a block of ``documents`` (doc_id, text) matches."""
    return template_matches(scanned(documents, containment), containment)


def wrapped_notices(texts: DataFrame, index: DataFrame) -> DataFrame:
    """(doc_id, label, containment) for every template found among neighbouring words, whatever the lines.

    A notice holds one of its template's prefix words and lies within the template's reach of it.
    """
    most, prefixes = max(_reach(text) for _, text in TEMPLATES), sorted({r.word for r in index.select("word").collect()})
    cut = texts.filter(F.col("text").contains("\n")).select("doc_id", text_words(F.col("text")).alias("words"))
    # Each prefix word with the words around it; ``before`` counts those ahead of it.
    around = F.transform("words", lambda word, i: F.when(word.isin(prefixes), F.struct(
        word.alias("word"), F.least(i, F.lit(most)).alias("before"),
        F.slice("words", F.greatest(i - most, F.lit(0)) + 1, F.lit(2 * most + 1)).alias("near"))))
    found = cut.select("doc_id", F.inline(F.array_compact(around))).join(F.broadcast(index), "word")
    before = F.least("before", "reach")
    notice = F.slice("near", F.col("before") - before + 1, before + F.col("reach") + 1)
    shared = F.size(F.array_intersect("template", notice))
    return found.filter(shared >= F.col("needed")).select("doc_id", "label", (shared / F.size("template")).alias("containment"))


def license_scan(documents: DataFrame) -> DataFrame:
    """One row per document: its licence phrases, where they stand, and all licence labels.

    ``n_base`` counts the places of all ``PHRASES``; ``first_word`` and ``last_word`` are the
    least and greatest of their word numbers. ``labels`` adds those of matching templates to
    the phrases' own. ``score`` is 1 with a phrase, else the greatest part of a template that
    a block holds, else 0. A null or empty text has no words and no labels. Rows that repeat a
    doc_id share the templates found in any of them.
    """
    folder = scratch_path(documents.sparkSession, "licenses")
    scanned(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).write.parquet(folder)
    texts = documents.sparkSession.read.parquet(folder)
    every = F.concat(*(F.col(f"`{label}`") for label in PHRASES.values()))
    base = F.array_compact(F.array(*(F.when(F.size(F.col(f"`{label}`")) > 0, F.lit(label)) for label in sorted(PHRASES.values()))))
    matches = template_matches(texts).groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("containment").alias("part"))
    none = F.array().cast("array<string>")
    return texts.select("doc_id", "n_words", every.alias("places"), base.alias("base")).join(matches, "doc_id", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"), F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("more", none))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("part", F.lit(0.0))).alias("score"))
