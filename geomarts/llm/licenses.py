"""License notices in texts, found by an exact set-similarity join with known templates.

A text is cut into overlapping blocks of words, by position alone. A template matches a block
that holds at least a given share of its distinct words. Words are ordered from rare to common
over all texts; a block that matches must then hold one of the first few words of the template,
so only the blocks of those words are compared, each once: at the rarest word that both share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that count at every place where their words stand side by side.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

#: Notices that match by the share of their words found close together.
NOTICES = (
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2"),
    ("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-notice", "you may not use this file except in compliance with the license you may obtain a copy of the license at unless required by applicable law or agreed to in writing"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    ("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files to deal in the software without restriction"),
    ("bsd-notice", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)

#: Share of a notice's distinct words that a passage must hold.
CONTAINMENT = 0.9
#: A block holds twice as many words and starts this many after the one before, so that every
#: passage of this length lies in one block. Above the length of every template.
STEP = 64

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text in lower case: runs of letters, digits and characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), _SEPARATORS), "")


def _templates(phrases, notices, containment: float) -> list[tuple[str, bool, list[str], int]]:
    """(label, whether it is a phrase, words, distinct words needed) of every template."""
    whole = [(label, True, text.split(), len(set(text.split()))) for label, text in phrases]
    parts = [(label, False, text.split(), math.ceil(containment * len(set(text.split())) - 1e-9)) for label, text in notices]
    return whole + parts


def _word_counts(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How often each word of the templates stands in all texts."""
    found = docs.select(F.explode(words(F.col("text"))).alias("word")).where(F.col("word").isin(vocabulary))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def _listed(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(labels)), ",")


def license_notices(docs: DataFrame, phrases=PHRASES, notices=NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """One row per text: doc_id, n_words, n_phrases, first_word, last_word, phrase_labels, labels, score.

    ``n_phrases`` counts all places of the phrases; ``first_word`` and ``last_word`` are the
    first and last word numbers at which one starts, from 0, or null. ``labels`` holds the
    labels of phrases and notices, distinct and sorted. ``score`` is the largest share of a
    template's words found in one block, over the templates that match, else 0.

    Null and empty texts have no words and no labels. Rows with a null or repeated doc_id are
    searched like all others, one result each. Further columns of ``docs`` are not read. The
    counts returned to the driver are those of the templates' own words.
    """
    templates = _templates(phrases, notices, containment)
    vocabulary = sorted({w for _, _, own, _ in templates for w in own})
    counts = _word_counts(docs, vocabulary)
    starts = []
    for label, whole, own, need in templates:
        ordered = sorted(set(own), key=lambda w: (counts.get(w, 0), w))
        starts += [(word, label, whole, own, ordered, ordered[:place], need) for place, word in enumerate(ordered[: len(ordered) - need + 1])]
    prefixes = docs.sparkSession.createDataFrame(
        starts, "word string, label string, whole boolean, phrase array<string>, ordered array<string>, rarer array<string>, need int"
    )

    rare = F.col("word").isin(sorted({s[0] for s in starts}))
    text_words = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), words(F.col("text")).alias("words"))
    # A word lies in the block that starts at or before it, and in the one before that.
    begin = F.floor(F.col("pos") / STEP).cast("int") * STEP
    passages = (
        text_words.select("row", "doc_id", "words", F.posexplode_outer("words").alias("pos", "word"))
        .where(rare | (F.coalesce("pos", F.lit(0)) == 0))
        .select(
            "row",
            "doc_id",
            F.size("words").alias("n_words"),
            "pos",
            "word",
            F.when(rare, F.slice("words", begin + 1, F.lit(2 * STEP))).alias("block"),
            F.when(rare & (begin > 0), F.slice("words", F.greatest(begin - STEP, F.lit(0)) + 1, F.lit(2 * STEP))).alias("earlier"),
            F.when(rare, F.slice("words", F.greatest(F.col("pos") - STEP, F.lit(0)) + 1, F.lit(2 * STEP))).alias("around"),
        )
    )

    def share(block: str) -> Column:
        """The share of the template's words in a block where no rarer one stands, if it is large enough."""
        shared = F.size(F.array_intersect(block, "ordered"))
        compare = ~F.col("whole") & (F.size(block) >= F.col("need")) & ~F.arrays_overlap(block, "rarer")
        return F.when(compare, F.when(shared >= F.col("need"), shared / F.size("ordered")))

    offset = F.array_position("phrase", F.col("word")).cast("int") - 1
    begins = F.least("pos", F.lit(STEP)) - offset
    stands = (begins >= 0) & (F.slice("around", F.greatest(begins, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))
    compared = passages.join(F.broadcast(prefixes), "word", "left").select(
        "row",
        "doc_id",
        "n_words",
        "label",
        "whole",
        F.when(F.col("whole") & stands, F.col("pos") - offset).alias("start"),
        F.greatest(share("block"), share("earlier")).alias("share"),
    )
    matched = F.when(F.col("start").isNotNull() | F.col("share").isNotNull(), F.col("label"))
    return (
        compared.groupBy("row", "doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.count("start").alias("n_phrases"),
            F.min("start").cast("long").alias("first_word"),
            F.max("start").cast("long").alias("last_word"),
            _listed(F.when(F.col("start").isNotNull(), F.col("label"))).alias("phrase_labels"),
            _listed(matched).alias("labels"),
            F.coalesce(F.max(F.when(F.col("start").isNotNull(), 1.0).otherwise(F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
