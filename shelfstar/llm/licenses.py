"""Licence notices in texts, by the positions of rare licence words.  JVM expressions only.

Each licence has a template, a sentence of its usual notice, and a key phrase
in it.  An index holds each template's words with the highest inverse document
frequency in the corpus, with their positions.  Where a text has such a word,
the template is laid over it; if enough of its rare words, by weight, stand at
the same relative positions and the key phrase is there too, the text has
that licence.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.common import packed, unpacked

#: What stands between words, which are runs of ASCII letters, digits and all non-ASCII characters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, a sentence of the licence's notice, and the phrase in it that must be there.
TEMPLATES = (
    (
        "agpl",
        "you can redistribute it and or modify it under the terms of the gnu affero general public license",
        "gnu affero general public license",
    ),
    (
        "apache",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance",
        "apache license version 2",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that",
        "source and binary forms",
    ),
    (
        "cc-by",
        "this work is licensed under a creative commons attribution 4 0 international license",
        "creative commons attribution",
    ),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    (
        "gpl",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by",
        "gnu general public license",
    ),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", "public license version 3"),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby",
        "with or without fee",
    ),
    (
        "lgpl",
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license",
        "gnu lesser general public license",
    ),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated",
        "hereby granted free of charge",
    ),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
)


@dataclass(frozen=True)
class Posting:
    """A template's rare words, their positions and weights, and its key phrase with its position."""

    label: str
    words: tuple[tuple[str, int, float], ...]
    phrase: str
    phrase_at: int


def _words(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_words``, lower-case, with an empty string where the text begins or ends with a gap."""
    return docs.withColumn("_words", F.split(F.lower(F.coalesce("text", F.lit(""))), GAP))


def postings(docs: DataFrame, rare: int = 4) -> list[Posting]:
    """Each template's ``rare`` words with the highest inverse document frequency in ``docs``.

    All documents count; the driver gets one number for each template word.
    """
    vocabulary = sorted({w for _, template, _ in TEMPLATES for w in template.split()})
    own = F.explode(F.array_intersect("_words", F.array(*map(F.lit, vocabulary))))
    counted = _words(docs.select("text")).select(own.alias("word")).groupBy("word").count().collect()
    having = {r["word"]: r["count"] for r in counted}
    most = max(having.values(), default=0) + 1
    out = []
    for label, template, phrase in TEMPLATES:
        words = template.split()
        weight = {w: math.log((most + 1) / (having.get(w, 0) + 0.5)) for w in words}
        chosen = sorted(set(words), key=lambda w: (-weight[w], w))[:rare]
        before = template[: template.index(phrase)].split()
        places = tuple((w, words.index(w), weight[w]) for w in chosen)
        out.append(Posting(label, places, phrase, len(before)))
    return out


def _phrase_at(place: Column, phrase: str) -> Column:
    """Whether the words from ``place`` on (from 0) are those of ``phrase``."""
    return F.forall(
        F.array(*(F.struct(F.lit(i).alias("i"), F.lit(w).alias("w")) for i, w in enumerate(phrase.split()))),
        lambda x: F.coalesce(F.get("_words", place + x["i"]) == x["w"], F.lit(False)),
    )


def _starts(word: str, at: int) -> Column:
    """Where a template would start that has ``word`` at ``at``, for each place of the word."""
    return F.transform(F.filter("_rare", lambda p: F.get("_words", p) == word), lambda p: p - at)


def _best_fit(posting: Posting) -> Column:
    """The largest share of the template's weight that stands in place anywhere in the text with the key phrase."""
    total = sum(weight for _, _, weight in posting.words)
    starts = F.array_distinct(F.concat(*(_starts(word, at) for word, at, _ in posting.words)))

    def fit(start: Column) -> Column:
        found = sum(
            F.when((start + at >= 0) & (F.get("_words", F.greatest(start + at, F.lit(0))) == w), weight).otherwise(0.0)
            for w, at, weight in posting.words
        )
        place = start + posting.phrase_at
        return F.when((place >= 0) & _phrase_at(F.greatest(place, F.lit(0)), posting.phrase), found / total).otherwise(0.0)

    return F.coalesce(F.array_max(F.transform(starts, fit)), F.lit(0.0))


def scan_licenses(docs: DataFrame, index: list[Posting], share: float = 0.7) -> DataFrame:
    """The columns of ``docs`` and, in place of any by that name, ``n_words``, ``phrases`` and ``templates``.

    ``phrases`` lists each place of a licence phrase as ``(word, label)``, words
    counted from 0; ``templates`` the labels whose notice the text has, as
    ``(label, fit)``, where at least ``share`` of the weight of its rare words
    is in place.  A missing or empty text has no words and no licence.

    Each text is worked on where it is read; nothing is shuffled.
    """
    docs = packed(docs.drop("n_words", "phrases", "templates"))
    heads = {p.split()[0] for p in PHRASES}
    rare = heads | {w for posting in index for w, _, _ in posting.words}
    listed = F.array(*map(F.lit, sorted(rare)))
    # Where no listed word occurs, the rest has nothing to do.
    places = F.filter(F.transform("_words", lambda w, i: F.when(F.array_contains(listed, w), i)), lambda i: i.isNotNull())
    rows = _words(docs).withColumn(
        "_rare", F.when(F.arrays_overlap("_words", listed), places).otherwise(F.array().cast("array<int>"))
    )
    lead = F.when(F.get("_words", F.lit(0)) == "", 1).otherwise(0)
    # A text of gaps only is split into two empty strings, an empty text into one.
    size = F.size("_words")
    count = size - lead - F.when((size > 1) & (F.element_at("_words", -1) == ""), 1).otherwise(0)
    phrases = F.filter(F.transform("_rare", lambda p: F.struct((p - lead).cast("long").alias("word"), _named(p))), _is_named)
    fits = F.array(*(F.struct(F.lit(p.label).alias("label"), _best_fit(p).alias("fit")) for p in index))
    some = F.size("_rare") > 0
    none = F.array().cast("array<struct<label:string,fit:double>>")
    return unpacked(
        rows,
        count.cast("long").alias("n_words"),
        phrases.alias("phrases"),
        F.when(some, F.filter(fits, lambda x: x["fit"] >= share)).otherwise(none).alias("templates"),
    )


def _named(place: Column) -> Column:
    """The label of the phrase that begins at ``place``, if one does."""
    found = F.coalesce(*(F.when(_phrase_at(place, phrase), label) for phrase, label in PHRASES.items()))
    return found.alias("label")


def _is_named(found: Column) -> Column:
    return found["label"].isNotNull()
