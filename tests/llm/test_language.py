"""Character models: their probabilities, accuracy on held-out documents, and what they reject."""

import argparse
import asyncio
import collections
import datetime
import decimal
import doctest
import email
import inspect
import logging
import mailbox
import pickletools
import pydoc
import random
import shutil
import statistics
import subprocess
import tarfile
import textwrap
import threading
import tracemalloc
import typing
import unittest
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfstar.llm import jobs, language

# The first article of the Universal Declaration of Human Rights.
FOREIGN = [
    "Todos los seres humanos nacen libres e iguales en dignidad y derechos y, dotados como están de razón y conciencia, "
    "deben comportarse fraternalmente los unos con los otros.",
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, "
    "ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.",
    "Alle Menschen sind frei und gleich an Würde und Rechten geboren. Sie sind mit Vernunft und Gewissen begabt und "
    "sollen einander im Geist der Brüderlichkeit begegnen.",
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i "
    "sumieniem i powinni postępować wobec innych w duchu braterstwa.",
]


def test_chances_add_up_to_one_in_every_context():
    found, _ = language.symbols_of(pa.array(["the cat sat on the mat", "a hat that sat"]))
    grams, counts = np.unique(language._grams(found, language.ORDER), return_counts=True)
    model = language.fit(["en"], np.zeros(len(grams), int), grams, counts)
    symbols = np.arange(27 + language.OTHER_LETTERS, dtype=np.uint32)
    for context in (0, *(grams[::7] >> np.uint32(language.BITS)), 1 << 17):
        assert np.exp(-model.nats(np.uint32(context << language.BITS) | symbols)).sum() == pytest.approx(1)


def test_held_out_documents_get_their_language(spark, more_tables):
    rows = {r["doc_id"]: r for r in jobs.document_languages(spark, more_tables).collect()}
    docs = spark.read.parquet(f"{more_tables}/documents.parquet").collect()
    assert len(rows) == len(docs)
    judged = [(d["lang"], rows[d["doc_id"]]) for d in docs if d["lang"] and rows[d["doc_id"]]["held_out"]]
    assert np.mean([lang == r["lang_pred"] for lang, r in judged]) > 0.97
    assert np.mean([r["accepted"] for _, r in judged]) > 0.995
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_other_languages_and_texts_without_letters_are_rejected(spark, more_tables, odd_docs, no_docs):
    model = language.learn(spark.read.parquet(f"{more_tables}/documents.parquet"))
    draw = np.random.default_rng(1)
    noise = ["".join(draw.choice(list("bcdfghjkqwxyz "), 400)) for _ in range(20)]
    greek = ["αβγδ εζηθ ικλμ νξοπ ρστυ φχψω " * 10]
    strange = spark.createDataFrame([(n, t) for n, t in enumerate(noise + greek)], "doc_id bigint, text string")
    assert not any(r["lang_accepted"] for r in language.identify(strange, model).collect())
    assert language.in_known_languages(strange, model).count() == 0
    rows = language.identify(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    assert {r["doc_id"] for r in rows if r["lang_pred"] == "und"} == {1, 2, 3, 6}
    assert all(r["lang_score"] == 0 and not r["lang_accepted"] for r in rows if r["lang_pred"] == "und")
    assert language.in_known_languages(odd_docs, model).columns == odd_docs.columns
    assert language.identify(no_docs, model).count() == 0
    unknowing = language.learn(no_docs)
    assert {r["lang_pred"] for r in language.identify(odd_docs, unknowing).collect()} == {"und"}
    assert language.in_known_languages(odd_docs, unknowing).count() == 0


def test_rare_languages_are_learned_among_many_documents(spark):
    # Made-up rows: one language has nearly all, one has a single text, one has no doc_ids.
    rows = [(n, f"the cat number {n}", "en") for n in range(30_000)]
    rows += [(n, f"der Hund {n}", "de") for n in range(40)] + [(None, f"le chat {n}", "fr") for n in range(40)]
    for k in range(12):
        rows.append((k, f"kissa istuu {k}", f"x{k}"))
    sample = language.sample_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), most=100)
    sizes = Counter(r["lang"] for r in sample.collect())
    assert 50 < sizes.pop("en") < 200
    assert sizes == {"de": 40, "fr": 40} | {f"x{k}": 1 for k in range(12)}
    assert set(language.learn(sample).languages) == {"en", *sizes}


def test_real_sentences_in_other_languages_are_rejected(spark):
    # English as people write it: the documentation of Python's own modules.
    modules = [argparse, asyncio, collections, datetime, decimal, doctest, email, inspect, logging, mailbox, pickletools]
    modules += [pydoc, random, shutil, statistics, subprocess, tarfile, textwrap, threading, typing, unittest, zipfile]
    own = {inspect.getdoc(x) for m in modules for c in vars(m).values() for x in (c, *(vars(c).values() if inspect.isclass(c) else ()))}
    texts = sorted(t for t in own if t and len(t) > 60)
    assert len(texts) > 1000
    rows = spark.createDataFrame([(n, t, "en") for n, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    model = language.learn(rows)
    _, _, fits = model.judge(pa.array(texts))
    assert fits.mean() > 0.98
    _, _, fits = model.judge(pa.array(FOREIGN))
    assert not fits.any(), [t for t, f in zip(FOREIGN, fits) if f]
    _, _, fits = model.judge(pa.array(["All human beings are born free and equal in dignity and rights. They are endowed with reason."]))
    assert fits.all()


def test_judging_a_short_text_takes_little_memory():
    grams = np.array([1, 2, 3], np.uint32)
    model = language.fit(["en", "fr"], np.array([0, 1, 1]), grams, np.array([3, 2, 1]))
    language.symbols_of(pa.array(["its table is made once"]))
    tracemalloc.start()
    model.judge(pa.array(["a few words"]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1 << 20
