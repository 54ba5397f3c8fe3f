"""Quality rules: counts that mark broken texts, and a log-likelihood ratio for all others.  JVM expressions only.

Words and pairs of words are hashed into buckets.  Over all documents, and over
trusted ones alone, each bucket's share is counted.  A text's ratio is the mean,
over its words and pairs, of the log of trusted share to raw share; texts below
a fixed bound read unlike anything that is trusted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.common import packed, unpacked

BUCKETS = 1 << 14
WINDOW = 5
SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
RESULTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "log_ratio",
    "base_failed",
    "kept",
)
SYMBOLS = r"[#*$%&|<>]"


def _hashes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_words`` and ``_hashes``, a number for each word."""
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    return docs.withColumn("_words", words).withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))


def _grams() -> Column:
    """The bucket of each word and of each pair of neighbours, which is null after the last word."""
    return F.transform(
        "_hashes",
        lambda h, i: F.struct(
            F.pmod(h, F.lit(BUCKETS)).cast("int").alias("one"),
            F.pmod(F.xxhash64(h, F.get("_hashes", i + 1)), F.lit(BUCKETS)).cast("int").alias("two"),
        ),
    )


#: Up to so many doc_ids, 16 MB of them, go to all tasks; beyond that texts are shuffled to meet theirs.
SENT_IDS = 2_000_000


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket the log of its share in trusted documents to its share in all of ``docs``.

    ``trusted`` names documents by ``doc_id``; all of them count, and all documents
    count as raw corpus.  Shares are smoothed by one count for each bucket, so buckets
    without evidence are near 0.
    """
    chosen = trusted.filter("doc_id is not null").select("doc_id").distinct().withColumn("_trusted", F.lit(1))
    if chosen.count() <= SENT_IDS:
        chosen = F.broadcast(chosen)
    rows = _hashes(docs.select("doc_id", "text").join(chosen, "doc_id", "left"))
    grams = rows.select("_trusted", F.explode(_grams()).alias("g")).select(
        "_trusted", F.explode(F.array("g.one", "g.two")).alias("bucket")
    )
    counted = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("_trusted").alias("good")).collect()
    raw, good = [1] * BUCKETS, [1.0] * BUCKETS
    for r in counted:
        raw[r["bucket"]] += r["raw"]
    # The trusted counts are smoothed towards the raw shares.
    total, trusted_total = sum(raw), sum(r["good"] for r in counted)
    weight = 1e-3 * trusted_total + 1
    for k, n in enumerate(raw):
        good[k] = weight * n / total
    for r in counted:
        good[r["bucket"]] += r["good"]
    total_good = sum(good)
    return [math.log(g / total_good * total / n) for g, n in zip(good, raw)]


def apply_rules(docs: DataFrame, ratios: list[float], least: float = -0.12) -> DataFrame:
    """The columns of ``docs`` and, in place of any by that name, counts, ``log_ratio``, ``base_failed`` and ``kept``.

    * ``n_words``, and ``word_chars``, the characters in words;
    * ``n_symbols``: characters of ``#*$%&|<>``;
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words in windows of five that occur twice or more.

    A text fails with fewer than 10 words or over a fifth of them in repeated
    windows.  All others are kept if ``log_ratio`` is at least ``least``.  A
    missing text is treated like an empty one.
    """
    docs = packed(docs.drop(*RESULTS))
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    count = F.size("_hashes")

    def window(h: Column, i: Column) -> Column:
        return F.xxhash64(h, *(F.get("_hashes", i + k) for k in range(1, WINDOW)))

    rows = _hashes(docs).withColumn(
        "_windows",
        F.transform(F.slice("_hashes", F.lit(1), F.greatest(count - (WINDOW - 1), F.lit(0))), window),
    )
    # Only texts in which a window repeats are sorted to find where.
    sorted_ = F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    rows = rows.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), sorted_))
    again = F.filter(
        "_sorted",
        lambda x, j: F.coalesce(F.get("_sorted", j + 1)["w"] == x["w"], F.lit(False))
        | ((j > 0) & F.coalesce(F.get("_sorted", F.greatest(j - 1, F.lit(0)))["w"] == x["w"], F.lit(False))),
    )
    rows = rows.withColumn("_again", F.sort_array(F.transform(again, lambda x: x["i"])))
    covered = F.transform("_again", lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get("_again", j + 1) - p, F.lit(WINDOW))))
    gained = F.aggregate(
        _grams(),
        F.lit(0.0),
        lambda total, g: total + F.get(table, g["one"]) + F.get(table, g["two"]),
    )
    rows = unpacked(
        rows,
        count.cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long").alias("n_repeat_words"),
        (gained / F.greatest(2 * count, F.lit(1))).alias("log_ratio"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("log_ratio") >= least))
