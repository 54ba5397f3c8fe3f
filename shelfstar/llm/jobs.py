"""The corpus operators over a folder of tables: ``documents``, ``labels`` and ``benchmark``.

Each job takes a session and the folder, reads whole tables, and returns one
row for each document, or for each finding where it says so.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm import (
    decontaminate,
    language,
    licenses,
    mixing,
    personal,
    quality,
    rules,
    secrets,
    shard,
    simhash,
    tokens,
)
from shelfstar.session import new_run_folder, read_table

SHINGLE = 3
MAX_BITS = 3
SHARDS = 8
WEIGHTS = (5, 2, 1)
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"


def _remainder(parts: int) -> Column:
    """A fixed split of documents into parts, by the checksum of their doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``(doc_id, item_id, edits, first_word)`` for each document and benchmark item it contains."""
    return decontaminate.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: 16 hex digits, and the smallest doc_id of the group."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), SHINGLE, MAX_BITS)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A reproducible shuffle into shards of equal row counts, with each text's size and checksum."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shard.assign_shards(rows, ["doc_id", "size", "text_crc32"], SHARDS, seed=17)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the token ids of all documents to files and returns what stands in them, by document."""
    path = new_run_folder(spark, "tokens")
    tokens.write_tokens(read_table(spark, sf_dir, "documents"), path, tokenizer_file(), END_ID)
    return tokens.token_digests(spark, path)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for each text, learned from the labels of four fifths of the documents."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    machine = quality.learn(docs, labels.filter(_remainder(5) != 0), "quality")
    return quality.score_quality(docs.select("doc_id", "text"), machine).select(
        "doc_id",
        F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in each text, with the places of the phrases."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = licenses.scan_licenses(docs, licenses.postings(docs))
    places, named, noticed = F.col("phrases.word"), F.col("phrases.label"), F.col("templates.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, noticed)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max(F.col("templates.fit")), F.lit(0.0)))
        .alias("score"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts that mark broken texts, and whether each text is kept; good, not toxic documents are trusted."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    trusted = read_table(spark, sf_dir, "labels").filter("quality = 1 and toxic = 0")
    return rules.apply_rules(docs, rules.log_ratios(docs, trusted)).drop("text")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each text, learned from two thirds of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    model = language.learn(language.sample_languages(docs.filter(_remainder(3) != 1)))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_accepted").alias("accepted"),
    )


def source_weight(place: int) -> int:
    """Weights repeat along the sources in code-point order."""
    return WEIGHTS[place % len(WEIGHTS)]


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mixing.mix(read_table(spark, sf_dir, "documents"), source_weight)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "by_shard")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each text: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    found = secrets.find_secrets(docs, secrets.learn(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, secrets.KINDS[:3]),
        F.sha2(secrets.span_list("secrets", secrets.KINDS[:3]), 256).alias("base_sha256"),
        secrets.span_list("secrets").alias("spans"),
    )


def personal_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each text: counts by kind, a digest of the plain spans, and all spans."""
    found = personal.find_personal(read_table(spark, sf_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal.PLAIN_KINDS),
        F.sha2(secrets.span_list("personal", personal.PLAIN_KINDS), 256).alias("base_sha256"),
        secrets.span_list("personal", personal.KINDS).alias("spans"),
    )
