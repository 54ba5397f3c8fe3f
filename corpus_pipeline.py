"""A text corpus made ready for training, in stages that each write their result.

Documents in no known language go, one of each group of near duplicates stays,
those with benchmark passages go, sources are mixed by weight, and the rest is
written as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstar.llm import decontaminate, jobs, language, mixing, simhash, tokens
from shelfstar.session import new_run_folder, read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text reads like one of the languages that the corpus names."""
    model = language.learn(language.sample_languages(docs))
    return language.in_known_languages(docs, model)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest doc_id."""
    return simhash.without_near_duplicates(docs, jobs.SHINGLE, jobs.MAX_BITS)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks, at most three times."""
    return mixing.apply_mix(docs, jobs.source_weight)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes token files; one row for each document in them, with its place."""
    path = new_run_folder(spark, "tokens")
    tokens.write_tokens(docs, path, jobs.tokenizer_file(), jobs.END_ID, low_memory=True)
    return tokens.token_digests(spark, path)


STAGES = [
    ("language ID", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
    ("token output", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; a stage reads what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
