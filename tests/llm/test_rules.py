"""Counts of the quality rules against a plain statement, and which texts stay."""

import re
from collections import Counter

from shelfstar.llm import jobs, rules


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def test_counts_match_a_plain_statement(spark, more_tables, odd_docs):
    docs = spark.read.parquet(f"{more_tables}/documents.parquet").select("doc_id", "text").union(odd_docs.select("doc_id", "text"))
    rows = rules.apply_rules(docs, [0.0] * rules.BUCKETS).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert tuple(r[c] for c in COUNTS) == plain_counts(r["text"])
        assert r["kept"] == (not r["base_failed"])


def test_good_documents_stay_and_junk_goes(spark, more_tables):
    rows = {r["doc_id"]: r for r in jobs.quality_rules(spark, more_tables).collect()}
    labels = spark.read.parquet(f"{more_tables}/labels.parquet").collect()
    sound = [(r["quality"], rows[r["doc_id"]]["kept"]) for r in labels if not rows[r["doc_id"]]["base_failed"]]
    good, bad = ([kept for q, kept in sound if q == k] for k in (1, 0))
    assert sum(good) > 0.97 * len(good)
    assert sum(bad) < 0.3 * len(bad)


def test_odd_rows_and_columns(spark, odd_docs, no_docs, monkeypatch):
    trusted = spark.createDataFrame([(4,), (4,), (None,)], "doc_id bigint")
    ratios = rules.log_ratios(odd_docs, trusted)
    monkeypatch.setattr(rules, "SENT_IDS", 0)
    assert rules.log_ratios(odd_docs, trusted) == ratios
    rows = rules.apply_rules(odd_docs.withColumn("kept", odd_docs["text"]), ratios)
    assert rows.count() == odd_docs.count() and dict(rows.dtypes)["kept"] == "boolean"
    assert rules.apply_rules(no_docs, rules.log_ratios(no_docs, trusted)).count() == 0
