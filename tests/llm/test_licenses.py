"""Licence phrases against a plain scan; notices by their templates."""

import re

from shelfstar.llm import jobs, licenses

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def plain_scan(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = [
        (i, label) for i in range(len(words)) for p, label in PHRASES.items() if words[i : i + len(p.split())] == p.split()
    ]
    return len(words), sorted(places)


def test_phrases_match_a_plain_scan(spark, more_tables, odd_docs):
    docs = spark.read.parquet(f"{more_tables}/documents.parquet").select("doc_id", "text").union(odd_docs.select("doc_id", "text"))
    rows = licenses.scan_licenses(docs, licenses.postings(docs)).collect()
    assert len(rows) == docs.count()
    assert any(r["phrases"] for r in rows)
    for r in rows:
        assert (r["n_words"], [tuple(p) for p in r["phrases"]]) == plain_scan(r["text"])


def test_columns_of_the_report(spark, odd_tables):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd_tables}/documents.parquet").collect()}
    for r in jobs.license_labels(spark, odd_tables).collect():
        if list(texts).count(r["doc_id"]) == 1 and r["n_words"] == plain_scan(texts[r["doc_id"]])[0]:
            places = [p for p, _ in plain_scan(texts[r["doc_id"]])[1]]
            assert r["n_base"] == len(places)
            assert (r["first_word"], r["last_word"]) == ((places[0], places[-1]) if places else (None, None))
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1


def test_notices_are_found_by_rare_words_in_place(spark, no_docs):
    notices = [(n, f"Some code.\n/* {t.upper()} */ and more", label) for n, (label, t, _) in enumerate(licenses.TEMPLATES)]
    scattered = [(100 + n, " ".join(reversed(t.split())), None) for n, (_, t, _) in enumerate(licenses.TEMPLATES)]
    docs = spark.createDataFrame(notices + scattered, "doc_id bigint, text string, phrases string")
    index = licenses.postings(docs)
    for r, (_, _, label) in zip(licenses.scan_licenses(docs, index).orderBy("doc_id").collect(), notices + scattered):
        labels = {t["label"] for t in r["templates"]}
        assert label in labels if label else not labels
    assert licenses.scan_licenses(no_docs, licenses.postings(no_docs)).count() == 0
