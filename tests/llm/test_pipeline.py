"""The stages one after the other: what each leaves, and what the last one writes."""

from collections import Counter

import corpus_pipeline
from shelfstar.llm import decontaminate, jobs, simhash


def test_every_stage_works_on_what_the_one_before_kept(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, seen = docs.columns, []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        seen.append(docs)
        assert name and (number == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns)
    known, alone, clean, mixed, written = seen
    assert 0 < clean.count() <= alone.count() <= known.count()
    groups = simhash.near_duplicates(alone, jobs.SHINGLE, jobs.MAX_BITS)
    assert groups.filter("doc_id != component_id").count() == 0
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    assert decontaminate.find_leaks(clean, benchmark).count() == 0
    times = Counter(r["doc_id"] for r in mixed.select("doc_id").collect())
    assert set(times) <= {r["doc_id"] for r in clean.select("doc_id").collect()} and max(times.values()) <= 3
    assert Counter(r["doc_id"] for r in written.collect()) == times


def test_odd_documents_go_through_all_stages(spark, odd_tables):
    rows = corpus_pipeline.run(spark, odd_tables)
    assert rows.count() > 0 and {"doc_id", "start", "n_tokens"} <= set(rows.columns)


def test_odd_rows_pass_every_stage(spark, odd_docs, no_docs, tables):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, tables).count() == 0, name
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, odd_docs, tables).count() > 0, name
    assert corpus_pipeline.known_language(spark, odd_docs, tables).columns == odd_docs.columns
