"""The factorisation machine: its sum over pairs, and accuracy on held-out labels."""

import numpy as np
import pytest

from shelfstar.llm import jobs, quality


def test_the_score_is_the_sum_over_all_pairs_of_features():
    draw = np.random.default_rng(1)
    size = quality.BUCKETS + quality.STATISTICS * quality.BANDS
    edges = np.sort(draw.random((quality.STATISTICS, quality.BANDS - 1)))
    machine = quality.Machine(edges, 0.3, draw.normal(0, 0.2, (size, 1 + quality.FACTORS)))
    texts = [b"A text of some words, some twice.", b"", b"\n#1 | 2\n#1 | 2"]
    text, feature, value = machine.rows(*quality.features(texts))
    for i, score in enumerate(machine.scores(texts)):
        x, w = value[text == i], machine.weights[feature[text == i]]
        total = 0.3 + w[:, 0] @ x
        total += sum(w[a, 1:] @ w[b, 1:] * x[a] * x[b] for a in range(len(x)) for b in range(a))
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


def test_held_out_labels_are_predicted(spark, more_tables):
    rows = {r["doc_id"]: r for r in jobs.quality_scores(spark, more_tables).collect()}
    labels = spark.read.parquet(f"{more_tables}/labels.parquet").collect()
    held = [(r["quality"], rows[r["doc_id"]]) for r in labels if rows[r["doc_id"]]["held_out"]]
    assert len(rows) == spark.read.parquet(f"{more_tables}/documents.parquet").count()
    good, bad = ([r for q, r in held if q == k] for k in (1, 0))
    assert np.mean([r["predicted"] for r in good]) > 0.95
    assert np.mean([1 - r["predicted"] for r in bad]) > 0.8
    again = {r["doc_id"]: r for r in jobs.quality_scores(spark, more_tables).collect()}
    assert all(abs(again[n]["score"] - r["score"]) < 1e-9 for n, r in rows.items())


def test_odd_rows_are_scored(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(4, 1), (6, 0), (8, 0), (None, 1), (9, None)], "doc_id bigint, quality int")
    machine = quality.learn(odd_docs, labels, "quality")
    rows = quality.score_quality(odd_docs, machine).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["quality_score"] <= 1 for r in rows)
    missing, empty = (next(r for r in rows if r["doc_id"] == n) for n in (1, 2))
    assert missing["quality_score"] == empty["quality_score"]
    assert quality.score_quality(no_docs, machine).count() == 0
    unknowing = quality.learn(no_docs, labels, "quality")
    assert {r["quality_score"] for r in quality.score_quality(odd_docs, unknowing).collect()} == {0.5}
