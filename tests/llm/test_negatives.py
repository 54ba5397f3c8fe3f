"""Mined negatives against all scores of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfstar.llm import negatives

KINDS = "vec_id bigint, label int, embedding array<float>, rank string, score string"


def plain(rows, every, positives=5, most=5, percent=80):
    good = {}
    for r in rows:
        if None in (r["vec_id"], r["label"], r["embedding"]) or not all(x is not None and math.isfinite(x) for x in r["embedding"]):
            continue
        own = (r["label"], list(r["embedding"]))
        good[r["vec_id"]] = min(own, good.get(r["vec_id"], own))
    whole = {n: [math.floor(256 * x) for x in v] for n, (_, v) in good.items()}
    out = []
    for anchor in (n for n in good if n % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[anchor], v)), n) for n, v in whole.items() if n != anchor)
        same = [(n, -s) for s, n in scores if good[n][0] == good[anchor][0]][:positives]
        for positive, best in same:
            near = [(n, -s) for s, n in scores if good[n][0] != good[anchor][0] and percent * best <= -100 * s <= 100 * best]
            out += [(anchor, positive, k + 1, n, best, s) for k, (n, s) in enumerate(near[:most])]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_negatives_equal_those_of_all_pairs(spark, data_dir, folder):
    rows = spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet")
    found = sorted(map(tuple, negatives.mine(rows, F.col("vec_id") % 20 == 0).collect()))
    assert found == plain(rows.collect(), 20) and found


def test_thresholds_and_tiles_lose_nothing(spark, monkeypatch):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 19))
    rows = []
    for n in range(900):
        label = int(draw.integers(6))
        vector = centres[label] * draw.uniform(0, 1) + draw.normal(size=19) * draw.choice([0.1, 1.0])
        rows.append((n, label, [float(x) for x in np.round(vector, 1)], "", ""))
    rows += [(n + 900, n % 3, rows[7][2], "", "") for n in range(60)]  # equal vectors, so equal scores
    docs = spark.createDataFrame(rows, KINDS).repartition(3)
    monkeypatch.setattr(negatives, "TILE", 50)
    monkeypatch.setattr(negatives, "ANCHORS", 70)
    found = sorted(map(tuple, negatives.mine(docs, F.col("vec_id") % 5 == 0, 3, 4, 60).collect()))
    assert found == plain(docs.collect(), 5, 3, 4, 60)
    assert len(found) > 500


def test_odd_vectors(spark):
    rows = [
        (0, 1, [1.0, 0.0], "", ""),
        (1, 1, [0.9, 0.1, 0.5], "", ""),
        (2, 2, [0.9, 0.0], "", ""),
        (2, 2, [0.9, 0.0], "", ""),
        (3, 2, [0.8], "", ""),
        (4, None, [1.0, 0.0], "", ""),
        (5, 2, None, "", ""),
        (6, 2, [1.0, None], "", ""),
        (7, 2, [float("nan"), 1.0], "", ""),
        (8, 2, [float("inf"), 1.0], "", ""),
        (9, 1, [], "", ""),
        (100, 3, [-1.0, 0.0], "", ""),
        (None, 1, [1.0, 0.0], "", ""),
    ]
    docs = spark.createDataFrame(rows, KINDS)
    found = sorted(map(tuple, negatives.mine(docs, F.col("vec_id") % 100 == 0).collect()))
    assert found == plain(docs.collect(), 100) and found[0][:4] == (0, 1, 1, 2)
    assert negatives.mine(docs.limit(0), F.col("vec_id") % 100 == 0).count() == 0
    assert negatives.mine(docs, F.lit(False)).count() == 0
