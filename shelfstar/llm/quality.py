"""A quality classifier: a factorisation machine over hashed words and structure statistics.

A document's features are its words, hashed into buckets, with their share as
value, and for each structure statistic the band it lies in.  The score is

    bias + sum w_i x_i + 1/2 sum_f ((sum v_if x_i)^2 - sum v_if^2 x_i^2)

so that every pair of features has a weight, the product of their vectors, at
a cost that grows only with the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.common import text_bytes, text_slices
from shelfstar.llm.words import UNSPACED, joined, span_hashes, word_spans

BUCKETS = 1 << 13
BANDS = 12
FACTORS = 8

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
#: Bytes whose share of the text is a statistic each.
CLASSES = (LETTERS.upper(), b"0123456789", b"#*$%&|<>", b"!?", b".,;:", b"\n")
STATISTICS = 5 + len(CLASSES)


def _different(texts: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """How many different hashes each text has."""
    keys = np.sort(hashes & np.uint64((1 << 40) - 1) | texts.astype(np.uint64) << np.uint64(40))
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[first] >> np.uint64(40)).astype(np.int64), minlength=count)


def statistics(
    data: np.ndarray, starts: np.ndarray, words: np.ndarray, hashes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """One row for each text: size, word length, repetition of words, triples and lines, shares of byte classes."""
    count = len(starts) - 1
    size, number = np.diff(starts), np.bincount(words, minlength=count)
    triples = hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[2:] * np.uint64(7)
    within = words[2:] == words[:-2]
    first, last = word_spans(data, np.arange(256) != 10)
    lines = np.searchsorted(starts, first, side="right") - 1
    number_3, number_l = np.bincount(words[2:][within], minlength=count), np.bincount(lines, minlength=count)
    columns = [
        np.log1p(size),
        np.bincount(words, lengths, count) / np.maximum(number, 1),
        1 - _different(words, hashes, count) / np.maximum(number, 1),
        1 - _different(words[2:][within], triples[within], count) / np.maximum(number_3, 1),
        1 - _different(lines, span_hashes(data, first, last), count) / np.maximum(number_l, 1),
    ]
    for inside in CLASSES:
        table = np.isin(np.arange(256), list(inside))
        columns.append(np.add.reduceat(table[data], starts[:-1], dtype=np.int64) / size)
    return np.stack(columns, axis=1)


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each text and each of its word buckets: text, bucket and value; and the statistics of each text.

    Values are counts, scaled so that their squares add up to 1 in each text.
    """
    data, starts = joined(texts)
    first, last = word_spans(data, UNSPACED)
    words = np.searchsorted(starts, first, side="right") - 1
    hashes = span_hashes(data, first, last)
    stats = statistics(data, starts, words, hashes, last - first)
    keys = np.sort(words * BUCKETS + (hashes >> np.uint64(51)).astype(np.int64))
    edges = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
    counts, keys = np.diff(edges).astype(np.float64), keys[edges[:-1]]
    text = keys // BUCKETS
    norm = np.sqrt(np.bincount(text, counts**2, len(texts)))
    return text, keys % BUCKETS, counts / norm[text], stats


@dataclass
class Machine:
    edges: np.ndarray  # by statistic: where its bands part
    bias: float
    weights: np.ndarray  # by feature: its own weight, then its vector

    def rows(self, text: np.ndarray, bucket: np.ndarray, value: np.ndarray, stats: np.ndarray):
        """All features of the texts, sorted by text: text, feature, value."""
        bands = np.stack([np.searchsorted(e, s) for e, s in zip(self.edges, stats.T)], axis=1)
        own = BUCKETS + np.arange(STATISTICS) * BANDS + bands
        every = np.repeat(np.arange(len(stats)), STATISTICS)
        text, feature = np.concatenate([every, text]), np.concatenate([own.ravel(), bucket])
        value = np.concatenate([np.full(len(every), 0.5), value])
        order = np.argsort(text, kind="stable")
        return text[order], feature[order], value[order]

    def sums(self, text: np.ndarray, feature: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text (all have features): the score before the logistic curve, and the vectors' sums."""
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        scaled = self.weights[feature] * value[:, None]
        total = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat((scaled[:, 1:] ** 2).sum(axis=1), starts)
        return self.bias + total[:, 0] + ((total[:, 1:] ** 2).sum(axis=1) - squares) / 2, total[:, 1:]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        return 1 / (1 + np.exp(-self.sums(*self.rows(*features(texts)))[0]))


def fit(texts: list[np.ndarray], stats: np.ndarray, labels: np.ndarray, passes: int = 12, seed: int = 5) -> Machine:
    """A machine trained by AdaGrad on the log loss; ``texts`` holds text, bucket and value of all words."""
    parts = np.linspace(0, 1, BANDS + 1)[1:-1]
    edges = np.quantile(stats, parts, axis=0).T
    draw = np.random.default_rng(seed)
    size = BUCKETS + STATISTICS * BANDS
    weights = np.concatenate([np.zeros((size, 1)), draw.normal(0, 0.05, (size, FACTORS))], axis=1)
    share = np.clip(labels.mean(), 0.01, 0.99)
    machine = Machine(edges, float(np.log(share / (1 - share))), weights)
    text, feature, value = machine.rows(*texts, stats)
    upto = np.searchsorted(text, np.arange(len(labels) + 1))
    past = np.full_like(weights, 1e-3)
    for _ in range(passes):
        order = draw.permutation(len(labels))
        for batch in np.array_split(order, -(-len(order) // 64)):
            at = np.concatenate([np.arange(upto[i], upto[i + 1]) for i in batch])
            own = np.repeat(np.arange(len(batch)), upto[batch + 1] - upto[batch])
            x, i = value[at, None], feature[at]
            score, sums = machine.sums(own, i, value[at])
            wrong = (1 / (1 + np.exp(-score)) - labels[batch]) / len(batch)
            slope = np.concatenate([x, x * (sums[own] - weights[i, 1:] * x)], axis=1) * wrong[own, None]
            touched, where = np.unique(i, return_inverse=True)
            step = np.zeros((len(touched), 1 + FACTORS))
            np.add.at(step, where, slope)
            step += 1e-5 * weights[touched]
            past[touched] += step**2
            weights[touched] -= 0.1 * step / np.sqrt(past[touched])
            machine.bias -= 0.1 * float(wrong.sum())
    return machine


def learn(docs: DataFrame, labels: DataFrame, label: str, most: int = 6000) -> Machine:
    """A machine for column ``label`` (0 or 1) of ``labels``, which names documents by ``doc_id``.

    It learns from at most ``most`` labels, those with the smallest hashes of
    their doc_id; their documents' features, at most 8192 word buckets each,
    go to the driver.  Without any labelled document it scores every text 0.5.
    """
    known = labels.filter(f"doc_id is not null and `{label}` is not null").select("doc_id", F.col(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most).toArrow()
    few = docs.sparkSession.createDataFrame(chosen.to_pandas().drop_duplicates("doc_id"), known.schema)

    def describe(batches: Iterator[pa.RecordBatch]):
        for batch in text_slices(batches):
            text, bucket, value, stats = features(text_bytes(batch))
            upto = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["label"],
                    pa.ListArray.from_arrays(upto, pa.array(bucket.astype(np.int16))),
                    pa.ListArray.from_arrays(upto, pa.array(value.astype(np.float32))),
                    pa.array(list(stats)),
                ],
                ["doc_id", "label", "bucket", "value", "stats"],
            )

    kinds = "doc_id bigint, label bigint, bucket array<smallint>, value array<float>, stats array<double>"
    rows = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id")
    # The order in which rows arrive must not decide what is learned.
    table = rows.selectExpr("doc_id", "text", "bigint(label) label").mapInArrow(describe, kinds).toArrow()
    if not table.num_rows:
        size = BUCKETS + STATISTICS * BANDS
        return Machine(np.zeros((STATISTICS, BANDS - 1)), 0.0, np.zeros((size, 1 + FACTORS)))
    table = table.sort_by("doc_id").combine_chunks()
    lists = table["bucket"].combine_chunks()
    text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    value = table["value"].combine_chunks().flatten().to_numpy().astype(np.float64)
    words = [text, lists.flatten().to_numpy().astype(np.int64), value]
    stats = np.array(table["stats"].to_pylist())
    return fit(words, stats, table["label"].to_numpy().astype(np.float64))


def score_quality(docs: DataFrame, machine: Machine) -> DataFrame:
    """The columns of ``docs`` and ``quality_score``, from 0 to 1, in place of any by that name; only the text counts.

    A missing text is scored like an empty one.
    """

    docs = docs.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]):
        for batch in text_slices(batches):
            found = pa.array(machine.scores(text_bytes(batch)))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "quality_score"])

    fields = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    return docs.mapInArrow(score, f"{fields}, quality_score double")
