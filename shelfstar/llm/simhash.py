"""Near-duplicate documents by SimHash fingerprints, linked through Golay code keys.

A fingerprint has 64 bits.  It is cut into three segments, each read as a word
of the perfect binary Golay code (23 bits, 12 of them information, distance 7).
If two fingerprints differ in at most three bits, at least two segments differ
in at most one bit each.  For such a segment, the nearest codeword of one side
is among the codewords within four bits of the other side: its own nearest one
and, for words three bits away from the code, five more.  So each fingerprint
is filed under three keys (the nearest codewords of two segments) and looks
under at most 36 keys for each pair of segments; all who meet under a key are
compared bit by bit.
"""

from __future__ import annotations

from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.common import components, packed, text_bytes, text_slices
from shelfstar.session import materialize

SEED = 42
GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
CROWD = 20_000  # fingerprints under one key that a task compares with each other


def fingerprint(text: bytes, shingle: int) -> int:
    """A bit is set if it is set in over half of the shingles' hashes, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every text; the fingerprint is a long with the 64 bits."""

    def hashed(batches):
        for batch in text_slices(batches):
            marks = np.array([fingerprint(t, shingle) for t in text_bytes(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks)], ["doc_id", "fingerprint"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, fingerprint bigint")


def _syndrome(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


def _code_tables() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the error up to three bits, and the errors of four bits (zeros where there are none)."""
    near, ring = np.zeros(2048, np.int64), np.zeros((2048, 5), np.int64)
    single = [_syndrome(1 << i) for i in range(23)]
    for size in range(1, 5):
        for bits in combinations(range(23), size):
            error, at = sum(1 << b for b in bits), 0
            for b in bits:
                at ^= single[b]
            if size < 4:
                near[at] = error
            else:
                ring[at, np.flatnonzero(ring[at] == 0)[0]] = error
    return near, ring


def codeword_indices(words: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each 23-bit word the indices of its nearest codeword and of those four bits away, -1 for none."""
    near, ring = tables
    syndrome = np.zeros_like(words)
    for bit in range(23):
        syndrome ^= (words >> bit & 1) * _syndrome(1 << bit)
    out = np.full((len(words), 6), -1, np.int64)
    out[:, 0] = (words ^ near[syndrome]) >> 11
    far = ring[syndrome]
    out[:, 1:] = np.where(far > 0, (words[:, None] ^ far) >> 11, -1)
    return out


def _golay_keys(batches):
    tables = _code_tables()
    for batch in batches:
        for start in range(0, batch.num_rows, 1 << 14):
            marks = batch["fingerprint"].slice(start, 1 << 14).to_numpy()
            bits = marks.view(np.uint64)
            near = [
                codeword_indices((bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64), tables)
                for at, width in SEGMENTS
            ]
            for pair, (a, b) in enumerate(combinations(range(3), 2)):
                both = near[a][:, :, None] << 12 | near[b][:, None, :]
                there = (near[a] >= 0)[:, :, None] & (near[b] >= 0)[:, None, :]
                row, i, j = np.nonzero(there)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(both[row, i, j] | pair << 24), pa.array(marks[row]), pa.array((i == 0) & (j == 0))],
                    ["key", "fingerprint", "filed"],
                )


def _exact_keys(max_bits: int):
    """Keys for crowded places: the fingerprint without ``max_bits`` of its 16 groups of four bits.

    Two fingerprints within ``max_bits`` bits agree on one of them, and at most
    16 ** max_bits fingerprints share one.
    """
    blank = [sum(15 << 4 * g for g in groups) for groups in combinations(range(16), max_bits)]

    def keys(batches):
        for batch in batches:
            marks = batch["fingerprint"].to_numpy()
            for number, mask in enumerate(blank):
                key = (marks.view(np.uint64) & ~np.uint64(mask)) ^ np.uint64(number * 0x9E3779B97F4A7C15 % (1 << 64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(marks), pa.array(np.ones(len(marks), bool))],
                    ["key", "fingerprint", "filed"],
                )

    return keys


def _forest(marks: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints within reach of each other: one fewer than each group has members."""
    left, links = marks.view(np.uint64), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            mark = queue.pop()
            close = np.bitwise_count(left ^ mark) <= max_bits
            if close.any():
                found = left[close]
                links.append((np.full(len(found), mark), found))
                queue += list(found)
                left = left[~close]
    return links


def _linked(max_bits: int, crowd: int | None = None):
    """Compares all who meet under a key, from rows sorted by key, and gives the links ``(a, b)``.

    A key with over ``crowd`` fingerprints is left to finer keys: they are
    passed on as ``(fingerprint, null)``.
    """

    def batch_of(links, passed):
        a = np.concatenate([*(x for x, _ in links), *passed]).view(np.int64)
        b = np.concatenate([x for _, x in links]).view(np.int64) if links else np.empty(0, np.int64)
        blank = pa.nulls(len(a) - len(b), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(a), pa.concat_arrays([pa.array(b), blank])], ["a", "b"])

    def link(batches):
        keys, marks, filed = np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)
        crowded = None
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.concatenate([keys, batch["key"].to_numpy()])
                marks = np.concatenate([marks, batch["fingerprint"].to_numpy().view(np.uint64)])
                filed = np.concatenate([filed, batch["filed"].to_numpy(zero_copy_only=False)])
            if not len(keys):
                continue
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ends = np.r_[starts[1:], len(keys)]
            links, passed = [], []
            if keys[0] == crowded:
                passed.append(marks[: ends[0]])
                filed[: ends[0]] = False
            # The last key may go on in the next batch.
            whole = len(starts) - (batch is not None)
            met = np.add.reduceat(filed.astype(np.int64), starts) > 0
            for k in np.flatnonzero(met[:whole] & (ends[:whole] - starts[:whole] > 1)):
                links += _forest(marks[starts[k] : ends[k]], max_bits)
            rest = starts[whole] if whole < len(starts) else len(keys)
            if keys[-1] == crowded:
                rest = len(keys)
            elif crowd and len(keys) - rest > crowd:
                crowded = keys[-1]
                passed.append(marks[rest:])
                rest = len(keys)
            keys, marks, filed = keys[rest:], marks[rest:], filed[rest:]
            if links or passed:
                yield batch_of(links, passed)

    return link


def _met(keys: DataFrame, link) -> DataFrame:
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a bigint, b bigint")


def near_links(marks: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` between distinct ``fingerprint`` values that join all within ``max_bits`` (at most 3) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("Golay keys find fingerprints within three bits")
    fields = "key bigint, fingerprint bigint, filed boolean"
    found = materialize(_met(marks.mapInArrow(_golay_keys, fields), _linked(max_bits, CROWD)))
    crowded = found.filter("b is null").select(F.col("a").alias("fingerprint")).distinct()
    finer = _met(crowded.mapInArrow(_exact_keys(max_bits), fields), _linked(max_bits))
    return found.filter("b is not null").union(finer).distinct()


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs``.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest doc_id that links
    reach, the document's own included.  A missing text, or one without words,
    has fingerprint zero and is linked like any other; a null doc_id gets the
    smallest doc_id of its group, and null if that has none.
    """
    rows = materialize(fingerprints(docs, shingle))
    first = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = near_links(first.select("fingerprint"), max_bits)
    joined = components(links)
    groups = first.join(joined, first["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return rows.join(groups.join(smallest, "component"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest doc_id.

    Rows that share that doc_id count as one document, of which one row stays.
    Rows without a doc_id are kept where their whole group has none.
    """
    found = near_duplicates(docs, shingle, max_bits)
    stay = materialize(
        found.filter("doc_id <=> component_id")
        .groupBy("doc_id")
        .agg((F.count("*") > 1).alias("_again"))
        .withColumnRenamed("doc_id", "_kept")
    )
    kept = packed(docs).join(stay, F.col("doc_id").eqNullSafe(F.col("_kept")))
    if not stay.filter("_again").head(1):
        return kept.select("_row.*")
    once = kept.filter("not _again")
    again = kept.filter("_again and doc_id is not null").dropDuplicates(["doc_id"])
    unnamed = kept.filter("_again and doc_id is null").dropDuplicates(["text"])
    return once.union(again).union(unnamed).select("_row.*")
