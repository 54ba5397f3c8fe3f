"""Fingerprints and groups against a plain statement of the rules that compares all pairs."""

import re

import numpy as np
import xxhash

from shelfstar.llm import jobs, simhash


def plain_fingerprint(text, shingle=3):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks, ids, bits):
    label = list(range(len(marks)))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(marks):
        for j in range(i):
            if (a ^ marks[j]).bit_count() <= bits:
                label[top(i)] = top(j)
    least = {}
    for i, n in enumerate(ids):
        least[top(i)] = min(least.get(top(i), n), n)
    return [least[top(i)] for i in range(len(ids))]


def test_groups_match_a_comparison_of_all_pairs(spark, more_tables):
    docs = spark.read.parquet(f"{more_tables}/documents.parquet").select("doc_id", "text").collect()
    marks = [plain_fingerprint(r["text"]) for r in docs]
    ids = [r["doc_id"] for r in docs]
    expected = {n: (f"{m:016x}", g) for n, m, g in zip(ids, marks, plain_groups(marks, ids, 3))}
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in jobs.near_duplicate_groups(spark, more_tables).collect()}
    assert found == expected


def test_close_fingerprints_are_linked_even_in_chains_and_crowds(spark, monkeypatch):
    draw = np.random.default_rng(4)
    marks = [int(x) for x in draw.integers(0, 1 << 64, 300, dtype=np.uint64)]
    for _ in range(3):
        marks += [m ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(1, 5), replace=False)) for m in marks[:300]]
    marks = sorted(set(marks))
    expected = plain_groups(marks, marks, 3)
    signed = [(int(np.uint64(m).astype(np.int64)),) for m in marks]
    for crowd in (20_000, 2):
        monkeypatch.setattr(simhash, "CROWD", crowd)
        links = simhash.near_links(spark.createDataFrame(signed, "fingerprint bigint")).collect()
        place = {m: i for i, (m,) in enumerate(signed)}
        label = list(range(len(marks)))
        for a, b in links:
            assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
            old, new = label[place[a]], label[place[b]]
            label = [new if x == old else x for x in label]
        pairs = {}
        for own, group in zip(label, expected):
            assert pairs.setdefault(own, group) == group
        assert len(pairs) == len(set(expected))


def test_one_document_of_each_group_stays(spark, odd_docs, no_docs):
    kept = simhash.without_near_duplicates(odd_docs, 3)
    assert kept.columns == odd_docs.columns
    texts = sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect())
    assert [n for n, _ in texts] == [0, 1, 4, 6, 7, 8, 9]
    assert simhash.without_near_duplicates(no_docs, 3).count() == 0
