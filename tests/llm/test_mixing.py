import re
from collections import Counter

from shelfstar.llm import jobs, mixing


def test_apportionment_follows_the_highest_quotients():
    shares, given = [5.0, 2.0, 1.0, 0.0], [0, 0, 0, 0]
    for seats in range(60):
        assert mixing.apportion(shares, seats) == given
        best = max(range(4), key=lambda i: (shares[i] / (2 * given[i] + 1), -i))
        given[best] += 1


def test_targets_stop_at_three_times_the_size():
    assert mixing.targets([10, 100, 0], [5, 1, 1], 110, 3) == [30.0, 80.0, 0.0]


def test_sources_come_near_their_targets(spark, more_tables):
    rows = jobs.source_mix(spark, more_tables).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{more_tables}/documents.parquet").collect()}
    taken, target = Counter(), {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]]))
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 64 for s, t in target.items())
    assert sorted(map(tuple, jobs.source_mix(spark, more_tables).collect())) == sorted(map(tuple, rows))


def plain_targets(sizes):
    """Weights 5, 2, 1 along the sources; a source's excess over three times its size goes to the others."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weights = {n: (5, 2, 1)[k % 3] for k, n in enumerate(names)}
    full = {n for n in names if not sizes[n]}
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[n] for n in full)
        open_ = [n for n in names if n not in full]
        share = {n: left * weights[n] / sum(weights[m] for m in open_) for n in open_}
        above = {n for n in open_ if share[n] > 3 * sizes[n]}
        if not above:
            return share | {n: 3 * sizes[n] for n in full}
        full |= above


def test_small_sources_and_shards_get_their_share(spark):
    # Made-up rows: from a few words to a few thousand, in sources of very unequal size.
    for counts in ({"a": [5], "b": [3]}, {"a": [4, 1], "b": [700, 90], None: [40], "c": [0]}, {"a": [900] * 9, "b": [7]}):
        rows = [(n, s) for s, own in counts.items() for n in own]
        docs = spark.createDataFrame([(k, s, "w " * n) for k, (n, s) in enumerate(rows)], "doc_id int, source string, text string")
        found = mixing.mix(docs, jobs.source_weight, shards=4).collect()
        sizes = {s: sum(own) for s, own in counts.items()}
        target, taken, shards = plain_targets(sizes), Counter(), Counter()
        for r in found:
            assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - target[r["source"]]) < 1e-6
            assert r["taken"] == sum(r["by_shard"]) <= 3 * r["size"]
            taken[r["source"]] += r["taken"]
            shards.update(dict(enumerate(r["by_shard"])))
        assert all(abs(taken[s] - t) <= max(1, t / 8) for s, t in target.items()), (taken, target)
        assert max(shards.values()) - min(shards.values()) <= 2 * mixing.BLOCK


def test_whole_documents_are_repeated(spark, odd_docs, no_docs):
    mixed = mixing.apply_mix(odd_docs, jobs.source_weight)
    assert mixed.columns == odd_docs.columns
    times = Counter((r["doc_id"], r["text"]) for r in mixed.collect())
    assert times and max(times.values()) <= 6  # a row that is there twice may be taken three times each
    assert all((text or "").strip() for _, text in times)
    assert mixing.apply_mix(no_docs, jobs.source_weight).count() == 0
