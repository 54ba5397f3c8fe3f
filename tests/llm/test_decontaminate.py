"""Benchmark search against a comparison of every item with every document."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shelfstar.llm import decontaminate, jobs


def plain_edits(item, words):
    """The fewest edits that turn ``item`` into some run of ``words``."""
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(words, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(words, edits, draw):
    """``words`` with so many words changed, dropped or put in."""
    words = list(words)
    for _ in range(edits):
        at, kind = int(draw.integers(len(words))), draw.integers(3)
        words[at : at + (kind < 2)] = [] if kind == 0 else [f"new{draw.integers(10**6)}"]
    return words


def test_edit_distances_match_the_plain_table():
    draw = np.random.default_rng(1)
    for _ in range(50):
        item, region = draw.integers(1, 4, draw.integers(1, 8)), draw.integers(1, 4, draw.integers(1, 15))
        assert decontaminate.edit_distances(item[None], region[None])[0] == plain_edits(list(item), list(region))


def test_edited_items_are_found_and_nothing_else(spark):
    draw = np.random.default_rng(2)
    words = [f"w{i}" for i in range(3000)]
    items = [list(draw.choice(words, draw.integers(5, 120))) for _ in range(40)]
    docs, within = [], set()
    for n in range(800):
        item = int(draw.integers(40))
        around = [list(draw.choice(words, draw.integers(0, 200))) for _ in range(2)]
        edits = int(draw.integers(0, len(items[item]) // 4 + 2))
        docs.append(around[0] + edited(items[item], edits, draw) + around[1])
        within |= {(n, item)} if plain_edits(items[item], docs[-1]) <= 0.2 * len(items[item]) + 1e-9 else set()
    rows = spark.createDataFrame([(n, " ".join(d)) for n, d in enumerate(docs)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(items)], "item_id bigint, text string")
    found = decontaminate.find_leaks(rows, bench, block_words=1000).collect()
    for r in found:
        assert plain_edits(items[r["item_id"]], docs[r["doc_id"]]) == r["edits"] <= 0.2 * len(items[r["item_id"]]) + 1e-9
    pairs = {(r["doc_id"], r["item_id"]) for r in found}
    assert len(pairs) == len(found)
    assert len(pairs & within) >= 0.95 * len(within)


@pytest.mark.parametrize("size", [5, 7, 10, 15, 20, 33, 49, 73, 109, 163, 244, 400])
def test_items_of_every_size_are_found_at_the_edit_limit(size):
    draw = np.random.default_rng(size)
    words = [f"w{i}" for i in range(3000)]
    items = [list(draw.choice(words, size)) for _ in range(200)]
    around = [[list(draw.choice(words, draw.integers(0, 40))) for _ in range(2)] for _ in items]
    texts = [" ".join(a + edited(item, size // 5, draw) + b) for item, (a, b) in zip(items, around)]
    hashes, starts = decontaminate.words_of(pa.array([" ".join(item) for item in items]))
    text, item, _, _ = decontaminate.Items(list(range(200)), hashes, starts, 1 - 0.8).matches(pa.array(texts))
    assert np.count_nonzero(text == item) >= 0.96 * 200


def test_all_whole_passages_of_the_benchmark_are_found(spark, more_tables):
    docs, bench = (spark.read.parquet(f"{more_tables}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    leaks = {(r["doc_id"], r["item_id"]) for r in jobs.benchmark_leaks(spark, more_tables).collect()}
    whole = {(d["doc_id"], b["item_id"]) for d in docs for b in bench if d["text"] and b["text"] in d["text"]}
    assert whole and whole <= leaks


def test_missing_and_short_texts_match_nothing(spark, odd_docs, no_docs):
    bench = spark.createDataFrame(
        [(1, None), (2, ""), (3, "one text"), (4, "ONE text, that stands here twice!"), (4, "word word word word word word")],
        "item_id bigint, text string",
    )
    found = {(r["doc_id"], r["item_id"], r["edits"], r["first_word"]) for r in decontaminate.find_leaks(odd_docs, bench).collect()}
    assert found == {(4, 4, 0, 0), (5, 4, 0, 0), (8, 4, 0, 0)}
    clean = decontaminate.without_leaks(odd_docs, bench)
    assert clean.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in clean.collect()) == [0, 1, 2, 3, 4, 6, 7, 9]
    assert decontaminate.find_leaks(no_docs, bench).count() == 0
    assert decontaminate.find_leaks(odd_docs, bench.limit(0)).count() == 0
    assert decontaminate.without_leaks(odd_docs, bench.limit(0)).count() == odd_docs.count()


def test_words_ignore_case_and_punctuation():
    found, _ = decontaminate.words_of(pa.array(["Zoë's cat, ZOË'S (cat)"]))
    assert list(found[:3]) == list(found[3:])


def test_a_long_text_of_one_word_needs_little_memory():
    items = ["word " * 6, "word " * 100, "other words that are not in it"]
    hashes, starts = decontaminate.words_of(pa.array(items))
    search = decontaminate.Items([1, 2, 3], hashes, starts, 0.2)
    text = pa.array(["", "word " * 200_000])
    search.matches(pa.array(["word " * 1000]))
    tracemalloc.start()
    found = list(zip(*search.matches(text)))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert found == [(1, 0, 0, 0), (1, 1, 0, 0)]
    assert peak < 300 << 20


def test_the_index_of_a_few_items_takes_little_memory():
    draw = np.random.default_rng(12)
    sizes = [20, 30, 45, 60]
    words, starts = draw.integers(1 << 63, size=sum(sizes), dtype=np.uint64), np.cumsum([0, *sizes])
    items = decontaminate.Items(list(range(len(sizes))), words, starts, 0.2)
    assert sum(part.nbytes for *_, indexes in items.groups for index in indexes for part in index) < 1 << 20
