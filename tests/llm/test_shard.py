import numpy as np

from shelfstar.llm import jobs, shard
from shelfstar.llm.permute import permuted, restored


def test_every_number_has_its_own_place():
    for n in (1, 2, 7, 1000, 4099):
        places = permuted(np.arange(n), n, 3)
        assert sorted(places) == list(range(n))
        assert list(restored(places, n, 3)) == list(range(n))


def test_shards_are_even_reproducible_and_without_gaps(spark, odd_tables):
    rows = jobs.shuffled_shards(spark, odd_tables).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1


def test_a_place_can_be_computed_without_the_data(spark, odd_docs, no_docs):
    rows = shard.assign_shards(odd_docs.selectExpr("doc_id", "length(text) n"), ["doc_id", "n"], 3, seed=5)
    for r in rows.collect():
        assert shard.place_of(r["row_number"], odd_docs.count(), 3, 5) == (r["shard"], r["slot"])
        assert shard.row_at(r["shard"], r["slot"], odd_docs.count(), 3, 5) == r["row_number"]
    assert shard.assign_shards(no_docs.select("doc_id"), ["doc_id"], 3, seed=5).count() == 0


def test_a_second_run_gives_the_same_places(spark, tables):
    first, second = (sorted(map(tuple, jobs.shuffled_shards(spark, tables).drop("grown_shard").collect())) for _ in range(2))
    assert first == second
