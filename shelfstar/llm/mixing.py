"""Mixing sources to target weights by Sainte-Lague apportionment of equal blocks of words.

The mix is dealt out in blocks of as many words each, shard by shard.  A source
gets blocks by the highest quotients target / (2 * blocks + 1).  Its documents
stand in a seeded order, and the shards' quotas of blocks are cut from that row of
words one after the other, from a seeded place on and around the end as often as needed.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from functools import reduce
from operator import add

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.common import WORD, packed, running_total


def targets(sizes: list[int], weights: list[float], total: int, times: int) -> list[float]:
    """Shares of ``total`` by weight; what exceeds ``times`` a source's size goes to the others by weight."""
    out, open_ = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n]
    left = float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > times * sizes[i]]
        for i in full or open_:
            out[i] = float(times * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return out


def apportion(shares: list[float], seats: int) -> list[int]:
    """Sainte-Lague: whole seats in proportion to ``shares``, each to the highest share / (2 * seats + 1).

    Adding seats takes none away from anyone, so the quotas of successive
    shards are the differences between the allocations up to each of them.
    """
    total = sum(shares)
    if not total or seats <= 0:
        return [0] * len(shares)
    # With this divisor rounding gives out at most all seats, and nobody one too many.
    start = max(0.0, seats - len(shares) / 2)
    given = [int(start * s / total + 0.5) if s else 0 for s in shares]
    heap = [(-s / (2 * n + 1), i) for i, (s, n) in enumerate(zip(shares, given)) if s]
    heapq.heapify(heap)
    for _ in range(seats - sum(given)):
        _, i = heap[0]
        given[i] += 1
        heapq.heapreplace(heap, (-shares[i] / (2 * given[i] + 1), i))
    return given


#: The usual number of words in a block; the smallest target has PARTS blocks at least, while blocks have a word.
BLOCK, PARTS = 32, 16


def plan_mix(
    sized: DataFrame, weight_of: Callable[[int], float], shards: int, times: int
) -> list[tuple[str | None, int, float, list[int]]]:
    """For each source, nulls last: its name, size, target, and words in the shards up to each one.

    The list of sources is the mix's own setting, one weight each, and stays on
    the driver; only their sizes come from the data.
    """
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [r["size"] for r in found]
    aims = targets(sizes, [weight_of(i) for i in range(len(found))], sum(sizes), times)
    block = max(1, min(BLOCK, int(min(filter(None, aims), default=0) / PARTS)))
    seats = round(sum(sizes) / block)
    upto = [apportion(aims, seats * (p + 1) // shards) for p in range(shards)]
    return [(r["source"], n, aims[i], [min(times * n, block * u[i]) for u in upto]) for i, (r, n) in enumerate(zip(found, sizes))]


def mix(docs: DataFrame, weight_of: Callable[[int], float], shards: int = 8, times: int = 3, seed: int = 7) -> DataFrame:
    """``(doc_id, source, size, source_size, target, before, first, by_shard, taken)`` for each row of ``docs``.

    ``weight_of`` gives a source's weight by its place in code-point order.
    ``before`` is the number of the source's words before the document, in its
    seeded order; the mix takes words from ``first`` on and goes around at the end.
    ``by_shard`` has the number of the document's words that each shard takes, and
    ``taken`` is their sum, each word counted as often as it is taken, at most
    ``times``.  A text without words has size 0 and is never taken; documents
    without a source form one.
    """
    ids = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"))
    # xxhash64 of the same columns always gives the same order; doc_id settles ties.
    keyed = ids.withColumn("_key", F.xxhash64(F.lit(seed), "doc_id"))
    placed = running_total(keyed, ["source", "_key", "doc_id", "size"], "size", "_before")
    plan = plan_mix(placed, weight_of, shards, times)
    rows, start = [], 0
    for name, size, aim, upto in sorted(plan, key=lambda p: (p[0] is not None, (p[0] or "").encode())):
        first = xxhash.xxh64_intdigest(f"{seed}:{name}") % size if size else 0
        rows.append((name, size, aim, start, first, [0, *upto]))
        start += size
    sources = docs.sparkSession.createDataFrame(
        rows, "name string, source_size bigint, target double, start bigint, first bigint, upto array<bigint>"
    )
    joined = placed.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
    before = F.col("_before") - F.col("start")
    whole = F.greatest("source_size", F.lit(1))
    at = F.pmod(before - F.col("first"), whole)  # the document's place after ``first``

    def words_in(shard: Column) -> Column:
        """The document's words between the shard's ends, in every turn; one that began before ``first`` ends in the next."""
        low, high = F.get("upto", shard), F.get("upto", shard + 1)
        starts = [at + turn * whole for turn in range(-1, times)]
        return reduce(add, [F.greatest(F.lit(0), F.least(high, s + F.col("size")) - F.greatest(low, s)) for s in starts])

    by_shard = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), words_in)
    found = joined.select("*", before.alias("before"), by_shard.alias("by_shard"))
    taken = F.aggregate("by_shard", F.lit(0).cast("bigint"), lambda a, b: a + b)
    return found.select(
        "doc_id",
        "source",
        F.col("size").cast("long"),
        "source_size",
        "target",
        "before",
        "first",
        "by_shard",
        taken.alias("taken"),
    )


def apply_mix(docs: DataFrame, weight_of: Callable[[int], float]) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, to the nearest whole document.

    Rows that agree in doc_id, source and number of words get the same number
    of copies, that of their mean.  Texts without words are left out.
    """
    key = ["doc_id", "source", "size"]
    taken = mix(docs, weight_of).filter("taken > 0").groupBy(*key).agg(F.avg("taken").alias("taken"))
    times = F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies")
    copies = taken.select(*(F.col(c).alias(f"_{c}") for c in key), times)
    sized = packed(docs).withColumn("_words", F.regexp_count("text", F.lit(WORD)))
    same = (
        sized["doc_id"].eqNullSafe(copies["_doc_id"])
        & sized["source"].eqNullSafe(copies["_source"])
        & (sized["_words"] == copies["_size"])
    )
    joined = sized.join(copies.filter("_copies > 0"), same)
    return joined.select("_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")
