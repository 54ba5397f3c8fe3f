"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

The leaves are the rows' digests.  Each source has its tree, in which every 16
consecutive nodes become one, and the sources' roots form a last tree.  A tree
is written as an append log: builders take aligned stretches of ``SEGMENT``
nodes each and write every node as soon as it is complete, a parent right after
its last child.  A node's place in such a log follows from the sizes of the
subtrees before it (:func:`log_place`), so a proof's siblings are read from
their places and nothing has to be searched.  The tops of the stretches are
the nodes of the next, much shorter log.

Digests are lower-case hexadecimal SHA-256 and go into a parent as that text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.common import running_total
from shelfstar.session import materialize

WIDTH = 16
HEIGHT = 2  # levels that a builder completes
SEGMENT = WIDTH**HEIGHT
DIGEST = 64
PART = 1024  # rows of a tree that learn its size together
#: What a row's digest covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_STEPS = "array<struct<slot:int,others:binary>>"


def row_digest(**changed: Column) -> Column:
    """The digest of a row; ``changed`` gives other values for some of FIELDS.

    A value stands after its number of UTF-8 bytes and a colon, a missing one as ``-``.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    told = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*told), 256)


def height(count: int) -> int:
    """How often ``count`` nodes are combined until one remains."""
    levels = 0
    while count > 1:
        count, levels = -(-count // WIDTH), levels + 1
    return levels


def log_place(level: int, index: int, count: int) -> int:
    """Where node ``index`` of ``level`` stands in the log of a tree of ``count`` leaves.

    It is complete with its last leaf.  Before that leaf stand all earlier leaves
    and one node for each full run of any length among them; after it its parents.
    """
    last = place = min((index + 1) * WIDTH**level, count) - 1
    while last:
        last //= WIDTH
        place += last
    return place + level


def write_log(leaves: list[bytes], levels: int) -> bytes:
    """All nodes of a tree in the order in which they are complete; the last one is the top."""
    log, unfinished = [], [[] for _ in range(levels + 1)]

    def put(node: bytes, level: int) -> None:
        log.append(node)
        unfinished[level].append(node)
        if level < levels and len(unfinished[level]) == WIDTH:
            finish(level)

    def finish(level: int) -> None:
        run, unfinished[level] = unfinished[level], []
        put(sha256(b"".join(run)).hexdigest().encode(), level + 1)

    for leaf in leaves:
        put(leaf, 0)
    for level in range(levels):
        if unfinished[level]:
            finish(level)
    return b"".join(log)


def steps_up(log: bytes, count: int, levels: int) -> Iterator[list[tuple[int, bytes]]]:
    """For each leaf, level by level: its place among its siblings, and their digests."""
    runs = {}
    for level in range(levels):
        size = -(-count // WIDTH**level)
        for first in range(0, size, WIDTH):
            places = [DIGEST * log_place(level, i, count) for i in range(first, min(first + WIDTH, size))]
            runs[level, first // WIDTH] = b"".join(log[p : p + DIGEST] for p in places)
    for leaf in range(count):
        steps = []
        for level in range(levels):
            run, slot = divmod(leaf // WIDTH**level, WIDTH)
            nodes = runs[level, run]
            steps.append((slot, nodes[: DIGEST * slot] + nodes[DIGEST * (slot + 1) :]))
        yield steps


def fold(leaf: bytes, steps: list[tuple[int, bytes]]) -> bytes:
    """The root that follows from a leaf and its siblings."""
    for slot, others in steps:
        leaf = sha256(others[: DIGEST * slot] + leaf + others[DIGEST * slot :]).hexdigest().encode()
    return leaf


def _levels(count: int) -> int:
    return min(HEIGHT, height(count))


def build_logs(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The logs of all trees, lowest first, and ``(tree, digest)`` of their roots.

    ``nodes`` has ``tree``, ``place`` (from 0 without gaps), ``count`` (of the tree),
    ``digest`` and ``own``, which stays with the node.  A row of a log is the stretch
    ``segment``: its ``members`` (at most SEGMENT) and the ``log`` of their subtree.
    """

    def write(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            counts, members = batch["count"].to_pylist(), batch["members"].to_pylist()
            logs = [write_log([m["digest"] for m in own], _levels(n)) for n, own in zip(counts, members)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs, pa.binary())], [*batch.schema.names, "log"])

    logs, roots = [], []
    while True:
        grouped = nodes.groupBy("tree", "count", F.expr(f"place div {SEGMENT}").alias("segment")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest", "own"))).alias("members")
        )
        fields = ", ".join(f"`{n}` {t}" for n, t in grouped.dtypes)
        segments = materialize(grouped.mapInArrow(write, f"{fields}, log binary"))
        logs.append(segments)
        tops = segments.select(
            "tree",
            F.col("segment").alias("place"),
            F.ceil(F.col("count") / SEGMENT).alias("count"),
            F.substring("log", -DIGEST, DIGEST).alias("digest"),
            F.lit(None).cast("int").alias("own"),
        )
        roots.append(tops.filter("count = 1").select("tree", "digest"))
        nodes = tops.filter("count > 1")
        if nodes.isEmpty():
            return logs, reduce(DataFrame.unionAll, roots)


def with_steps(logs: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest log with ``steps``: those from the top of each stretch up to the last root.

    ``above`` has ``tree`` and the ``steps`` from that tree's root on.
    """
    lower = None
    for segments in reversed(logs):
        # A tree of one stretch ends here; the stretches of a larger one go on in the next log.
        stretches = segments.filter(f"count <= {SEGMENT}").join(above, "tree")
        if lower is not None:
            stretches = stretches.unionByName(segments.filter(f"count > {SEGMENT}").join(lower, ["tree", "segment"]))
        lower = _steps_of_members(stretches)
    return stretches


def _steps_of_members(stretches: DataFrame) -> DataFrame:
    """``(tree, segment, steps)`` of each member, which is the top of the stretch ``segment`` one log below."""

    def trace(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for tree, count, members, log, steps in zip(*(c.to_pylist() for c in batch.columns)):
                paths = steps_up(log, len(members), _levels(count))
                own = [[{"slot": s, "others": o} for s, o in path] + steps for path in paths]
                places = pa.array([m["place"] for m in members])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * len(own)), places, pa.array(own, batch["steps"].type)], ["tree", "segment", "steps"]
                )

    columns = stretches.select("tree", "count", "members", "log", "steps")
    return columns.mapInArrow(trace, f"tree string, segment bigint, steps {_STEPS}")


def audit(docs: DataFrame, presented: Column) -> DataFrame:
    """Proves every row of ``docs`` and checks the row with the digest ``presented`` against its proof.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of the row's source), ``root``,
    ``proof_sha256`` (of all siblings from the leaf to the root), ``folded_root``
    (which follows from ``presented`` and these siblings) and ``verified``, whether
    that is the root.  Where ``presented`` is null, the row's own digest is checked.

    Rows stand by doc_id in their source, a missing one first; rows that share a
    doc_id stand by their digests, and equal rows are leaves of their own.  A missing
    source comes first.  An empty table has no rows and no root.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        F.col("doc_id"),
        row_digest().cast("binary").alias("digest"),
        presented.cast("binary").alias("presented"),
        F.lit(1).cast("bigint").alias("one"),
    )
    logs, roots = build_logs(_placed(leaves, ["tree", "doc_id", "digest"], F.struct("doc_id", "presented")))
    sources = roots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest", F.lit(1).cast("bigint").alias("one"))
    sources = materialize(_placed(sources, ["tree", "source"], F.col("source")))
    upper, top = build_logs(sources)
    root = top.first()
    root = root["digest"].decode() if root else None
    steps = _steps_of_members(with_steps(upper, top.select("tree", F.array().cast(_STEPS).alias("steps"))))
    above = sources.join(steps, sources["place"] == steps["segment"]).select(F.col("own").alias("tree"), "steps")

    def prove(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            ids = batch["members"].type.value_type.field("own").type.field("doc_id").type
            for count, members, log, steps in zip(*(c.to_pylist() for c in batch.columns)):
                levels = _levels(count)
                steps = [(s["slot"], s["others"]) for s in steps]
                subroot = fold(log[-DIGEST:], steps[: height(count) - levels])
                common, rows = b"".join(others for _, others in steps), []
                for member, path in zip(members, steps_up(log, len(members), levels)):
                    proof = sha256(b"".join([*(others for _, others in path), common])).hexdigest()
                    folded = fold(member["own"]["presented"] or member["digest"], path + steps).decode()
                    rows.append((member["digest"].decode(), subroot.decode(), proof, folded, folded == root))
                own = pa.array([m["own"]["doc_id"] for m in members], ids)
                yield pa.RecordBatch.from_arrays(
                    [own, *map(pa.array, zip(*rows))],
                    ["doc_id", "leaf", "subroot", "proof_sha256", "folded_root", "verified"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string, verified boolean"
    found = with_steps(logs, above).select("count", "members", "log", "steps").mapInArrow(prove, fields)
    return found.select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", "verified")


def _placed(rows: DataFrame, order: list[str], own: Column) -> DataFrame:
    """The nodes that :func:`build_logs` takes; ``order`` begins with the tree."""
    numbered = running_total(rows, order, "one", "_n").withColumn("_part", F.expr(f"_n div {PART}"))
    trees = numbered.groupBy("tree").agg(F.min("_n").alias("_first"), F.count("*").alias("count"))
    # Rows are numbered tree by tree, so a large tree meets its rows part by part and not in one task.
    parts = F.sequence(F.expr(f"_first div {PART}"), F.expr(f"(_first + count - 1) div {PART}"))
    return numbered.join(trees.withColumn("_part", F.explode(parts)), ["tree", "_part"]).select(
        "tree", (F.col("_n") - F.col("_first")).alias("place"), "count", "digest", own.alias("own")
    )
