"""What several corpus operators share: text slices, running totals, connected components."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.session import materialize

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


#: Rows that Spark hands to Python together where they hold whole texts or token lists.
ROWS_AT_ONCE = 2000


def small_batches(spark: SparkSession, most: int = ROWS_AT_ONCE) -> None:
    """Lets no Arrow batch of the session have more than ``most`` rows.

    With Spark's own limit of 10,000 a batch of long texts takes tens of megabytes,
    several times over, in each task; it is cut to slices of texts in any case.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= most:
        spark.conf.set(name, str(most))


def text_slices(batches: Iterator[pa.RecordBatch], limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the ``text`` of a slice stays near ``limit`` bytes.

    A text longer than that makes a slice of its own, so memory follows the
    longest text and not the number of rows Spark puts into a batch.  Memory kept
    for later use is given back, since workers live on when their task is done.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()
    give_back()


def give_back() -> None:
    """Returns memory to the system that the process has freed but keeps: Arrow's, and that of C's allocator."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def packed(rows: DataFrame) -> DataFrame:
    """``_row``, the whole row, beside its doc_id, source and text, so that no other column's name can clash."""
    own = [F.col(c) for c in ("doc_id", "source", "text") if c in rows.columns]
    return rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("_row"), *own)


def unpacked(rows: DataFrame, *more: Column) -> DataFrame:
    """The columns of ``_row`` and ``more``, which are computed from the other columns of ``rows`` only."""
    return rows.select(F.struct(F.col("_row.*"), *more).alias("_all")).select("_all.*")


def text_bytes(batch: pa.RecordBatch) -> list[bytes]:
    """The UTF-8 bytes of every text; a missing text has none."""
    return [x or b"" for x in batch["text"].cast(pa.binary()).to_pylist()]


def running_total(rows: DataFrame, order: list[str], amount: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``amount`` over all rows before this one in ``order``.

    Rows are dealt out and sorted by ranges of ``order``, each task adds up its
    own range, and the ranges' totals (one number for each task) are added on
    top, so no task sees more than its range however many rows share a value.
    ``order`` should tell rows apart; rows equal in it are counted one after
    the other in any order.  ``amount`` must not be null.
    """
    schema = f"{', '.join(f'`{n}` {t}' for n, t in rows.dtypes)}, `{name}` bigint, _range int"

    def add_up(frames):
        total, part = 0, TaskContext.get().partitionId()
        for frame in frames:
            amounts = frame.column(amount).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = total + np.cumsum(amounts)
            yield pa.RecordBatch.from_arrays(
                [*frame.columns, pa.array(ends - amounts), pa.array(np.full(len(ends), part, np.int32))],
                [*frame.schema.names, name, "_range"],
            )
            total = int(ends[-1]) if len(ends) else total

    # The sampling for the ranges reads its input once more, hence the stored copy.
    stored = materialize(rows)
    added = materialize(stored.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(add_up, schema))
    ranges = added.groupBy("_range").agg(F.sum(amount).alias("n")).orderBy("_range").collect()
    starts, total = [], 0
    for part in ranges:
        starts.append((part["_range"], total))
        total += part["n"]
    offsets = rows.sparkSession.createDataFrame(starts, "_range int, _start bigint")
    return added.join(F.broadcast(offsets), "_range").withColumn(name, F.col(name) + F.col("_start")).drop(
        "_range", "_start"
    )


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each end of the links ``(a, b)``: the smallest node it reaches.

    Each round a node takes the smallest label among its neighbours and then
    the label of that label, which halves long chains; rounds go on until no
    label moves.  A label is stored each round, so that lost executors cost one
    round.  Joins are plain equi-joins, whose hot keys adaptive execution splits.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct())
    labels = materialize(edges.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")))
    while True:
        offers = (
            edges.join(labels, edges["b"] == labels["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        near = labels.join(offers, "node").select("node", "label", F.least("label", "offer").alias("near"))
        parents = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        step = materialize(near.join(parents, "near").select("node", F.least("near", "far").alias("next"), "label"))
        moved = step.filter("next < label").limit(1).count()
        labels = step.select("node", F.col("next").alias("label"))
        if not moved:
            return labels.withColumnRenamed("label", "component")
