"""A reproducible shuffle of a corpus into shards whose row counts differ by at most one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.common import running_total
from shelfstar.llm.permute import permuted, restored


def place_of(row: int, rows: int, shards: int, seed: int) -> tuple[int, int]:
    """Shard and slot of the row with number ``row``, without looking at any data."""
    at = int(permuted(np.array([row]), rows, seed)[0])
    return at % shards, at // shards


def row_at(shard: int, slot: int, rows: int, shards: int, seed: int) -> int:
    """The number of the row in that place."""
    return int(restored(np.array([slot * shards + shard]), rows, seed)[0])


def assign_shards(rows: DataFrame, order: list[str], shards: int, seed: int) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` and ``slot``.

    Rows are numbered from 0 in ``order`` (nulls first); a keyed permutation of
    these numbers gives each its place, dealt out to the shards in turn.  Slots
    count from 0 without gaps.  Pass narrow rows, such as ids, and join texts
    afterwards: all given columns are sorted.
    """
    numbered = running_total(rows.withColumn("_one", F.lit(1)), order, "_one", "row_number").drop("_one")
    total = numbered.count()

    def place(batches):
        for batch in batches:
            at = permuted(batch["row_number"].to_numpy(), total, seed)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array((at % shards).astype(np.int32)), pa.array(at // shards)],
                [*batch.schema.names, "shard", "slot"],
            )

    fields = ", ".join(f"`{n}` {t}" for n, t in numbered.dtypes)
    return numbered.mapInArrow(place, f"{fields}, shard int, slot bigint")
