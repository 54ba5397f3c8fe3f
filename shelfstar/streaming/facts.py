"""Inserting staged sale lines into the fact table as they arrive.

Each micro-batch is a sales load of its own: prices filled from the current
product dimension, totals derived, the latest line per key kept, and keys the
fact table already holds (from earlier loads or batches) skipped.  The batch's
rows go to its own load partition, and a replayed batch finds them there.  Lines
without a key are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfstar.plans import loads
from shelfstar.sinks.warehouse import Warehouse
from shelfstar.streaming.runner import run_available


def stream_sales_to_fact(
    wh: Warehouse, folder: str, schema: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    def handle(batch: DataFrame, name: str) -> None:
        loads.load_sales(wh, batch, name)

    run_available(wh.spark, folder, schema, checkpoint, handle, files_per_batch)
    return loads.fact_table(wh)
