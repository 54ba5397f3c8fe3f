"""Watching that every source delivers daily, while its fetches stream in.

Each micro-batch keeps, in its own partition, the days on which sources were fetched, a row
for each source and day.  Silences follow from these days alone, so neither the order of
arrival nor the cut of the batches matters, and a batch that is repeated replaces its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.sinks.warehouse import Warehouse
from shelfstar.streaming.runner import run_available

BATCH_COLUMN = "batch_id"
DAYS_TABLE = "source_fetch_days"
ALERTS_TABLE = "source_silence_alerts"


def fetch_days(objects: DataFrame) -> DataFrame:
    """``(source_name, day, delivered_at)``: when a source last delivered on a day, NULL if all its fetches failed."""
    delivered = F.when(F.col("http_status").between(200, 299), F.col("fetched_at"))
    dated = objects.filter(F.col("fetched_at").isNotNull())
    return dated.groupBy("source_name", F.to_date("fetched_at").alias("day")).agg(F.max(delivered).alias("delivered_at"))


def silences(wh: Warehouse, manifest: DataFrame) -> DataFrame:
    """Every longest run of days without a delivery of an enabled source, between the first and last day of any fetch.

    ``last_delivery`` is the source's newest delivery before the silence.
    """
    seen = wh.table(DAYS_TABLE)
    first, last = seen.agg(F.min("day"), F.max("day")).first()
    sources = manifest.filter("enabled").select("source_name").distinct()
    days = seen.filter("delivered_at is not null").groupBy("source_name", "day").agg(F.max("delivered_at").alias("delivered_at"))
    # The days just outside the watched ones close the first and the last silence.
    one = dt.timedelta(1)
    edges = F.array(F.lit(first and first - one), F.lit(last and last + one)).cast("array<date>")
    outside = sources.select("source_name", F.explode(edges).alias("day"), F.lit(None).cast("timestamp_ntz").alias("delivered_at"))
    of_source = Window.partitionBy("source_name").orderBy("day")
    return (
        days.join(sources, "source_name", "left_semi")
        .unionByName(outside)
        .withColumn("_before", F.lag("day").over(of_source))
        .withColumn("last_delivery", F.lag("delivered_at").over(of_source))
        .withColumn("silent_days", F.date_diff("day", "_before") - 1)
        .filter("silent_days > 0")
        .select(
            "source_name",
            F.date_add("_before", 1).alias("silent_from"),
            F.date_sub("day", 1).alias("silent_until"),
            "silent_days",
            "last_delivery",
        )
    )


def watch_deliveries(
    wh: Warehouse,
    folder: str,
    schema: str,
    manifest: DataFrame,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Follow the fetches arriving in ``folder``; returns the alerts so far.

    A silence raises one alert, in the batch that shows a later day than its first, so
    while it lasts.  A day that is not over yet is no silence.  The stream goes on from its
    checkpoint, and a silence that has its alert gets no other.
    """

    def handle(batch: DataFrame, key: str) -> None:
        wh.write_partition(DAYS_TABLE, fetch_days(batch), BATCH_COLUMN, key)
        today = wh.table(DAYS_TABLE).agg(F.max("day")).first()[0]
        found = silences(wh, manifest).filter(F.col("silent_from") < F.lit(today))
        if wh.exists(ALERTS_TABLE):
            others = wh.table(ALERTS_TABLE).filter(F.col(BATCH_COLUMN) != key)
            found = found.join(others, ["source_name", "silent_from"], "left_anti")
        alerts = found.select("source_name", "silent_from", "last_delivery", F.lit(today).cast("date").alias("noticed_on"))
        wh.write_partition(ALERTS_TABLE, alerts, BATCH_COLUMN, key)

    run_available(wh.spark, folder, schema, checkpoint, handle, files_per_batch)
    return wh.table(ALERTS_TABLE).drop(BATCH_COLUMN)
