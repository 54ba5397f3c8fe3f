"""Landing fetched objects continuously, each object exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.plans import landing
from shelfstar.sinks.warehouse import Warehouse
from shelfstar.streaming.runner import run_available

BATCH_COLUMN = "batch_id"
REPORT_TABLE = "stream_extract_report"
QUARANTINE_TABLE = "stream_quarantine_objects"


def stream_land_objects(
    wh: Warehouse,
    folder: str,
    schema: str,
    manifest: DataFrame,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Land every object arriving in ``folder``; returns the report so far.

    Landing tables are appended to (one partition per batch), never truncated.
    """
    sources = landing.read_manifest(manifest)
    tables = landing.landing_tables(sources)

    def handle(batch: DataFrame, key: str) -> None:
        classified_path = wh.staging_folder(f"classified-{key}")
        landing.classify(landing.fetched_objects(batch, manifest)).withColumn(
            "body", F.substring("body", 1, landing.EXCERPT_CHARS)
        ).write.parquet(classified_path)
        classified = wh.spark.read.parquet(classified_path)
        wh.write_partition(REPORT_TABLE, landing.extract_report(classified), BATCH_COLUMN, key)
        wh.write_partition(QUARANTINE_TABLE, landing.quarantine_rows(classified), BATCH_COLUMN, key)
        for table, layout, entity in tables:
            rows = landing.landing_rows(classified, table, layout, entity)
            wh.write_partition(table, rows, BATCH_COLUMN, key)

    run_available(wh.spark, folder, schema, checkpoint, handle, files_per_batch)
    return report(wh)


def report(wh: Warehouse) -> DataFrame:
    return wh.table(REPORT_TABLE).drop(BATCH_COLUMN)


def landed_table(wh: Warehouse, table: str) -> DataFrame:
    return wh.table(table).drop(BATCH_COLUMN)


def landed_rows(wh: Warehouse, table: str) -> int:
    return wh.table(table).agg(F.count(F.lit(1))).first()[0]
