"""One daily load: refresh landing, stage, upsert both dimensions, load sales
against the updated products, archive landing.

All writes of a run share one ``run_id`` and one ``run_ts``.  A stage runs only
if every stage before it succeeded (the two dimension loads form one step:
both run, in either order).  Every target is replaced only after its new
contents are written, so a failed stage leaves it as it was, and every write
is keyed by the run, so running the same run again finishes it without
duplicating facts, archives or landing rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.operators.merge import insert_if_absent, split_null_keys
from shelfstar.plans import archive, history, landing, loads, staging
from shelfstar.schemas import ENTITIES, PRODUCTS, SALES, USERS, Entity
from shelfstar.sinks.warehouse import Warehouse

STAGES = ("extract", "load_products", "load_users", "load_sales", "archive")


class RunStopped(RuntimeError):
    """Raised when a run is asked to stop after a given stage."""


@dataclass
class StageOutcome:
    stage: str
    status: str
    rows: int | None
    error: str | None = None


def staged(wh: Warehouse, entity: Entity, feeds: Sequence[staging.Feed] = staging.FEEDS) -> DataFrame:
    """The staged rows of ``entity`` from the warehouse's landing tables."""
    return staging.stage_entity(entity, lambda feed: wh.table(feed.table), feeds)


ORIGIN = ("object_id", "record_no", "source_name", "location", "fetched_at")


def staged_with_origin(wh: Warehouse, entity: Entity, feeds: Sequence[staging.Feed] = staging.FEEDS) -> DataFrame:
    """The same with the columns ORIGIN: the fetched object that a row came from, and its record in it."""
    rows = staging.stage_entity(entity, lambda feed: wh.table(feed.table), feeds, ("object_id", "record_no", "source_uri"))
    sources = wh.table("extract_report").select("object_id", "source_name")
    return rows.join(sources, on="object_id", how="left").withColumns(
        {
            "record_no": F.col("record_no").cast("bigint"),
            "location": F.col("source_uri"),
            "fetched_at": F.col("source_loaded_at"),
        }
    )


def load_entity(
    wh: Warehouse,
    entity: Entity,
    raw: DataFrame,
    manifest: DataFrame,
    run_id: str,
    run_ts: dt.datetime,
    feeds: Sequence[staging.Feed],
    others: DataFrame | None = None,
) -> loads.LoadResult:
    """Land the manifest's sources and upsert them into the entity's dimension.

    The entity may be new to the warehouse: its landing table gives the columns
    (:func:`shelfstar.schemas.entity_of_table`), and its dimension is created.
    Rows in ``others`` that are staged already are loaded with the landed ones.
    The newest staged row of a key counts.
    """
    landing.refresh_landing(wh, raw, manifest, run_id=run_id, entities={**ENTITIES, entity.name: entity})
    rows = staged(wh, entity, feeds)
    if others is not None:
        rows = rows.unionByName(others.select(*rows.columns))
    loads.create_dimension(wh, entity)
    return loads.load_dimension(wh, entity, rows, run_ts, run_id, "latest")


def run_daily_load(
    wh: Warehouse,
    raw: DataFrame,
    manifest: DataFrame,
    run_id: str,
    run_ts: dt.datetime,
    on_repeated_keys: str = "fail",
    stop_after: str | None = None,
    feeds: Sequence[staging.Feed] = staging.FEEDS,
) -> list[StageOutcome]:
    """Run every stage in order and report each stage's outcome.

    ``feeds`` says which landing tables are staged, and how; a source added to the
    manifest is loaded once it has a feed here.
    """
    sources = landing.read_manifest(manifest)
    outcomes: list[StageOutcome] = []

    def stopped(stage):
        if stop_after == stage:
            raise RunStopped(f"stopped after {stage}")

    def extract():
        result = landing.refresh_landing(wh, raw, manifest, (landing.OBJECT, landing.ENDPOINT), run_id)
        return sum(result.table_rows.values())

    def load_products():
        rows = staged(wh, PRODUCTS, feeds)
        return loads.load_dimension(wh, PRODUCTS, rows, run_ts, run_id, on_repeated_keys).rows_written

    def load_users():
        rows = staged(wh, USERS, feeds)
        return loads.load_dimension(wh, USERS, rows, run_ts, run_id, on_repeated_keys).rows_written

    def load_sales():
        # The load reads its lines several times; they are flattened once.
        folder = wh.staging_folder("staged-sales")
        staged(wh, SALES, feeds).write.parquet(folder)
        return loads.load_sales(wh, wh.spark.read.parquet(folder), run_id).rows_written

    def archive_landing():
        done = archive.archive_all(wh, sources, run_id, run_ts)
        return sum(o.rows for o in done)

    steps = [
        [("extract", extract)],
        [("load_products", load_products), ("load_users", load_users)],
        [("load_sales", load_sales)],
        [("archive", archive_landing)],
    ]
    failed = False
    for group in steps:
        group_failed = False
        for stage, fn in group:
            if failed:
                outcomes.append(StageOutcome(stage, "skipped", None))
                continue
            try:
                rows = fn()
                outcomes.append(StageOutcome(stage, "succeeded", int(rows)))
            except RunStopped:
                raise
            except Exception as exc:
                outcomes.append(StageOutcome(stage, "failed", None, f"{type(exc).__name__}: {exc}"))
                group_failed = True
            stopped(stage)
        failed = failed or group_failed
    return outcomes


RUN_TIME = dt.time(15, 13)
FINISHED_RUNS = "finished_runs"


def _first_deliveries(wh: Warehouse, sales: DataFrame) -> DataFrame:
    """The lines of each key that the fact table lacks, from the first day that has it, and all with a NULL key."""
    rows, bad = split_null_keys(sales, SALES.keys)
    new = insert_if_absent(loads.fact_table(wh), rows, SALES.keys)
    first = F.min("_day").over(Window.partitionBy(*SALES.keys))
    return new.withColumn("_first", first).filter("_day = _first").drop("_first").unionByName(bad)


def _prices_by_day(wh: Warehouse, staged_by_day: Mapping[str, DataFrame]) -> DataFrame:
    """``(run_id, product_id, price)``: the prices that each day's sale lines lack, as that day's upsert leaves them."""
    products, sales = [staged_by_day[e.name].withColumn(history.RUN, F.col("_day").cast("string")) for e in (PRODUCTS, SALES)]
    prices = history.price_history(history.versions(products, PRODUCTS), loads.dimension(wh, PRODUCTS))
    asked = history.asked_prices(sales, prices)
    path = wh.staging_folder("days-prices")
    asked.write.partitionBy(history.RUN).parquet(path)
    return wh.spark.read.schema(asked.schema).parquet(path)


def backfill(
    wh: Warehouse,
    products: DataFrame,
    users: DataFrame,
    sales: DataFrame,
    after_run: Callable[[str], None] | None = None,
) -> list[dt.date]:
    """Load staged rows as one run for each day they were staged on, oldest first.

    Undated rows belong to the last day of their table.  Each run upserts its products
    and users and then loads its sales, so lines get the prices of their day and later
    days never change them.  The rows are written by day first, without the sale lines
    that a stored line or an earlier day keeps out, and with them the product prices that
    a day's lines lack, and a run reads only its own.  So a run's work depends on its rows,
    not on the size of the tables: its upserts are kept beside the dimensions and brought
    into them after the last run (:func:`shelfstar.plans.loads.dimension` reads both).

    Finished days are recorded: called again, it goes on with the first day that is
    not.  ``after_run`` is called with the run id of each day before the day counts as
    finished.  Returns the days loaded by this call.
    """
    done = {r[0] for r in wh.table(FINISHED_RUNS).collect()} if wh.exists(FINISHED_RUNS) else set()
    staged_by_day, days = {}, set()
    for entity, rows in ((PRODUCTS, products), (USERS, users), (SALES, sales)):
        last, of_table = rows.agg(F.max("source_loaded_at"), F.collect_set(F.to_date("source_loaded_at"))).first()
        dated = rows.withColumn("_day", F.to_date(F.coalesce("source_loaded_at", F.lit(last))))
        days |= set(of_table)
        if done:
            dated = dated.filter(~F.col("_day").isin(list(done)))
        if entity is SALES:
            dated = _first_deliveries(wh, dated)
        path = wh.staging_folder(f"days-{entity.name}")
        dated.write.partitionBy("_day").parquet(path)
        staged_by_day[entity.name] = wh.spark.read.schema(dated.schema).parquet(path)
    todo = sorted(days - done)
    prices = _prices_by_day(wh, staged_by_day)
    try:
        for day in todo:
            run_id, run_ts = day.isoformat(), dt.datetime.combine(day, RUN_TIME)

            def of_day(entity):
                return staged_by_day[entity.name].filter(F.col("_day") == day).drop("_day")

            with ThreadPoolExecutor(2) as both:
                upserts = [
                    both.submit(loads.load_dimension, wh, entity, of_day(entity), run_ts, run_id, "latest", beside=True)
                    for entity in (PRODUCTS, USERS)
                ]
            for upsert in upserts:
                upsert.result()
            of_run = loads.facts_by_load(wh).filter(F.col(loads.LOAD_PARTITION) == run_id)
            of_products = prices.filter(F.col(history.RUN) == run_id).drop(history.RUN)
            loads.load_sales(wh, of_day(SALES), run_id, stored=of_run, products=of_products)
            if after_run:
                after_run(run_id)
            wh.write_partition(FINISHED_RUNS, wh.spark.createDataFrame([(day,)], "day date"), "run_id", run_id)
    finally:
        for entity in (PRODUCTS, USERS):
            loads.fold_upserts(wh, entity)
    return todo


def outcomes_frame(wh: Warehouse, outcomes: list[StageOutcome]) -> DataFrame:
    return wh.spark.createDataFrame(
        [(o.stage, o.status, o.rows) for o in outcomes], "stage string, status string, rows bigint"
    )


def rerun_after_failure(
    wh: Warehouse,
    raw: DataFrame,
    manifest: DataFrame,
    run_id: str,
    run_ts: dt.datetime,
    stop_after: str,
    on_repeated_keys: str = "latest",
) -> DataFrame:
    """Stop a run after ``stop_after``, run it again from the start with the
    same run id and stamp, and return the fact table afterwards."""
    try:
        run_daily_load(wh, raw, manifest, run_id, run_ts, on_repeated_keys, stop_after)
    except RunStopped:
        pass
    run_daily_load(wh, raw, manifest, run_id, run_ts, on_repeated_keys)
    return loads.fact_table(wh)


def seed_targets(wh: Warehouse, dim_products: DataFrame, dim_users: DataFrame, fact: DataFrame) -> None:
    """Create the targets from existing tables, once (copied)."""
    wh.seed(PRODUCTS.target_table, dim_products)
    wh.seed(USERS.target_table, dim_users)
    loads.seed_fact(wh, fact)


def register_targets(wh: Warehouse, source_dir: str) -> None:
    """Create the targets over ``<source_dir>/<table>.parquet`` without copying;
    the first publish of each writes to the warehouse and leaves the inputs alone."""
    wh.register(PRODUCTS.target_table, f"{source_dir}/{PRODUCTS.target_table}.parquet")
    wh.register(USERS.target_table, f"{source_dir}/{USERS.target_table}.parquet")
    loads.register_fact(wh, f"{source_dir}/{loads.FACT_TABLE}.parquet")
