"""Staging to target: the two dimension upserts and the sales fact load.

Each load reads its staged rows and its target from a :class:`Warehouse`,
quarantines rows with a NULL key, and replaces the target only after the new
contents are fully written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfstar.operators.checks import require_unique_keys
from shelfstar.operators.merge import (
    corrected_lines,
    insert_if_absent,
    latest_staged,
    prepared_sales,
    split_null_keys,
    stage_projection,
    upsert_scd1,
)
from shelfstar.schemas import FACT_COLUMNS, PRODUCTS, SALES, USERS, Entity
from shelfstar.session import ts_literal
from shelfstar.sinks.warehouse import Warehouse

FACT_TABLE = "fact_sales"
LOAD_PARTITION = "load_id"


@dataclass
class LoadResult:
    table: str
    rows_written: int
    quarantined: int


def quarantine(wh: Warehouse, entity: Entity, rows: DataFrame, run_id: str) -> int:
    """Keep rows with a NULL key aside, in the run's partition of a quarantine
    table; the count is observed during the write."""
    observation = Observation()
    counted = rows.observe(observation, F.count(F.lit(1)).alias("n"))
    wh.write_partition(f"quarantine_{entity.staging_table}", counted, "run_id", run_id)
    return int(observation.get.get("n", 0))


def create_dimension(wh: Warehouse, entity: Entity) -> None:
    """An empty dimension for ``entity``, unless it has one."""
    columns = f"{entity.business_ddl()}, source_system string, updated_at timestamp_ntz"
    wh.seed(entity.target_table, wh.spark.createDataFrame([], columns))


# Upserts of runs in a row may be kept beside a dimension, with a partition for each run,
# and brought into it together.
def upserts_table(entity: Entity) -> str:
    return f"{entity.target_table}_upserts"


def upserts_after(wh: Warehouse, entity: Entity, run_id: str) -> DataFrame:
    """The row of each key that runs after ``run_id`` wrote beside the dimension, as the newest of them wrote it."""
    upserts = wh.table(upserts_table(entity)).filter(F.col("run_id") > run_id)
    row = F.struct(*[c for c in upserts.columns if c not in (*entity.keys, "run_id")])
    return upserts.groupBy(*entity.keys).agg(F.max_by(row, "run_id").alias("_row")).select(*entity.keys, "_row.*")


def _latest_upserts(wh: Warehouse, entity: Entity) -> DataFrame:
    return upserts_after(wh, entity, "")


def _replaced(stored: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return insert_if_absent(rows, stored, keys).unionByName(rows)


def dimension(wh: Warehouse, entity: Entity) -> DataFrame:
    """The dimension as the newest run left it, with the upserts that are kept beside it."""
    stored = wh.table(entity.target_table)
    if not wh.exists(upserts_table(entity)):
        return stored
    return _replaced(stored, _latest_upserts(wh, entity), entity.keys)


def fold_upserts(wh: Warehouse, entity: Entity) -> None:
    """Bring upserts kept beside the dimension into it.  A call that stopped can be repeated."""
    if wh.exists(upserts_table(entity)):
        rows = _latest_upserts(wh, entity)
        wh.merge_by_key(entity.target_table, rows, entity.keys, lambda stored, new: _replaced(stored, new, entity.keys))
        wh.drop(upserts_table(entity))


def load_dimension(
    wh: Warehouse,
    entity: Entity,
    staged: DataFrame,
    run_ts: dt.datetime,
    run_id: str,
    on_repeated_keys: str = "fail",
    beside: bool = False,
) -> LoadResult:
    """Upsert staged rows into the entity's dimension (type 1).

    ``on_repeated_keys='fail'`` raises :class:`KeyViolation` before anything
    is written when a non-NULL key is staged twice; ``'latest'`` keeps each
    key's newest staged row instead.

    A large dimension is kept in buckets of its keys, and only those of staged keys
    are read and written.  With ``beside``, the run's rows are written beside the dimension,
    which costs the same however large it is: :func:`dimension` reads both, and
    :func:`fold_upserts` or the next load without ``beside`` brings them together.
    """
    if not beside:
        fold_upserts(wh, entity)
    staged = stage_projection(staged, entity)
    rows, bad = split_null_keys(staged, entity.keys)
    quarantined = quarantine(wh, entity, bad, run_id)
    if on_repeated_keys == "fail":
        require_unique_keys(rows, entity)
        kept = rows
    elif on_repeated_keys == "latest":
        kept = latest_staged(rows, entity)
    else:
        raise ValueError(f"on_repeated_keys must be 'fail' or 'latest', not {on_repeated_keys!r}")
    if beside:
        observation = Observation()
        rows = upsert_scd1(wh.table(entity.target_table).limit(0), kept, entity, run_ts)
        wh.write_partition(upserts_table(entity), rows.observe(observation, F.count(F.lit(1)).alias("n")), "run_id", run_id)
        return LoadResult(entity.target_table, int(observation.get.get("n", 0)), quarantined)
    written = wh.merge_by_key(
        entity.target_table, kept, entity.keys, lambda stored, new: upsert_scd1(stored, new, entity, run_ts)
    )
    return LoadResult(entity.target_table, written, quarantined)


def load_products(wh, staged, run_ts, run_id, on_repeated_keys="fail"):
    return load_dimension(wh, PRODUCTS, staged, run_ts, run_id, on_repeated_keys)


def load_users(wh, staged, run_ts, run_id, on_repeated_keys="fail"):
    return load_dimension(wh, USERS, staged, run_ts, run_id, on_repeated_keys)


# -- the fact table -----------------------------------------------------------
# The fact table is a read-only base (the history it started from) plus one
# partition per load, named by ``load_id``.
BASE_TABLE = "fact_sales_base"


def seed_fact(wh: Warehouse, fact: DataFrame, load_id: str = "initial") -> None:
    """Import an existing fact table once, copied as the partition ``load_id``."""
    if not wh.exists(FACT_TABLE) and not wh.exists(BASE_TABLE):
        wh.write_partition(FACT_TABLE, fact.select(*FACT_COLUMNS), LOAD_PARTITION, load_id)


def register_fact(wh: Warehouse, path: str) -> None:
    """Use the stored fact lines at ``path`` as the read-only base, without copying."""
    if not wh.exists(FACT_TABLE):
        wh.register(BASE_TABLE, path)


def fact_table(wh: Warehouse) -> DataFrame:
    """The current fact table: the lines of the base and of every load."""
    return facts_by_load(wh).select(*FACT_COLUMNS)


def facts_by_load(wh: Warehouse) -> DataFrame:
    """The fact table with the ``load_id`` that added each line, NULL for lines of the base that have none."""
    parts = []
    if wh.exists(BASE_TABLE):
        base = wh.table(BASE_TABLE)
        load = F.col(LOAD_PARTITION) if LOAD_PARTITION in base.columns else F.lit(None)
        parts.append(base.select(*FACT_COLUMNS, load.cast("string").alias(LOAD_PARTITION)))
    if wh.exists(FACT_TABLE):
        parts.append(wh.table(FACT_TABLE).select(*FACT_COLUMNS, LOAD_PARTITION))
    if not parts:
        raise LookupError("the warehouse has no fact table")
    return reduce(DataFrame.unionByName, parts)


def new_fact_rows(
    staged_sales: DataFrame, products: DataFrame, fact: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """The filled, derived, latest staged line of every key the fact table lacks, with its columns ``keep``."""
    kept = prepared_sales(staged_sales, products, keep)
    return insert_if_absent(fact, kept, SALES.keys).select(*FACT_COLUMNS, *keep)


# Where each loaded line came from, for loads that were told to keep it.
ORIGIN_TABLE = "fact_sales_origin"


def _record_origins(wh: Warehouse, rows: DataFrame, run_id: str) -> None:
    """Keep the origins of new lines in the run's partition, beside those it holds for other keys."""
    if wh.exists(ORIGIN_TABLE):
        held = wh.table(ORIGIN_TABLE).filter(F.col(LOAD_PARTITION) == run_id).drop(LOAD_PARTITION)
        rows = rows.unionByName(held.join(rows, on=list(SALES.keys), how="left_anti"))
    wh.write_partition(ORIGIN_TABLE, rows, LOAD_PARTITION, run_id)


def load_sales(
    wh: Warehouse,
    staged_sales: DataFrame,
    run_id: str,
    origin: Sequence[str] = (),
    stored: DataFrame | None = None,
    products: DataFrame | None = None,
) -> LoadResult:
    """Insert the new sale lines of one staged window into the fact table.

    Products come from the warehouse's current ``dim_products`` (after this
    run's product load).  Keys already stored are skipped, whichever load
    brought them, so a second run adds nothing.  New rows go to the run's own
    partition, beside what a finished load of the same ``run_id`` left there.

    ``origin`` names columns of the staged rows that say where a line came from;
    they are kept by key in ``fact_sales_origin``.  Of equal lines the one with the
    smallest origin counts.  ``stored`` may give the fact lines whose keys can be among the
    staged ones, if a caller knows that they are few, and ``products`` the current
    ``(product_id, price)`` of those products whose price a staged row lacks.
    """
    staged = stage_projection(staged_sales, SALES, origin)
    _, bad = split_null_keys(staged, SALES.keys)
    quarantined = quarantine(wh, SALES, bad.drop(*origin), run_id)
    new_rows = new_fact_rows(
        staged,
        dimension(wh, PRODUCTS) if products is None else products,
        fact_table(wh) if stored is None else stored,
        origin,
    )
    if origin:
        # Both tables must get the same lines, so these are found once.
        path = wh.staging_folder("new-lines")
        new_rows.write.parquet(path)
        new_rows = wh.spark.read.parquet(path)
        _record_origins(wh, new_rows.select(*SALES.keys, *origin), run_id)
    observation = Observation()
    rows = new_rows.select(*FACT_COLUMNS).observe(observation, F.count(F.lit(1)).alias("n"))
    if wh.exists(FACT_TABLE):
        held = wh.table(FACT_TABLE).filter(F.col(LOAD_PARTITION) == run_id)
        rows = rows.unionByName(held.select(*FACT_COLUMNS))
    wh.write_partition(FACT_TABLE, rows, LOAD_PARTITION, run_id)
    return LoadResult(FACT_TABLE, int(observation.get.get("n", 0)), quarantined)


def fact_origins(wh: Warehouse) -> DataFrame:
    """The key of every fact line with its origin, NULL for lines whose load kept none."""
    keys = list(SALES.keys)
    return fact_table(wh).select(*keys).join(wh.table(ORIGIN_TABLE).drop(LOAD_PARTITION), on=keys, how="left")


# -- corrections of stored lines ------------------------------------------------
HISTORY_TABLE = "fact_sales_history"


def correct_facts(wh: Warehouse, staged_sales: DataFrame, run_id: str, run_ts: dt.datetime) -> DataFrame:
    """Apply the latest staged values to the stored lines that differ from them.

    Replaced versions go to the run's partition of ``fact_sales_history`` first.  Then
    the base is replaced, and after it all loads with a changed line together, each once
    the new contents are written.  A run that stopped can be repeated under its id: it
    finishes the rest, and keeps the versions it had saved.  Returns the keys of this run's
    corrected lines.
    """
    fact = fact_table(wh)
    path = wh.staging_folder("corrections")
    corrected_lines(facts_by_load(wh), staged_sales).write.parquet(path)
    corrected = wh.spark.read.parquet(path)
    keys = list(SALES.keys)
    replaced = fact.join(corrected.select(*keys), on=keys, how="left_semi").withColumn("replaced_at", ts_literal(run_ts))
    if wh.exists(HISTORY_TABLE):
        saved = wh.table(HISTORY_TABLE).filter(F.col("run_id") == run_id).drop("run_id")
        replaced = saved.unionByName(replaced.join(saved.select(*keys), on=keys, how="left_anti"))
    wh.write_partition(HISTORY_TABLE, replaced, "run_id", run_id)

    def with_corrections(stored, columns, place):
        same = stored.select(*columns).join(corrected.select(*keys), on=keys, how="left_anti")
        return same.unionByName(corrected.join(stored.select(*place), on=place, how="left_semi").select(*columns))

    if wh.exists(BASE_TABLE):
        wh.publish(BASE_TABLE, with_corrections(wh.table(BASE_TABLE), FACT_COLUMNS, keys))
    if wh.exists(FACT_TABLE):
        touched = [r[0] for r in corrected.select(LOAD_PARTITION).distinct().collect() if r[0] is not None]
        if touched:
            stored = wh.table(FACT_TABLE).filter(F.col(LOAD_PARTITION).isin(touched))
            rows = with_corrections(stored, [*FACT_COLUMNS, LOAD_PARTITION], [*keys, LOAD_PARTITION])
            wh.write_partitions(FACT_TABLE, rows, LOAD_PARTITION)
    return wh.table(HISTORY_TABLE).filter(F.col("run_id") == run_id).select(*keys)
