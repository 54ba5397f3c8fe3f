"""Many daily loads done in one pass, and one of them taken back.

Staged rows carry the ``run_id`` of their load, which is its date
(:func:`shelfstar.plans.history.by_day`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.operators.merge import insert_if_absent, split_null_keys, stage_projection
from shelfstar.plans import history, loads
from shelfstar.plans.daily import RUN_TIME
from shelfstar.plans.history import RUN
from shelfstar.schemas import FACT_COLUMNS, PRODUCTS, SALES, USERS, Entity
from shelfstar.session import materialize, stored
from shelfstar.sinks.warehouse import Warehouse

_KEYS = list(SALES.keys)


def _dimension_rows(staged: DataFrame, entity: Entity) -> DataFrame:
    """What the loads of all staged rows leave in the dimension for the keys that they have."""
    stamp = F.concat_ws(" ", RUN, F.lit(RUN_TIME.isoformat())).cast("timestamp_ntz")
    return history.last_versions(history.versions(staged, entity), entity, stamp)


def _lines(sales: DataFrame, products: DataFrame, before: DataFrame) -> DataFrame:
    """The fact lines that loads of these rows give, with the run that adds each."""
    prices = history.price_history(history.versions(products, PRODUCTS), before)
    lines = history.first_lines(history.priced_lines(sales, prices))
    return lines.select(*FACT_COLUMNS, F.col(RUN).alias(loads.LOAD_PARTITION))


def _replace_lines(wh: Warehouse, keys: DataFrame, lines: DataFrame) -> None:
    """Replace the loaded lines that have these keys by ``lines``; other runs' partitions stay as they are."""
    touched = lines.select(loads.LOAD_PARTITION)
    if wh.exists(loads.FACT_TABLE):
        stored = wh.table(loads.FACT_TABLE)
        touched = touched.union(stored.join(keys, _KEYS, "left_semi").select(loads.LOAD_PARTITION))
    runs = [r[0] for r in touched.distinct().collect()]
    if not runs:
        return
    if wh.exists(loads.FACT_TABLE):
        same_runs = stored.filter(F.col(loads.LOAD_PARTITION).isin(runs))
        lines = lines.unionByName(same_runs.join(keys, _KEYS, "left_anti").select(*lines.columns))
    wh.write_partitions(loads.FACT_TABLE, lines, loads.LOAD_PARTITION, runs)


def load_runs(wh: Warehouse, staged: Mapping[Entity, DataFrame]) -> None:
    """Load the staged products, users and sales of many runs at once.

    The targets end up as after one load for each run in turn, whatever the number of
    runs, each line with the price of its day.  Rows with a NULL key are left out.  A call
    that stopped can be repeated: lines are stored before the dimensions whose prices they need.
    """
    found = _lines(staged[SALES], staged[PRODUCTS], wh.table(PRODUCTS.target_table))
    new = insert_if_absent(loads.fact_table(wh), found)
    if wh.exists(loads.FACT_TABLE):
        new = stored(new, "lines")
        _replace_lines(wh, new.select(*_KEYS), new)
    else:
        wh.write_partitions(loads.FACT_TABLE, new, loads.LOAD_PARTITION)
    for entity in (PRODUCTS, USERS):
        rows = _dimension_rows(staged[entity], entity)

        def upsert(stored: DataFrame, new: DataFrame, keys: tuple[str, ...] = entity.keys) -> DataFrame:
            return insert_if_absent(new, stored, keys).unionByName(new)

        wh.merge_by_key(entity.target_table, rows, entity.keys, upsert)


def undo_run(wh: Warehouse, run_id: str, staged: Mapping[Entity, DataFrame], before: Mapping[Entity, DataFrame]) -> None:
    """Take back the load ``run_id``, as if its rows had never been delivered.

    ``staged`` holds the staged rows of all runs since the dimensions were as in
    ``before``.  Products and users that the run wrote get the values of the last other
    run, or those from before, or go.  Its sale lines go, or come from the next run that
    delivered them.  Lines that later runs filled with its prices are filled anew.  Nothing
    else is worked out again, and only partitions and key buckets with changes are
    written.  A second call changes nothing, and a call that stopped can be repeated.
    """
    _undo_lines(wh, run_id, staged, before[PRODUCTS])
    for entity in (PRODUCTS, USERS):
        _undo_dimension(wh, run_id, entity, staged[entity], before[entity])


def _undo_lines(wh: Warehouse, run_id: str, staged: Mapping[Entity, DataFrame], before: DataFrame) -> None:
    sales, _ = split_null_keys(stage_projection(staged[SALES], SALES, (RUN,)), SALES.keys)
    since = sales.filter(F.col(RUN) >= run_id)
    written = staged[PRODUCTS].filter(F.col(RUN) == run_id).select(F.col("product_id").cast("bigint"))
    asked = since.filter("unit_price is null").join(written, "product_id", "left_semi")
    delivered = since.filter(F.col(RUN) == run_id)
    # Lines that other runs had stored by then keep their values.
    runs = [r[0] for r in since.select(RUN).distinct().collect()]
    load = F.col(loads.LOAD_PARTITION)
    earlier = loads.facts_by_load(wh).filter(load.isNull() | ~load.isin(runs))
    concerned = delivered.select(*_KEYS).union(asked.select(*_KEYS)).distinct()
    keys = materialize(insert_if_absent(earlier, concerned))
    # These rows are few, but found among all staged ones, and pricing them reads them twice.
    left = stored(staged[SALES].filter(F.col(RUN) != run_id).join(keys, _KEYS, "left_semi"), "lines")
    others = staged[PRODUCTS].filter(F.col(RUN) != run_id)
    _replace_lines(wh, keys, materialize(_lines(left, others, before)))


def _undo_dimension(wh: Warehouse, run_id: str, entity: Entity, staged: DataFrame, before: DataFrame) -> None:
    keys = list(entity.keys)
    written = history.versions(staged.filter(F.col(RUN) == run_id), entity).select(*keys)
    others = staged.filter(F.col(RUN) != run_id).join(written, keys, "left_semi")
    last = _dimension_rows(others, entity)
    old = insert_if_absent(last, before.join(written, keys, "left_semi"), keys)
    restored = last.unionByName(old).withColumn("_kept", F.lit(True))

    def put_back(stored: DataFrame, rows: DataFrame) -> DataFrame:
        return insert_if_absent(rows, stored, keys).unionByName(rows.filter("_kept").drop("_kept"))

    wh.merge_by_key(entity.target_table, written.join(restored, keys, "left"), keys, put_back)
