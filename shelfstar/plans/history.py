"""Many runs at once: what each would have done, worked out in one keyed pass.

Rows of all runs carry their ``run_id``; runs go in its order.  A key's newest row
of a run is the version that the run's upsert writes, so a dimension's whole history
is one window over versions.  A sale line takes the price that its product has after
the upsert of the line's own run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.functions.compare import as_text, differs, latest_first, smallest_first
from shelfstar.operators.merge import (
    SALE_VALUES,
    derive_total,
    insert_if_absent,
    latest_per_key,
    lookup_join,
    split_null_keys,
    stage_projection,
)
from shelfstar.schemas import FACT_COLUMNS, PRODUCTS, SALES, Entity
from shelfstar.session import materialize
from shelfstar.sinks.warehouse import Warehouse

RUN = "run_id"
BEFORE = ""  # sorts before every run
FILLS_TABLE = "price_fills"


def by_day(staged: DataFrame) -> DataFrame:
    """Staged rows with the day they were staged on as their run; undated rows belong to the last day."""
    last = staged.agg(F.max("source_loaded_at")).first()[0]
    day = F.to_date(F.coalesce("source_loaded_at", F.lit(last)))
    return staged.withColumn(RUN, day.cast("string"))


def versions(staged: DataFrame, entity: Entity, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per key and run: the newest staged, as an upsert takes it.  Rows with a NULL key have none."""
    rows, _ = split_null_keys(stage_projection(staged, entity, (RUN, *keep)), entity.keys)
    tie = [*entity.attribute_columns, "source_system"]
    return latest_per_key(rows, (*entity.keys, RUN), "source_loaded_at", tie).drop("source_loaded_at")


# -- dimensions -----------------------------------------------------------------
def last_versions(rows: DataFrame, entity: Entity, stamp: Column) -> DataFrame:
    """The dimension's row of each key as the last run that had it wrote it; ``stamp`` is the time of a version's run."""
    row = F.struct(*entity.attribute_columns, "source_system", stamp.alias("updated_at"))
    last = rows.groupBy(*entity.keys).agg(F.max_by(row, RUN).alias("_row"))
    columns = [*entity.business_columns, "source_system", "updated_at"]
    return last.select(*entity.keys, "_row.*").select(*columns)


def dimension_changes(rows: DataFrame, before: DataFrame, entity: Entity) -> DataFrame:
    """``(<keys>, run_id, old, new)`` for every version in ``rows``.

    ``new`` holds the values that the run wrote and ``old`` those it replaced, NULL if the
    key was new.  ``before`` is the dimension as it was before the first run.
    """
    values = F.struct(*entity.attribute_columns, "source_system").alias("new")
    stored = before.select(*entity.keys, F.lit(BEFORE).alias(RUN), values)
    of_key = Window.partitionBy(*entity.keys).orderBy(RUN)
    known = stored.unionByName(rows.select(*entity.keys, RUN, values)).withColumn("old", F.lag("new").over(of_key))
    return known.filter(F.col(RUN) != BEFORE).select(*entity.keys, RUN, "old", "new")


def changes_table(entity: Entity) -> str:
    return f"{entity.target_table}_changes"


def record_changes(wh: Warehouse, entity: Entity, staged: DataFrame, before: DataFrame) -> DataFrame:
    """Store what each run changed in the entity's dimension, a partition for each run.

    A run that is recorded again replaces its own partition.  Returns the changes of all runs.
    """
    wh.write_partitions(changes_table(entity), dimension_changes(versions(staged, entity), before, entity), RUN)
    return wh.table(changes_table(entity))


def undone(dimension: DataFrame, changes: DataFrame, entity: Entity) -> DataFrame:
    """``dimension`` as it was before all ``changes``: replaced values are back, inserted keys are gone."""
    first = changes.groupBy(*entity.keys).agg(F.min_by("old", RUN).alias("_old"))
    untouched = dimension.join(first, list(entity.keys), "left_anti")
    back = first.filter("_old is not null").select(*entity.keys, "_old.*")
    columns = [*entity.business_columns, "source_system"]
    return untouched.select(*columns).unionByName(back.select(*columns))


def load_history(changes: DataFrame, entity: Entity) -> DataFrame:
    """``(entity, key_id, loaded_on, action, changes)`` per key and run, with old and new values as text."""
    types = dict(entity.columns, source_system="string")
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                as_text(F.col(f"old.{c}"), types[c]).alias("old_value"),
                as_text(F.col(f"new.{c}"), types[c]).alias("new_value"),
                differs(F.col(f"old.{c}"), F.col(f"new.{c}")).alias("_differs"),
            )
            for c in [*entity.attribute_columns, "source_system"]
        ]
    )
    told = F.transform(
        F.filter(cells, lambda c: c["_differs"] & F.col("old").isNotNull()),
        lambda c: F.struct(c["column_name"], c["old_value"], c["new_value"]),
    )
    rows = changes.withColumn("changes", told)
    action = F.when(F.col("old").isNull(), "inserted").when(F.size("changes") > 0, "changed").otherwise("unchanged")
    return rows.select(
        F.lit(entity.name).alias("entity"),
        F.col(entity.keys[0]).alias("key_id"),
        F.col(RUN).cast("date").alias("loaded_on"),
        action.alias("action"),
        "changes",
    )


# -- sale lines -----------------------------------------------------------------
def price_history(products: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """``(product_id, prices)``: every run that wrote the product, with the price it wrote.

    A product has at most one entry for each run, and one for the dimension ``before`` them.
    """
    rows = products.select("product_id", RUN, "price")
    if before is not None:
        rows = rows.unionByName(before.select("product_id", F.lit(BEFORE).alias(RUN), "price"))
    return rows.groupBy("product_id").agg(F.collect_list(F.struct(RUN, "price")).alias("prices"))


def _price_upto_run() -> Column:
    """The price that a row's run finds among ``prices``: that of the last run up to its own which wrote one."""
    return F.array_max(F.filter("prices", lambda version: version[RUN] <= F.col(RUN)))["price"]


def asked_prices(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """``(run_id, product_id, price)`` for the products whose price a staged line of the run lacks, once each."""
    asked = stage_projection(sales, SALES, (RUN,)).filter("unit_price is null").select(RUN, "product_id").distinct()
    return asked.join(prices, "product_id").select(RUN, "product_id", _price_upto_run().alias("price"))


def priced_lines(sales: DataFrame, prices: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged lines of all runs with missing prices and totals filled, and ``filled``, the price they were given.

    Lines with a NULL key are left out.
    """
    rows, _ = split_null_keys(stage_projection(sales, SALES, (RUN, *keep)), SALES.keys)
    asking = rows.withColumn("_missing_for", F.when(F.col("unit_price").isNull(), F.col("product_id")))
    known = lookup_join(asking, prices.withColumnRenamed("product_id", "_missing_for"), "_missing_for")
    found = known.withColumn("filled", _price_upto_run()).drop("_missing_for", "prices")
    return derive_total(found.withColumn("unit_price", F.coalesce("unit_price", "filled")))


def first_lines(lines: DataFrame) -> DataFrame:
    """Of each key the newest line of the first run that has it, as one load after the other would store it."""
    order = [F.col(RUN), latest_first("source_loaded_at"), *smallest_first(SALE_VALUES)]
    ranked = lines.withColumn("_rank", F.row_number().over(Window.partitionBy(*SALES.keys).orderBy(*order)))
    return ranked.filter("_rank = 1").drop("_rank")


def record_price_fills(wh: Warehouse, lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Store which prices each run's sales load filled in, a partition for each run.

    ``lines`` are those of :func:`priced_lines` and ``fact`` the lines stored before.
    ``filled_lines`` counts staged lines, ``stored_lines`` those that the run added to the
    fact table and that read like one of the filled lines.
    """
    given = F.col("filled").isNotNull()
    same = Window.partitionBy(RUN, *FACT_COLUMNS)
    marked = lines.withColumn("_like_filled", F.max(given).over(same))
    stored = insert_if_absent(fact, first_lines(marked), SALES.keys).filter("_like_filled")
    counts = stored.groupBy(RUN, "product_id").agg(F.count(F.lit(1)).alias("stored_lines"))
    fills = (
        lines.filter(given)
        .groupBy(RUN, "product_id")
        .agg(F.max("filled").alias("price"), F.count(F.lit(1)).alias("filled_lines"))
        .join(counts, [RUN, "product_id"], "left")
        .fillna(0, ["stored_lines"])
    )
    wh.write_partitions(FILLS_TABLE, fills, RUN)
    return wh.table(FILLS_TABLE)


def price_fills(wh: Warehouse, products: DataFrame, sales: DataFrame, dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """``(loaded_on, product_id, price, filled_lines, stored_lines, latest_price)`` for staged rows of many runs.

    ``dimension`` and ``fact`` are the targets as they were before the first run.
    """
    prices = materialize(price_history(versions(products, PRODUCTS), dimension))
    fills = record_price_fills(wh, materialize(priced_lines(sales, prices)), fact)
    latest = prices.select("product_id", F.array_max("prices")["price"].alias("latest_price"))
    return fills.join(latest, "product_id", "left").select(
        F.col(RUN).cast("date").alias("loaded_on"), "product_id", "price", "filled_lines", "stored_lines", "latest_price"
    )
