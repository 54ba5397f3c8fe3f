"""Keyed merges of the loads: price fill, total derivation, latest row per key,
type-1 upsert and insert-only append.

All of them are equi-joins or one shuffle on the key.  Joins carry no hints:
adaptive execution measures each side at run time and broadcasts only a side
that is under the broadcast threshold, and splits a skewed key's partition
(one product holds about a tenth of all sale lines) across several tasks.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.functions.compare import differs, latest_first, smallest_first
from shelfstar.schemas import MONEY, SALES, Entity
from shelfstar.session import materialize, ts_literal


def stage_projection(staged: DataFrame, entity: Entity = SALES, keep: Sequence[str] = ()) -> DataFrame:
    """Exactly the entity's staged column list and ``keep``, typed, with every row kept."""
    cols = [F.col(c).cast(entity.type_of(c)).alias(c) for c in entity.business_columns]
    return staged.select(
        *cols,
        F.col("source_system").cast("string").alias("source_system"),
        F.col("source_loaded_at").cast("timestamp_ntz").alias("source_loaded_at"),
        *keep,
    )


# A key holding at least this share of the rows is spread over FANOUT tasks in
# a lookup join; at most 1 / HOT_SHARE keys qualify, which bounds the broadcast
# list of hot keys.
HOT_SHARE = 0.01
FANOUT = 32


def hot_keys(rows: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """Non-NULL keys holding at least ``share`` of all rows (at most ``1 / share``).

    One pass over the key column fills a sketch of frequent values, so no keys are
    shuffled.  Its counts are close, not exact, and another run may find other keys, so
    a result that is used twice has to be stored.
    """
    wanted = math.ceil(1 / share)
    top = rows.agg(F.expr(f"approx_top_k(`{key}`, {wanted})").alias("_top"), F.count(F.lit(1)).alias("_rows"))
    return (
        top.select("_rows", F.inline("_top"))
        .filter(F.col("item").isNotNull() & (F.col("count") >= F.col("_rows") * share))
        .select(F.col("item").alias(key))
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    fanout: int = FANOUT,
    share: float = HOT_SHARE,
    hot_source: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``lookup`` (one row per key) without a hot key or
    the NULL key landing in one task.

    Rows of a hot key (and rows with a NULL key, which match nothing) get a salt
    from a hash of the whole row; the lookup row of a hot key is repeated once per
    salt; all other keys use salt 0.  Joining on (key, salt) then spreads a hot key
    over ``fanout`` tasks whatever join strategy is chosen.  Hot keys are counted in
    ``hot_source`` when given (a cheaper input with the same key distribution), else
    in ``rows``.
    """
    counted = rows if hot_source is None else hot_source
    # Both sides must agree on the hot keys, so they are found once and stored.
    hot = F.broadcast(materialize(hot_keys(counted, key, share)).withColumn("_hot", F.lit(True)))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(fanout))
    salted = (
        rows.join(hot, on=key, how="left")
        .withColumn("_salt", F.when(F.col("_hot") | F.col(key).isNull(), spread).otherwise(F.lit(0)).cast("int"))
        .drop("_hot")
    )
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(fanout - 1))).otherwise(F.array(F.lit(0)))
    repeated = lookup.join(hot, on=key, how="left").select(
        *[F.col(c) for c in lookup.columns], F.explode(copies).alias("_salt")
    )
    return salted.join(repeated, on=[key, "_salt"], how="left").drop("_salt")


def fill_from_dimension(
    sales: DataFrame,
    products: DataFrame,
    key: str = "product_id",
    target: str = "unit_price",
    source: str = "price",
) -> DataFrame:
    """Fill a NULL ``target`` from the dimension's ``source`` for the same key.

    Supplied values (zero and negative included) are kept; an unknown key or
    a NULL dimension value leaves NULL.  The dimension must hold one row per
    key, so the left join keeps the row count; hot keys are salted
    (:func:`lookup_join`).  Rows that have a value look nothing up.
    """
    lookup = products.select(F.col(key).alias("_missing_for"), F.col(source).alias("_dim_value"))
    asking = sales.withColumn("_missing_for", F.when(F.col(target).isNull(), F.col(key)))
    out_cols = [
        F.coalesce(F.col(target), F.col("_dim_value")).cast(MONEY).alias(target)
        if c == target
        else F.col(c)
        for c in sales.columns
    ]
    return lookup_join(asking, lookup, "_missing_for").select(*out_cols)


def line_total(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price, exact to the cent (NULL when either is NULL)."""
    return (quantity.cast("decimal(10,0)") * unit_price).cast(MONEY)


def derive_total(sales: DataFrame) -> DataFrame:
    """Set a NULL total_amount to quantity x unit_price; keep supplied totals."""
    return sales.withColumn(
        "total_amount",
        F.coalesce(F.col("total_amount"), line_total(F.col("quantity"), F.col("unit_price"))),
    )


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str] = SALES.keys,
    loaded_at: str = "source_loaded_at",
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """One whole row per key: newest ``loaded_at`` first (NULL newest), then the
    smallest tie-break columns, NULLs last.

    NULL keys group together.  The ordering covers every column, so the choice
    does not depend on input order or partitioning.  Spark pushes a per-task
    top-1 (WindowGroupLimit) below the shuffle, so repeats are dropped before
    they are moved.
    """
    if tie_break is None:
        tie_break = [c for c in rows.columns if c not in keys and c != loaded_at]
    window = Window.partitionBy(*keys).orderBy(latest_first(loaded_at), *smallest_first(tie_break))
    return (
        rows.withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def split_null_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with every key present, quarantined rows with a NULL key part)."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return rows.filter(~any_null), rows.filter(any_null)


def insert_if_absent(
    target: DataFrame, rows: DataFrame, keys: Sequence[str] = SALES.keys
) -> DataFrame:
    """The rows of ``rows`` whose key ``target`` does not hold.

    Only the key columns of the target are read and shuffled; stored rows are
    never compared or updated.
    """
    return rows.join(target.select(*keys), on=list(keys), how="left_anti")


def upsert_scd1(
    target: DataFrame,
    staged: DataFrame,
    entity: Entity,
    run_ts: dt.datetime,
    stamp_column: str = "updated_at",
) -> DataFrame:
    """Type-1 upsert: staged keys replace every attribute (NULLs included) and
    get ``run_ts``; keys only in the target keep their rows.  Nothing is
    deleted.  ``staged`` must hold one row per key and no NULL key.
    """
    out_cols = entity.business_columns + ["source_system", stamp_column]
    stamped = staged.select(
        *entity.business_columns, "source_system", ts_literal(run_ts).alias(stamp_column)
    )
    kept = target.join(staged.select(*entity.keys), on=list(entity.keys), how="left_anti")
    return kept.select(*out_cols).unionByName(stamped.select(*out_cols))


def latest_staged(staged: DataFrame, entity: Entity) -> DataFrame:
    """One staged row per key: the newest, ties by business columns, then source, then columns adopted later."""
    tie = [c for c in entity.attribute_columns if c not in entity.added] + ["source_system", *entity.added]
    return latest_per_key(staged, entity.keys, "source_loaded_at", tie)


def prepared_sales(staged_sales: DataFrame, products: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The sales load up to deduplication: quarantine-free rows, filled and
    derived, reduced to the kept line per key (before stored keys are dropped).
    The columns ``keep`` stay with a line, and the smallest decide between equal ones."""
    rows, _ = split_null_keys(stage_projection(staged_sales, SALES, keep), SALES.keys)
    filled = derive_total(fill_from_dimension(rows, products))
    return latest_per_key(filled, SALES.keys, "source_loaded_at", [*SALE_VALUES, *keep])


# Everything of a sale line but its key and lineage.
SALE_VALUES = [c for c in SALES.business_columns if c not in SALES.keys] + ["source_system"]


def corrected_lines(fact: DataFrame, staged_sales: DataFrame) -> DataFrame:
    """The stored lines that their latest staged line changes, as they should read.

    A staged NULL keeps the stored value.  Where the staged total is missing and the
    quantity or price changed, the total follows from them, if both are known.  Prices
    are not filled from the dimension.  A second run finds nothing to change.
    """
    latest, _ = split_null_keys(latest_per_key(stage_projection(staged_sales, SALES), SALES.keys), SALES.keys)
    new = latest.select(*SALES.keys, *[F.col(c).alias(f"_new_{c}") for c in SALE_VALUES])
    values = {c: F.coalesce(F.col(f"_new_{c}"), F.col(c)) for c in SALE_VALUES}
    repriced = differs(values["quantity"], F.col("quantity")) | differs(values["unit_price"], F.col("unit_price"))
    derived = F.when(repriced, line_total(values["quantity"], values["unit_price"]))
    values["total_amount"] = F.coalesce(F.col("_new_total_amount"), derived, F.col("total_amount"))
    changed = reduce(or_, [differs(value, F.col(c)) for c, value in values.items()])
    return (
        fact.join(new, on=list(SALES.keys))
        .filter(changed)
        .select(*[values.get(c, F.col(c)).alias(c) for c in fact.columns])
    )
