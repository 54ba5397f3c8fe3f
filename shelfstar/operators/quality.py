"""Audits of staged data and of what a load changes.

Each report is an aggregation over the staged and target tables.  Where a
report needs a per-key count joined back to rows, the rows are first collapsed
per distinct value (map-side partial aggregation), so a key that holds a large
share of the rows is reduced before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.functions.compare import as_text, differs
from shelfstar.operators.merge import (
    latest_per_key,
    lookup_join,
    latest_staged,
    line_total,
    prepared_sales,
    split_null_keys,
)
from shelfstar.schemas import PRODUCTS, SALES, Entity


def _any_null(keys: Sequence[str]):
    out = F.lit(False)
    for k in keys:
        out = out | F.col(k).isNull()
    return out


# -- dimension upserts --------------------------------------------------------
def dimension_change_summary(staged: DataFrame, dimension: DataFrame, entity: Entity) -> DataFrame:
    """Keys an upsert of the latest staged rows inserts, changes, rewrites
    unchanged and leaves untouched, plus the quarantined NULL-key rows."""
    key = entity.keys[0]
    compared = entity.attribute_columns + ["source_system"]
    rows, bad = split_null_keys(staged, entity.keys)
    kept = latest_staged(rows, entity)
    new = kept.select(key, *[F.col(c).alias(f"_new_{c}") for c in compared], F.lit(True).alias("_in_new"))
    old = dimension.select(key, *[F.col(c).alias(f"_old_{c}") for c in compared], F.lit(True).alias("_in_old"))
    changed = F.lit(False)
    for c in compared:
        changed = changed | differs(F.col(f"_new_{c}"), F.col(f"_old_{c}"))
    both = F.col("_in_new").isNotNull() & F.col("_in_old").isNotNull()
    counts = new.join(old, on=key, how="full").agg(
        F.count_if(F.col("_in_new").isNotNull() & F.col("_in_old").isNull()).alias("inserted"),
        F.count_if(both & changed).alias("changed"),
        F.count_if(both & ~changed).alias("unchanged"),
        F.count_if(F.col("_in_new").isNull() & F.col("_in_old").isNotNull()).alias("untouched"),
    )
    quarantined = bad.agg(F.count(F.lit(1)).alias("quarantined"))
    return counts.select(
        F.lit(entity.name).alias("entity"),
        *[F.col(c).cast("bigint").alias(c) for c in ("inserted", "changed", "unchanged", "untouched")],
        quarantined.scalar().cast("bigint").alias("quarantined"),
    )


def dimension_changes(staged: DataFrame, dimension: DataFrame, entity: Entity = PRODUCTS) -> DataFrame:
    """Every attribute value an upsert of the latest staged rows overwrites
    with a different value (NULLs equal to NULLs), as old and new text."""
    key = entity.keys[0]
    compared = entity.attribute_columns + ["source_system"]
    types = dict(entity.columns, source_system="string")
    rows, _ = split_null_keys(staged, entity.keys)
    kept = latest_staged(rows, entity)
    new = kept.select(key, *[F.col(c).alias(f"_new_{c}") for c in compared])
    old = dimension.select(key, *[F.col(c).alias(f"_old_{c}") for c in compared])
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                as_text(F.col(f"_old_{c}"), types[c]).alias("old_value"),
                as_text(F.col(f"_new_{c}"), types[c]).alias("new_value"),
                differs(F.col(f"_old_{c}"), F.col(f"_new_{c}")).alias("_differs"),
            )
            for c in compared
        ]
    )
    return (
        new.join(old, on=key, how="inner")
        .select(key, F.explode(F.filter(cells, lambda x: x["_differs"])).alias("_c"))
        .select(
            F.col(key).cast("bigint").alias(key),
            "_c.column_name",
            "_c.old_value",
            "_c.new_value",
        )
    )


# -- the sales load -----------------------------------------------------------
SALE_VALUES = ("sale_date", "store_id", "customer_id", "quantity", "unit_price", "total_amount", "source_system")


def ignored_fact_corrections(staged_sales: DataFrame, products: DataFrame, fact: DataFrame) -> DataFrame:
    """Kept staged lines whose key is stored with different values."""
    kept = prepared_sales(staged_sales, products)
    new = kept.select(*SALES.keys, *[F.col(c).alias(f"_new_{c}") for c in SALE_VALUES])
    old = fact.select(*SALES.keys, *[F.col(c).alias(f"_old_{c}") for c in SALE_VALUES])
    names = F.array(
        *[F.when(differs(F.col(f"_new_{c}"), F.col(f"_old_{c}")), F.lit(c)) for c in SALE_VALUES]
    )
    return (
        new.join(old, on=list(SALES.keys), how="inner")
        .withColumn("differing", F.filter(names, lambda x: x.isNotNull()))
        .filter(F.size("differing") > 0)
        .select(
            *SALES.keys,
            "differing",
            F.col("_old_quantity").alias("stored_quantity"),
            F.col("_new_quantity").alias("staged_quantity"),
            F.col("_old_total_amount").alias("stored_total"),
            F.col("_new_total_amount").alias("staged_total"),
        )
    )


def price_fill_audit(staged_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per source system: prices filled, totals derived, and what stays missing."""
    lookup = products.select("product_id", F.col("price").alias("_dim_price"), F.lit(True).alias("_known"))
    joined = lookup_join(staged_sales, lookup, "product_id")
    price_after = F.coalesce(F.col("unit_price"), F.col("_dim_price"))
    total_after = F.coalesce(F.col("total_amount"), line_total(F.col("quantity"), price_after))
    return joined.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("unit_price").isNull() & price_after.isNotNull()).alias("price_filled"),
        F.count_if(price_after.isNull()).alias("price_missing"),
        F.count_if(F.col("total_amount").isNull() & total_after.isNotNull()).alias("total_derived"),
        F.count_if(total_after.isNull()).alias("total_missing"),
        F.count_if(F.col("product_id").isNotNull() & F.col("_known").isNull()).alias("unknown_product"),
    )


def inconsistent_totals(staged_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Kept lines whose supplied total is not quantity x unit price exactly."""
    kept = prepared_sales(staged_sales, products)
    expected = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return (
        kept.filter(
            F.col("quantity").isNotNull()
            & F.col("unit_price").isNotNull()
            & F.col("total_amount").isNotNull()
        )
        .withColumn("expected", expected.cast("decimal(29,2)"))
        .filter(F.col("total_amount") != F.col("expected"))
        .select(
            *SALES.keys,
            "quantity",
            "unit_price",
            "total_amount",
            "expected",
            (F.col("total_amount") - F.col("expected")).cast("decimal(30,2)").alias("difference"),
        )
    )


def _orphans(staged_sales: DataFrame, column: str, known: DataFrame) -> DataFrame:
    # Collapse lines per (value, sale) first: the per-value result is small and
    # the hot value is reduced map-side before any join.
    per_sale = (
        staged_sales.filter(F.col(column).isNotNull())
        .groupBy(column, "sale_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_value = per_sale.groupBy(column).agg(
        F.sum("_n").cast("bigint").alias("lines"), F.count("sale_id").cast("bigint").alias("sales")
    )
    return per_value.join(known, on=column, how="left_anti")


def orphan_sale_products(staged_sales: DataFrame, staged_products: DataFrame, products: DataFrame) -> DataFrame:
    """Products staged sale lines reference that no product load will hold."""
    known = products.select("product_id").unionByName(
        staged_products.filter(F.col("product_id").isNotNull()).select("product_id")
    )
    return _orphans(staged_sales, "product_id", known)


def orphan_sale_customers(staged_sales: DataFrame, staged_users: DataFrame, users: DataFrame) -> DataFrame:
    """Customers staged sale lines reference that no user table holds."""
    known = (
        users.select(F.col("user_id").alias("customer_id"))
        .unionByName(staged_users.filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("customer_id")))
    )
    return _orphans(staged_sales, "customer_id", known)


def redelivery_report(staged_sales: DataFrame) -> DataFrame:
    """Sale-line keys delivered more than once: versions, sources, load times."""
    rows = staged_sales.filter(~_any_null(SALES.keys))
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*SALES.keys).agg(
        F.sum("_n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.sort_array(F.collect_set("source_system")).alias("sources"),
        F.min("source_loaded_at").alias("first_loaded_at"),
        F.max("source_loaded_at").alias("last_loaded_at"),
        F.coalesce(F.sum(F.when(F.col("source_loaded_at").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("undated"),
    )
    return per_key.filter(F.col("deliveries") > 1)


def sales_load_reconciliation(staged_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """One row accounting for every staged line of a sales load.

    Staged and stored keys meet in one shuffle on the key; the counts follow
    from how many staged and stored rows each key has.
    """
    keys = list(SALES.keys)
    staged = staged_sales.select(*keys, F.lit(1).alias("_s"), F.lit(0).alias("_f"))
    stored = fact.select(*keys, F.lit(0).alias("_s"), F.lit(1).alias("_f"))
    per_key = staged.unionByName(stored).groupBy(*keys).agg(
        F.sum("_s").alias("_s"), F.sum("_f").alias("_f")
    )
    null_key = _any_null(keys)
    ok = ~null_key & (F.col("_s") > 0)
    out = per_key.agg(
        F.sum("_s").cast("bigint").alias("staged"),
        F.coalesce(F.sum(F.when(null_key, F.col("_s"))), F.lit(0)).cast("bigint").alias("quarantined"),
        F.coalesce(F.sum(F.when(ok, F.col("_s") - 1)), F.lit(0)).cast("bigint").alias("collapsed"),
        F.count_if(ok & (F.col("_f") > 0)).cast("bigint").alias("already_stored"),
        F.count_if(ok & (F.col("_f") == 0)).cast("bigint").alias("inserted"),
        F.sum("_f").cast("bigint").alias("fact_before"),
    )
    return out.withColumn("fact_after", (F.col("fact_before") + F.col("inserted")).cast("bigint"))


def late_arriving_sales(staged_sales: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Latest staged lines loaded more than ``max_lag_days`` after their sale date."""
    latest = latest_per_key(staged_sales, SALES.keys)
    return (
        latest.filter(
            ~_any_null(SALES.keys) & F.col("sale_date").isNotNull() & F.col("source_loaded_at").isNotNull()
        )
        .select(
            *SALES.keys,
            "sale_date",
            F.to_date("source_loaded_at").alias("loaded_date"),
        )
        .withColumn("lag_days", F.datediff("loaded_date", "sale_date").cast("int"))
        .filter(F.col("lag_days") > F.lit(max_lag_days))
    )


# -- staged table profiles ----------------------------------------------------
def column_null_profile(table: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs and distinct non-NULL values (exact)."""
    cells = table.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in table.columns
                ]
            )
        ).alias("_c")
    ).select("_c.column_name", "_c.value")
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").cast("bigint").alias("distinct_values"),
    ).select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "distinct_values")


def staged_rows_summary(staged: DataFrame, entity: Entity) -> DataFrame:
    """Per source system: rows, NULL keys, repeated keys, exact repeats, undated rows.

    Rows are counted per key and source first, so a key's group holds one row for each
    source, however often the key is staged.
    """
    keys = list(entity.keys)
    distinct_rows = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("_n"))
    undated = F.when(F.col("source_loaded_at").isNull(), F.col("_n")).otherwise(0)
    per_source = distinct_rows.groupBy(*keys, "source_system").agg(
        F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("repeats"), F.sum(undated).alias("undated")
    )
    in_all_sources = F.sum("rows").over(Window.partitionBy(*keys))
    counts = per_source.withColumn("_repeated", in_all_sources > 1).withColumn("_no_key", _any_null(keys))

    def total(count, condition=F.lit(True)):
        return F.sum(F.when(condition, F.col(count)).otherwise(0)).cast("bigint")

    return counts.groupBy("source_system").agg(
        total("rows").alias("rows"),
        total("rows", F.col("_no_key")).alias("null_key_rows"),
        total("rows", ~F.col("_no_key") & F.col("_repeated")).alias("repeated_key_rows"),
        total("repeats").alias("exact_repeat_rows"),
        total("undated").alias("null_loaded_at"),
    ).select(F.lit(entity.name).alias("entity"), "*")
