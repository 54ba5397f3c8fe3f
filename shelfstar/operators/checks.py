"""Key checks that a database's unique index would make, done with aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.schemas import SALES, Entity


class KeyViolation(RuntimeError):
    """Staged rows repeat a key that a keyed upsert needs to be unique."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


def key_violations(staged: DataFrame, entity: Entity) -> DataFrame:
    """Offending keys of one staged entity: the NULL key (all NULL-key rows
    together) and every key staged more than once, with the number of rows and
    of distinct whole rows (NULLs equal).

    Two aggregations: the first collapses identical rows map-side, so a hot key
    that is mostly repeats shrinks before the shuffle on the key.
    """
    key = entity.keys[0]
    whole = staged.columns
    per_row = staged.groupBy(*whole).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.filter((F.col("rows") > 1) | F.col(key).isNull()).select(
        F.lit(entity.name).alias("entity"),
        F.col(key).cast("bigint").alias("key_value"),
        "rows",
        "distinct_rows",
    )


def require_unique_keys(staged: DataFrame, entity: Entity) -> None:
    """Raise :class:`KeyViolation` when a non-NULL key is staged more than once."""
    key = entity.keys[0]
    repeated = (
        staged.filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter(F.col("count") > 1)
    )
    sample = [r[key] for r in repeated.select(key).limit(5).collect()]
    if sample:
        raise KeyViolation(
            f"{entity.staging_table}: {key} staged more than once, e.g. {sample}",
            key_violations(staged, entity),
        )


def fact_key_audit(fact: DataFrame, keys: Sequence[str] = SALES.keys) -> DataFrame:
    """One row describing the fact table's key health and missing amounts."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("unit_price").isNull()).alias("_np"),
        F.count_if(F.col("total_amount").isNull()).alias("_nt"),
    )
    null_key = any_null
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(null_key, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum("_np"), F.lit(0)).cast("bigint").alias("null_price"),
        F.coalesce(F.sum("_nt"), F.lit(0)).cast("bigint").alias("null_total"),
    )


def require_healthy_fact(audit: DataFrame) -> dict:
    """Fail when the audited fact table has a NULL or repeated key."""
    row = audit.first().asDict()
    if row["null_keys"] or row["repeated_keys"]:
        raise KeyViolation(f"fact table key audit failed: {row}")
    return row
