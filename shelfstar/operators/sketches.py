"""Estimates that are cheaper than their exact counterparts, within a stated error.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) are mergeable sketches: each task builds one
per group and only the sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.schemas import SALES

# Relative standard error of the per-store distinct-count sketch: 1% keeps a
# 5% bound at five standard errors.
STORE_RSD = 0.01


def approx_distinct_customers_per_store(fact: DataFrame, rsd: float = STORE_RSD) -> DataFrame:
    """Estimated distinct customers per store."""
    return (
        fact.filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"))
    )


def approx_line_total_quantiles(
    fact: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Stored line totals at the given quantiles; rank error about 1/accuracy."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    summary = fact.agg(F.percentile_approx("total_amount", qs, accuracy).alias("_v"))
    return summary.select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_z")
    ).select(F.col("_z.q").cast("double").alias("q"), F.col("_z.value").alias("value"))


def approx_new_fact_keys(staged_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct non-NULL staged keys, and those of them the fact table lacks.

    Only key columns are read.  Removing stored keys needs one shuffle of the
    staged and the stored keys on the key; the distinct counts then come from
    that same partitioning at no further shuffle, so the counts are exact (a
    sketch difference would carry the error of the much larger union).
    """
    keys = list(SALES.keys)
    staged = (
        staged_sales.select(*keys)
        .filter(F.col("sale_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(*keys)
        .agg(F.lit(1).alias("_s"))
    )
    stored = fact.select(*keys).groupBy(*keys).agg(F.lit(1).alias("_f"))
    marked = staged.join(stored, on=keys, how="left")
    return marked.agg(
        F.count_if(F.col("_f").isNull()).cast("double").alias("new_keys"),
        F.count(F.lit(1)).cast("double").alias("staged_keys"),
    )


def heavy_hitter_products(staged_sales: DataFrame, report_share: float = 0.015) -> DataFrame:
    """Products holding at least ``report_share`` of all staged sale lines.

    Counts are exact (map-side partial counts per product, one shuffle of one
    row per product and task); NULL products count in the denominator only.
    """
    per_product = staged_sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = per_product.agg(F.sum("_n")).scalar()
    return (
        per_product.filter(F.col("product_id").isNotNull())
        .select("product_id", (F.col("_n") / total).cast("double").alias("share"))
        .filter(F.col("share") >= report_share)
    )
