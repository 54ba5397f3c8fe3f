"""Scores for staged sale lines that look unusual against the product's history.

For each product the stored fact lines give a mean and standard deviation of
quantity, unit price and line total (one aggregation with map-side partial
sums).  Each kept staged line -- filled and derived as the sales load would
load it -- gets a z-score per measure, and its anomaly score is the largest
absolute z-score.  Where all stored values are equal, such as a constant price,
the score is the relative deviation from that value: ten times the price scores 9.
Lines of products without at least two stored lines get no score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.operators.merge import lookup_join, prepared_sales

MEASURES = ("quantity", "unit_price", "total_amount")
ANOMALY_Z = 3.0


def product_history(fact: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("history_lines")]
    for m in MEASURES:
        v = F.col(m).cast("double")
        aggs += [F.avg(v).alias(f"_mean_{m}"), F.stddev_samp(v).alias(f"_sd_{m}")]
    return fact.groupBy("product_id").agg(*aggs)


def sales_anomaly_scores(staged_sales: DataFrame, products: DataFrame, fact: DataFrame) -> DataFrame:
    kept = prepared_sales(staged_sales, products)
    scored = lookup_join(kept, product_history(fact), "product_id", hot_source=staged_sales.select("product_id"))
    zs = []
    for m in MEASURES:
        sd, mean = F.col(f"_sd_{m}"), F.col(f"_mean_{m}")
        # Rounding can leave a trace of spread around equal values.
        spread = F.when(sd > 1e-9 * F.abs(mean), sd).when(sd.isNotNull() & (mean != 0), F.abs(mean))
        z = (F.col(m).cast("double") - mean) / spread
        zs.append(z.alias(f"{m}_z"))
    out = scored.select(
        "sale_id", "product_id", *MEASURES, F.coalesce("history_lines", F.lit(0)).alias("history_lines"), *zs
    )
    score = F.greatest(*[F.abs(F.col(f"{m}_z")) for m in MEASURES])
    return out.withColumn("anomaly_score", score).withColumn(
        "is_anomaly", F.coalesce(F.col("anomaly_score") > ANOMALY_Z, F.lit(False))
    )
