"""Demand forecasts: units of each product over the next four weeks.

A forecast blends two daily rates of a product: the one over all its history, which is
steady, and the one over its last weeks, which follows changes.  How much the recent rate
counts is learned from the table itself, as the share that would have predicted the
last known four weeks best, over all products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 28
RECENT_DAYS = 84


def _units(age: Column, youngest: int, days: int | None = None) -> Column:
    """Units of lines at least ``youngest`` days old, and younger than that plus ``days``."""
    inside = age >= youngest if days is None else (age >= youngest) & (age < youngest + days)
    return F.coalesce(F.sum(F.when(inside, F.col("_units"))), F.lit(0)).cast("double")


def forecast_product_demand(fact: DataFrame) -> DataFrame:
    """next_units, and for a check backtest_units and actual_units of the last 28 days.

    Lines without a date or quantity count for nothing, but their product gets a row.
    A product without earlier lines is expected to sell nothing.  The backtest, its
    blend included, is learned only from lines before the days that it predicts.
    """
    dated = F.col("sale_date").isNotNull() & F.col("quantity").isNotNull()
    span = fact.filter("sale_date is not null").agg(F.min("sale_date").alias("_first"), F.max("sale_date").alias("_last"))
    daily = fact.groupBy("product_id", "sale_date").agg(F.sum(F.when(dated, F.col("quantity"))).alias("_units"))
    # One row, so the join adds two columns and moves nothing.
    aged = daily.join(F.broadcast(span), how="left").withColumn("_age", F.date_diff("_last", "sale_date"))
    age = F.col("_age")

    sums = []
    for step in range(4):
        start = step * HORIZON_DAYS
        sums += [
            _units(age, start).alias(f"_all_{step}"),
            _units(age, start, RECENT_DAYS).alias(f"_recent_{step}"),
            _units(age, start, HORIZON_DAYS).alias(f"_sold_{step}"),
        ]
    products = aged.groupBy("product_id").agg(F.first(F.date_diff("_last", "_first") + 1).alias("_days"), *sums)

    def steady(step: int) -> Column:
        """28 days at the rate of everything before ``step`` horizons ago."""
        days = F.greatest(F.col("_days") - step * HORIZON_DAYS, F.lit(1))
        return F.col(f"_all_{step}") * HORIZON_DAYS / days

    def recent(step: int) -> Column:
        days = F.least(F.greatest(F.col("_days") - step * HORIZON_DAYS, F.lit(1)), F.lit(RECENT_DAYS))
        return F.col(f"_recent_{step}") * HORIZON_DAYS / days

    def share(step: int) -> Column:
        """The recent rate's share with the least squared error over the horizon before ``step``."""
        lean = recent(step + 1) - steady(step + 1)
        best = F.try_divide(F.sum(lean * (F.col(f"_sold_{step}") - steady(step + 1))), F.sum(lean * lean))
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(best, F.lit(0.0))))

    shares = products.agg(share(0).alias("_share_0"), share(1).alias("_share_1"))

    def forecast(step: int) -> Column:
        blend = steady(step) + F.col(f"_share_{step}") * (recent(step) - steady(step))
        return F.greatest(F.coalesce(blend, F.lit(0.0)), F.lit(0.0))

    return products.join(F.broadcast(shares), how="left").select(
        "product_id",
        forecast(0).alias("next_units"),
        forecast(1).alias("backtest_units"),
        F.col("_sold_0").cast("bigint").alias("actual_units"),
    )
