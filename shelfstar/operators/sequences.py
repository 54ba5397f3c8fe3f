"""In which order customers buy: sequences of categories that many of them follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.operators.merge import lookup_join
from shelfstar.session import materialize


def purchase_days(fact: DataFrame, products: DataFrame) -> DataFrame:
    """``(customer_id, category, days)``: the days on which a customer bought from a category.

    Lines without customer, date or category are left out.  A row holds at most one entry
    for each calendar day, however many lines a customer has.
    """
    bought = fact.select("customer_id", "sale_date", "product_id").dropna().distinct()
    known = lookup_join(bought, products.select("product_id", "category"), "product_id")
    return known.dropna().groupBy("customer_id", "category").agg(F.collect_set("sale_date").alias("days"))


def purchase_sequences(fact: DataFrame, products: DataFrame, min_share: float = 0.01) -> DataFrame:
    """``(pattern, customers, share)`` for every sequence that at least ``min_share`` of the customers follow.

    A customer follows a sequence by buying from its categories in order, each on a later
    day than the one before.  Sequences grow by one category at a time.  For each customer
    only the earliest day on which a sequence can be complete is kept, since whatever
    follows a later completion follows the earliest as well.  A sequence is counted only if
    it is common without its last and without its first category.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, not {min_share}")
    days = materialize(purchase_days(fact, products))
    everyone = days.select("customer_id").distinct().count()

    def common(followed):
        counts = followed.groupBy("pattern").agg(F.count(F.lit(1)).alias("customers"))
        shares = counts.withColumn("share", F.col("customers") / F.lit(everyone))
        return materialize(shares.filter(F.col("share") >= min_share))

    followed = days.select("customer_id", F.array("category").alias("pattern"), F.array_min("days").alias("until"))
    found = [common(followed)]
    days = days.join(found[0].select(F.col("pattern")[0].alias("category")), "category", "left_semi")
    while not found[-1].isEmpty():
        patterns = found[-1].select("pattern")
        next_day = F.array_min(F.filter("days", lambda day: day > F.col("until")))
        longer = (
            followed.join(patterns, "pattern", "left_semi")
            .join(days, "customer_id")
            .select("customer_id", F.array_append("pattern", F.col("category")).alias("pattern"), next_day.alias("until"))
            .filter("until is not null")
            .withColumn("_rest", F.expr("slice(pattern, 2, size(pattern) - 1)"))
        )
        followed = materialize(longer.join(patterns.withColumnRenamed("pattern", "_rest"), "_rest", "left_semi").drop("_rest"))
        found.append(common(followed))
    return reduce(DataFrame.unionByName, found)
