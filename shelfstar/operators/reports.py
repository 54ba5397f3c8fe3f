"""Star-schema reports over the stored fact table.

Every report that needs a dimension attribute aggregates the fact rows first
(down to one row per dimension key and grouping value, with map-side partial
aggregation) and joins the dimension to that much smaller result.  The hot
product and the skewed stores are therefore reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REVENUE = "decimal(28,2)"


def daily_revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, quantity, revenue and missing totals per sale date and category."""
    per_product = fact.groupBy("sale_date", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_amount").alias("revenue"),
        F.count_if(F.col("total_amount").isNull()).alias("missing_total"),
    )
    categories = products.select("product_id", "category")
    return (
        per_product.join(categories, on="product_id", how="left")
        .groupBy("sale_date", "category")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("revenue").cast(REVENUE).alias("revenue"),
            F.sum("missing_total").cast("bigint").alias("missing_total"),
        )
    )


def top_products_by_revenue(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest stored revenue and their share of it.

    The top ``n`` are taken per task and merged (no global sort); the total is
    a scalar subquery over the same per-product aggregate.
    """
    per_product = (
        fact.groupBy("product_id")
        .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
        .filter(F.col("revenue").isNotNull())
    )
    total = per_product.agg(F.sum("revenue")).scalar()
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(n)
    # ``top`` holds at most n rows: broadcasting its keys is bounded by n, and
    # the names it selects are then a table of at most n rows as well.
    names = products.select("product_id", "product_name").join(
        F.broadcast(top.select("product_id")), on="product_id", how="left_semi"
    )
    ranked = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc()))
    return (
        top.join(names, on="product_id", how="left")
        .select(
            ranked.cast("int").alias("revenue_rank"),
            F.col("product_id").cast("bigint").alias("product_id"),
            "product_name",
            F.col("revenue").cast(REVENUE).alias("revenue"),
            F.col("lines").cast("bigint").alias("lines"),
            (F.col("revenue").cast("double") / total.cast("double")).alias("share"),
        )
    )


def store_daily_sales(fact: DataFrame) -> DataFrame:
    """Distinct sales, lines, distinct customers and revenue per store and day."""
    return (
        fact.filter(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("store_id", "sale_date")
        .agg(
            F.count_distinct("sale_id").cast("bigint").alias("sales"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.count_distinct("customer_id").cast("bigint").alias("customers"),
            F.sum("total_amount").cast(REVENUE).alias("revenue"),
        )
    )


def customer_purchase_summary(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Per customer: sales, lines, revenue, first and last purchase, country."""
    per_customer = (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("sale_id").cast("bigint").alias("sales"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.sum("total_amount").cast(REVENUE).alias("revenue"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
        )
    )
    countries = users.select(F.col("user_id").alias("customer_id"), "country")
    return per_customer.join(countries, on="customer_id", how="left").select(
        "customer_id", "country", "sales", "lines", "revenue", "first_sale_date", "last_sale_date"
    )


def monthly_sales_by_country(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Per month and customer country: buying customers, lines and revenue."""
    per_customer = (
        fact.filter(F.col("sale_date").isNotNull())
        .groupBy(F.trunc("sale_date", "month").alias("month"), "customer_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("revenue"))
    )
    countries = users.select(F.col("user_id").alias("customer_id"), "country")
    return (
        per_customer.join(countries, on="customer_id", how="left")
        .groupBy("month", "country")
        .agg(
            F.count("customer_id").cast("bigint").alias("customers"),
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("revenue").cast(REVENUE).alias("revenue"),
        )
    )


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that share a sale, and how much more often than by chance.

    A sale's few products are paired by a join on the sale.  ``lift`` is the
    number of shared sales over what it would be if products were bought
    independently of each other.
    """
    held = fact.select("sale_id", "product_id").distinct()
    total = held.agg(F.count_distinct("sale_id")).scalar()
    first, second = (held.withColumnRenamed("product_id", c) for c in ("product_a", "product_b"))
    pairs = (
        first.join(second, on="sale_id")
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    sales = held.groupBy("product_id").agg(F.count("sale_id").alias("_n"))
    for side in ("a", "b"):
        pairs = pairs.join(sales.withColumnsRenamed({"product_id": f"product_{side}", "_n": f"sales_{side}"}), f"product_{side}")
    lift = F.col("sales").cast("double") * total / (F.col("sales_a").cast("double") * F.col("sales_b"))
    return pairs.select("product_a", "product_b", "sales", "sales_a", "sales_b", lift.alias("lift"))
