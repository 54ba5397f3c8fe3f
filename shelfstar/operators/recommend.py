"""Products for each customer that they have not bought yet.

Customers who bought the same product belong to one circle, and so do those linked by
others in between.  A customer is offered what most customers of their own circle
bought, and only then products from elsewhere, so that groups of customers with
nothing in common, such as two regions or trades, do not get each other's best sellers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.operators.identity import connected_components
from shelfstar.operators.merge import lookup_join
from shelfstar.session import stored

LENGTH = 10
BACKTEST_DAYS = 28


def _spot() -> Column:
    """A place in a circle's ranking as one key."""
    return F.concat_ws(":", "circle", "rank").alias("spot")


def _in_order(offer: Column) -> Column:
    """The products of all ``offer`` (rank, product_id) by rank."""
    return F.sort_array(F.collect_list(offer))["product_id"]


def _from_heads(wanted: DataFrame, ranked: DataFrame, most: int) -> DataFrame:
    """``(customer_id, circle, own)`` for customers whose ``free`` ranks are all among the first ``most``.

    They find their products in one short list for each circle, so nothing is moved for each product.
    """
    heads = ranked.filter(F.col("rank") <= most).groupBy("circle").agg(_in_order(F.struct("rank", "product_id")).alias("head"))
    near = lookup_join(wanted.filter(F.array_max("free") <= most), heads, "circle")
    own = F.filter(F.transform("free", lambda rank: F.get("head", rank - 1)), lambda product: product.isNotNull())
    return near.select("customer_id", "circle", F.coalesce(own, F.array()).alias("own"))


def _from_ranking(wanted: DataFrame, ranked: DataFrame, most: int) -> DataFrame:
    """The same for the other customers, who look each rank up."""
    places = wanted.filter(F.array_max("free") > most).select("customer_id", "circle", F.explode("free").alias("rank"))
    found = lookup_join(places.withColumn("spot", _spot()), ranked.select(_spot(), "product_id"), "spot")
    offer = F.when(F.col("product_id").isNotNull(), F.struct("rank", "product_id"))
    return found.groupBy("customer_id", "circle").agg(_in_order(offer).alias("own"))


def recommended(purchases: DataFrame, length: int = LENGTH) -> tuple[DataFrame, list[int]]:
    """``(customer_id, products)`` for every buyer in ``purchases`` (customer_id, product_id), best first.

    The second result is the list for customers who have bought nothing.

    A customer who bought n products finds their own among the first ``length`` + n of
    their circle.  So ranks are compared, and no customer meets the whole range.
    """
    bought = stored(purchases.select("customer_id", "product_id").distinct(), "purchases")
    links = bought.select(F.col("customer_id").alias("user_id"), F.col("product_id").alias("token"))
    circles = connected_components(links.select("user_id").distinct(), links)
    circles = circles.select(F.col("user_id").alias("customer_id"), F.col("person_id").alias("circle"))
    # Ranks beyond this are of no use to anybody.
    most = length + (bought.groupBy("customer_id").count().agg(F.max("count")).first()[0] or 0)
    best_first = [F.desc("buyers"), F.asc("product_id")]
    ranked = stored(
        bought.join(circles, "customer_id")
        .groupBy("product_id")
        .agg(F.min("circle").alias("circle"), F.count(F.lit(1)).alias("buyers"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("circle").orderBy(*best_first)))
        .filter(F.col("rank") <= most),
        "ranking",
    )
    # A circle has at most ``length`` products here, so the first twice as many hold enough from other circles.
    top = ranked.filter(F.col("rank") <= length).orderBy(*best_first).limit(2 * length).collect()

    own = lookup_join(bought, ranked.select("product_id", "rank"), "product_id").groupBy("customer_id")
    owned = own.agg(F.count(F.lit(1)).cast("int").alias("n"), F.collect_list("rank").alias("ranks"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.col("n") + length), "ranks"), 1, length)
    wanted = stored(owned.join(circles, "customer_id").select("customer_id", "circle", free.alias("free")), "wanted")
    listed = _from_heads(wanted, ranked, 2 * length).unionByName(_from_ranking(wanted, ranked, 2 * length))
    elsewhere = F.array(*(F.struct(F.lit(r["circle"]).alias("circle"), F.lit(r["product_id"]).alias("id")) for r in top))
    others = F.transform(F.filter(elsewhere, lambda p: p["circle"] != F.col("circle")), lambda p: p["id"])
    filled = F.slice(F.concat("own", others), 1, length) if top else F.col("own")
    products = F.when(F.size("own") < length, filled).otherwise(F.col("own"))
    return listed.select("customer_id", products.alias("products")), [r["product_id"] for r in top[:length]]


def recommend_products(fact: DataFrame) -> DataFrame:
    """``(customer_id, products, backtest_products)`` for every customer with a dated line.

    ``backtest_products`` is learned only from lines before the last four weeks, so
    that it can be compared with what was bought in them.
    """
    lines = fact.filter("customer_id is not null and sale_date is not null").select("customer_id", "product_id", "sale_date")
    last = lines.agg(F.max("sale_date")).first()[0]
    now, _ = recommended(lines)
    before, usual = recommended(lines.filter(F.date_diff(F.lit(last), "sale_date") >= BACKTEST_DAYS))
    usual = F.array(*map(F.lit, usual)).cast("array<bigint>")
    then = before.withColumnRenamed("products", "backtest_products")
    return now.join(then, "customer_id", "left").withColumn("backtest_products", F.coalesce("backtest_products", usual))
