"""Recommendations against a plain ranking of the same purchases."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfstar import jobs
from shelfstar.operators import recommend
from tests.conftest import data_root


def plain(pairs, customers):
    """Each customer's ten products: their own circle's most bought, then all others'."""
    circle = {}
    for customer, product in pairs:
        a, b = circle.setdefault(("c", customer), {("c", customer)}), circle.setdefault(("p", product), {("p", product)})
        if a is not b:
            small, large = sorted((a, b), key=len)
            large |= small
            circle.update(dict.fromkeys(small, large))
    buyers = Counter(product for _, product in pairs)
    order = sorted(buyers, key=lambda p: (-buyers[p], p))
    out = {}
    for c in customers:
        own = circle.get(("c", c), set())
        left = [p for p in order if (c, p) not in pairs]
        out[c] = ([p for p in left if ("p", p) in own] + [p for p in left if ("p", p) not in own])[:10]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lists_match_a_plain_ranking(spark, folder):
    source = f"{data_root()}/{folder}"
    lines = pq.read_table(f"{source}/fact_sales.parquet", columns=["customer_id", "product_id", "sale_date"]).to_pylist()
    lines = [r for r in lines if r["customer_id"] is not None and r["sale_date"] is not None]
    since = max(r["sale_date"] for r in lines) - dt.timedelta(27)
    customers = {r["customer_id"] for r in lines}
    now = plain({(r["customer_id"], r["product_id"]) for r in lines}, customers)
    then = plain({(r["customer_id"], r["product_id"]) for r in lines if r["sale_date"] < since}, customers)
    rows = jobs.recommend_products(spark, source).collect()
    assert len(rows) == len(customers)
    assert {r["customer_id"]: r["products"] for r in rows} == now
    assert {r["customer_id"]: r["backtest_products"] for r in rows} == then


def test_small_circles_and_full_baskets(spark):
    # Made-up purchases: two circles, one of them small, and a customer who has everything of theirs.
    pairs = {(c, p) for c in range(30) for p in range(12) if (c * 7 + p * 5) % 3} | {(c, 100 + c % 4) for c in range(50, 56)}
    pairs |= {(50, p) for p in range(100, 104)} | {(99, 500)} | {(5, p) for p in range(12)}
    got, usual = recommend.recommended(spark.createDataFrame(sorted(pairs), "customer_id bigint, product_id bigint"))
    expected = plain(pairs, {c for c, _ in pairs} | {-1})
    assert usual == expected.pop(-1)
    assert {r["customer_id"]: r["products"] for r in got.collect()} == expected


def test_no_sales(spark):
    empty = spark.createDataFrame([], "customer_id bigint, product_id bigint, sale_date date")
    assert recommend.recommend_products(empty).count() == 0


def test_a_customer_needs_one_row_for_the_lookup(spark):
    # Made-up purchases of one circle; customer 0 owns the best sellers and has to look further down.
    pairs = {(c, p) for c in range(1, 40) for p in range(60) if p <= c} | {(0, p) for p in range(25)}
    ranks = spark.createDataFrame([(1, p + 1, p) for p in range(60)], "circle bigint, rank int, product_id bigint")
    wanted = spark.createDataFrame([(7, 1, [1, 3]), (8, 1, [20, 21])], "customer_id bigint, circle bigint, free array<int>")
    near = recommend._from_heads(wanted, ranks, 20).collect()
    assert [(r["customer_id"], r["own"]) for r in near] == [(7, [0, 2])]
    assert [r["own"] for r in recommend._from_ranking(wanted, ranks, 20).collect()] == [[19, 20]]
    got, _ = recommend.recommended(spark.createDataFrame(sorted(pairs), "customer_id bigint, product_id bigint"))
    assert {r["customer_id"]: r["products"] for r in got.collect()} == plain(pairs, {c for c, _ in pairs})
