"""Anomaly scores of staged lines against each product's stored history."""

import datetime as dt
import math
from decimal import Decimal as D

from shelfstar.operators.anomaly import sales_anomaly_scores

SALE = (
    "sale_id bigint, sale_date date, store_id bigint, product_id bigint, customer_id bigint, "
    "quantity int, unit_price decimal(18,2), total_amount decimal(18,2), source_system string"
)


def test_scores_follow_product_history(spark):
    day = dt.date(2024, 1, 1)
    # Made-up stored lines: product 1 sells 1-3 units at 10.00.
    history = [(i, day, 0, 1, 0, q, D("10.00"), D(10 * q), "seed") for i, q in enumerate([1, 2, 3, 2, 2])]
    fact = spark.createDataFrame(history, SALE)
    staged = spark.createDataFrame(
        [
            (100, day, 0, 1, 0, 2, D("10.00"), D("20.00"), "csv", None),
            (101, day, 0, 1, 0, 40, D("10.00"), D("400.00"), "csv", None),
            (103, day, 0, 1, 0, 2, D("100.00"), D("20.00"), "csv", None),
            (102, day, 0, 7, 0, 5, D("1.00"), D("5.00"), "csv", None),
        ],
        SALE + ", source_loaded_at timestamp_ntz",
    )
    products = spark.createDataFrame([(1, D("10.00")), (7, D("1.00"))], "product_id bigint, price decimal(18,2)")
    got = {r.sale_id: r for r in sales_anomaly_scores(staged, products, fact).collect()}
    sd = math.sqrt(sum((q - 2) ** 2 for q in [1, 2, 3, 2, 2]) / 4)
    assert math.isclose(got[101].quantity_z, (40 - 2) / sd)
    assert got[101].is_anomaly and not got[100].is_anomaly
    # All stored prices are equal, so a price counts by its relative deviation.
    assert got[100].unit_price_z == 0
    assert got[103].unit_price_z == 9 and got[103].is_anomaly
    assert got[102].history_lines == 0 and got[102].anomaly_score is None and not got[102].is_anomaly
