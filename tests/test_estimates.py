"""Estimates stay within their stated error of the exact values."""

import pyarrow.parquet as pq
import pytest

from shelfstar import jobs
from tests.conftest import data_root


def _rows(source, table):
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_per_store_within_5_percent(spark, folder):
    source = f"{data_root()}/{folder}"
    exact = {}
    for r in _rows(source, "fact_sales"):
        if r["store_id"] is not None:
            s = exact.setdefault(r["store_id"], set())
            if r["customer_id"] is not None:
                s.add(r["customer_id"])
    got = {r.store_id: r.customers for r in jobs.approx_distinct_customers_per_store(spark, source).collect()}
    assert set(got) == set(exact)
    for store, customers in exact.items():
        assert abs(got[store] - len(customers)) <= 0.05 * len(customers), store


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_rank(spark, folder):
    source = f"{data_root()}/{folder}"
    values = sorted(r["total_amount"] for r in _rows(source, "fact_sales") if r["total_amount"] is not None)
    n = len(values)
    for r in jobs.approx_line_total_quantiles(spark, source).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks, r
        assert any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks), r


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_fact_keys_within_2_percent(spark, folder):
    source = f"{data_root()}/{folder}"
    stored = {(r["sale_id"], r["product_id"]) for r in _rows(source, "fact_sales")}
    staged = {
        (r["sale_id"], r["product_id"])
        for r in _rows(source, "stg_sales")
        if r["sale_id"] is not None and r["product_id"] is not None
    }
    r = jobs.approx_new_fact_keys(spark, source).first()
    assert abs(r.staged_keys - len(staged)) <= 0.02 * len(staged)
    assert abs(r.new_keys - len(staged - stored)) <= 0.02 * len(staged - stored)
    assert jobs.new_fact_rows(spark, source).count() == len(staged - stored)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters(spark, folder):
    source = f"{data_root()}/{folder}"
    rows = _rows(source, "stg_sales")
    counts = {}
    for r in rows:
        counts[r["product_id"]] = counts.get(r["product_id"], 0) + 1
    share = {p: c / len(rows) for p, c in counts.items() if p is not None}
    got = {r.product_id: r.share for r in jobs.heavy_hitter_products(spark, source).collect()}
    assert {p for p, s in share.items() if s >= 0.02} <= set(got)
    assert all(share[p] >= 0.01 and abs(s - share[p]) <= 0.005 for p, s in got.items())
