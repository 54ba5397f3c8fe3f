"""Physical plans: the loads stay JVM-side, windows are keyed, scans are pruned."""

import pytest

from shelfstar import jobs
from tests.conftest import data_root

JVM_ONLY = [
    "new_fact_rows",
    "latest_per_key",
    "fill_from_dimension",
    "upsert_products_latest",
    "daily_revenue_by_category",
    "store_daily_sales",
    "customer_purchase_summary",
    "extract_report",
    "stage_sales",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root()}/sf0.01"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, (name, marker)


def test_latest_line_window_is_keyed_and_limited_before_the_shuffle(spark):
    plan = _plan(jobs.new_fact_rows(spark, f"{data_root()}/sf0.01"))
    assert "WindowGroupLimit" in plan
    assert "Window [row_number()" in plan and "windowspecdefinition(sale_id" in plan


def test_fact_keys_scan_reads_only_keys(spark):
    plan = _plan(jobs.approx_new_fact_keys(spark, f"{data_root()}/sf0.01"))
    fact_scans = [line for line in plan.splitlines() if "fact_sales.parquet" in line]
    assert fact_scans and all("ReadSchema: struct<sale_id:bigint,product_id:bigint>" in s for s in fact_scans)


def test_price_fill_reads_the_staged_lines_twice_at_most(spark):
    plan = _plan(jobs.fill_from_dimension(spark, f"{data_root()}/sf0.01"))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "stg_sales.parquet" in line]
    narrow = [line for line in scans if "ReadSchema: struct<product_id:bigint,unit_price:decimal(18,2)>" in line]
    assert len(set(scans)) - len(set(narrow)) == 1, scans
