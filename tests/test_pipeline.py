"""Whole runs: stage order and failure, reruns, archives and replay."""

import datetime as dt

import pytest

from shelfstar import jobs
from shelfstar.plans import daily, loads
from shelfstar.session import read_table
from tests.conftest import data_root

RUN_ID = "2024-07-06"
RUN_TS = dt.datetime(2024, 7, 6, 15, 13)


def _setup(spark, folder="sf0.01"):
    return jobs._daily_warehouse(spark, f"{data_root()}/{folder}", "test")


def test_failing_dimension_loads_skip_the_rest_and_keep_targets(spark):
    wh, raw, manifest = _setup(spark)
    before = wh.table("dim_products").count(), wh.table("dim_users").count(), loads.fact_table(wh).count()
    outcomes = {o.stage: o.status for o in daily.run_daily_load(wh, raw, manifest, RUN_ID, RUN_TS, "fail")}
    assert outcomes == {
        "extract": "succeeded",
        "load_products": "failed",
        "load_users": "failed",
        "load_sales": "skipped",
        "archive": "skipped",
    }
    after = wh.table("dim_products").count(), wh.table("dim_users").count(), loads.fact_table(wh).count()
    assert after == before


def test_archive_all_reports_failures_and_continues(spark):
    source = f"{data_root()}/sf0.01"
    out = {r.landing_table: r for r in jobs.archive_all(spark, source).collect()}
    manifest = read_table(spark, source, "source_manifest").collect()
    disabled_only = {m.landing_table.lower() for m in manifest if not m.enabled} - {
        m.landing_table.lower() for m in manifest if m.enabled
    }
    for table, r in out.items():
        assert r.status == ("failed" if table in disabled_only else "archived"), table
    assert set(out) == {m.landing_table.lower() for m in manifest}
