"""Loads of many days in one pass, and one day taken back, against loads run one after the other.  All rows are made up."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfstar.plans import daily, history, loads, runs
from shelfstar.schemas import FACT_COLUMNS, PRODUCTS, SALES, USERS
from shelfstar.session import configure
from shelfstar.sinks.warehouse import Warehouse

DAYS = [dt.datetime(2024, 6, n, 9) for n in range(1, 5)]
BAD = DAYS[1]


def _product(key, price, day, name="p"):
    return (key, name, None, None, price and D(price), None, None, "csv", day)


def _sale(sale, product, day, quantity=1, price=None):
    return (sale, None, 1, product, 7, quantity, price and D(price), None, "csv", day)


PRODUCT_ROWS = [
    _product(1, "1.00", DAYS[0]), _product(1, "9.00", BAD), _product(1, "2.00", DAYS[3]),
    _product(2, "9.00", BAD), _product(3, "9.00", BAD), _product(4, "4.00", DAYS[0]),
    _product(5, None, BAD), _product(5, "5.00", None), _product(None, "1.00", BAD), _product(1, "9.50", BAD, "q"),
]
SALE_ROWS = [
    _sale(1, 1, DAYS[0]), _sale(2, 1, BAD), _sale(3, 1, BAD), _sale(3, 1, DAYS[2], 5), _sale(4, 1, DAYS[2]),
    _sale(5, 1, DAYS[3]), _sale(6, 2, DAYS[2]), _sale(7, 3, DAYS[3], 2), _sale(7, 3, DAYS[3], 3, "9.00"),
    _sale(8, 4, DAYS[2]), _sale(1, 1, BAD, 8), _sale(9, 5, None), _sale(10, 2, BAD, 1, "3.00"), _sale(None, 2, BAD),
    _sale(11, 1, BAD), _sale(11, 1, BAD), _sale(100, 1, BAD, 4), _sale(12, 99, BAD),
]


@pytest.fixture(scope="module")
def staged(spark):
    configure(spark)

    def frame(rows, entity):
        return spark.createDataFrame(rows, f"{entity.business_ddl()}, source_system string, source_loaded_at timestamp_ntz")

    users = [(n % 3, f"n{n}", *[None] * (len(USERS.columns) - 2), "csv", day) for n, day in enumerate([*DAYS, BAD, None])]
    return {PRODUCTS: frame(PRODUCT_ROWS, PRODUCTS), USERS: frame(users, USERS), SALES: frame(SALE_ROWS, SALES)}


def _before(spark):
    stored = [(3, "old", None, None, D("3.00"), None, None, "seed", DAYS[0]), (8, "old", None, None, None, None, None, "seed", None)]
    products = spark.createDataFrame(stored, f"{PRODUCTS.business_ddl()}, source_system string, updated_at timestamp_ntz")
    users = [(n, "old", *[None] * (len(USERS.columns) - 2), "seed", None) for n in (1, 9)]
    return {
        PRODUCTS: products,
        USERS: spark.createDataFrame(users, f"{USERS.business_ddl()}, source_system string, updated_at timestamp_ntz"),
    }


def _warehouse(spark, bucket_rows=1_000_000):
    wh = Warehouse.fresh(spark, "test_runs")
    wh.bucket_rows = bucket_rows
    before = _before(spark)
    fact = spark.createDataFrame([(100, None, 1, 1, 7, 1, D("0.50"), D("0.50"), "seed")], SALES.business_ddl() + ", source_system string")
    daily.seed_targets(wh, before[PRODUCTS], before[USERS], fact.select(*FACT_COLUMNS))
    return wh


def _contents(wh):
    tables = wh.table("dim_products"), wh.table("dim_users"), loads.facts_by_load(wh)
    return [sorted(map(str, t.select(*sorted(t.columns)).collect())) for t in tables]


def test_runs_loaded_at_once_equal_daily_loads(spark, staged):
    one_by_one, at_once = _warehouse(spark), _warehouse(spark)
    daily.backfill(one_by_one, *staged.values())
    for _ in range(2):
        runs.load_runs(at_once, {e: history.by_day(rows) for e, rows in staged.items()})
        assert _contents(at_once) == _contents(one_by_one)


def test_the_first_lines_are_written_straight_to_the_fact_table(spark, staged, monkeypatch):
    wh = _warehouse(spark)
    wh.drop(loads.FACT_TABLE)
    wh.seed(loads.BASE_TABLE, spark.createDataFrame([], f"{SALES.business_ddl()}, source_system string"))
    for copy in ("materialize", "stored"):
        monkeypatch.setattr(runs, copy, None)
    runs.load_runs(wh, {e: history.by_day(rows) for e, rows in staged.items()})
    assert loads.fact_table(wh).select("sale_id").distinct().count() == 13


def test_a_backfill_rewrites_a_dimension_once_and_can_stop(spark, staged, monkeypatch):
    expected, wh = _warehouse(spark), _warehouse(spark)
    runs.load_runs(expected, {e: history.by_day(rows) for e, rows in staged.items()})
    merged, merge = [], wh.merge_by_key
    monkeypatch.setattr(wh, "merge_by_key", lambda name, *rest: merged.append(name) or merge(name, *rest))

    def stop(run_id):
        prices = {r["product_id"]: r["price"] for r in loads.dimension(wh, PRODUCTS).collect()}
        assert prices[1] == (D("1.00") if run_id == "2024-06-01" else D("9.00"))
        if run_id == "2024-06-02":
            raise OSError("stopped")

    with pytest.raises(OSError):
        daily.backfill(wh, *staged.values(), stop)
    assert sorted(merged) == ["dim_products", "dim_users"]
    assert [d.day for d in daily.backfill(wh, *staged.values())] == [2, 3, 4]
    assert _contents(wh) == _contents(expected)


def test_a_backfill_reads_the_product_dimension_once_for_all_days(spark, staged, monkeypatch):
    wh, read, dimension = _warehouse(spark), [], loads.dimension
    monkeypatch.setattr(loads, "dimension", lambda *args: read.append(args) or dimension(*args))
    assert len(daily.backfill(wh, *staged.values())) == 4
    assert len(read) == 1
    prices = {r["sale_id"]: r["unit_price"] for r in loads.fact_table(wh).collect()}
    # Lines get the newest price that their day knows; those of an unknown product get none.
    assert (prices[1], prices[4], prices[5], prices[7]) == (D("1.00"), D("9.00"), D("2.00"), D("9.00"))
    assert (prices[8], prices[9], prices[12]) == (D("4.00"), D("5.00"), None)


@pytest.mark.parametrize("bucket_rows", [1_000_000, 1])
def test_a_day_taken_back_was_never_there(spark, staged, bucket_rows):
    by_day = {e: history.by_day(rows) for e, rows in staged.items()}
    bad = BAD.date().isoformat()
    expected = _warehouse(spark)
    runs.load_runs(expected, {e: rows.filter(F.col(history.RUN) != bad) for e, rows in by_day.items()})
    wh = _warehouse(spark, bucket_rows)
    runs.load_runs(wh, by_day)
    loaded = _contents(wh)
    assert all(a != b for a, b in zip(loaded, _contents(expected)))
    for _ in range(2):
        runs.undo_run(wh, bad, by_day, _before(spark))
        assert _contents(wh) == _contents(expected)
    runs.undo_run(wh, "2024-05-05", by_day, _before(spark))  # a day without rows
    assert _contents(wh) == _contents(expected)
    prices = {r["sale_id"]: r["unit_price"] for r in loads.fact_table(wh).collect()}
    assert (prices[3], prices[4], prices[7], prices.get(2)) == (D("1.00"), D("1.00"), D("3.00"), None)
