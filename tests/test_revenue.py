"""The stored revenue report against one computed anew after every run. All rows are made up."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfstar.operators.reports import daily_revenue_by_category
from shelfstar.plans import loads, revenue
from shelfstar.schemas import PRODUCTS
from shelfstar.session import configure
from shelfstar.sinks.warehouse import Warehouse

FACT = "sale_id long, sale_date date, store_id long, product_id long, customer_id long, quantity int, unit_price decimal(18,2), total_amount decimal(18,2), source_system string"
STAGED = f"{FACT}, source_loaded_at timestamp_ntz"
DIMENSION = f"{PRODUCTS.business_ddl()}, source_system string, updated_at timestamp_ntz"
PRODUCT_ROWS = f"{PRODUCTS.business_ddl()}, source_system string, source_loaded_at timestamp_ntz"


def product(number, category, price="2.00"):
    values = {"product_id": number, "category": category, "price": D(price)}
    return (*[values.get(c) for c in PRODUCTS.business_columns], "csv", dt.datetime(2024, 1, 1))


def line(sale, day, product_id, quantity=1, total="5.00"):
    date = day and dt.date(2024, 1, day)
    return (sale, date, 1, product_id, 1, quantity, None, total and D(total), "csv")


@pytest.fixture
def wh(spark):
    wh = Warehouse.fresh(configure(spark), "revenue_test")
    wh.seed("dim_products", spark.createDataFrame([product(1, "toys"), product(2, None), product(3, "Toys ")], DIMENSION))
    stored = [line(1, 1, 1), line(2, 1, 2, None, None), line(3, 2, 3), line(4, 2, 9), line(5, None, None), line(6, 3, 1, -1, "-5.00")]
    wh.publish(loads.BASE_TABLE, spark.createDataFrame(stored, FACT))
    revenue.start_report(wh)
    return wh


def run(wh, run_id, products=(), sales=()):
    spark = wh.spark
    now = dt.datetime.fromisoformat(run_id)
    loads.load_products(wh, spark.createDataFrame(list(products), PRODUCT_ROWS), now, run_id, "latest")
    loads.load_sales(wh, spark.createDataFrame([(*s, now) for s in sales], STAGED), run_id)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def check(wh):
    anew = daily_revenue_by_category(loads.fact_table(wh), wh.table("dim_products"))
    stored = revenue.stored_report(wh)
    assert dict(stored.dtypes) == dict(anew.dtypes)
    assert rows(stored) == rows(anew)


def test_the_stored_report_follows_loads_moves_and_corrections(wh):
    check(wh)
    # Product 1 moves, 9 enters the dimension, 2 gets a category; one line comes with a known key.
    run(wh, "2024-02-01", [product(1, "games"), product(9, "toys"), product(2, "toys")], [line(7, 3, 1), line(1, 1, 1, 8), line(8, 1, 8, None, None)])
    revenue.update_report(wh, "2024-02-01")
    check(wh)
    before = rows(revenue.stored_report(wh))
    revenue.update_report(wh, "2024-02-01")
    assert rows(revenue.stored_report(wh)) == before
    # Product 1 moves back and 2 loses its category again.
    run(wh, "2024-02-02", [product(1, "toys"), product(2, None)], [line(9, 9, 2)])
    revenue.update_report(wh, "2024-02-02")
    check(wh)
    # Line 3 was the only one of its day and category, and line 7 came with a load.
    late = wh.spark.createDataFrame([(*s, None) for s in (line(3, 5, 3, 2, "7.00"), line(7, 3, 1, 3, "9.00"))], STAGED)
    for _ in range(2):
        loads.correct_facts(wh, late, "2024-02-03", dt.datetime(2024, 2, 3))
        revenue.update_report(wh, "2024-02-03")
        check(wh)
    assert revenue.stored_report(wh).filter(F.col("sale_date") == dt.date(2024, 1, 2)).count() == 1
    with pytest.raises(ValueError, match="comes before"):
        revenue.update_report(wh, "2024-02-01")


def test_a_stopped_update_counts_no_line_twice(wh, monkeypatch):
    run(wh, "2024-02-01", [product(1, "games")], [line(7, 3, 1)])
    write = wh.write_partition

    for table in (revenue.MOVES_TABLE, revenue.CHANGES_TABLE):

        def stop(name, *args, table=table):
            if name == table:
                raise OSError("stopped")
            write(name, *args)

        monkeypatch.setattr(wh, "write_partition", stop)
        with pytest.raises(OSError):
            revenue.update_report(wh, "2024-02-01")
    monkeypatch.setattr(wh, "write_partition", write)
    revenue.update_report(wh, "2024-02-01")
    check(wh)


def test_an_update_looks_only_at_products_written_since_the_last_one(wh, monkeypatch):
    runs = {
        "2024-02-01": ([product(1, "games"), product(9, "toys")], [line(7, 3, 1), line(8, 1, 9)]),
        "2024-02-02": ([product(1, None)], [line(9, 3, 1), line(10, 1, 3)]),
    }
    for run_id, (products, sales) in runs.items():
        now = dt.datetime.fromisoformat(run_id)
        staged = wh.spark.createDataFrame(products, PRODUCT_ROWS)
        loads.load_dimension(wh, PRODUCTS, staged, now, run_id, "latest", beside=True)
        loads.load_sales(wh, wh.spark.createDataFrame([(*s, now) for s in sales], STAGED), run_id)
        with monkeypatch.context() as patch:
            patch.delattr(loads, "dimension")
            revenue.update_report(wh, run_id)
    loads.fold_upserts(wh, PRODUCTS)
    check(wh)


def test_a_run_that_changed_nothing_is_counted_too(wh):
    for run_id, sales in (("2024-02-01", [line(7, 3, 1)]), ("2024-02-02 09:00:00", [])):
        run(wh, run_id, sales=sales)
        revenue.update_report(wh, run_id)
    assert sorted(wh.partitions(revenue.CHANGES_TABLE)) == [revenue.START, "2024-02-01", "2024-02-02 09:00:00"]
    with pytest.raises(ValueError, match="comes before"):
        revenue.update_report(wh, "2024-02-01")
    revenue.update_report(wh, "2024-02-02 09:00:00")
    check(wh)
