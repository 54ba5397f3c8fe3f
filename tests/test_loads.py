"""Golden cases of the dimension upsert and the sales load, and the laws they keep."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shelfstar.operators import merge
from shelfstar.operators.checks import KeyViolation
from shelfstar.plans import loads
from shelfstar.schemas import DIMENSION_COLUMNS, PRODUCTS
from shelfstar.sinks.warehouse import Warehouse
from shelfstar.streaming import facts

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 1, 2)
T2 = dt.datetime(2024, 1, 3)
RUN = dt.datetime(2024, 1, 4)
PRODUCT_DDL = (
    "product_id bigint, product_name string, category string, brand string, price decimal(18,2), "
    "stock_quantity int, sku string, source_system string"
)
SALE_DDL = (
    "sale_id bigint, sale_date date, store_id bigint, product_id bigint, customer_id bigint, "
    "quantity int, unit_price decimal(18,2), total_amount decimal(18,2), source_system string"
)


def _dim(spark):
    return spark.createDataFrame(
        [
            (1, "Pen", "c", "Acme", D("1.00"), 0, "s", "seed", T0),
            (2, "Ink", "c", "Acme", D("5.00"), 0, "s", "seed", T0),
            (3, "Pad", "c", "Zed", D("2.00"), 0, "s", "seed", T0),
        ],
        PRODUCT_DDL + ", updated_at timestamp_ntz",
    )


def _staged_products(spark, extra=()):
    rows = [
        (1, "Pen", "c", None, D("1.50"), 0, "s", "csv", T1),
        (2, "Ink", "c", "Acme", D("5.00"), 0, "s", "csv", T1),
        (4, "Clip", "c", "Zed", None, 0, "s", "csv", T1),
        *extra,
    ]
    return spark.createDataFrame(rows, PRODUCT_DDL + ", source_loaded_at timestamp_ntz")


def test_upsert_golden(spark):
    out = merge.upsert_scd1(_dim(spark), _staged_products(spark), PRODUCTS, RUN)
    got = {r.product_id: (r.brand, r.price, r.updated_at) for r in out.collect()}
    assert got == {
        1: (None, D("1.50"), RUN),
        2: ("Acme", D("5.00"), RUN),
        3: ("Zed", D("2.00"), T0),
        4: ("Zed", None, RUN),
    }


def test_repeated_staged_key_fails_and_keeps_dimension(spark):
    wh = Warehouse.fresh(spark, "test_fail")
    wh.seed("dim_products", _dim(spark))
    before = sorted(wh.table("dim_products").collect())
    dup = (4, "Clip", "c", "Zed", None, 0, "s", "csv", T1)
    with pytest.raises(KeyViolation):
        loads.load_products(wh, _staged_products(spark, [dup]), RUN, "run-1")
    assert sorted(wh.table("dim_products").collect()) == before


def _staged_sales(spark):
    d = dt.date(2024, 1, 1)
    rows = [
        (10, 1, 2, None, None, T1), (11, 1, 2, D("9.00"), None, T1), (12, 1, 2, None, D("7.00"), T1),
        (13, 99, 2, None, None, T1), (14, 4, 2, None, None, T1), (15, 2, None, None, None, T1),
        (16, 2, 1, D("5.00"), None, T1), (16, 2, 3, D("5.00"), None, T2),
        (17, 2, 1, D("5.00"), None, T2), (17, 2, 4, D("5.00"), None, None),
        (18, 3, 5, None, None, T1), (18, 3, 2, None, None, T1),
        (19, 1, 9, D("1.00"), D("9.00"), T2), (19, 2, 1, None, None, T2),
        (20, 1, -1, None, None, T1), (21, 1, 3, D("0.00"), None, T1),
    ]
    return spark.createDataFrame(
        [(s, d, 0, p, 0, q, u, t, "csv", ts) for s, p, q, u, t, ts in rows],
        SALE_DDL + ", source_loaded_at timestamp_ntz",
    )


EXPECTED_SALES = {
    (10, 1): (2, D("1.50"), D("3.00")),
    (11, 1): (2, D("9.00"), D("18.00")),
    (12, 1): (2, D("1.50"), D("7.00")),
    (13, 99): (2, None, None),
    (14, 4): (2, None, None),
    (15, 2): (None, D("5.00"), None),
    (16, 2): (3, D("5.00"), D("15.00")),
    (17, 2): (4, D("5.00"), D("20.00")),
    (18, 3): (2, D("2.00"), D("4.00")),
    (19, 1): (1, D("1.00"), D("1.00")),
    (19, 2): (1, D("5.00"), D("5.00")),
    (20, 1): (-1, D("1.50"), D("-1.50")),
    (21, 1): (3, D("0.00"), D("0.00")),
}


def test_sales_load_golden_and_second_run_adds_nothing(spark):
    wh = Warehouse.fresh(spark, "test_sales")
    wh.seed("dim_products", _dim(spark))
    loads.load_products(wh, _staged_products(spark), RUN, "run-1")
    stored = spark.createDataFrame(
        [(19, dt.date(2024, 1, 1), 0, 1, 0, 1, D("1.00"), D("1.00"), "seed")], SALE_DDL
    )
    loads.seed_fact(wh, stored)
    first = loads.load_sales(wh, _staged_sales(spark), "run-1")
    got = {(r.sale_id, r.product_id): (r.quantity, r.unit_price, r.total_amount) for r in loads.fact_table(wh).collect()}
    assert got == EXPECTED_SALES
    assert first.rows_written == len(EXPECTED_SALES) - 1
    assert loads.load_sales(wh, _staged_sales(spark), "run-2").rows_written == 0
    retry = loads.load_sales(wh, _staged_sales(spark), "run-1")
    assert retry.rows_written == 0
    assert loads.fact_table(wh).count() == len(EXPECTED_SALES)


def test_latest_per_key_ignores_partitioning(spark):
    staged = _staged_sales(spark)
    a = sorted(merge.latest_per_key(staged.repartition(1)).collect())
    b = sorted(merge.latest_per_key(staged.repartition(7, "quantity").orderBy("quantity")).collect())
    assert a == b


def test_fill_keeps_row_count(spark):
    staged = _staged_sales(spark)
    products = _dim(spark).select(*DIMENSION_COLUMNS["products"])
    assert merge.fill_from_dimension(staged, products).count() == staged.count()


def test_lookup_join_spreads_hot_and_null_keys(spark):
    # Made-up lines: product 1 holds most rows, some rows have no product.
    rows = [(i, 1) for i in range(500)] + [(1000 + i, i % 50 + 2) for i in range(100)] + [(2000 + i, None) for i in range(50)]
    lines = spark.createDataFrame(rows, "line_id bigint, product_id bigint")
    prices = spark.createDataFrame([(p, p * 10) for p in range(1, 40)], "product_id bigint, price bigint")
    joined = merge.lookup_join(lines, prices, "product_id", fanout=8)
    got = {r.line_id: r.price for r in joined.collect()}
    want = {i: (p * 10 if p is not None and p < 40 else None) for i, p in rows}
    assert got == want
    assert {r.product_id for r in merge.hot_keys(lines, "product_id", 0.5).collect()} == {1}


def test_loads_with_one_run_id_keep_each_others_rows(spark):
    wh = Warehouse.fresh(spark, "test_windows")
    wh.seed("dim_products", _dim(spark))
    staged = _staged_sales(spark)
    loads.seed_fact(wh, loads.new_fact_rows(staged, _dim(spark), staged).limit(0))
    assert loads.load_sales(wh, staged.limit(0), "2024-01-01").rows_written == 0
    assert loads.fact_table(wh).count() == 0
    loads.load_sales(wh, staged.filter("sale_id < 15"), "2024-01-02-again")
    loads.load_sales(wh, staged.filter("sale_id >= 15"), "2024-01-02-again")
    assert {(r.sale_id, r.product_id) for r in loads.fact_table(wh).collect()} == set(EXPECTED_SALES)


def test_streams_keep_each_others_rows(spark, tmp_path):
    wh = Warehouse.fresh(spark, "test_streams")
    wh.seed("dim_products", _dim(spark))
    staged = _staged_sales(spark)
    loads.seed_fact(wh, loads.new_fact_rows(staged, _dim(spark), staged).limit(0))
    ddl = ", ".join(f"{n} {t}" for n, t in staged.dtypes)
    for name, part in (("a", "sale_id < 15"), ("b", "sale_id >= 15")):
        staged.filter(part).coalesce(1).write.parquet(str(tmp_path / name))
        facts.stream_sales_to_fact(wh, str(tmp_path / name), ddl, str(tmp_path / f"checkpoint-{name}"))
    assert {(r.sale_id, r.product_id) for r in loads.fact_table(wh).collect()} == set(EXPECTED_SALES)


def test_corrections_replace_all_loads_with_changed_lines_in_one_write(spark, monkeypatch):
    def line(sale, product, quantity, loaded_at=None):
        return (sale, None, 0, product, 0, quantity, D("1.00"), None, "csv", loaded_at)

    ddl = SALE_DDL + ", source_loaded_at timestamp_ntz"
    wh = Warehouse.fresh(spark, "test_corrections")
    loads.seed_fact(wh, spark.createDataFrame([line(1, 1, 1), line(2, 1, 1)], ddl), "a")
    for load, sales in (("b", [line(3, 1, 1), line(3, 2, None)]), ("c", [line(4, 1, 1)])):
        wh.write_partition(loads.FACT_TABLE, spark.createDataFrame(sales, ddl).drop("source_loaded_at"), "load_id", load)
    wh.publish(loads.BASE_TABLE, spark.createDataFrame([line(5, 1, 1), line(6, 1, 1)], ddl).drop("source_loaded_at"))
    # Made-up deliveries: one key twice, NULL keys, an unknown key, and a line that says the same as before.
    late = [line(1, 1, 7, T1), line(1, 1, 8, T2), line(3, 2, 9), line(None, 1, 5), line(3, None, 5), line(99, 1, 5), line(4, 1, 1), line(5, 1, 6)]
    written = []
    for method in ("write_partition", "write_partitions"):
        write = getattr(wh, method)
        monkeypatch.setattr(wh, method, lambda name, *rest, write=write: written.append(name) or write(name, *rest))
    for changed in ({(1, 1), (3, 2), (5, 1)}, {(1, 1), (3, 2), (5, 1)}):
        keys = loads.correct_facts(wh, spark.createDataFrame(late, ddl), "fix", RUN).collect()
        assert {tuple(k) for k in keys} == changed and len(keys) == 3
        got = sorted((r.load_id or "", r.sale_id, r.product_id, r.quantity) for r in loads.facts_by_load(wh).collect())
        assert got == [("", 5, 1, 6), ("", 6, 1, 1), ("a", 1, 1, 8), ("a", 2, 1, 1), ("b", 3, 1, 1), ("b", 3, 2, 9), ("c", 4, 1, 1)]
    assert written.count(loads.FACT_TABLE) == 1
