"""Histories, lineage, rebuilds and erasure against whole loads run one after the other. All rows are made up or test data."""

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfstar import jobs
from shelfstar.plans import daily, erase, history, landing, loads, staging
from shelfstar.schemas import PRODUCTS, USERS
from shelfstar.session import configure, read_table
from shelfstar.sinks.warehouse import Warehouse
from tests import brute
from tests.conftest import data_root

RUNS = ("2024-06-12", "2024-06-20", "2024-07-01")


def _targets(wh):
    facts = loads.facts_by_load(wh).collect()
    return [sorted(map(tuple, rows), key=str) for rows in (wh.table("dim_products").collect(), wh.table("dim_users").collect(), facts)]


@pytest.fixture(scope="module")
def loaded(spark):
    """A warehouse that began empty and had three daily loads, each with a part of the fetched objects."""
    source = f"{data_root()}/sf0.01"
    wh = Warehouse.fresh(configure(spark), "three_runs")
    raw, manifest = read_table(spark, source, "raw_objects"), read_table(spark, source, "source_manifest")
    for entity in (PRODUCTS, USERS):
        loads.create_dimension(wh, entity)
    loads.seed_fact(wh, read_table(spark, source, "fact_sales").limit(0))
    since = ""
    for run in RUNS:
        part = raw.filter((F.col("fetched_at") > F.lit(since or "2000-01-01")) & (F.col("fetched_at") <= F.lit(run)))
        done = daily.run_daily_load(wh, part, manifest, run, dt.datetime.fromisoformat(f"{run}T15:13:00"), "latest")
        assert all(o.status == "succeeded" for o in done)
        since = run
    return wh


def _documents(wh, table):
    return {r["object_id"]: json.loads(r["doc"]) for r in wh.table(table).select("object_id", F.to_json("raw_data").alias("doc")).collect()}


def test_erased_customers_are_nowhere_and_others_stay(loaded):
    def chosen(user_id):
        return user_id % 7 == 0

    tables = ["lnd_users_api", "archive_lnd_users_api", "lnd_sales_json", "archive_lnd_sales_json"]
    before = {t: _documents(loaded, t) for t in tables}
    users, lines = loaded.table("dim_users").count(), loads.fact_table(loaded).count()
    found = {r["table_name"]: (r["erased_users"], r["unlinked_lines"]) for r in erase.erase_customers(loaded, chosen).collect()}
    assert len(found) == 10 and found["archive_lnd_users_api"][0] > 0 and found["archive_lnd_sales_json"][1] > 0
    assert loaded.table("dim_users").count() == users - found["dim_users"][0] and loads.fact_table(loaded).count() == lines
    assert loads.fact_table(loaded).filter("customer_id % 7 = 0").count() == 0
    for table in tables:
        after, erased = _documents(loaded, table), 0
        for number, document in before[table].items():
            if "users" in table:
                kept = [u for u in document["users"] if int(u["id"]) % 7]
                erased += len(document["users"]) - len(kept)
                document = document | {"users": kept}
            elif isinstance(document, list):
                for record in document:
                    if record.get("customer_id") is not None and int(record["customer_id"]) % 7 == 0:
                        record["customer_id"], erased = None, erased + 1
            assert after[number] == document
        assert erased == sum(found[table])
    again = erase.erase_customers(loaded, chosen).collect()
    assert all(r["erased_users"] == r["unlinked_lines"] == 0 for r in again)
    assert {r["run_id"] for r in loaded.table("archive_lnd_users_api").select("run_id").distinct().collect()} <= set(RUNS)


def test_each_line_names_the_record_it_came_from(spark):
    source = f"{data_root()}/sf0.01"
    objects = {o["object_id"]: o for o in brute.read(source, "raw_objects")}
    typed = {n: o for n, o in brute.classify(source).items() if o["status"] == "landed"}
    stored = {(r["sale_id"], r["product_id"]) for r in brute.read(source, "fact_sales")}
    rows = jobs.landing_object_lineage(spark, source).collect()
    assert len({(r["sale_id"], r["product_id"]) for r in rows}) == len(rows) and {r["object_id"] is None for r in rows} == {True, False}
    for r in rows:
        key = r["sale_id"], r["product_id"]
        assert (r["object_id"] is None) == (key in stored)
        if r["object_id"] is None:
            continue
        fetched = objects[r["object_id"]]
        assert [r["source_name"], r["location"], r["fetched_at"]] == [fetched[c] for c in ("source_name", "location", "fetched_at")]
        if typed[r["object_id"]]["format"] == "csv":
            record = typed[r["object_id"]]["typed"][r["record_no"] - 1]
        else:
            record = typed[r["object_id"]]["doc"][r["record_no"]]
        assert (int(record["sale_id"]), int(record["product_id"])) == key


PRODUCT = "product_id bigint, product_name string, category string, brand string, price decimal(18,2), stock_quantity int, sku string, source_system string"


def test_dimension_history_tells_and_undoes_each_run(spark):
    def row(key, name, price, day=None, hour=1):
        stamp = day and dt.datetime(2024, 1, day, hour)
        return (key, name, "c", None, price and D(price), 1, "s", "csv", stamp)

    before = spark.createDataFrame([row(1, "Pen", "1.00"), row(2, "Ink", None), row(3, "Pad", "3.00")], PRODUCT + ", updated_at timestamp_ntz")
    staged = [
        row(1, "Pen", "1.50", 1), row(1, "Pen", "1.20", 1, 0), row(1, "Pen", "1.50", 2), row(4, "Cap", "4.00", 2),
        row(2, "ink", None, 2), row(4, "Cap", None, 3), row(None, "Lost", "1.00", 1), row(1, "Pen", "1.00", None),
    ]
    rows = history.by_day(spark.createDataFrame(staged, PRODUCT + ", source_loaded_at timestamp_ntz"))
    wh = Warehouse.fresh(configure(spark), "history")
    changes = history.record_changes(wh, PRODUCTS, rows, before)
    told = {(r["key_id"], r["loaded_on"].day): (r["action"], [tuple(c) for c in r["changes"]]) for r in history.load_history(changes, PRODUCTS).collect()}
    assert told == {
        (1, 1): ("changed", [("price", "1.00", "1.50")]),
        (1, 2): ("unchanged", []),
        (1, 3): ("changed", [("price", "1.50", "1.00")]),
        (2, 2): ("changed", [("product_name", "Ink", "ink")]),
        (4, 2): ("inserted", []),
        (4, 3): ("changed", [("price", "4.00", None)]),
    }
    assert history.record_changes(wh, PRODUCTS, rows, before).count() == 6


@pytest.mark.parametrize("entity", [PRODUCTS, USERS], ids=lambda e: e.name)
def test_undoing_all_changes_restores_the_dimension(spark, entity):
    source = f"{data_root()}/sf0.01"
    before = read_table(spark, source, entity.target_table)
    rows = history.versions(history.by_day(read_table(spark, source, entity.staging_table)), entity)
    changes = history.dimension_changes(rows, before, entity)
    last = changes.groupBy(*entity.keys).agg(F.max_by("new", "run_id").alias("_new")).select(*entity.keys, "_new.*")
    columns = [*entity.business_columns, "source_system"]
    after = before.join(last, list(entity.keys), "left_anti").select(*columns).unionByName(last.select(*columns))
    assert after.count() > before.count()
    restored = history.undone(after, changes, entity)
    assert sorted(map(tuple, restored.collect()), key=str) == sorted(map(tuple, before.select(*columns).collect()), key=str)


def test_prices_are_those_of_the_run(spark):
    products = [(1, D("1.00"), "2024-01-02"), (1, None, "2024-01-03"), (1, D("3.00"), "2024-01-04"), (2, D("0.00"), "2024-01-02")]
    prices = history.price_history(spark.createDataFrame(products, "product_id bigint, price decimal(18,2), run_id string"))
    lines = [(n, p, q, u, run) for n, (p, q, u, run) in enumerate([
        (1, 2, None, "2024-01-01"), (1, 2, None, "2024-01-02"), (1, 2, None, "2024-01-03"), (1, 2, None, "2024-01-05"),
        (2, 5, None, "2024-01-09"), (1, 2, D("9.00"), "2024-01-05"), (3, 1, None, "2024-01-05"), (None, 1, None, "2024-01-05"),
    ])]
    kinds = "sale_id bigint, product_id bigint, quantity int, unit_price decimal(18,2), run_id string"
    missing = {c: F.lit(None) for c in ("sale_date", "store_id", "customer_id", "total_amount", "source_system", "source_loaded_at")}
    found = history.priced_lines(spark.createDataFrame(lines, kinds).withColumns(missing), prices).collect()
    assert {r["sale_id"]: (r["unit_price"], r["total_amount"], r["filled"]) for r in found} == {
        0: (None, None, None), 1: (D("1.00"), D("2.00"), D("1.00")), 2: (None, None, None), 3: (D("3.00"), D("6.00"), D("3.00")),
        4: (D("0.00"), D("0.00"), D("0.00")), 5: (D("9.00"), D("18.00"), None), 6: (None, None, None),
    }


def test_many_partitions_are_written_at_once(spark):
    wh = Warehouse.fresh(configure(spark), "parts")
    odd = ["a", "b c", "d:e/f=g", "2024-01-01"]
    wh.write_partitions("t", spark.createDataFrame([(n, v) for n, v in enumerate(odd * 2)], "n int, run_id string"), "run_id")
    wh.write_partitions("t", spark.createDataFrame([(9, odd[2])], "n int, run_id string"), "run_id")
    assert sorted(map(tuple, wh.table("t").collect())) == sorted([(n, v) for n, v in enumerate(odd * 2) if v != odd[2]] + [(9, odd[2])])
