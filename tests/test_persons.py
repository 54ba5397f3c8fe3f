"""Merged persons against a plain merge of the same records."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfstar import jobs
from shelfstar.plans import loads, persons
from shelfstar.schemas import FACT_COLUMNS, SALES, USERS
from shelfstar.session import configure, read_table
from shelfstar.sinks.warehouse import Warehouse
from tests.conftest import data_root
from tests.test_identity import brute_force

STAMP = "2024-07-01 15:13:00"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_persons_match_a_plain_merge(spark, folder):
    source = f"{data_root()}/{folder}"
    wh = Warehouse.fresh(configure(spark), "test_persons")
    wh.register("dim_users", f"{source}/dim_users.parquet")
    loads.load_users(wh, read_table(spark, source, "stg_users"), STAMP, "run", "latest")
    groups = {}
    person = brute_force(source)
    for row in wh.table("dim_users").collect():
        groups.setdefault(person[row["user_id"]], []).append(row)
    lines = Counter(person.get(c, c) for c in pq.read_table(f"{source}/fact_sales.parquet")["customer_id"].to_pylist())
    expected = {}
    for key, rows in groups.items():
        rows.sort(key=lambda r: (dt.datetime.min if r["updated_at"] is None else r["updated_at"], -r["user_id"]), reverse=True)
        values = [next((r[c] for r in rows if r[c] is not None), None) for c in USERS.attribute_columns]
        expected[key] = (sorted({r["user_id"] for r in rows}), *values, lines[key])
    got = jobs.merge_linked_users(spark, source).collect()
    assert len(got) == len(expected)
    assert {r["person_id"]: tuple(r)[1:] for r in got} == expected
    assert any(len(e[0]) > 1 for e in expected.values())


def test_only_lines_of_merged_users_change(spark):
    wh = Warehouse.fresh(configure(spark), "test_lines")
    fact = [(n, None, 1, 1, customer, 1, None, None, "csv") for n, customer in enumerate([1, 2, 2, 3, None, 77])]
    ddl = f"{SALES.business_ddl()}, source_system string"
    rows = spark.createDataFrame(fact, ddl).select(*FACT_COLUMNS)
    loads.seed_fact(wh, rows.filter("sale_id < 2"), "a")
    wh.write_partition("fact_sales", rows.filter("sale_id >= 2"), "load_id", "b")
    users = [(n, *[None] * (len(USERS.columns) - 1), "csv", None) for n in (1, 2, 3)]
    wh.seed("dim_users", spark.createDataFrame(users, f"{USERS.business_ddl()}, source_system string, updated_at timestamp_ntz"))
    linked = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "user_id bigint, person_id bigint")
    for _ in range(2):
        persons.merge_users(wh, linked)
        stored = {(r["sale_id"], r["customer_id"], r["load_id"]) for r in loads.facts_by_load(wh).collect()}
        assert stored == {(0, 1, "a"), (1, 1, "a"), (2, 1, "b"), (3, 3, "b"), (4, None, "b"), (5, 77, "b")}
        assert {r["person_id"]: r["lines"] for r in wh.table("dim_persons").collect()} == {1: 3, 3: 1}
    assert {tuple(r) for r in wh.table("person_members").collect()} == {(1, 1), (2, 1), (3, 3)}
