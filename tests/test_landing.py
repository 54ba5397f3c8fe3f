"""Landing: header names, CSV and JSON parsing, classification and typed rows."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from shelfstar import jobs
from shelfstar.functions.headers import normalize_header
from shelfstar.plans import landing, staging
from shelfstar.functions.values import strict_cast
from shelfstar.sources.csv_text import with_parsed_csv
from shelfstar.sources.json_docs import exact_integer, is_single_value
from tests import brute
from tests.conftest import data_root

HEADER_CASES = [
    ("customerKey", "customer_key"),
    ("StoreID", "store_id"),
    ("Order Number", "order_number"),
    ("Unit Price USD", "unit_price_usd"),
    ("HTTPStatus", "http_status"),
    ("Address2Line", "address2_line"),
    ("ORDER_ID", "order_id"),
    ("a--b__c", "a_b_c"),
    ("unit price", "unitprice"),
    ("ORDER DATE", "orderdate"),
    ("First_Name", "first__name"),
    ("Zip-Code", "zip__code"),
    ("Price.USD", "price.usd"),
]


def test_header_names(spark):
    df = spark.createDataFrame(HEADER_CASES, "header string, expected string")
    got = df.select("expected", normalize_header(F.col("header")).alias("got")).collect()
    assert all(r.got == r.expected for r in got), got
    assert all(brute.normalize(h) == want for h, want in HEADER_CASES)


def _parse(spark, body):
    df = spark.createDataFrame([(body,)], "body string")
    r = with_parsed_csv(df).collect()[0]
    return r["_csv_ok"], r["_csv_header"], r["_csv_records"]


def test_csv_quoting_tokens_and_short_rows(spark):
    body = (
        "﻿UserID,First Name,Age,City,postal-code,Loyalty Tier\r\n"
        '1,"Al ""Ace"", Jr",41,Oslo,00123,gold\r\n'
        "\r\n"
        '2,Bo,NA,"Two\nLines",N/A,none\r\n'
        "3,Cy,30.0\r\n"
    )
    ok, header, records = _parse(spark, body)
    assert ok
    assert header == ["UserID", "First Name", "Age", "City", "postal-code", "Loyalty Tier"]
    assert records == [
        ["1", 'Al "Ace", Jr', "41", "Oslo", "00123", "gold"],
        ["2", "Bo", None, "Two\nLines", None, "none"],
        ["3", "Cy", "30.0"],
    ]
    assert brute.parse_csv(body)[2] == records


@pytest.mark.parametrize(
    "body",
    ['a,b\n"open,1\n', "a,b\n1,2,3\n"],
    ids=["unclosed-quote", "long-record"],
)
def test_csv_malformed_bodies_are_refused(spark, body):
    assert _parse(spark, body)[0] is False


def test_header_only_and_lf_bodies(spark):
    assert _parse(spark, "a,b\n") == (True, ["a", "b"], [])
    assert _parse(spark, "a,b\n1,2") == (True, ["a", "b"], [["1", "2"]])


def _objects(spark, rows):
    # Made-up fetched objects for the test.
    return spark.createDataFrame(
        rows,
        "object_id bigint, source_name string, kind string, entity string, landing_table string, "
        "location string, fetched_at timestamp_ntz, http_status int, body string",
    )


def test_classification_reasons(spark):
    t = dt.datetime(2024, 6, 1, 12, 0)
    users_csv = "UserID,First Name,Age\n1,Al,41\n"
    rows = [
        (1, "s", "object", "users", "lnd_u", "a.csv", t, 200, users_csv),
        (2, "s", "object", "users", "lnd_u", "a.csv", t, 503, "<html>503</html>"),
        (3, "s", "object", "users", "lnd_u", "a.CSV", t, 200, users_csv),
        (4, "s", "object", "users", "lnd_u", "a.csv", t, 200, "UserID,Age\n1,abc\n"),
        (5, "s", "object", "users", "lnd_u", "a.csv", t, 200, "Foo,Bar\n1,2\n"),
        (6, "s", "object", "users", "lnd_u", "a.csv", t, 200, 'UserID\n"1\n'),
        (7, "j", "object", "products", "lnd_p", "p.json", t, 200, '{"products": []}'),
        (8, "j", "object", "products", "lnd_p", "p.json", t, 200, '{"a": 1}\n{"a": 2}'),
        (9, "j", "object", "products", "lnd_p", "p.json", t, 200, ""),
        (10, "j", "object", "products", "lnd_p", "p.json", t, 200, '[{"id": 1, "id": 2}]'),
        (11, "s", "object", "users", "lnd_u", "a.csv", t, 200, "CustomerKey,customer_key,user_id\n1,2,3\n"),
    ]
    got = {r.object_id: (r.status, r.reason, r.rows) for r in landing.classify(_objects(spark, rows)).collect()}
    assert got == {
        1: ("landed", None, 1),
        2: ("rejected", "http", 0),
        3: ("rejected", "format", 0),
        4: ("rejected", "cast", 0),
        5: ("rejected", "columns", 0),
        6: ("rejected", "parse", 0),
        7: ("landed", None, 1),
        8: ("rejected", "parse", 0),
        9: ("rejected", "parse", 0),
        10: ("landed", None, 1),
        11: ("landed", None, 1),
    }


def test_json_flatten_shapes(spark):
    t = dt.datetime(2024, 6, 1, 12, 0)
    docs = [
        (1, '{"products":[{"id":1,"title":"Pen","price":1.5},{"id":2,"title":"Ink"}],"total":2}'),
        (2, '[{"id":"3","title":"Pad","price":"170.59","stock":"7"},{"id":4,"price":1.555}]'),
        (3, '{"products":[]}'),
        (4, '[{"id":1,"id":2}]'),
    ]
    rows = [(i, "j", "object", "products", "lnd_p", "p.json", t, 200, b) for i, b in docs]
    classified = landing.classify(_objects(spark, rows))
    flat = staging.flatten_products(landing.json_landing_rows(classified)).orderBy("object_id", "record_no")
    got = [(r.object_id, r.record_no, r.product_id, r.product_name, r.price, r.stock_quantity) for r in flat.collect()]
    assert got == [
        (1, 0, 1, "Pen", decimal.Decimal("1.50"), None),
        (1, 1, 2, "Ink", None, None),
        (2, 0, 3, "Pad", decimal.Decimal("170.59"), 7),
        (2, 1, 4, None, None, None),
        (4, 0, 2, None, None, None),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_report_matches_brute_force(spark, folder):
    source = f"{data_root()}/{folder}"
    want = brute.classify(source)
    got = {r.object_id: r for r in jobs.extract_report(spark, source).collect()}
    assert set(got) == set(want)
    for oid, w in want.items():
        g = got[oid]
        assert (g.format, g.status, g.reason, g.rows, g.landing_table) == (
            w["format"], w["status"], w["reason"], w["rows"], w["landing_table"]
        ), oid


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,source_name",
    [("land_csv", "customers_csv"), ("land_sales_csv", "sales_csv"), ("land_products_csv", "products_csv")],
)
def test_csv_landing_rows_match_brute_force(spark, folder, job, source_name):
    source = f"{data_root()}/{folder}"
    want = sorted(
        (tuple(r.values()) for e in brute.classify(source).values() if e["source_name"] == source_name for r in e["typed"]),
        key=lambda r: (r[0], r[1]),
    )
    got = sorted((tuple(r) for r in getattr(jobs, job)(spark, source).collect()), key=lambda r: (r[0], r[1]))
    assert got == want


def test_refresh_writes_tables_and_counts(spark):
    source = f"{data_root()}/sf0.01"
    want = brute.classify(source)
    counts = {r.landing_table: r for r in jobs.load_row_counts(spark, source).collect()}
    for table, r in counts.items():
        entries = [e for e in want.values() if e["landing_table"] == table]
        assert r.objects == sum(e["status"] == "landed" for e in entries)
        assert r.rejected == sum(e["status"] == "rejected" for e in entries)
        assert r.rows == sum(e["rows"] for e in entries)


def test_refresh_records_refused_sources_before_landing(spark):
    source = f"{data_root()}/sf0.01"
    wh, _ = jobs._refresh(spark, source, (landing.OBJECT,))
    refused = {r.source_name: r.bad_objects for r in wh.table("refused_sources").collect()}
    assert refused == {r.source_name: r.bad_objects for r in jobs.reject_unknown_formats(spark, source).collect()}
    assert "sales_csv_backfill" in refused and "returns_sheet" not in refused


def test_quotes_inside_a_field_and_lone_returns_are_text(spark):
    body = 'id,name,n\n1,Monitor 27" wide,10\r\n2,a\rb,"x ""y"" z" end\n3,"",\n'
    want = [["1", 'Monitor 27" wide', "10"], ["2", "a\rb", 'x "y" z end'], ["3", None, None]]
    assert _parse(spark, body) == (True, ["id", "name", "n"], want)
    assert brute.parse_csv(body) == (True, ["id", "name", "n"], want)


def test_header_with_a_line_break(spark):
    got = spark.createDataFrame([("UNIT\nPrice",)], "h string").select(normalize_header(F.col("h"))).first()[0]
    assert got == brute.normalize("UNIT\nPrice") == "unit\n_price"


def test_bodies_with_text_after_the_json_value_are_refused(spark):
    bodies = ['{"a":1}', ' [1, 2] \n', "3", '{"a":1}]', '{"a":1}] junk', "1,2", '1,"end 5"] x', "", "  ", '{"a":', "[1]]"]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in rows.select(is_single_value(F.col("body"))).collect()] == [True] * 3 + [False] * 8


def test_strict_values(spark):
    rows = spark.createDataFrame([("41", '{"id": 7}'), ("41\n", '{"id": true}')], "v string, j string")
    got = rows.select(strict_cast(F.col("v"), "int"), exact_integer(F.parse_json("j"), "$.id")).collect()
    assert [tuple(r) for r in got] == [(41, 7), (None, None)]


def test_a_table_cannot_take_both_formats():
    csv = landing.Source("a", "object", "a.csv", "lnd_x", "users", 1, True)
    with pytest.raises(landing.MixedFormats):
        landing.landing_tables([csv, landing.Source("b", "object", "b.json", "lnd_x", "users", 2, True)])


def test_csv_bodies_are_parsed_once(spark, capsys):
    jobs.csv_source(spark, f"{data_root()}/sf0.01").explain()
    # Once for the records of a body and once for the fields of a record.
    assert capsys.readouterr().out.count("regexp_extract_all(") == 2
