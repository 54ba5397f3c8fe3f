"""Fetching from the manifest, and sources that the library has no preset for."""

import datetime as dt
import os
import uuid

import pytest

from shelfstar.plans import daily, fetching, landing, staging
from shelfstar.schemas import PRODUCTS, entity_of_table
from shelfstar.sinks.warehouse import Warehouse

MANIFEST = "source_name string, kind string, location string, landing_table string, entity string, run_order int, enabled boolean"
RAW = "object_id long, source_name string, location string, fetched_at timestamp_ntz, http_status int, body string"
RUN = dt.datetime(2024, 7, 10, 15, 13)
BUCKET = "https://goods.s3.eu-west-1.amazonaws.com/"


class Recorded:
    """Answers from a dictionary, and leaves a file for every request."""

    def __init__(self, answers, log):
        self.answers, self.log = answers, log

    def get(self, url, timeout):
        open(f"{self.log}/{uuid.uuid4().hex}", "w").close()
        return self.answers.get(url, (None, None, "unreachable"))


def test_every_location_is_asked_once_and_landed(spark, tmp_path):
    manifest = spark.createDataFrame(
        [
            ("files", "object", "in", "lnd_products_csv", "products", 2, True),
            ("pages", "endpoint", "in", "lnd_products_api", "products", 1, True),
            ("old", "object", "in", "lnd_old", "products", 3, False),
        ],
        MANIFEST,
    )
    page, gone = "https://shop.example/p?page=1", "https://shop.example/p?page=2"
    locations = [("files", "a b/50%/é.csv"), ("files", "a b/50%/é.csv"), ("pages", page), ("pages", gone), ("old", "x.csv")]
    answers = {
        BUCKET + "a%20b/50%25/%C3%A9.csv": (200, "productID,price\n1,2.50\n", None),
        page: (200, '{"products": []}', None),
    }
    wh = Warehouse.fresh(spark, "fetching")
    frame = spark.createDataFrame(locations, "source_name string, location string")

    def run():
        report = fetching.refresh_from_sources(
            wh, manifest, frame, Recorded(answers, str(tmp_path)), "day 1/a", "goods", "eu-west-1"
        )
        return {r.location: (r.url, r.http_status, r.status, r.reason, r.rows) for r in report.collect()}

    expected = {
        "a b/50%/é.csv": (BUCKET + "a b/50%/é.csv", 200, "landed", None, 1),
        page: (page, 200, "landed", None, 1),
        gone: (gone, None, "rejected", "http", 0),
    }
    assert run() == expected
    assert len(os.listdir(tmp_path)) == 3
    assert run() == expected
    assert len(os.listdir(tmp_path)) == 4, "a repeated run asks again for the one URL without an answer, and for no other"
    answers[gone] = (404, "", None)
    assert run()[gone] == (gone, 404, "rejected", "http", 0)
    assert run()[gone] == (gone, 404, "rejected", "http", 0)
    assert len(os.listdir(tmp_path)) == 5, "an error page is an answer"


class Recovering(Recorded):
    """Answers a URL only after some requests; the number is part of the URL."""

    def get(self, url, timeout):
        open(f"{self.log}/{url[-1]}-{uuid.uuid4().hex}", "w").close()
        asked = sum(name.startswith(f"{url[-1]}-") for name in os.listdir(self.log))
        return self.answers[url] if asked > int(url[-1]) else (None, None, "timeout")


def test_only_failed_requests_are_repeated(spark, tmp_path):
    manifest = spark.createDataFrame([("pages", "endpoint", "in", "lnd_products_api", "products", 1, True)], MANIFEST)
    urls = [f"https://shop.example/{n}" for n in range(5)]
    answers = {url: (200, '{"products": []}', None) for url in urls} | {urls[1]: (503, "busy", None)}
    frame = spark.createDataFrame([("pages", url) for url in urls], "source_name string, location string")
    wh = Warehouse.fresh(spark, "retries")

    def run():
        transport = Recovering(answers, str(tmp_path))
        report = fetching.refresh_from_sources(wh, manifest, frame, transport, "r1", "goods", retries=2, pause=0)
        asked = [sum(name.startswith(f"{n}-") for name in os.listdir(tmp_path)) for n in range(5)]
        return {int(r.location[-1]): (r.requests, r.http_status, r.status) for r in report.collect()}, asked

    landed, rejected = (200, "landed"), (None, "rejected")
    first = {0: (1, *landed), 1: (3, 503, "rejected"), 2: (3, *landed), 3: (3, *rejected), 4: (3, *rejected)}
    assert run() == (first, [1, 3, 3, 3, 3])
    # Started again, the run asks only for the three URLs without a successful answer.
    again = {0: (1, *landed), 1: (3, 503, "rejected"), 2: (1, *landed), 3: (1, *landed), 4: (2, *landed)}
    assert run() == (again, [1, 6, 3, 4, 5])


def test_an_entity_known_only_by_its_landing_table(spark):
    wh = Warehouse.fresh(spark, "entity")
    wh.publish("lnd_shops", spark.createDataFrame([], "shop_id bigint, opened date, city string"))
    shops = entity_of_table("shops", ("shop_id",), wh.table("lnd_shops"))
    manifest = spark.createDataFrame([("shops", "object", "s.csv", "lnd_shops", "shops", 1, True)], MANIFEST)
    body = 'ShopID,Opened,City,Rent\n7,2020-02-29," Bonn ""Süd"" ",1\n8,,NULL,2\n,2021-01-01,lost,3\n'
    raw = spark.createDataFrame([(1, "shops", "s.csv", RUN, 200, body)], RAW)
    with pytest.raises(ValueError, match="shops"):
        landing.refresh_landing(wh, raw, manifest)
    daily.load_entity(wh, shops, raw, manifest, "r1", RUN, [staging.Feed("lnd_shops", shops, "csv")])
    assert sorted(tuple(r) for r in wh.table("dim_shops").collect()) == [
        (7, dt.date(2020, 2, 29), ' Bonn "Süd" ', "csv", RUN),
        (8, None, None, "csv", RUN),
    ]
    assert wh.table("quarantine_stg_shops").count() == 1


def test_a_second_product_source_with_its_own_names(spark):
    wh = Warehouse.fresh(spark, "feed")
    manifest = spark.createDataFrame([("feed", "object", "f.json", "lnd_feed", "products", 1, True)], MANIFEST)
    body = '{"items": [{"ref": "5", "cost": 1.5}, {"ref": 6, "cost": 1.555, "label": null}, {"label": "no key"}]}'
    raw = spark.createDataFrame([(1, "feed", "f.json", RUN, 200, body)], RAW)
    fields = {"product_id": "$.ref", "price": "$.cost", "product_name": "$.label"}
    feed = staging.Feed("lnd_feed", PRODUCTS, "feed", fields, ("$.items",))
    older = spark.createDataFrame(
        [(5, "old", "c", "b", None, 1, "s", "csv", RUN - dt.timedelta(1)), (9, "kept", "c", "b", None, 1, "s", "csv", None)],
        PRODUCTS.business_ddl() + ", source_system string, source_loaded_at timestamp_ntz",
    )
    daily.load_entity(wh, PRODUCTS, raw, manifest, "r1", RUN, [feed], older)
    got = {r.product_id: (r.product_name, r.price, r.stock_quantity, r.source_system) for r in wh.table("dim_products").collect()}
    assert {k: (n, p and float(p), q, s) for k, (n, p, q, s) in got.items()} == {
        5: (None, 1.5, None, "feed"),
        6: (None, None, None, "feed"),
        9: ("kept", None, 1, "csv"),
    }
