"""Landing queries over the generated tables, against the plain-Python rules."""

import pytest

from shelfstar import jobs
from tests import brute
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _csv_objects(source):
    return [
        o for o in brute.read(source, "raw_objects")
        if 200 <= o["http_status"] <= 299 and o["location"].endswith(".csv")
    ]


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_headers(spark, folder):
    source = f"{data_root()}/{folder}"
    want = set()
    for o in _csv_objects(source):
        _, header, _ = brute.parse_csv(o["body"])
        if not header:
            header = brute.parse_csv(o["body"].split("\n", 1)[0])[1]
        for i, h in enumerate(header, start=1):
            want.add((o["object_id"], i, h, brute.normalize(h)))
    got = {tuple(r) for r in jobs.normalize_headers(spark, source).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_source(spark, folder):
    source = f"{data_root()}/{folder}"
    want = set()
    for o in _csv_objects(source):
        ok, header, records = brute.parse_csv(o["body"])
        if not ok:
            continue
        for n, r in enumerate(records, start=1):
            for j, h in enumerate(header):
                want.add((o["object_id"], n, h, r[j] if j < len(r) else None))
    got = {tuple(r) for r in jobs.csv_source(spark, source).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_documents_and_quarantine(spark, folder):
    source = f"{data_root()}/{folder}"
    classes = brute.classify(source)
    want_docs = set()
    for o in brute.read(source, "raw_objects"):
        if not 200 <= o["http_status"] <= 299:
            continue
        if o["location"].endswith(".json") or o["source_name"] in ("products_api", "users_api"):
            if brute.single_json(o["body"])[0]:
                want_docs.add(o["object_id"])
    assert {r.object_id for r in jobs.json_document_source(spark, source).collect()} == want_docs
    rejected = {oid: e["reason"] for oid, e in classes.items() if e["status"] == "rejected"}
    got = {r.object_id: r for r in jobs.quarantined_objects(spark, source).collect()}
    assert {k: v.reason for k, v in got.items()} == rejected
    bodies = {o["object_id"]: o["body"] for o in brute.read(source, "raw_objects")}
    assert all(r.excerpt == bodies[k][:200] for k, r in got.items())


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job,entity,tables",
    [
        ("json_flatten_products", "products", ("lnd_products_json", "lnd_products_api")),
        ("json_flatten_users", "users", ("lnd_users_api",)),
        ("json_flatten_sales", "sales", ("lnd_sales_json",)),
    ],
)
def test_json_flatten(spark, folder, job, entity, tables):
    source = f"{data_root()}/{folder}"
    want = set()
    for oid, e in brute.classify(source).items():
        if e["status"] == "landed" and e["format"] == "json" and e["landing_table"] in tables:
            want |= {(oid, *rec) for rec in brute.flatten(entity, e["doc"])}
    got = {tuple(r) for r in getattr(jobs, job)(spark, source).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_land_json_rows(spark, folder):
    source = f"{data_root()}/{folder}"
    want = {
        (oid, e["landing_table"]) for oid, e in brute.classify(source).items()
        if e["status"] == "landed" and e["format"] == "json"
    }
    assert {(r.object_id, r.landing_table) for r in jobs.land_json(spark, source).collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_stage_sales_counts_by_source(spark, folder):
    source = f"{data_root()}/{folder}"
    classes = brute.classify(source)
    csv_rows = sum(len(e["typed"]) for e in classes.values() if e["landing_table"] == "lnd_sales_csv")
    json_rows = sum(
        len(brute.flatten("sales", e["doc"])) for e in classes.values()
        if e["landing_table"] == "lnd_sales_json" and e["status"] == "landed"
    )
    got = {r.source_system: r["count"] for r in jobs.stage_sales(spark, source).groupBy("source_system").count().collect()}
    assert got.get("csv", 0) == csv_rows and got.get("json", 0) == json_rows
