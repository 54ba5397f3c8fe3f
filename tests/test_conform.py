"""Header matching, drift and type checks against the plain-Python rules."""

import pytest

from shelfstar import jobs
from shelfstar.plans import conform
from tests import brute
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _conformable(source):
    manifest = {m["source_name"]: m for m in brute.read(source, "source_manifest")}
    for o in brute.read(source, "raw_objects"):
        m = manifest.get(o["source_name"])
        if not m or not m["enabled"] or m["kind"] != "object":
            continue
        if not (200 <= o["http_status"] <= 299 and o["location"].endswith(".csv")):
            continue
        ok, header, records = brute.parse_csv(o["body"])
        if not ok:
            header = brute.parse_csv(o["body"].split("\n", 1)[0])[1]
            records = None
        cols = brute.COLUMNS[m["entity"]]
        names = [brute.normalize(h) for h in header]
        landing = [n for n in names if n in dict(cols)]
        if not landing or len(landing) != len(set(landing)):
            continue
        yield o, m, cols, names, records


@pytest.mark.parametrize("folder", FOLDERS)
def test_conform_to_table(spark, folder):
    source = f"{data_root()}/{folder}"
    want = set()
    for o, m, cols, names, _ in _conformable(source):
        for c, _t in cols:
            want.add((o["object_id"], m["landing_table"].lower(), c, names.index(c) + 1 if c in names else None))
    assert {tuple(r) for r in jobs.conform_to_table(spark, source).collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_drift_and_coercion(spark, folder):
    source = f"{data_root()}/{folder}"
    drift, bad = set(), set()
    for o, m, cols, names, records in _conformable(source):
        if records is None:
            continue
        types = dict(cols)
        counts = {}
        for j, n in enumerate(names):
            counts[n] = counts.get(n, 0) + sum(1 for r in records if j < len(r) and r[j] is not None)
        for n, k in counts.items():
            drift.add((o["object_id"], n, "kept" if n in types else "skipped", k))
        for c in types:
            if c not in names:
                drift.add((o["object_id"], c, "absent", 0))
        for j, n in enumerate(names):
            if n in types and types[n] != "string":
                failing = [r[j] for r in records if j < len(r) and r[j] is not None and not brute.cast(r[j], types[n])[0]]
                if failing:
                    label = "decimal(18,2)" if types[n] == "decimal" else types[n]
                    bad.add((o["object_id"], n, label, len(failing), min(failing)))
    got_drift = {tuple(r) for r in jobs.schema_drift_report(spark, source).collect()}
    ids = {d[0] for d in drift}
    assert {d for d in got_drift if d[0] in ids} == drift
    got_bad = {tuple(r) for r in jobs.coerce_types(spark, source).collect()}
    assert {b for b in got_bad if b[0] in ids} == bad


def test_types_are_checked_with_one_parse_of_each_body(spark):
    # Made-up files; all but the first and the last are left out as a whole.
    sales = "Sale ID,Quantity,Unit Price,Sale Date,Note\n1,30.0,$5,2024-02-30,x\n2,7,1.5,2024-02-01,\n,,,,\n3,x,1.555\n3,x,1.5,,\n"
    files = [
        (1, "sales", 200, sales), (2, "sales", 200, "quantity,Quantity\nx,y\n"), (3, "sales", 200, "a,b\n1,2\n"),
        (4, None, 200, "quantity\nx\n"), (5, "sales", 200, ""), (6, "sales", 404, sales), (7, "users", 200, None), (8, "users", 200, "age\nold\n"),
    ]
    rows = [(number, "landing", entity, status, "csv", body) for number, entity, status, body in files]
    objects = spark.createDataFrame(rows, "object_id bigint, landing_table string, entity string, http_status int, format string, body string")
    found = conform.coerce_types(objects)
    assert {tuple(r) for r in found.collect()} == {
        (1, "quantity", "int", 3, "30.0"), (1, "unit_price", "decimal(18,2)", 2, "$5"),
        (1, "sale_date", "date", 1, "2024-02-30"), (8, "age", "int", 1, "old"),
    }
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(body") == 1
    for report in (conform.conform_to_table, conform.schema_drift_report):
        assert {r["object_id"] for r in report(objects).collect()} == {1, 8}
