"""Properties on random small inputs: latest line per key against plain Python,
and a failed publish leaving the table as it was."""

import datetime as dt
from decimal import Decimal as D

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfstar.operators import merge
from shelfstar.schemas import PRODUCTS
from shelfstar.sinks.warehouse import Warehouse

SALE = (
    "sale_id bigint, sale_date date, store_id bigint, product_id bigint, customer_id bigint, "
    "quantity int, unit_price decimal(18,2), total_amount decimal(18,2), source_system string, "
    "source_loaded_at timestamp_ntz"
)


def maybe(strategy):
    return st.one_of(st.none(), strategy)


line = st.tuples(
    maybe(st.integers(1, 3)),
    maybe(st.dates(dt.date(2024, 1, 1), dt.date(2024, 1, 3))),
    maybe(st.integers(0, 2)),
    maybe(st.integers(1, 3)),
    maybe(st.integers(0, 2)),
    maybe(st.integers(-2, 3)),
    maybe(st.sampled_from([D("0.00"), D("1.50"), D("2.00")])),
    maybe(st.sampled_from([D("1.00"), D("3.00")])),
    st.sampled_from(["csv", "json"]),
    maybe(st.sampled_from([dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)])),
)


def _asc(v):
    return (v is None, v if v is not None else 0)


def brute_latest(rows):
    best = {}
    for r in rows:
        key = (r[0], r[3])
        rank = (
            (0, 0) if r[9] is None else (1, -r[9].timestamp()),
            *[_asc(r[i]) for i in (1, 2, 4, 5, 6, 7, 8)],
        )
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    return sorted((v[1] for v in best.values()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=0, max_size=25))
def test_latest_per_key_matches_plain_python(spark, rows):
    df = spark.createDataFrame(rows, SALE)
    got = sorted((tuple(r) for r in merge.latest_per_key(df.repartition(3)).collect()), key=repr)
    assert got == brute_latest(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.integers(1, 8), st.sampled_from(["a", "b", None])), unique_by=lambda t: t[0], max_size=8),
    st.lists(st.tuples(st.integers(1, 8), st.sampled_from(["a", "c", None])), unique_by=lambda t: t[0], max_size=8),
)
def test_upsert_keys_are_the_union_and_staged_values_win(spark, target, staged):
    ddl = "product_id bigint, product_name string"
    cols = [c for c in PRODUCTS.business_columns if c not in ("product_id", "product_name")]
    t = spark.createDataFrame(target, ddl).select(
        "*", *[F.lit(None).cast(PRODUCTS.type_of(c)).alias(c) for c in cols],
        F.lit("seed").alias("source_system"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )
    s = spark.createDataFrame(staged, ddl).select(
        "*", *[F.lit(None).cast(PRODUCTS.type_of(c)).alias(c) for c in cols], F.lit("csv").alias("source_system")
    )
    out = {r.product_id: r.product_name for r in merge.upsert_scd1(t, s, PRODUCTS, dt.datetime(2024, 1, 4)).collect()}
    want = dict(target)
    want.update(dict(staged))
    assert out == want


def test_failed_publish_keeps_the_old_table(spark):
    wh = Warehouse.fresh(spark, "test_publish")
    wh.publish("t", spark.range(5))
    # Made-up failure: the new contents raise part way through the write.
    bad = spark.range(100).select(F.when(F.col("id") == 77, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        wh.publish("t", bad)
    assert sorted(r.id for r in wh.table("t").collect()) == [0, 1, 2, 3, 4]
