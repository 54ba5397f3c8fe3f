"""Dimensions in key buckets: what an upsert rewrites, and that readers see one table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfstar.operators import merge
from shelfstar.plans import loads
from shelfstar.schemas import PRODUCTS
from shelfstar.sinks.warehouse import BUCKET, Warehouse

RUN = dt.datetime(2024, 1, 4)


def _staged(spark, first, last, name):
    rows = spark.range(first, last).select(
        F.col("id").alias("product_id"), F.lit(name).alias("product_name"), F.lit("csv").alias("source_system"),
        F.lit("2024-01-03").cast("timestamp_ntz").alias("source_loaded_at"),
    )
    for column in PRODUCTS.business_columns[2:]:
        rows = rows.withColumn(column, F.lit(None).cast(PRODUCTS.type_of(column)))
    return rows


@pytest.fixture
def wh(spark):
    wh = Warehouse.fresh(spark, "test_buckets")
    wh.bucket_rows = 100
    loads.create_dimension(wh, PRODUCTS)
    loads.load_products(wh, _staged(spark, 0, 700, "old"), RUN, "run-1")
    assert wh.buckets("dim_products") == 0  # it was empty before
    loads.load_products(wh, _staged(spark, 0, 1, "old"), RUN, "run-2")
    assert wh.buckets("dim_products") == 8
    return wh


def _folders(wh):
    """Each bucket's folder."""
    rows = wh.spark.table(wh.qualified("dim_products")).select(BUCKET, "_metadata.file_path").distinct().collect()
    return {bucket: path.rpartition("/")[0] for bucket, path in rows}


def test_one_key_rewrites_one_bucket(wh, spark):
    before = _folders(wh)
    assert len(before) == 8
    result = loads.load_products(wh, _staged(spark, 5, 6, "new"), RUN, "run-3")
    after = _folders(wh)
    assert sum(before[b] != after[b] for b in before) == 1
    assert result.rows_written < 200
    assert {(r[0], r[1]) for r in wh.table("dim_products").select("product_id", "product_name").collect()} == {
        (n, "new" if n == 5 else "old") for n in range(700)
    }


def test_buckets_hold_what_a_whole_upsert_gives(wh, spark):
    staged = _staged(spark, 650, 760, "new")
    expected = merge.upsert_scd1(wh.table("dim_products"), staged, PRODUCTS, RUN)
    expected = sorted(map(str, expected.collect()))
    for _ in range(2):
        loads.load_products(wh, staged, RUN, "run-3")
        assert sorted(map(str, wh.table("dim_products").collect())) == expected
    assert loads.load_products(wh, staged.limit(0), RUN, "run-4").rows_written == 0
    assert BUCKET not in wh.table("dim_products").columns


def test_a_failed_upsert_leaves_every_bucket(wh, spark):
    before = _folders(wh)

    def failing(stored, new):
        return stored.withColumn("product_name", F.when(F.col("product_id") == 699, F.raise_error(F.lit("stopped"))))

    with pytest.raises(Exception, match="stopped"):
        wh.merge_by_key("dim_products", _staged(spark, 0, 700, "new"), PRODUCTS.keys, failing)
    assert _folders(wh) == before


def test_a_table_that_outgrows_its_buckets_gets_more(wh, spark):
    loads.load_products(wh, _staged(spark, 700, 4000, "old"), RUN, "run-3")
    assert wh.buckets("dim_products") == 8
    loads.load_products(wh, _staged(spark, 0, 1, "new"), RUN, "run-4")
    assert wh.buckets("dim_products") == 64
    assert wh.table("dim_products").select("product_id").distinct().count() == wh.table("dim_products").count() == 4000


def test_replacing_a_table_in_buckets(wh, spark):
    wh.publish("dim_products", wh.table("dim_products").filter("product_id < 300"))
    assert wh.buckets("dim_products") == 0
    assert wh.table("dim_products").count() == 300


def test_a_switch_that_stopped_is_finished(wh, spark):
    # Made up for the test: the old table is gone and the new one has not taken its name yet.
    name = wh.qualified("dim_products")
    spark.sql(f"ALTER TABLE {name} RENAME TO {name}__next")
    assert wh.table("dim_products").count() == 700
    assert wh.buckets("dim_products") == 8
