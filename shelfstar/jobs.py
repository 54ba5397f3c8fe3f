"""Runnable jobs: each takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that write (loads, landing, archives) create a fresh warehouse under the
session's shared folder, seed it from the input tables, run, and return what
they read back from the written tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions import headers

from shelfstar.operators import checks, merge, quality, reports, sketches
from shelfstar.operators import anomaly, forecast, identity, matching, recommend, sequences
from shelfstar.operators import objects as quality_objects
from shelfstar.plans import archive, columns, conform, daily, history, landing, loads, persons, revenue, runs, staging
from shelfstar.schemas import ENTITIES, PRODUCTS, SALES, USERS
from shelfstar.session import DEFAULT_RUN_ID, DEFAULT_RUN_TS, configure, materialize, read_table
from shelfstar.sinks.warehouse import Warehouse
from shelfstar.sources import jdbc, json_docs
from shelfstar.sources.csv_text import with_parsed_csv


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(configure(spark), source_dir, name)


# -- sales load steps ---------------------------------------------------------
def stage_projection(spark, source_dir):
    """Every staged sale line as the fixed ten-column list."""
    return merge.stage_projection(_t(spark, source_dir, "stg_sales"), SALES)


def fill_from_dimension(spark, source_dir):
    """Staged sale lines with NULL unit prices filled from dim_products."""
    sales = merge.stage_projection(_t(spark, source_dir, "stg_sales"), SALES)
    return merge.fill_from_dimension(sales, _t(spark, source_dir, "dim_products"))


def derive_total(spark, source_dir):
    """Price-filled staged sale lines with NULL totals derived."""
    return merge.derive_total(fill_from_dimension(spark, source_dir))


def latest_per_key(spark, source_dir):
    """The newest staged line per (sale_id, product_id), NULL keys grouped too."""
    return merge.latest_per_key(stage_projection(spark, source_dir), SALES.keys)


def insert_if_absent(spark, source_dir):
    """fact_sales plus the latest unfilled staged line of every new key."""
    fact = _t(spark, source_dir, "fact_sales").select(*loads.FACT_COLUMNS)
    latest = latest_per_key(spark, source_dir)
    rows, _ = merge.split_null_keys(latest, SALES.keys)
    new = merge.insert_if_absent(fact, rows, SALES.keys).select(*loads.FACT_COLUMNS)
    return fact.unionByName(new)


def new_fact_rows(spark, source_dir):
    """The sale lines one sales load adds to the fact table."""
    return loads.new_fact_rows(
        _t(spark, source_dir, "stg_sales"),
        _t(spark, source_dir, "dim_products"),
        _t(spark, source_dir, "fact_sales"),
    )


def load_sales(spark, source_dir):
    """Run the sales load into a fresh warehouse; return the new fact table."""
    wh = Warehouse.fresh(configure(spark), "load_sales")
    wh.register("dim_products", f"{source_dir}/dim_products.parquet")
    loads.register_fact(wh, f"{source_dir}/fact_sales.parquet")
    loads.load_sales(wh, _t(spark, source_dir, "stg_sales"), DEFAULT_RUN_ID)
    return loads.fact_table(wh)


def correct_stored_facts(spark, source_dir):
    """Stored sale lines with the corrections that the sales load ignores, and which lines changed."""
    wh = Warehouse.fresh(configure(spark), "correct")
    loads.register_fact(wh, f"{source_dir}/fact_sales.parquet")
    changed = loads.correct_facts(wh, _t(spark, source_dir, "stg_sales"), DEFAULT_RUN_ID, DEFAULT_RUN_TS)
    marks = changed.distinct().withColumn("corrected", F.lit(True))
    fact = loads.fact_table(wh).join(marks, on=list(SALES.keys), how="left")
    return fact.select(*loads.FACT_COLUMNS, F.coalesce("corrected", F.lit(False)).alias("corrected"))


# -- dimension loads ----------------------------------------------------------
def _load_dimension(spark, source_dir, entity, mode):
    wh = Warehouse.fresh(configure(spark), f"load_{entity.name}")
    wh.register(entity.target_table, f"{source_dir}/{entity.target_table}.parquet")
    staged = _t(spark, source_dir, entity.staging_table)
    loads.load_dimension(wh, entity, staged, DEFAULT_RUN_TS, DEFAULT_RUN_ID, mode)
    return wh.table(entity.target_table)


def load_products(spark, source_dir):
    """Type-1 upsert of stg_products; fails on a repeated staged key."""
    return _load_dimension(spark, source_dir, PRODUCTS, "fail")


def load_users(spark, source_dir):
    """Type-1 upsert of stg_users; fails on a repeated staged key."""
    return _load_dimension(spark, source_dir, USERS, "fail")


def upsert_products_latest(spark, source_dir):
    """Type-1 upsert of each product's newest staged row."""
    return _load_dimension(spark, source_dir, PRODUCTS, "latest")


def upsert_users_latest(spark, source_dir):
    """Type-1 upsert of each user's newest staged row."""
    return _load_dimension(spark, source_dir, USERS, "latest")


def key_violations(spark, source_dir):
    """NULL and repeated keys of the staged products and users."""
    products = merge.stage_projection(_t(spark, source_dir, "stg_products"), PRODUCTS)
    users = merge.stage_projection(_t(spark, source_dir, "stg_users"), USERS)
    return checks.key_violations(products, PRODUCTS).unionByName(
        checks.key_violations(users, USERS)
    )


def fact_key_audit(spark, source_dir):
    """Key health of the fact table after a sales load; fails on a bad key."""
    fact = load_sales(spark, source_dir)
    audit = checks.fact_key_audit(fact)
    checks.require_healthy_fact(audit)
    return audit


# -- audits of a load ---------------------------------------------------------



def _staged(spark, source_dir, entity):
    return merge.stage_projection(_t(spark, source_dir, entity.staging_table), entity)


def dimension_change_summary(spark, source_dir):
    """Inserted, changed, unchanged, untouched and quarantined keys per dimension."""
    return quality.dimension_change_summary(
        _staged(spark, source_dir, PRODUCTS), _t(spark, source_dir, "dim_products"), PRODUCTS
    ).unionByName(
        quality.dimension_change_summary(
            _staged(spark, source_dir, USERS), _t(spark, source_dir, "dim_users"), USERS
        )
    )


def dimension_changes(spark, source_dir):
    """Old and new text of every product attribute an upsert changes."""
    return quality.dimension_changes(
        _staged(spark, source_dir, PRODUCTS), _t(spark, source_dir, "dim_products"), PRODUCTS
    )


def ignored_fact_corrections(spark, source_dir):
    """Staged lines for stored keys with other values, which the load ignores."""
    return quality.ignored_fact_corrections(
        _staged(spark, source_dir, SALES),
        _t(spark, source_dir, "dim_products"),
        _t(spark, source_dir, "fact_sales"),
    )


def price_fill_audit(spark, source_dir):
    """Prices filled, totals derived and values still missing, per source system."""
    return quality.price_fill_audit(_staged(spark, source_dir, SALES), _t(spark, source_dir, "dim_products"))


def inconsistent_totals(spark, source_dir):
    """Kept lines whose supplied total is not quantity x unit price."""
    return quality.inconsistent_totals(_staged(spark, source_dir, SALES), _t(spark, source_dir, "dim_products"))


def orphan_sale_products(spark, source_dir):
    """Products that staged sales reference but no product table holds."""
    return quality.orphan_sale_products(
        _staged(spark, source_dir, SALES),
        _staged(spark, source_dir, PRODUCTS),
        _t(spark, source_dir, "dim_products"),
    )


def orphan_sale_customers(spark, source_dir):
    """Customers that staged sales reference but no user table holds."""
    return quality.orphan_sale_customers(
        _staged(spark, source_dir, SALES),
        _staged(spark, source_dir, USERS),
        _t(spark, source_dir, "dim_users"),
    )


def redelivery_report(spark, source_dir):
    """Sale-line keys staged more than once, with versions and sources."""
    return quality.redelivery_report(_staged(spark, source_dir, SALES))


def sales_load_reconciliation(spark, source_dir):
    """Staged lines accounted for: quarantined, collapsed, stored, inserted."""
    return quality.sales_load_reconciliation(_staged(spark, source_dir, SALES), _t(spark, source_dir, "fact_sales"))


def late_arriving_sales(spark, source_dir):
    """Latest staged lines loaded more than 30 days after their sale date."""
    return quality.late_arriving_sales(_staged(spark, source_dir, SALES), 30)


def column_null_profile(spark, source_dir):
    """Rows, NULLs and distinct values of every staged column."""
    out = None
    for entity in (PRODUCTS, USERS, SALES):
        part = quality.column_null_profile(_staged(spark, source_dir, entity), entity.staging_table)
        out = part if out is None else out.unionByName(part)
    return out


def staged_rows_summary(spark, source_dir):
    """Rows, NULL keys, repeated keys, exact repeats and undated rows per source."""
    out = None
    for entity in (PRODUCTS, USERS, SALES):
        part = quality.staged_rows_summary(_staged(spark, source_dir, entity), entity)
        out = part if out is None else out.unionByName(part)
    return out


# -- star-schema reports ------------------------------------------------------
def daily_revenue_by_category(spark, source_dir):
    """Lines, quantity and revenue per sale date and product category."""
    return reports.daily_revenue_by_category(_t(spark, source_dir, "fact_sales"), _t(spark, source_dir, "dim_products"))


def top_products_by_revenue(spark, source_dir):
    """The ten products with the highest stored revenue."""
    return reports.top_products_by_revenue(_t(spark, source_dir, "fact_sales"), _t(spark, source_dir, "dim_products"))


def store_daily_sales(spark, source_dir):
    """Sales, lines, customers and revenue per store and day."""
    return reports.store_daily_sales(_t(spark, source_dir, "fact_sales"))


def customer_purchase_summary(spark, source_dir):
    """Sales, lines, revenue and purchase dates per customer, with country."""
    return reports.customer_purchase_summary(_t(spark, source_dir, "fact_sales"), _t(spark, source_dir, "dim_users"))


def monthly_sales_by_country(spark, source_dir):
    """Customers, lines and revenue per month and customer country."""
    return reports.monthly_sales_by_country(_t(spark, source_dir, "fact_sales"), _t(spark, source_dir, "dim_users"))


def products_bought_together(spark, source_dir):
    """Product pairs that share sales, with their lift, for offers and shelf placement."""
    return reports.products_bought_together(_t(spark, source_dir, "fact_sales"))


def forecast_product_demand(spark, source_dir):
    """Units of each product expected in the next four weeks, with a backtest."""
    return forecast.forecast_product_demand(_t(spark, source_dir, "fact_sales"))


# -- estimates ----------------------------------------------------------------
def approx_distinct_customers_per_store(spark, source_dir):
    """Estimated distinct customers per store (within 5%)."""
    return sketches.approx_distinct_customers_per_store(_t(spark, source_dir, "fact_sales"))


def approx_line_total_quantiles(spark, source_dir):
    """Median, 90th and 99th percentile of stored line totals (1% rank error)."""
    return sketches.approx_line_total_quantiles(_t(spark, source_dir, "fact_sales"))


def approx_new_fact_keys(spark, source_dir):
    """Estimated distinct staged keys and new keys (within 2%)."""
    return sketches.approx_new_fact_keys(_staged(spark, source_dir, SALES), _t(spark, source_dir, "fact_sales"))


def heavy_hitter_products(spark, source_dir):
    """Products holding a large share of staged sale lines."""
    return sketches.heavy_hitter_products(_staged(spark, source_dir, SALES))


# -- landing ------------------------------------------------------------------
def _objects(spark, source_dir, *tables, source=None):
    """Classified objects: all, or those of some landing tables or of one source."""
    manifest = _t(spark, source_dir, "source_manifest")
    if tables:
        manifest = manifest.filter(F.lower("landing_table").isin(*tables))
    if source:
        manifest = manifest.filter(F.col("source_name") == source)
    return materialize(landing.classify(landing.fetched_objects(_t(spark, source_dir, "raw_objects"), manifest)))


def _bucket_objects(spark, source_dir):
    """Fetched bucket objects with their format, not parsed."""
    raw, manifest = _t(spark, source_dir, "raw_objects"), _t(spark, source_dir, "source_manifest")
    objects = landing.fetched_objects(raw, manifest, (landing.OBJECT,))
    return objects.withColumn("format", landing.object_format(F.col("kind"), F.col("location")))


def _csv_objects(spark, source_dir):
    raw = _t(spark, source_dir, "raw_objects")
    return raw.filter(F.col("http_status").between(200, 299) & F.col("location").endswith(".csv"))


def normalize_headers(spark, source_dir):
    """Every header name of fetched CSV bodies and its landing form."""
    parsed = with_parsed_csv(_csv_objects(spark, source_dir), "body", "_p")
    return parsed.select("object_id", F.posexplode("_p_header").alias("_pos", "header")).select(
        "object_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "header",
        headers.normalize_header(F.col("header")).alias("normalized"),
    )


def csv_source(spark, source_dir):
    """Every field of every record of fetched CSV bodies, tokens as NULL."""
    # Parsing is nearly all of the work, so the bodies are spread over all tasks first, however few files hold them.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bodies = _csv_objects(spark, source_dir).select("object_id", "body").repartition(tasks, "object_id")
    parsed = with_parsed_csv(bodies, "body", "_p")
    # A filter on the parsed columns, even one that Spark derives from an explode, would parse each body again.
    records = parsed.select(
        "object_id", F.col("_p_header").alias("_h"), F.posexplode(F.when(F.col("_p_ok"), F.col("_p_records"))).alias("_i", "_r")
    )
    cells = F.transform("_h", lambda name, j: F.struct(name.alias("column_name"), F.get("_r", j).alias("value")))
    return records.select(
        "object_id", (F.col("_i") + 1).cast("bigint").alias("record_no"), F.inline(cells)
    )


def json_document_source(spark, source_dir):
    """Every fetched JSON body that is exactly one JSON value, parsed."""
    raw = _t(spark, source_dir, "raw_objects")
    wanted = F.col("http_status").between(200, 299) & (
        F.col("location").endswith(".json") | F.col("source_name").isin("products_api", "users_api")
    )
    docs = raw.filter(wanted).select("object_id", "body", json_docs.parse_document(F.col("body")).alias("doc"))
    return docs.filter(F.col("doc").isNotNull()).select(
        "object_id", json_docs.json_type(F.col("body")).alias("json_type"), "doc"
    )


def extract_report(spark, source_dir):
    """Land or reject every fetched object without writing (the classification)."""
    return landing.extract_report(_objects(spark, source_dir))


def _refresh(spark, source_dir, kinds):
    wh = Warehouse.fresh(configure(spark), "extract")
    raw = _t(spark, source_dir, "raw_objects")
    manifest = _t(spark, source_dir, "source_manifest")
    return wh, landing.refresh_landing(wh, raw, manifest, kinds, DEFAULT_RUN_ID)


def extract_all(spark, source_dir):
    """Refresh every landing table; one status row per fetched object."""
    return _refresh(spark, source_dir, (landing.OBJECT, landing.ENDPOINT))[1].report


def extract_objects(spark, source_dir):
    """Refresh only the landing tables fed by bucket objects."""
    return _refresh(spark, source_dir, (landing.OBJECT,))[1].report


def extract_endpoints(spark, source_dir):
    """Refresh only the landing tables fed by REST endpoints."""
    return _refresh(spark, source_dir, (landing.ENDPOINT,))[1].report


def load_row_counts(spark, source_dir):
    """Objects landed and rejected, and rows written, per landing table."""
    wh, result = _refresh(spark, source_dir, (landing.OBJECT, landing.ENDPOINT))
    return landing.load_row_counts(wh, result)


def quarantined_objects(spark, source_dir):
    """Rejected objects with reason and a body excerpt."""
    return landing.quarantine_rows(_objects(spark, source_dir))


def refetched_objects(spark, source_dir):
    """Locations fetched more than once and whether the body changed."""
    return quality_objects.refetched_objects(_t(spark, source_dir, "raw_objects"))


def reject_unknown_formats(spark, source_dir):
    """Enabled object sources with keys in no supported format."""
    return landing.reject_unknown_formats(
        _t(spark, source_dir, "raw_objects"), _t(spark, source_dir, "source_manifest")
    )


def land_json(spark, source_dir):
    """One raw landing row per landed JSON document."""
    return landing.json_landing_rows(_objects(spark, source_dir))


def _land_csv(spark, source_dir, source_name, entity):
    return landing.csv_landing_rows(_objects(spark, source_dir, source=source_name), entity)


def land_csv(spark, source_dir):
    """Typed landing rows of the customer CSV files."""
    return _land_csv(spark, source_dir, "customers_csv", USERS)


def land_sales_csv(spark, source_dir):
    """Typed landing rows of the sales CSV files."""
    return _land_csv(spark, source_dir, "sales_csv", SALES)


def land_products_csv(spark, source_dir):
    """Typed landing rows of the product CSV files."""
    return _land_csv(spark, source_dir, "products_csv", PRODUCTS)


def _json_rows(spark, source_dir, *tables):
    return landing.json_landing_rows(_objects(spark, source_dir, *tables))


def json_flatten_products(spark, source_dir):
    """Product rows of the landed product documents."""
    docs = _json_rows(spark, source_dir, "lnd_products_json", "lnd_products_api")
    return staging.flatten_products(docs).drop("loaded_at")


def json_flatten_users(spark, source_dir):
    """User rows of the landed user pages."""
    return staging.flatten_users(_json_rows(spark, source_dir, "lnd_users_api")).drop("loaded_at")


def json_flatten_sales(spark, source_dir):
    """Sale-line rows of the landed sales documents."""
    return staging.flatten_sales(_json_rows(spark, source_dir, "lnd_sales_json")).drop("loaded_at")


def _stage(spark, source_dir, entity):
    classified = _objects(spark, source_dir, *[f.table for f in staging.feeds_of(entity)])

    def landed(feed):
        if feed.records:
            return landing.json_landing_rows(classified, feed.table)
        return landing.csv_landing_rows(classified, entity, feed.table)

    return staging.stage_entity(entity, landed)


def stage_products(spark, source_dir):
    """Staged products from the product CSV, JSON and API landing tables."""
    return _stage(spark, source_dir, PRODUCTS)


def stage_users(spark, source_dir):
    """Staged users from the customer CSV and users API landing tables."""
    return _stage(spark, source_dir, USERS)


def stage_sales(spark, source_dir):
    """Staged sale lines from the sales CSV and JSON landing tables."""
    return _stage(spark, source_dir, SALES)


def conform_to_table(spark, source_dir):
    """For each CSV object and landing column, the header position feeding it."""
    return conform.conform_to_table(_bucket_objects(spark, source_dir))


def schema_drift_report(spark, source_dir):
    """Kept, skipped and absent columns of each CSV object, with non-NULL counts."""
    return conform.schema_drift_report(_bucket_objects(spark, source_dir))


def coerce_types(spark, source_dir):
    """Per CSV object and kept column: values that fail to convert."""
    return conform.coerce_types(_bucket_objects(spark, source_dir))


# -- archives and whole runs ---------------------------------------------------
def archive_snapshot(spark, source_dir):
    """lnd_sales_csv archived as run r1, then r2 twice (a retry): each row twice."""
    wh, _ = _refresh(spark, source_dir, (landing.OBJECT,))
    archive.archive_snapshot(wh, "lnd_sales_csv", "r1", dt.datetime(2024, 7, 1))
    archive.archive_snapshot(wh, "lnd_sales_csv", "r2", dt.datetime(2024, 7, 2))
    archive.archive_snapshot(wh, "lnd_sales_csv", "r2", dt.datetime(2024, 7, 2))
    return wh.table(archive.archive_name("lnd_sales_csv"))


def archive_all(spark, source_dir):
    """Archive every landing table of the manifest after a refresh."""
    wh, _ = _refresh(spark, source_dir, (landing.OBJECT, landing.ENDPOINT))
    sources = landing.read_manifest(_t(spark, source_dir, "source_manifest"))
    done = archive.archive_all(wh, sources, DEFAULT_RUN_ID, DEFAULT_RUN_TS)
    return archive.outcomes_frame(wh, done)


def _daily_warehouse(spark, source_dir, purpose):
    wh = Warehouse.fresh(configure(spark), purpose)
    daily.register_targets(wh, source_dir.rstrip("/"))
    return wh, _t(spark, source_dir, "raw_objects"), _t(spark, source_dir, "source_manifest")


def run_daily_load(spark, source_dir):
    """One whole daily load with repeated staged keys failing the dimension loads."""
    wh, raw, manifest = _daily_warehouse(spark, source_dir, "daily")
    outcomes = daily.run_daily_load(wh, raw, manifest, DEFAULT_RUN_ID, DEFAULT_RUN_TS, "fail")
    return daily.outcomes_frame(wh, outcomes)


def run_daily_load_latest(spark, source_dir):
    """One whole daily load resolving repeated staged keys to their newest row."""
    wh, raw, manifest = _daily_warehouse(spark, source_dir, "daily")
    outcomes = daily.run_daily_load(wh, raw, manifest, DEFAULT_RUN_ID, DEFAULT_RUN_TS, "latest")
    return daily.outcomes_frame(wh, outcomes)


def backfill_daily_loads(spark, source_dir):
    """The fact table after the staged rows were loaded day by day, with the day that added each line."""
    wh = Warehouse.fresh(configure(spark), "backfill")
    daily.register_targets(wh, source_dir.rstrip("/"))
    daily.backfill(wh, *[_t(spark, source_dir, e.staging_table) for e in (PRODUCTS, USERS, SALES)])
    return _facts_by_day(wh)


def _facts_by_day(wh):
    loaded_on = F.col(loads.LOAD_PARTITION).cast("date").alias("loaded_on")
    return loads.facts_by_load(wh).select(*loads.FACT_COLUMNS, loaded_on)


def undo_daily_load(spark, source_dir, day="2024-06-10"):
    """The fact table after all daily loads, once the load of ``day`` was taken back from it and the dimensions."""
    wh = Warehouse.fresh(configure(spark), "undo")
    daily.register_targets(wh, source_dir.rstrip("/"))
    staged = {e: history.by_day(_t(spark, source_dir, e.staging_table)) for e in (PRODUCTS, USERS, SALES)}
    before = {e: _t(spark, source_dir, e.target_table) for e in (PRODUCTS, USERS)}
    runs.load_runs(wh, staged)
    runs.undo_run(wh, day, staged, before)
    return _facts_by_day(wh)


def update_revenue_report(spark, source_dir):
    """Revenue by day and category, kept current through each day's load and a final correction of stored lines."""
    wh = Warehouse.fresh(configure(spark), "revenue")
    daily.register_targets(wh, source_dir.rstrip("/"))
    revenue.start_report(wh)
    products, users, sales = [_t(spark, source_dir, e.staging_table) for e in (PRODUCTS, USERS, SALES)]
    days = daily.backfill(wh, products, users, sales, lambda run_id: revenue.update_report(wh, run_id))
    correction = f"{days[-1]}-corrections" if days else DEFAULT_RUN_ID
    loads.correct_facts(wh, sales, correction, DEFAULT_RUN_TS)
    revenue.update_report(wh, correction)
    return revenue.stored_report(wh)


def price_history_for_fill(spark, source_dir):
    """Which price each day's sales load filled in for a product, for how many lines, and today's price."""
    wh = Warehouse.fresh(configure(spark), "fills")
    staged = [history.by_day(_t(spark, source_dir, e.staging_table)) for e in (PRODUCTS, SALES)]
    return history.price_fills(wh, *staged, _t(spark, source_dir, "dim_products"), _t(spark, source_dir, "fact_sales"))


def dimension_load_history(spark, source_dir):
    """What each day's upsert did to each product and user, with old and new values."""
    wh = Warehouse.fresh(configure(spark), "history")
    found = []
    for entity in (PRODUCTS, USERS):
        staged = history.by_day(_t(spark, source_dir, entity.staging_table))
        changes = history.record_changes(wh, entity, staged, _t(spark, source_dir, entity.target_table))
        found.append(history.load_history(changes, entity))
    return found[0].unionByName(found[1])


def landing_object_lineage(spark, source_dir):
    """The fetched object and record that each fact line came from, after one refresh and load."""
    wh, raw, manifest = _daily_warehouse(spark, source_dir, "lineage")
    landing.refresh_landing(wh, raw, manifest, run_id=DEFAULT_RUN_ID)
    loads.load_dimension(wh, PRODUCTS, daily.staged(wh, PRODUCTS), DEFAULT_RUN_TS, DEFAULT_RUN_ID, "latest")
    loads.load_sales(wh, daily.staged_with_origin(wh, SALES), DEFAULT_RUN_ID, daily.ORIGIN)
    return loads.fact_origins(wh).select(
        *SALES.keys, "source_name", "object_id", "location", "fetched_at", "record_no"
    )


def rerun_after_failure(spark, source_dir):
    """A daily load stopped after the sales load, then run again: the fact table."""
    wh, raw, manifest = _daily_warehouse(spark, source_dir, "rerun")
    return daily.rerun_after_failure(wh, raw, manifest, DEFAULT_RUN_ID, DEFAULT_RUN_TS, "load_sales")


def adopt_new_column(spark, source_dir, source="customers_csv", column="loyalty_tier", type_name="string"):
    """The source's dimension after a load that brings in a column which its files had all along."""
    wh, raw, manifest = _daily_warehouse(spark, source_dir, "adopt")
    entity, feeds = columns.adopt_column(wh, manifest, source, column, type_name)
    landing.refresh_landing(wh, raw, manifest, run_id=DEFAULT_RUN_ID, entities={**ENTITIES, entity.name: entity})
    loads.load_dimension(wh, entity, daily.staged(wh, entity, feeds), "2024-07-01 15:13:00", DEFAULT_RUN_ID, "latest")
    return wh.table(entity.target_table)


# -- identities and anomalies --------------------------------------------------
def link_user_identities(spark, source_dir):
    """Person groups of users sharing a normalized e-mail or phone."""
    return identity.link_user_identities(_t(spark, source_dir, "dim_users"), _staged(spark, source_dir, USERS))


def merge_linked_users(spark, source_dir):
    """One record for each person, after an upsert of the staged users, with the number of their sale lines."""
    wh = Warehouse.fresh(configure(spark), "persons")
    daily.register_targets(wh, source_dir.rstrip("/"))
    staged = _t(spark, source_dir, "stg_users")
    linked = identity.link_user_identities(wh.table("dim_users"), staged)
    loads.load_users(wh, staged, "2024-07-01 15:13:00", DEFAULT_RUN_ID, "latest")
    persons.merge_users(wh, linked)
    return wh.table(persons.PERSONS_TABLE)


def sales_anomaly_scores(spark, source_dir):
    """z-scores of staged lines against each product's stored history."""
    return anomaly.sales_anomaly_scores(
        _staged(spark, source_dir, SALES), _t(spark, source_dir, "dim_products"), _t(spark, source_dir, "fact_sales")
    )


def match_products(spark, source_dir):
    """Pairs of products under different ids whose names and brands say that they are the same."""
    return matching.matching_products(upsert_products_latest(spark, source_dir))


def recommend_products(spark, source_dir):
    """Ten products for each customer that they have not bought, now and as of four weeks ago."""
    return recommend.recommend_products(_t(spark, source_dir, "fact_sales"))


def find_purchase_sequences(spark, source_dir):
    """Orders of categories in which at least one customer in a hundred buys."""
    return sequences.purchase_sequences(_t(spark, source_dir, "fact_sales"), _t(spark, source_dir, "dim_products"))


# -- connectors ----------------------------------------------------------------
def embedded_database_url(name: str) -> str:
    """An in-memory Derby database, visible only to this JVM."""
    return f"jdbc:derby:memory:{name};create=true"


def jdbc_sink(spark, source_dir):
    """dim_products appended twice, then truncated and reloaded; read back."""
    url = embedded_database_url(f"sink_{uuid.uuid4().hex[:10]}")
    dim = _t(spark, source_dir, "dim_products")
    jdbc.write_table(dim, url, "DIM_PRODUCTS", "append")
    jdbc.write_table(dim, url, "DIM_PRODUCTS", "append")
    twice = jdbc.read_table(spark, url, "DIM_PRODUCTS").count()
    if twice != 2 * dim.count():
        raise AssertionError(f"two appends hold {twice} rows")
    jdbc.write_table(dim, url, "DIM_PRODUCTS", "reload")
    back = jdbc.read_table(spark, url, "DIM_PRODUCTS")
    return back.select(*[F.col(c.upper()).cast(t).alias(c) for c, t in dim.dtypes])
