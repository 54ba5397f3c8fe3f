"""Staging: landed documents and CSV rows to one staged row set per entity.

JSON documents are flattened with VARIANT access (``variant_get`` on paths, one
``posexplode`` of the records array), which stays inside the JVM.  Numbers and
numeric strings convert to the column type only when the value is exact;
strings are kept as given.  Staging stacks the sources of an entity with their
lineage (``source_system``, ``source_loaded_at``) and keeps every row:
deduplication and key checks belong to the loads.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.functions.values import DATE_TEXT
from shelfstar.schemas import PRODUCTS, SALES, USERS, Entity
from shelfstar.sources.json_docs import exact_decimal, exact_integer, records_at, text


def _integral_number(rec: Column, path: str) -> Column:
    """An integer only when the JSON value is a number with no fraction."""
    kind = F.schema_of_variant(F.try_variant_get(rec, path, "variant"))
    is_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_number, exact_integer(rec, path, "int"))


# Where a column's value is in a JSON record: a path, or an expression over the record.
JsonField = str | Callable[[Column], Column]

PRODUCT_FIELDS: dict[str, JsonField] = {
    "product_id": "$.id",
    "product_name": "$.title",
    "category": "$.category",
    "brand": "$.brand",
    "price": "$.price",
    "stock_quantity": "$.stock",
    "sku": "$.sku",
}
USER_FIELDS: dict[str, JsonField] = {
    "user_id": "$.id",
    "first_name": "$.firstName",
    "last_name": "$.lastName",
    "email": "$.email",
    "phone": "$.phone",
    "age": lambda rec: _integral_number(rec, "$.age"),
    "gender": "$.gender",
    "city": "$.address.city",
    "state": "$.address.state",
    "postal_code": "$.address.postalCode",
    "country": "$.address.country",
}
SALES_FIELDS: dict[str, JsonField] = {c: f"$.{c}" for c in SALES.business_columns}


def json_value(rec: Column, where: JsonField | None, type_name: str) -> Column:
    """A record's value as ``type_name``, NULL when it has none or does not convert exactly."""
    if where is None:
        return F.lit(None).cast(type_name)
    if callable(where):
        return where(rec)
    if type_name.startswith("decimal"):
        return exact_decimal(rec, where, type_name)
    if type_name in ("bigint", "int", "smallint", "tinyint"):
        return exact_integer(rec, where, type_name)
    if type_name == "date":
        return F.when(text(rec, where).rlike(DATE_TEXT), text(rec, where).try_cast("date"))
    return text(rec, where).cast(type_name)


def flatten(
    landed: DataFrame,
    entity: Entity,
    fields: Mapping[str, JsonField],
    records: Sequence[str] = ("$",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """One typed row per record of landed documents, with the columns ``keep`` of its document.

    ``records`` are the paths at which a document may hold its array of records,
    the first that does counts; a document without one gives no rows.
    """
    found = F.coalesce(*[records_at(F.col("raw_data"), path) for path in records])
    rows = landed.select("object_id", "loaded_at", *keep, F.posexplode(found).alias("record_no", "_rec"))
    return rows.select(
        "object_id",
        F.col("record_no").cast("int").alias("record_no"),
        *[json_value(F.col("_rec"), fields.get(c), t).alias(c) for c, t in entity.columns],
        "loaded_at",
        *keep,
    )


def flatten_products(landed: DataFrame) -> DataFrame:
    """Product records of envelopes ({"products": [...]}) or bare arrays."""
    return flatten(landed, PRODUCTS, PRODUCT_FIELDS, ("$.products", "$"))


def flatten_users(landed: DataFrame) -> DataFrame:
    """User records of pages ({"users": [...]}), nested address lifted to columns."""
    return flatten(landed, USERS, USER_FIELDS, ("$.users",))


def flatten_sales(landed: DataFrame) -> DataFrame:
    """Sale lines of bare-array documents; any other document gives none."""
    return flatten(landed, SALES, SALES_FIELDS)


@dataclass(frozen=True)
class Feed:
    """How one landing table feeds the staged rows of an entity.

    ``records`` holds the paths to the records of a table of JSON documents and is
    empty for a table of CSV rows.  ``fields`` says where each column comes from: in
    JSON its place in a record (a column without one is NULL), in CSV the landing
    column (by default the one of the same name).
    """

    table: str
    entity: Entity
    source_system: str
    fields: Mapping[str, JsonField] = field(default_factory=dict)
    records: tuple[str, ...] = ()


FEEDS = (
    Feed("lnd_products_csv", PRODUCTS, "csv"),
    Feed("lnd_products_json", PRODUCTS, "json", PRODUCT_FIELDS, ("$.products", "$")),
    Feed("lnd_products_api", PRODUCTS, "api", PRODUCT_FIELDS, ("$.products", "$")),
    Feed("lnd_customers_csv", USERS, "csv"),
    Feed("lnd_users_api", USERS, "api", USER_FIELDS, ("$.users",)),
    Feed("lnd_sales_csv", SALES, "csv"),
    Feed("lnd_sales_json", SALES, "json", SALES_FIELDS, ("$",)),
)


def staged_feed(landed: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """A landing table's rows as business columns plus source_system, source_loaded_at and ``keep``.

    ``keep`` names further landing columns; ``object_id`` and ``record_no`` say which record a row is.
    """
    entity, names = feed.entity, feed.fields
    if feed.records:
        of_document = [c for c in keep if c not in ("object_id", "record_no")]
        landed, names = flatten(landed, entity, feed.fields, feed.records, of_document), {}
    return landed.select(
        *[F.col(names.get(c, c)).cast(t).alias(c) for c, t in entity.columns],
        F.lit(feed.source_system).alias("source_system"),
        F.col("loaded_at").cast("timestamp_ntz").alias("source_loaded_at"),
        *keep,
    )


def feeds_of(entity: Entity, feeds: Sequence[Feed] = FEEDS) -> list[Feed]:
    return [f for f in feeds if f.entity.name == entity.name]


def stage_entity(
    entity: Entity, landed: Callable[[Feed], DataFrame], feeds: Sequence[Feed] = FEEDS, keep: Sequence[str] = ()
) -> DataFrame:
    """The rows of all feeds of ``entity``, stacked; ``landed`` gives a feed's landing table."""
    return reduce(DataFrame.unionByName, [staged_feed(landed(f), f, keep) for f in feeds_of(entity, feeds)])
