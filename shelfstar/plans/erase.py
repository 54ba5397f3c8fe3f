"""Customers' personal data taken out of every table that holds it, JSON documents included.

Sale lines stay, without their customer.  A table or archived run is replaced only if it
holds such a customer, and only after its new contents are written.  The folders that
tables pointed at before stay on storage until they are removed, as after every replacement.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.plans import loads, staging
from shelfstar.plans.archive import RUN_COLUMN, archive_name
from shelfstar.schemas import SALES, USERS, Entity
from shelfstar.sinks.warehouse import Warehouse
from shelfstar.sources.json_docs import exact_integer, records_at

# Where each entity holds the customer's id.
CUSTOMER_COLUMN = {USERS.name: "user_id", SALES.name: "customer_id"}
_FOUND = "_found"


def _marked(rows: DataFrame, entity: Entity, feed: staging.Feed | None, chosen: Callable[[Column], Column]) -> DataFrame:
    """``rows`` without the chosen customers, and in ``_found`` how many users or sale lines each row held of them.

    A user's own row stays here, with a count, until it is counted.
    """
    column = CUSTOMER_COLUMN[entity.name]
    if feed is None or not feed.records:
        hit = F.coalesce(chosen(F.col(column)), F.lit(False))
        rows = rows.withColumn(_FOUND, hit.cast("bigint"))
        return rows if entity is USERS else rows.withColumn(column, F.when(~hit, F.col(column)))
    path = feed.fields[column]

    def hit(record: Column) -> Column:
        return F.coalesce(chosen(exact_integer(record, path)), F.lit(False))

    def unlinked(record: Column) -> Column:
        fields = F.try_variant_get(record, "$", "map<string,variant>")
        name = path.removeprefix("$.")
        without = F.transform_values(fields, lambda key, value: F.when(key != name, value).otherwise(F.parse_json(F.lit("null"))))
        return F.when(hit(record), F.to_variant_object(without)).otherwise(record)

    document, found = F.col("raw_data"), F.lit(0)
    for place in reversed(feed.records):
        # The first place with an array of records counts, as in staging.
        records = records_at(F.col("raw_data"), place)
        left = F.filter(records, lambda r: ~hit(r)) if entity is USERS else F.transform(records, unlinked)
        found = F.when(records.isNotNull(), F.size(F.filter(records, hit))).otherwise(found)
        document = F.when(records.isNotNull(), _with_records(F.col("raw_data"), place, left)).otherwise(document)
    rows = rows.withColumn(_FOUND, found.cast("bigint"))
    return rows.withColumn("raw_data", F.when(F.col(_FOUND) > 0, document).otherwise(F.col("raw_data")))


def _with_records(document: Column, place: str, records: Column) -> Column:
    """The document with other records at ``place``, which is the whole of it or one of its fields."""
    if place == "$":
        return F.to_variant_object(records)
    fields = F.try_variant_get(document, "$", "map<string,variant>")
    name = place.removeprefix("$.")
    return F.to_variant_object(
        F.transform_values(fields, lambda key, value: F.when(key == name, F.to_variant_object(records)).otherwise(value))
    )


def _clean(marked: DataFrame, entity: Entity, feed: staging.Feed | None) -> DataFrame:
    whole_rows = entity is USERS and (feed is None or not feed.records)
    return (marked.filter(F.col(_FOUND) == 0) if whole_rows else marked).drop(_FOUND)


def _erase_from(
    wh: Warehouse, table: str, entity: Entity, feed: staging.Feed | None, chosen: Callable[[Column], Column], parts: str | None
) -> int:
    """Erase from one table, or from those of its partitions by ``parts`` that need it; how many were found."""
    if not wh.exists(table):
        return 0
    marked = _marked(wh.table(table), entity, feed, chosen)
    if parts is None:
        found = marked.agg(F.sum(_FOUND)).first()[0] or 0
        if found:
            wh.publish(table, _clean(marked, entity, feed))
        return found
    counts = marked.groupBy(parts).agg(F.sum(_FOUND).alias("n")).filter("n > 0").collect()
    for part, _ in counts:
        wh.write_partition(table, _clean(marked.filter(F.col(parts) == part), entity, feed).drop(parts), parts, part)
    return sum(n for _, n in counts)


def erase_customers(
    wh: Warehouse, chosen: Callable[[Column], Column], feeds: Sequence[staging.Feed] = staging.FEEDS
) -> DataFrame:
    """Erase the customers whose id is ``chosen``, such as ``lambda user_id: user_id.isin(ids)``.

    Their rows leave the user dimension and the landed user files, their records leave the
    documents that hold them, and sale lines and records lose their customer id; this also
    holds for every archived run.  Returns ``(table_name, erased_users, unlinked_lines)``; a
    second call finds nothing.
    """
    facts = _erase_from(wh, loads.BASE_TABLE, SALES, None, chosen, None)
    facts += _erase_from(wh, loads.FACT_TABLE, SALES, None, chosen, loads.LOAD_PARTITION)
    out = [(USERS.target_table, USERS, _erase_from(wh, USERS.target_table, USERS, None, chosen, None)), (loads.FACT_TABLE, SALES, facts)]
    for feed in feeds:
        if feed.entity.name in CUSTOMER_COLUMN:
            archived = archive_name(feed.table)
            out.append((feed.table, feed.entity, _erase_from(wh, feed.table, feed.entity, feed, chosen, None)))
            out.append((archived, feed.entity, _erase_from(wh, archived, feed.entity, feed, chosen, RUN_COLUMN)))
    return wh.spark.createDataFrame(
        [(table, n if entity is USERS else 0, n if entity is SALES else 0) for table, entity, n in out],
        "table_name string, erased_users bigint, unlinked_lines bigint",
    )
