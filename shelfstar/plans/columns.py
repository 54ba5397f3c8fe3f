"""Columns that sources send already, taken into the tables of their entity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from shelfstar.plans import landing, staging
from shelfstar.schemas import ENTITIES, Entity
from shelfstar.sinks.warehouse import Warehouse


def adopt_column(
    wh: Warehouse,
    manifest: DataFrame,
    source: str,
    column: str,
    type_name: str,
    feeds: Sequence[staging.Feed] = staging.FEEDS,
) -> tuple[Entity, list[staging.Feed]]:
    """Give the dimension that ``source`` feeds the column ``column``.

    Stored rows have NULL there until a load brings a value.  Landing tables and archives
    gain the column with the next run, and runs archived before stay readable.  Returns
    the entity and the feeds for this and later loads: a CSV file's column is found by
    its normalized header, a JSON record's by its name, and other sources stage NULL.
    """
    found = [s for s in landing.read_manifest(manifest) if s.source_name == source]
    if not found:
        raise LookupError(f"the manifest has no enabled source {source!r}")
    known = next((f.entity for f in feeds if f.table == found[0].landing_table), ENTITIES.get(found[0].entity))
    if known is None:
        raise LookupError(f"no feed stages the source {source!r}")
    if column in known.business_columns:
        raise ValueError(f"{known.name} have the column {column!r} already")
    entity = known.with_column(column, type_name)

    def fed(feed: staging.Feed) -> staging.Feed:
        if feed.entity.name != entity.name:
            return feed
        own = feed.records and feed.table == found[0].landing_table
        return replace(feed, entity=entity, fields={**feed.fields, column: f"$.{column}"} if own else feed.fields)

    wh.add_columns(entity.target_table, [(column, type_name)])
    return entity, [fed(f) for f in feeds]
