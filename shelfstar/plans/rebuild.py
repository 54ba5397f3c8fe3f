"""The targets rebuilt from the archive alone, after they were lost or damaged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.plans import history, loads, staging
from shelfstar.plans.archive import archive_name
from shelfstar.schemas import FACT_COLUMNS, PRODUCTS, SALES, USERS, Entity
from shelfstar.session import materialize
from shelfstar.sinks.warehouse import Warehouse


def _staged(wh: Warehouse, entity: Entity, feeds: Sequence[staging.Feed]) -> DataFrame:
    """The staged rows of all archived runs, with run_id and archived_at."""
    keep = (history.RUN, "archived_at")
    return staging.stage_entity(entity, lambda feed: wh.table(archive_name(feed.table)), feeds, keep)


def rebuild_from_archive(wh: Warehouse, feeds: Sequence[staging.Feed] = staging.FEEDS) -> None:
    """Replace both dimensions and the fact table by what all archived runs give, in the order of their ids.

    The result is that of one daily load for each run into empty targets, with repeated
    keys resolved to their newest row, but each archive is read for all runs at once.  Fact
    lines keep the run that brought them.  No target is replaced before all three are
    written; archives and landing tables are only read.  A second rebuild gives the same.
    """
    products = materialize(history.versions(_staged(wh, PRODUCTS, feeds), PRODUCTS, ("archived_at",)))
    users = history.versions(_staged(wh, USERS, feeds), USERS, ("archived_at",))
    lines = history.priced_lines(_staged(wh, SALES, feeds), history.price_history(products))
    fact = history.first_lines(lines).select(*FACT_COLUMNS, F.col(history.RUN).alias(loads.LOAD_PARTITION))
    wh.publish_all(
        {
            PRODUCTS.target_table: history.last_versions(products, PRODUCTS, F.col("archived_at")),
            USERS.target_table: history.last_versions(users, USERS, F.col("archived_at")),
            loads.BASE_TABLE: fact,
        }
    )
    # All lines are in the new base; those of earlier loads would stand there twice.
    wh.drop(loads.FACT_TABLE)
