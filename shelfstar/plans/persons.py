"""The user records of one person merged into one, and their sale lines pointed at it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.operators.merge import lookup_join
from shelfstar.plans import loads
from shelfstar.schemas import USERS
from shelfstar.session import materialize
from shelfstar.sinks.warehouse import Warehouse

PERSONS_TABLE = "dim_persons"
MEMBERS_TABLE = "person_members"  # each user_id with its person_id


def merged_users(users: DataFrame, linked: DataFrame) -> DataFrame:
    """``(person_id, merged_ids, <attributes>)`` for the persons in ``linked`` (user_id, person_id).

    Each attribute is the latest that is known, whichever record has it; of equally late
    ones that of the smallest user_id counts.  Everything is one aggregation, so the
    records of a person with very many of them are merged in part before they are moved.
    """

    def latest(column: str):
        # NULL sorts lowest in a struct, and ~user_id falls as user_id grows.
        age = F.when(F.col(column).isNotNull(), F.struct("updated_at", F.bitwise_not("user_id")))
        return F.max_by(column, age).alias(column)

    return (
        linked.join(users, "user_id", "left")
        .groupBy("person_id")
        .agg(F.array_sort(F.collect_set("user_id")).alias("merged_ids"), *map(latest, USERS.attribute_columns))
    )


def merge_users(wh: Warehouse, linked: DataFrame) -> None:
    """Point sale lines at persons, and store the persons with the number of their lines.

    ``dim_users`` keeps the records as the sources deliver them, so that later loads
    still find their keys; ``person_members`` leads from each to its person.  Lines of
    unknown or missing customers stay as they are, and so do partitions of the fact
    table without a line to change.  A call that stopped can be repeated.
    """
    linked = materialize(linked)
    moved = linked.filter("user_id != person_id").select(F.col("user_id").alias("customer_id"), "person_id")

    def pointed(lines: DataFrame) -> DataFrame:
        found = lookup_join(lines, moved, "customer_id")
        return found.withColumn("customer_id", F.coalesce("person_id", "customer_id")).select(*lines.columns)

    def concerned(lines: DataFrame) -> DataFrame:
        return lines.join(moved, "customer_id", "left_semi")

    if wh.exists(loads.BASE_TABLE) and not concerned(wh.table(loads.BASE_TABLE)).isEmpty():
        wh.publish(loads.BASE_TABLE, pointed(wh.table(loads.BASE_TABLE)))
    if wh.exists(loads.FACT_TABLE):
        load = F.col(loads.LOAD_PARTITION)
        stored = wh.table(loads.FACT_TABLE)
        touched = [r[0] for r in concerned(stored).select(load).distinct().collect()]
        if touched:
            wh.write_partitions(loads.FACT_TABLE, pointed(stored.filter(load.isin(touched))), loads.LOAD_PARTITION)
    lines = loads.fact_table(wh).groupBy(F.col("customer_id").alias("person_id")).agg(F.count(F.lit(1)).alias("lines"))
    persons = merged_users(wh.table(USERS.target_table), linked).join(lines, "person_id", "left").fillna(0, ["lines"])
    wh.publish_all({MEMBERS_TABLE: linked, PERSONS_TABLE: persons})
