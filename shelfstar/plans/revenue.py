"""A revenue report by day and category that each run brings up to date from what it changed.

Stored are, with a partition for each run: the sums of its new and corrected lines per day
and product, the products that it moved to another category, and what both change in the
report.  The report is the sum of these changes.  A run counts its own lines and the earlier
sums of moved products, never the fact table as a whole.

Run ids sort in the order of the runs.  All that a run stores follows from the partitions of
earlier runs and from the tables as they stand, so the newest run can be repeated, also after
a stop: it replaces its partitions and counts nothing twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.operators.reports import REVENUE
from shelfstar.plans import loads
from shelfstar.schemas import PRODUCTS, SALES
from shelfstar.sinks.warehouse import Warehouse

RUN = "run_id"
START = "0"  # sorts before every date
SUMS_TABLE = "revenue_sums"
MOVES_TABLE = "revenue_moved_products"
CHANGES_TABLE = "revenue_changes"

# ``quantities`` counts the lines that have a quantity, so that a sum without values can be told from 0.
MEASURES = {"lines": "bigint", "quantities": "bigint", "quantity": "bigint", "revenue": REVENUE, "missing_total": "bigint"}


def _measured(lines: DataFrame) -> DataFrame:
    """One row of measures for each fact line."""
    return lines.select(
        "sale_date",
        "product_id",
        F.lit(1).alias("lines"),
        F.col("quantity").isNotNull().cast("int").alias("quantities"),
        F.coalesce("quantity", F.lit(0)).alias("quantity"),
        F.coalesce("total_amount", F.lit(0)).cast(REVENUE).alias("revenue"),
        F.col("total_amount").isNull().cast("int").alias("missing_total"),
    )


def _negated(rows: DataFrame) -> DataFrame:
    return rows.withColumns({m: -F.col(m) for m in MEASURES})


def _summed(rows: DataFrame, *groups: str) -> DataFrame:
    """Measures summed by ``groups``, without groups in which nothing is left."""
    sums = rows.groupBy(*groups).agg(*[F.sum(m).cast(t).alias(m) for m, t in MEASURES.items()])
    return sums.filter(" or ".join(f"{m} <> 0" for m in MEASURES))


def _changed_lines(wh: Warehouse, run_id: str) -> DataFrame:
    """Measures of the lines that the run added, and of those it corrected less their old versions."""
    fact = loads.facts_by_load(wh)
    added = F.col(loads.LOAD_PARTITION) == run_id
    rows = _measured(fact.filter(added))
    if wh.exists(loads.HISTORY_TABLE):
        keys = list(SALES.keys)
        # A line that the run itself had added is counted above as it reads now.
        own = fact.filter(added).select(*keys)
        old = wh.table(loads.HISTORY_TABLE).filter(F.col(RUN) == run_id).join(own, keys, "left_anti")
        new = fact.join(old.select(*keys), keys, "left_semi")
        rows = rows.unionByName(_measured(new)).unionByName(_negated(_measured(old)))
    return rows


def _moved_products(wh: Warehouse, run_id: str, counted_upto: str | None) -> DataFrame:
    """``(product_id, category, was)`` for products that now have another category than they were counted under.

    While upserts are kept beside the dimension, only those after run ``counted_upto`` are looked at.
    """
    few = counted_upto is not None and wh.exists(loads.upserts_table(PRODUCTS))
    products = loads.upserts_after(wh, PRODUCTS, counted_upto) if few else loads.dimension(wh, PRODUCTS)
    now = products.select("product_id", "category")
    if wh.exists(MOVES_TABLE):
        earlier = wh.table(MOVES_TABLE).filter(F.col(RUN) < run_id)
        if few:
            earlier = earlier.join(now.select("product_id"), "product_id", "left_semi")
        counted = earlier.groupBy("product_id").agg(F.max_by("category", RUN).alias("was"))
    else:
        counted = now.limit(0).withColumnRenamed("category", "was")
    return now.join(counted, "product_id", "full").filter(~F.col("category").eqNullSafe(F.col("was")))


def _moved(sums: DataFrame, moves: DataFrame) -> DataFrame:
    """What ``moves`` of their products change in ``sums`` by category: they join the new one and leave the old."""
    sides = F.array(F.struct("category", F.lit(1).alias("sign")), F.struct(F.col("was").alias("category"), F.lit(-1).alias("sign")))
    rows = sums.join(moves.select("product_id", sides.alias("_sides")), "product_id")
    rows = rows.select("sale_date", *MEASURES, F.inline("_sides"))
    return rows.select("sale_date", "category", *[(F.col(m) * F.col("sign")).cast(t).alias(m) for m, t in MEASURES.items()])


def _record(wh: Warehouse, run_id: str, lines: DataFrame, counted_upto: str | None = None) -> None:
    with ThreadPoolExecutor(2) as both:
        writes = [
            both.submit(wh.write_partition, SUMS_TABLE, _summed(lines, "sale_date", "product_id"), RUN, run_id),
            both.submit(wh.write_partition, MOVES_TABLE, _moved_products(wh, run_id, counted_upto), RUN, run_id),
        ]
    for write in writes:
        write.result()
    sums, moves, run = wh.table(SUMS_TABLE), wh.table(MOVES_TABLE), F.col(RUN)
    # Every product starts without a category.  So new lines follow all its moves, and earlier ones that of this run.
    new = sums.filter(run == run_id)
    unmoved = new.select("sale_date", F.lit(None).cast("string").alias("category"), *MEASURES)
    changes = unmoved.unionByName(_moved(new, moves.filter(run <= run_id)))
    changes = changes.unionByName(_moved(sums.filter(run < run_id), moves.filter(run == run_id)))
    wh.write_partition(CHANGES_TABLE, _summed(changes, "sale_date", "category"), RUN, run_id)


def start_report(wh: Warehouse) -> None:
    """Count all stored fact lines, unless the report has been started."""
    if not wh.exists(CHANGES_TABLE):
        _record(wh, START, _measured(loads.fact_table(wh)))


def update_report(wh: Warehouse, run_id: str) -> None:
    """Bring the report up to date after run ``run_id`` has loaded products and sales, or corrected stored lines.

    Raises ValueError if a later run is counted already.
    """
    counted = [START, *wh.partitions(CHANGES_TABLE)]
    if run_id < max(counted):
        raise ValueError(f"run {run_id!r} comes before {max(counted)!r}, which the report counts already")
    _record(wh, run_id, _changed_lines(wh, run_id), max(run for run in counted if run < run_id))


def stored_report(wh: Warehouse) -> DataFrame:
    """The report as of the newest counted run, with the columns of ``daily_revenue_by_category``."""
    sums = _summed(wh.table(CHANGES_TABLE), "sale_date", "category").filter("lines > 0")
    return sums.select(
        "sale_date",
        "category",
        "lines",
        F.when(F.col("quantities") > 0, F.col("quantity")).alias("quantity"),
        F.when(F.col("lines") > F.col("missing_total"), F.col("revenue")).alias("revenue"),
        "missing_total",
    )
