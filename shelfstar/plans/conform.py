"""How a CSV file's columns meet its landing table's columns.

Headers are compared after normalization only (see
:mod:`shelfstar.functions.headers`).  A file column whose name is a landing
column is *kept*; any other is *skipped*; a landing column no header names is
*absent* and lands as NULL.  Files where two headers give the same landing
name, or where no header names a landing column, are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.functions.headers import normalize_headers
from shelfstar.functions.values import castable
from shelfstar.schemas import ENTITIES
from shelfstar.sources.csv_text import with_parsed_csv


def _landing_columns(entity: Column) -> Column:
    out = F.lit(None).cast("array<string>")
    for e in ENTITIES.values():
        out = F.when(entity == e.name, F.array(*[F.lit(c) for c in e.business_columns])).otherwise(out)
    return out


def _landing_types(entity: Column) -> Column:
    out = F.lit(None).cast("map<string,string>")
    for e in ENTITIES.values():
        pairs = []
        for c, t in e.columns:
            pairs += [F.lit(c), F.lit(t)]
        out = F.when(entity == e.name, F.create_map(*pairs)).otherwise(out)
    return out


def conformable(objects: DataFrame) -> DataFrame:
    """2xx CSV objects with their records, normalized names and landing columns.

    ``fits`` is false for colliding or non-overlapping headers, and nothing may be made of
    such an object.  It is a column to be asked inside an explode: a filter on parsed
    columns would parse each body again, once for every place where Spark puts it.
    """
    csv = objects.filter(F.col("http_status").between(200, 299) & (F.col("format") == "csv"))
    parsed = with_parsed_csv(
        csv.select("object_id", "landing_table", "entity", "body"), "body", "_p"
    ).select(
        "object_id",
        "landing_table",
        "entity",
        F.col("_p_records").alias("records"),
        normalize_headers(F.col("_p_header")).alias("norm"),
        _landing_columns(F.col("entity")).alias("landing"),
    )
    kept = F.filter("norm", lambda h: F.array_contains(F.col("landing"), h))
    return parsed.withColumn("fits", (F.size(kept) > 0) & (F.size(kept) == F.size(F.array_distinct(kept))))


def conform_to_table(objects: DataFrame) -> DataFrame:
    """One row per object and landing column: the header position feeding it."""
    objs = conformable(objects)
    return objs.select(
        "object_id", "landing_table", "norm", F.explode(F.when(F.col("fits"), F.col("landing"))).alias("column_name")
    ).select(
        "object_id",
        "landing_table",
        "column_name",
        F.nullif(F.array_position("norm", F.col("column_name")), F.lit(0)).cast("int").alias("position"),
    )


def schema_drift_report(objects: DataFrame) -> DataFrame:
    """Kept, skipped and absent names per object, with non-NULL value counts."""
    objs = conformable(objects)
    header_cols = objs.select(
        "object_id", "landing", "records", F.posexplode(F.when(F.col("fits"), F.col("norm"))).alias("_pos", "column_name")
    ).select(
        "object_id",
        "column_name",
        F.when(F.array_contains("landing", F.col("column_name")), "kept").otherwise("skipped").alias("status"),
        F.size(
            F.filter(
                "records",
                lambda r: F.try_element_at(r, (F.col("_pos") + 1).cast("int")).isNotNull(),
            )
        ).alias("_non_null"),
    )
    present = header_cols.groupBy("object_id", "column_name", "status").agg(
        F.sum("_non_null").cast("bigint").alias("non_null")
    )
    absent = objs.select(
        "object_id",
        F.explode(F.when(F.col("fits"), F.array_except("landing", "norm"))).alias("column_name"),
    ).select("object_id", "column_name", F.lit("absent").alias("status"), F.lit(0).cast("bigint").alias("non_null"))
    return present.unionByName(absent)


def coerce_types(objects: DataFrame) -> DataFrame:
    """Per object and kept, non-string column: values that fail to convert."""
    objs = conformable(objects).withColumn("_types", _landing_types(F.col("entity")))
    cols = objs.select(
        "object_id", "records", "_types", F.posexplode(F.when(F.col("fits"), F.col("norm"))).alias("_pos", "column_name")
    ).filter(F.array_contains(F.map_keys("_types"), F.col("column_name")))
    cols = cols.withColumn("target_type", F.element_at("_types", F.col("column_name")))
    values = F.transform("records", lambda r: F.try_element_at(r, (F.col("_pos") + 1).cast("int")))
    bad = F.lit(None).cast("array<string>")
    for type_name in sorted({t for e in ENTITIES.values() for _, t in e.columns} - {"string"}):
        failing = F.filter(values, lambda v: ~castable(v, type_name))
        bad = F.when(F.col("target_type") == type_name, failing).otherwise(bad)
    return (
        cols.withColumn("_bad", bad)
        .filter(F.size("_bad") > 0)
        .select(
            "object_id",
            "column_name",
            "target_type",
            F.size("_bad").cast("bigint").alias("bad_values"),
            F.array_min("_bad").alias("example"),
        )
    )
