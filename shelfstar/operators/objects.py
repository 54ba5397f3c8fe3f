"""Reports over the fetched objects themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def refetched_objects(raw: DataFrame) -> DataFrame:
    """Locations fetched more than once: fetches, distinct bodies, fetch times
    and the distinct HTTP statuses.

    Bodies are compared through their SHA-256 digest, so only 64 characters
    per fetch are shuffled rather than whole payloads.
    """
    per_body = raw.groupBy("location", F.sha2("body", 256).alias("_digest")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("fetched_at").alias("_first"),
        F.max("fetched_at").alias("_last"),
        F.collect_set("http_status").alias("_statuses"),
    )
    return (
        per_body.groupBy("location")
        .agg(
            F.sum("_n").cast("bigint").alias("fetches"),
            F.count("_digest").cast("bigint").alias("distinct_bodies"),
            F.min("_first").cast("timestamp_ntz").alias("first_fetched_at"),
            F.max("_last").cast("timestamp_ntz").alias("last_fetched_at"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("_statuses")))).alias("statuses"),
        )
        .filter(F.col("fetches") > 1)
    )
