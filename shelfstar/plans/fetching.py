"""Fetching: from the manifest to stored responses, ready to land.

Objects of a public bucket and REST endpoints are both read with one GET per URL.
Responses are stored before anything is parsed, so a refresh, or a run that is
started again under the same id, never asks for an answered URL again.  What failed can be
asked for again: all failures of a refresh together after a pause, so that a brief fault of
the network costs one pause and not one for each URL.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.plans import landing
from shelfstar.schemas import ENTITIES
from shelfstar.session import materialize
from shelfstar.sinks.warehouse import Warehouse
from shelfstar.sources import object_store, rest

RESPONSES_TABLE = "fetched_objects"
PAUSE_SECONDS = 60


def source_urls(
    manifest: DataFrame, locations: DataFrame, bucket: str, region: str = object_store.DEFAULT_REGION
) -> DataFrame:
    """source_name, location, url and request (the URL as it is sent) of each distinct
    location of an enabled source; ``locations`` has source_name and location."""
    sources = manifest.filter("enabled").select("source_name", "kind")
    is_object = F.col("kind") == landing.OBJECT
    key = F.col("location")

    def address(written):
        return F.when(is_object, object_store.public_url(written, bucket, region)).otherwise(key)

    return (
        locations.select("source_name", "location")
        .distinct()
        .join(sources, on="source_name")
        .select("source_name", "location", address(key).alias("url"), address(object_store.encoded_key(key)).alias("request"))
    )


def fetch_sources(
    wh: Warehouse,
    manifest: DataFrame,
    urls: DataFrame,
    transport,
    run_id: str,
    timeout: float = rest.TIMEOUT_SECONDS,
    retries: int = 0,
    pause: float = PAUSE_SECONDS,
) -> DataFrame:
    """Fetch ``urls`` (see :func:`source_urls`) source by source, objects first, then by
    run order; one row per source and location, in the form that landing reads.

    The rows are kept in the run's partition of ``fetched_objects``.  A URL without an
    answer has a NULL status and does not stop the others.

    With ``retries``, URLs without an answer or with a status outside 200-299 are requested
    up to that many times more, each time after ``pause`` seconds; ``requests`` counts the
    requests up to the last response.  Started again under its run id, a refresh asks for
    URLs without an answer and, with ``retries``, for those without a successful one.
    """
    stored = f"{wh.root}/_responses/{quote(run_id, safe='')}"
    start = uuid.uuid4().hex[:12]
    final = rest.succeeded if retries else rest.answered
    failed = ~F.col("http_status").between(200, 299) | F.col("http_status").isNull()
    sources = [s.source_name for s in landing.read_manifest(manifest) if s.enabled]
    asked, settled = urls, []
    for number in range(1, retries + 2):
        if number > 1:
            time.sleep(pause)
        responses = wh.staging_folder(f"responses-{number}")
        nothing = wh.spark.createDataFrame([], f"source_name string, {rest.RESPONSE_SCHEMA}")
        nothing.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz")).write.parquet(responses)
        for source in sources:
            of_source = asked.filter(F.col("source_name") == source).select(F.col("request").alias("url"))
            got = rest.fetch(of_source, transport, stored, timeout=timeout, attempt=f"{start}-{number}", final=final)
            got.select(F.lit(source).alias("source_name"), "*").write.mode("append").parquet(responses)
        round_of = wh.spark.read.parquet(responses).withColumn("requests", F.lit(number))
        asked = round_of.filter(failed).select("source_name", F.col("url").alias("request"))
        if number > retries or asked.isEmpty():
            settled.append(round_of)
            break
        settled.append(round_of.filter(~failed))
    rows = (
        reduce(DataFrame.unionByName, settled)
        .withColumnRenamed("url", "request")
        .join(urls, on=["source_name", "request"])
        .select(
            F.monotonically_increasing_id().alias("object_id"),
            "source_name",
            "location",
            "url",
            "fetched_at",
            "http_status",
            "body",
            "requests",
        )
    )
    wh.write_partition(RESPONSES_TABLE, rows, "run_id", run_id)
    return wh.table(RESPONSES_TABLE).filter(F.col("run_id") == run_id).drop("run_id")


def refresh_from_sources(
    wh: Warehouse,
    manifest: DataFrame,
    locations: DataFrame,
    transport,
    run_id: str,
    bucket: str,
    region: str = object_store.DEFAULT_REGION,
    entities=ENTITIES,
    retries: int = 0,
    pause: float = PAUSE_SECONDS,
) -> DataFrame:
    """Fetch every enabled source and land the last responses; what became of each location.

    ``retries`` and ``pause`` are those of :func:`fetch_sources`.
    """
    urls = materialize(source_urls(manifest, locations, bucket, region))
    fetched = fetch_sources(wh, manifest, urls, transport, run_id, retries=retries, pause=pause)
    report = landing.refresh_landing(wh, fetched, manifest, run_id=run_id, entities=entities).report
    outcome = report.select("object_id", "landing_table", "status", "reason", "rows")
    return (
        fetched.select("object_id", "source_name", "location", "url", "requests", "http_status")
        .join(outcome, on="object_id")
        .drop("object_id")
    )
