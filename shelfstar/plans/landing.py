"""Landing: fetched objects to typed landing tables, with a reason for every
object that is refused.

The manifest says which sources exist, how each is fetched (``object`` for a
bucket key, ``endpoint`` for a REST URL) and which landing table it feeds.
Every fetched object of an enabled source is classified once:

* ``http``    the fetch did not return 2xx;
* ``format``  an object whose key ends neither in ``.csv`` nor ``.json``
  (case-sensitive; endpoints are always JSON);
* ``parse``   a JSON body that is not exactly one value, or a CSV body with an
  unclosed quote or a record longer than its header;
* ``columns`` no CSV header names a landing column, or two name the same one;
* ``cast``    a CSV value that does not convert to its landing column's type;

otherwise it lands whole: one row per JSON document, one row per CSV record.
An object's rows land all or none.  Classification is a per-row projection
(no shuffle); a refresh writes it once and derives every table from that copy.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfstar.functions.headers import normalize_headers
from shelfstar.functions.values import strict_cast
from shelfstar.schemas import ENTITIES, Entity
from shelfstar.sinks.warehouse import Warehouse
from shelfstar.sources.csv_text import field, with_parsed_csv
from shelfstar.sources.json_docs import json_type, parse_document

OBJECT = "object"
ENDPOINT = "endpoint"
EXCERPT_CHARS = 200


class MixedFormats(ValueError):
    """Sources of one landing table come in formats that land differently."""


@dataclass(frozen=True)
class Source:
    source_name: str
    kind: str
    location: str
    landing_table: str
    entity: str
    run_order: int
    enabled: bool


def read_manifest(manifest: DataFrame) -> list[Source]:
    """The sources, objects first, then by run order.  The manifest is the run's configuration, one row per source."""
    return sorted(
        (
            Source(
                r["source_name"],
                r["kind"],
                r["location"],
                r["landing_table"].lower(),
                r["entity"],
                int(r["run_order"]),
                bool(r["enabled"]),
            )
            for r in manifest.collect()
        ),
        key=lambda s: (s.kind != OBJECT, s.run_order),
    )


def landing_tables(sources: list[Source], kinds=(OBJECT, ENDPOINT)) -> list[tuple[str, str, str]]:
    """(table, layout, entity) of every enabled source's table, in order of first
    appearance (objects first, then by run order).  ``layout`` is 'csv' or
    'json'; a table whose sources name no supported format keeps the CSV
    layout of its entity, so it is still refreshed (to no rows).  A table cannot
    hold both layouts: sources of both formats raise :class:`MixedFormats`."""
    out: dict[str, tuple[str, str | None, str]] = {}
    for s in sources:
        if not s.enabled or s.kind not in kinds:
            continue
        if s.kind == ENDPOINT or s.location.endswith(".json"):
            layout = "json"
        elif s.location.endswith(".csv"):
            layout = "csv"
        else:
            layout = None
        known = out.get(s.landing_table, (None, None, None))[1]
        if known and layout and known != layout:
            raise MixedFormats(f"{s.landing_table} is fed by CSV and JSON sources, {s.source_name} among them")
        if known is None:
            out[s.landing_table] = (s.landing_table, layout, s.entity)
    return [(t, layout or "csv", e) for t, layout, e in out.values()]


def fetched_objects(raw: DataFrame, manifest: DataFrame, kinds=(OBJECT, ENDPOINT)) -> DataFrame:
    """Fetched objects of enabled sources of the given kinds, with their source's
    kind, entity and lower-cased landing table."""
    sources = (
        manifest.filter(F.col("enabled") & F.col("kind").isin(*kinds))
        .select(
            "source_name",
            "kind",
            "entity",
            F.lower("landing_table").alias("landing_table"),
            "run_order",
        )
    )
    return raw.join(sources, on="source_name", how="inner")


def object_format(kind: Column, location: Column) -> Column:
    return (
        F.when(kind == ENDPOINT, "json")
        .when(location.endswith(".csv"), "csv")
        .when(location.endswith(".json"), "json")
    )


def _country_position(header: Column) -> Column:
    """The country's place in a CSV header; its code for Namibia is NA, which elsewhere means no value."""
    return F.array_position(normalize_headers(header), F.lit("country"))


def _conform(df: DataFrame, entity: Entity) -> DataFrame:
    """Header positions, cast check and typed records for one entity's CSV files.

    Adds ``csv_<entity>`` (typed records), ``_no_match_<entity>``,
    ``_collision_<entity>`` and ``_cast_bad_<entity>``; all are NULL for rows
    of other entities.
    """
    e = entity.name
    is_entity = F.col("entity") == e
    landing_names = F.filter("_norm", lambda h: h.isin(*entity.business_columns))
    out = df.withColumn(f"_landing_{e}", F.when(is_entity, landing_names))
    for c in entity.business_columns:
        out = out.withColumn(
            f"_pos_{e}_{c}", F.when(is_entity, F.array_position("_norm", F.lit(c)).cast("int"))
        )

    def value(record, c):
        return field(record, F.col(f"_pos_{e}_{c}"))

    def bad(record):
        flag = F.lit(False)
        for c, t in entity.columns:
            if t != "string":
                v = value(record, c)
                flag = flag | (v.isNotNull() & strict_cast(v, t).isNull())
        return flag

    typed = F.transform(
        "_csv_records",
        lambda r, i: F.struct(
            (i + 1).cast("bigint").alias("record_no"),
            *[strict_cast(value(r, c), t).alias(c) for c, t in entity.columns],
        ),
    )
    landing = F.col(f"_landing_{e}")
    out = (
        out.withColumn(f"csv_{e}", F.when(is_entity, typed))
        .withColumn(f"_no_match_{e}", F.size(landing) == 0)
        .withColumn(f"_collision_{e}", F.size(landing) != F.size(F.array_distinct(landing)))
        .withColumn(f"_cast_bad_{e}", F.when(is_entity, F.exists("_csv_records", bad)))
    )
    return out.drop(f"_landing_{e}", *[f"_pos_{e}_{c}" for c in entity.business_columns])


def classify(objects: DataFrame, entities: Mapping[str, Entity] = ENTITIES) -> DataFrame:
    """Add format, status, reason, rows and the parsed payload to every object.

    CSV files are read by the columns of their entity in ``entities``.  ``doc`` holds a JSON document, ``csv_<entity>`` the typed CSV records.
    Repeated keys in a JSON object keep their last value, which needs the
    session setting ``spark.sql.variant.allowDuplicateKeys``; it is switched on
    here.
    """
    objects.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fmt = object_format(F.col("kind"), F.col("location"))
    http_ok = F.coalesce(F.col("http_status").between(200, 299), F.lit(False))
    staged = objects.withColumn("format", fmt).withColumn("_http_ok", http_ok)
    staged = staged.withColumn(
        "doc", F.when(F.col("_http_ok") & (F.col("format") == "json"), parse_document(F.col("body")))
    ).withColumn("_csv_body", F.when(F.col("_http_ok") & (F.col("format") == "csv"), F.col("body")))
    staged = with_parsed_csv(staged, "_csv_body", "_csv", code_position=_country_position)
    staged = staged.withColumn("_norm", normalize_headers(F.col("_csv_header")))
    no_match, collision, cast_bad = F.lit(False), F.lit(False), F.lit(False)
    for entity in entities.values():
        staged = _conform(staged, entity)
        e = entity.name
        is_entity = F.col("entity") == e
        no_match = F.when(is_entity, F.col(f"_no_match_{e}")).otherwise(no_match)
        collision = F.when(is_entity, F.col(f"_collision_{e}")).otherwise(collision)
        cast_bad = F.when(is_entity, F.col(f"_cast_bad_{e}")).otherwise(cast_bad)
    is_csv = F.col("format") == "csv"
    parse_bad = F.when(is_csv, ~F.col("_csv_ok")).otherwise(F.col("doc").isNull())
    reason = (
        F.when(~F.col("_http_ok"), "http")
        .when(F.col("format").isNull(), "format")
        .when(parse_bad, "parse")
        .when(is_csv & (no_match | collision), "columns")
        .when(is_csv & cast_bad, "cast")
    )
    staged = staged.withColumn("reason", reason)
    rows = F.when(is_csv, F.size("_csv_records")).otherwise(F.lit(1))
    scratch = [c for c in staged.columns if c.startswith("_")]
    return (
        staged.withColumn("status", F.when(F.col("reason").isNull(), "landed").otherwise("rejected"))
        .withColumn("rows", F.when(F.col("reason").isNull(), rows).otherwise(0).cast("bigint"))
        .withColumn("json_type", F.when(F.col("doc").isNotNull(), json_type(F.col("body"))))
        .drop(*scratch)
    )


REPORT_COLUMNS = ["object_id", "source_name", "landing_table", "format", "status", "reason", "rows"]


def extract_report(classified: DataFrame) -> DataFrame:
    return classified.select(*REPORT_COLUMNS)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejected objects with reason and the first characters of the body."""
    return classified.filter(F.col("status") == "rejected").select(
        "object_id",
        "source_name",
        "location",
        "fetched_at",
        "http_status",
        "reason",
        F.substring("body", 1, EXCERPT_CHARS).alias("excerpt"),
    )


def csv_landing_rows(classified: DataFrame, entity: Entity, table: str | None = None) -> DataFrame:
    """Typed landing rows of the landed CSV objects of one entity (and table)."""
    landed = classified.filter(
        (F.col("status") == "landed") & (F.col("format") == "csv") & (F.col("entity") == entity.name)
    )
    if table is not None:
        landed = landed.filter(F.col("landing_table") == table)
    return landed.select(
        "object_id", "location", "fetched_at", F.explode(f"csv_{entity.name}").alias("_r")
    ).select(
        "object_id",
        "_r.record_no",
        *[F.col(f"_r.{c}").alias(c) for c in entity.business_columns],
        F.col("location").alias("source_uri"),
        F.col("fetched_at").cast("timestamp_ntz").alias("loaded_at"),
    )


def json_landing_rows(classified: DataFrame, table: str | None = None) -> DataFrame:
    """One raw row per landed JSON document (arrays are not split)."""
    landed = classified.filter((F.col("status") == "landed") & (F.col("format") == "json"))
    if table is not None:
        landed = landed.filter(F.col("landing_table") == table)
    return landed.select(
        "object_id",
        "landing_table",
        F.col("location").alias("source_uri"),
        F.col("fetched_at").cast("timestamp_ntz").alias("loaded_at"),
        F.col("doc").alias("raw_data"),
    )


def landing_rows(
    classified: DataFrame, table: str, layout: str, entity: str, entities: Mapping[str, Entity] = ENTITIES
) -> DataFrame:
    if layout == "json":
        return json_landing_rows(classified, table).drop("landing_table")
    return csv_landing_rows(classified, entities[entity], table)


@dataclass
class RefreshResult:
    report: DataFrame
    table_rows: dict[str, int]


def refresh_landing(
    wh: Warehouse,
    raw: DataFrame,
    manifest: DataFrame,
    kinds=(OBJECT, ENDPOINT),
    run_id: str = "refresh",
    entities: Mapping[str, Entity] = ENTITIES,
) -> RefreshResult:
    """Refresh the landing tables fed by sources of ``kinds``.

    Sources whose keys name no supported format are recorded first, in
    ``refused_sources``.  The classified objects are written once (so bodies
    are parsed once and a lost executor recomputes nothing upstream); the
    report and quarantine follow, then each landing table is replaced by its new rows, objects
    before endpoints and in run order.  Tables of other kinds are untouched.
    Row counts are observed during each table's write.
    """
    tables = landing_tables(read_manifest(manifest), kinds)
    unknown = {e for _, layout, e in tables if layout == "csv"} - set(entities)
    if unknown:
        raise ValueError(f"CSV sources of entities without columns: {sorted(unknown)}")
    # Sources whose keys name no supported format are refused (and recorded)
    # before any landing table is written.
    wh.publish("refused_sources", reject_unknown_formats(raw, manifest))
    classified_path = wh.staging_folder(f"classified-{run_id}")
    # Downstream needs only the parsed payload and the excerpt of each body.
    classified_rows = classify(fetched_objects(raw, manifest, kinds), entities).withColumn(
        "body", F.substring("body", 1, EXCERPT_CHARS)
    )
    classified_rows.write.parquet(classified_path)
    classified = wh.spark.read.parquet(classified_path)
    wh.publish("extract_report", extract_report(classified))
    wh.write_partition("quarantine_objects", quarantine_rows(classified), "run_id", run_id)
    counts: dict[str, int] = {}
    for table, layout, entity in tables:
        observation = Observation()
        rows = landing_rows(classified, table, layout, entity, entities).observe(
            observation, F.count(F.lit(1)).alias("rows")
        )
        wh.publish(table, rows)
        counts[table] = int(observation.get.get("rows", 0))
    return RefreshResult(wh.table("extract_report"), counts)


def load_row_counts(wh: Warehouse, result: RefreshResult) -> DataFrame:
    """Objects landed and rejected, and rows written, per refreshed landing table."""
    observed = wh.spark.createDataFrame(
        [(t, n) for t, n in result.table_rows.items()], "landing_table string, rows bigint"
    )
    per_table = result.report.groupBy("landing_table").agg(
        F.count_if(F.col("status") == "landed").cast("bigint").alias("objects"),
        F.count_if(F.col("status") == "rejected").cast("bigint").alias("rejected"),
    )
    return observed.join(per_table, on="landing_table", how="left").select(
        "landing_table",
        F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        "rows",
    )


def reject_unknown_formats(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Enabled object sources whose key or fetched keys name no supported format."""
    def supported(c: Column) -> Column:
        return c.endswith(".csv") | c.endswith(".json")

    sources = manifest.filter(F.col("enabled") & (F.col("kind") == OBJECT)).select(
        "source_name", "location"
    )
    bad_objects = (
        raw.filter(~supported(F.col("location")))
        .groupBy("source_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("bad_objects"))
    )
    return (
        bad_objects.join(sources, on="source_name", how="right")
        .withColumn("bad_objects", F.coalesce("bad_objects", F.lit(0)).cast("bigint"))
        .filter(~supported(F.col("location")) | (F.col("bad_objects") > 0))
        .select("source_name", "location", "bad_objects")
    )



def table_sources(wh: Warehouse, report: DataFrame, tables: list[str]) -> DataFrame:
    """Per refreshed landing table: distinct sources that landed rows in it, and
    its row count after the refresh."""
    landed = (
        report.filter((F.col("status") == "landed") & (F.col("rows") > 0))
        .groupBy("landing_table")
        .agg(F.count_distinct("source_name").cast("bigint").alias("sources"))
    )
    counts = wh.spark.createDataFrame(
        [(t, wh.table(t).count()) for t in tables], "landing_table string, rows bigint"
    )
    return counts.join(landed, on="landing_table", how="left").select(
        "landing_table", F.coalesce("sources", F.lit(0)).cast("bigint").alias("sources"), "rows"
    )
