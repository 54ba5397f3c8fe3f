"""JSON bodies held in a string column, parsed into VARIANT values.

A body must be exactly one JSON value.  ``try_parse_json`` stops after the
first value and ignores what follows, so a second check puts the body into an
array before a mark of its own and looks for the mark in second place: two
documents, any trailing text, truncation and empty bodies all fail it.  Repeated object keys keep their last
value (``spark.sql.variant.allowDuplicateKeys``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_single_value(body: Column) -> Column:
    mark = F.concat(F.lit("end "), F.xxhash64(body))
    marked = F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]'))
    return F.coalesce(F.get_json_object(marked, "$[1]") == mark, F.lit(False))


def parse_document(body: Column) -> Column:
    """The body as VARIANT, or NULL unless it is exactly one JSON value."""
    return F.when(is_single_value(body), F.try_parse_json(body))


def json_type(body: Column) -> Column:
    """Top-level type of a valid document, read from its first character."""
    first = F.regexp_extract(body, r"^\s*(.)", 1)
    return (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )


def _number(value: Column, path: str) -> Column:
    """A number or numeric string at ``path``; true and false are neither."""
    kind = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(kind != "BOOLEAN", F.try_variant_get(value, path, "decimal(38,18)"))


def exact_decimal(value: Column, path: str, type_name: str = "decimal(18,2)") -> Column:
    """A number or numeric string at ``path``, only when it converts exactly."""
    wide = _number(value, path)
    narrow = wide.try_cast(type_name)
    return F.when(wide == narrow, narrow)


def exact_integer(value: Column, path: str, type_name: str = "bigint") -> Column:
    """An integral number or numeric string at ``path``, else NULL."""
    wide = _number(value, path)
    return F.when(wide == F.floor(wide), wide.try_cast(type_name))


def text(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "string")


def records_at(doc: Column, path: str) -> Column:
    """The array at ``path`` as array<variant>, or NULL."""
    return F.try_variant_get(doc, path, "array<variant>")
