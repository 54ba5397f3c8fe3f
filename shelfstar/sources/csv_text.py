"""CSV bodies held in a string column, parsed with JVM-side regular expressions.

A body is split into records by a pattern that reads field by field.  A field
that begins with a double quote runs to its closing quote, so quoted commas,
doubled quotes and quoted line breaks stay inside it; a quote anywhere else, such
as an inch mark, is ordinary text.  A record ends at LF, CRLF or the end of the
body.  Each record
is then split into fields, each field unquoted, and the missing-value tokens
turned into NULL.  Everything happens per row inside Spark expressions, so a
body never leaves the executor that read it and no Python runs.

Malformed bodies are detected rather than guessed at: when the records do not
cover the whole body (an unclosed quote stops the record pattern), or a record
has more fields than the header, the body is marked unparseable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.functions.values import null_tokens

# Possessive quantifiers keep matching linear on long bodies.
QUOTED_TEXT = r'"((?:[^"]++|"")*+)"'
# The rest of a field on its line; a CR belongs to it unless an LF follows.
PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f'(?:{QUOTED_TEXT}{PLAIN_TEXT}|(?!"){PLAIN_TEXT})'
RECORD_PATTERN = rf"{_FIELD}(?:,{_FIELD})*+(?:\r\n|\n|\z)"
# A field, matched after the comma that precedes it (one is prepended to every record).
FIELD_PATTERN = f",({QUOTED_TEXT}[^,]*+|[^,]*+)"
LINE_END = r"\r?\n\z"
BYTE_ORDER_MARK = "^\ufeff"
QUOTED = rf"(?s)^{QUOTED_TEXT}(.*)\z"


def strip_bom(body: Column) -> Column:
    return F.regexp_replace(body, BYTE_ORDER_MARK, "")


def unquote(field: Column) -> Column:
    """The field's text: outer quotes removed and doubled quotes undoubled; text after the closing quote stays."""
    inner = F.regexp_replace(F.regexp_extract(field, QUOTED, 1), '""', '"')
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, QUOTED, 2))).otherwise(field)


def record_chunks(text: Column) -> Column:
    """Every match of the record pattern, line endings included."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def split_records(chunks: Column) -> Column:
    """Records as array<string>, line endings removed, blank lines dropped."""
    return F.filter(
        F.transform(chunks, lambda r: F.regexp_replace(r, LINE_END, "")),
        lambda r: r != F.lit(""),
    )


def covers_body(chunks: Column, text: Column) -> Column:
    """True when the record matches account for every character of the body."""
    covered = F.aggregate(chunks, F.lit(0).cast("bigint"), lambda acc, r: acc + F.length(r))
    return covered == F.length(text)


def split_fields(record: Column) -> Column:
    """A record's fields as array<string>, unquoted (tokens not yet nulled)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)


def with_parsed_csv(
    df: DataFrame,
    body: str = "body",
    prefix: str = "_csv",
    tokens=None,
    code_position: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``{prefix}_header`` (names as written, byte-order mark removed),
    ``{prefix}_records`` (data records, missing-value tokens as NULL) and
    ``{prefix}_ok`` (false for an unclosed quote or a record longer than the
    header) to ``df``.

    ``code_position`` finds, from the header, the place (from 1) of a column of codes
    in which ``NA`` is a value.

    Each step is its own column, so later steps refer to an earlier result by
    name instead of repeating its expression.
    """
    text, chunks, lines = f"{prefix}_text", f"{prefix}_chunks", f"{prefix}_lines"
    out = df.withColumn(text, strip_bom(F.col(body)))
    out = out.withColumn(chunks, record_chunks(F.col(text)))
    out = out.withColumn(lines, F.transform(split_records(F.col(chunks)), split_fields))
    header = F.coalesce(F.try_element_at(F.col(lines), F.lit(1)), F.array().cast("array<string>"))
    out = out.withColumn(f"{prefix}_header", header)
    data = F.slice(F.col(lines), 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    out = out.withColumn(f"{prefix}_data", data)
    too_long = F.exists(f"{prefix}_data", lambda r: F.size(r) > F.size(f"{prefix}_header"))
    out = out.withColumn(
        f"{prefix}_ok", covers_body(F.col(chunks), F.col(text)) & ~F.coalesce(too_long, F.lit(False))
    )

    def clean(v):
        return null_tokens(v) if tokens is None else null_tokens(v, tokens)

    codes = F.lit(0) if code_position is None else code_position(F.col(f"{prefix}_header"))
    out = out.withColumn(f"{prefix}_codes", codes)

    def value(v, place):
        return F.when((v == "NA") & (place + 1 == F.col(f"{prefix}_codes")), v).otherwise(clean(v))

    out = out.withColumn(
        f"{prefix}_records",
        F.transform(f"{prefix}_data", lambda r: F.transform(r, clean if code_position is None else value)),
    )
    return out.drop(text, chunks, lines, f"{prefix}_data", f"{prefix}_codes")


def field(record: Column, position: Column) -> Column:
    """The 1-based field of a record, NULL when the record is short or position is 0."""
    return F.when(position > 0, F.try_element_at(record, position))
