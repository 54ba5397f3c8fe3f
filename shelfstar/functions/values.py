"""Text values from files: missing-value tokens and strict casts.

Everything here builds JVM-side Column expressions, so it runs inside
whole-stage code generation and inside higher-order functions over arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that mean "no value" in a CSV file (the usual defaults of CSV
# readers), compared case-sensitively.  "NA" is among them; columns of country codes are exempt
# from it when files are landed.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def null_tokens(value: Column, tokens=MISSING_VALUE_TOKENS) -> Column:
    """NULL when the text equals one of the missing-value tokens."""
    return F.when(~value.isin(*tokens), value)


def strict_cast(value: Column, type_name: str) -> Column:
    """Cast text to ``type_name`` only when it has the exact expected form.

    Integers are an optional sign and digits within range; decimals allow at
    most two fraction digits and no currency or grouping signs; dates are
    ``yyyy-mm-dd`` and must exist.  Anything else (and NULL) gives NULL.
    """
    if type_name in ("bigint", "int", "smallint", "tinyint"):
        return F.when(value.rlike(INTEGER_TEXT), value.try_cast(type_name))
    if type_name.startswith("decimal"):
        return F.when(value.rlike(DECIMAL_TEXT), value.try_cast(type_name))
    if type_name == "date":
        return F.when(value.rlike(DATE_TEXT), value.try_cast("date"))
    if type_name == "string":
        return value
    raise ValueError(f"unsupported landing type {type_name}")


def castable(value: Column, type_name: str) -> Column:
    """True when the value is NULL or converts under :func:`strict_cast`."""
    if type_name == "string":
        return F.lit(True)
    return value.isNull() | strict_cast(value, type_name).isNotNull()
