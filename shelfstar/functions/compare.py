"""Ordering and comparison helpers shared by merges and audits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_first(ts: str) -> Column:
    """Newest first, with an undated (NULL) row counting as newest."""
    return F.col(ts).desc_nulls_first()


def smallest_first(columns) -> list[Column]:
    """Ascending tie-break columns with NULLs last."""
    return [F.col(c).asc_nulls_last() for c in columns]


def differs(left: Column, right: Column) -> Column:
    """Values differ, a NULL equal to a NULL and different from any value."""
    return ~left.eqNullSafe(right)


def as_text(value: Column, type_name: str) -> Column:
    """A value as audit text: decimals with two places, integers in plain digits."""
    if type_name.startswith("decimal"):
        return value.cast("decimal(38,2)").cast("string")
    return value.cast("string")
