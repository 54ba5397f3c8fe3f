"""CSV header names rewritten into the landing naming form.

Spaces go, '-' counts as '_', and of several '_' in a row one stays.  Then a '_'
is put before each capital that begins a word: one before which anything stands
and after which a lower-case letter follows, or one right after a lower-case
letter or digit.  The result is lower-case.  An '_' that is there already does
not stand in for the new one, so 'First_Name' becomes 'first__name', which
matches no landing column.  Only ASCII letters begin words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_header(name: Column) -> Column:
    signs = F.split(F.translate(name, "- ", "_"), "")

    def written(sign: Column, place: Column) -> Column:
        before, after = F.get(signs, place - 1), F.get(signs, place + 1)
        inside = before.between("a", "z") | before.between("0", "9")
        begins_word = sign.between("A", "Z") & (place > 0) & (inside | after.between("a", "z"))
        return (
            F.when((sign == "_") & (before == "_"), "")
            .when(begins_word, F.concat(F.lit("_"), sign))
            .otherwise(sign)
        )

    return F.lower(F.array_join(F.transform(signs, written), ""))


def normalize_headers(names: Column) -> Column:
    """Apply :func:`normalize_header` to every element of an array column."""
    return F.transform(names, normalize_header)
