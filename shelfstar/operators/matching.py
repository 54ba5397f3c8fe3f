"""Products delivered under different ids that are probably the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.session import materialize

# Two products match if they share at least this part of their words: 3 of 5.
SHARED, OF = 3, 5


def product_words(products: DataFrame) -> DataFrame:
    """``(product_id, codes, words)``: the distinct words of name and brand, those with a digit apart.

    Words are lower-cased runs of letters and decimal digits.  Products without any are left out.
    """
    text = F.lower(F.concat_ws(" ", "product_name", "brand"))
    words = F.array_sort(F.array_distinct(F.filter(F.split(text, r"[^\p{L}\p{Nd}]+"), lambda w: w != "")))
    rows = products.select("product_id", words.alias("_all")).filter(F.size("_all") > 0)
    return rows.select(
        "product_id",
        F.filter("_all", lambda w: w.rlike(r"\p{Nd}")).alias("codes"),
        F.filter("_all", lambda w: ~w.rlike(r"\p{Nd}")).alias("words"),
    )


def _rarest_first(sets: DataFrame) -> DataFrame:
    """``sets`` with their words ordered by how many sets hold them, ties by the word."""
    each = sets.select("set_id", F.explode("words").alias("word"))
    counts = each.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ordered = each.join(counts, "word").groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("_w"))
    words = F.coalesce(F.col("_w.word"), F.array().cast("array<string>"))
    return sets.drop("words").join(ordered, "set_id", "left").select("set_id", "codes", words.alias("words"))


def similar_sets(sets: DataFrame) -> DataFrame:
    """``(set_a, set_b, similarity)`` for different word sets with equal codes that match, ``set_a < set_b``.

    Sets meet at a word that both have among their rarest.  A set of w words and c codes
    shares at least ``(3w - 2c) / 5`` words with whatever it matches, so all but that many
    less one are looked up.  If that can be none, the set is also looked up under the
    empty word, where such sets meet.
    """
    least = F.ceil((SHARED * F.size("words") - (OF - SHARED) * F.size("codes")) / OF)
    padded = F.array_append("words", F.lit(""))
    keys = F.slice(padded, F.lit(1), F.size("words") - F.greatest(least, F.lit(0)).cast("int") + 1)
    rows = materialize(_rarest_first(sets).withColumn("keys", keys))
    left, right = [
        rows.select(
            "codes", F.explode("keys").alias("key"), *[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "words", "keys")]
        )
        for side in ("a", "b")
    ]
    shared = F.size("codes") + F.size(F.array_intersect("words_a", "words_b"))
    either = F.size("codes") + F.size(F.array_union("words_a", "words_b"))
    return (
        left.join(right, ["codes", "key"])
        # A pair that meets at several words counts at the first.
        .filter("set_id_a < set_id_b and key = array_intersect(keys_a, keys_b)[0]")
        .filter(shared * OF >= either * SHARED)
        .select(F.col("set_id_a").alias("set_a"), F.col("set_id_b").alias("set_b"), (shared / either).alias("similarity"))
    )


def matching_products(products: DataFrame) -> DataFrame:
    """``(product_a, product_b, similarity)`` for every two products that match, ``product_a < product_b``.

    They match if the same words with digits, such as sizes and models, occur in both, and
    they share at least three fifths of all their words.  Sets of words are compared once
    each, however many products have them.
    """
    words = product_words(products)
    sets = words.groupBy("codes", "words").agg(F.min("product_id").alias("set_id"))
    sets = materialize(sets)
    members = materialize(words.join(sets, ["codes", "words"]).select("set_id", "product_id"))
    same = sets.select(F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"), F.lit(1.0).alias("similarity"))
    one = members.select(F.col("set_id").alias("set_a"), F.col("product_id").alias("one"))
    other = members.select(F.col("set_id").alias("set_b"), F.col("product_id").alias("other"))
    pairs = similar_sets(sets).unionByName(same).join(one, "set_a").join(other, "set_b")
    return pairs.filter("set_a <> set_b or one < other").select(
        F.least("one", "other").alias("product_a"), F.greatest("one", "other").alias("product_b"), "similarity"
    )
