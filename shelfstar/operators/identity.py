"""Linking user records that belong to one person.

Records are linked when they share a normalized e-mail address or phone
number, transitively.  This is connected components on the bipartite graph
user id -- contact token.  Each round, every user points at the smallest user that
shares a token with them, pointers are followed to their end, and the users that
reach the same end become one.  Tokens left with a single user link nothing and are
dropped, first of all those that only one user ever had.  At least half of the users
still linked go in every round, so all rounds together cost little more than the first,
and users without links are never moved at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.operators.merge import lookup_join
from shelfstar.session import stored

MIN_PHONE_DIGITS = 7


def normalized_email(email: Column) -> Column:
    trimmed = F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))
    return F.when(trimmed != "", trimmed)


def normalized_phone(phone: Column) -> Column:
    digits = F.regexp_replace(F.split(phone, "x", 2).getItem(0), "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def contact_edges(records: DataFrame) -> DataFrame:
    """Distinct (user_id, token) pairs from e-mail and phone."""
    email = records.select("user_id", F.concat(F.lit("e:"), normalized_email(F.col("email"))).alias("token"))
    phone = records.select("user_id", F.concat(F.lit("p:"), normalized_phone(F.col("phone"))).alias("token"))
    return email.unionByName(phone).filter(F.col("token").isNotNull()).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """The edges of tokens that several users have, with the smallest user of each token as ``least``."""
    tokens = edges.groupBy("token").agg(F.min("user_id").alias("least"), F.max("user_id").alias("_most"))
    shared = tokens.filter("least < _most").select("token", "least")
    return lookup_join(edges, shared, "token").filter("least is not null")


def _followed(pointers: DataFrame) -> DataFrame:
    """``(user_id, label)`` with every pointer followed to its end; each step doubles the way."""
    while True:
        ahead = pointers.select(F.col("user_id").alias("label"), F.col("label").alias("_next"))
        step = stored(
            lookup_join(pointers, ahead, "label").select(
                "user_id", F.col("_next").alias("label"), (F.col("_next") < F.col("label")).alias("_moved")
            ),
            "pointers",
        )
        pointers = step.drop("_moved")
        if step.filter("_moved").isEmpty():
            return pointers


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(user_id, person_id) with person_id the smallest user_id of its component."""
    rounds, edges = [], stored(edges, "links")
    while True:
        edges = stored(_smallest_neighbours(edges), "links")
        if edges.isEmpty():
            break
        labels = _followed(edges.groupBy("user_id").agg(F.min("least").alias("label")))
        rounds.append(labels)
        merged = lookup_join(edges.select("user_id", "token"), labels, "user_id")
        edges = merged.select(F.col("label").alias("user_id"), "token").distinct()
    found = None
    for labels in reversed(rounds):
        if found is not None:
            later = found.select(F.col("user_id").alias("label"), F.col("label").alias("_last"))
            labels = lookup_join(labels, later, "label").select("user_id", F.coalesce("_last", "label").alias("label"))
        found = labels
    if found is None:
        return vertices.select("user_id", F.col("user_id").alias("person_id"))
    return vertices.join(found, "user_id", "left").select("user_id", F.coalesce("label", "user_id").alias("person_id"))


def link_user_identities(users: DataFrame, staged_users: DataFrame) -> DataFrame:
    records = users.select("user_id", "email", "phone").unionByName(
        staged_users.filter(F.col("user_id").isNotNull()).select("user_id", "email", "phone")
    )
    vertices = records.select("user_id").distinct()
    return connected_components(vertices, contact_edges(records))
