"""User identity links against a plain union-find over the same records."""

import re

import pyarrow.parquet as pq
import pytest

from shelfstar import jobs
from tests.conftest import data_root


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def brute_force(source):
    records = [r for r in pq.read_table(f"{source}/dim_users.parquet").to_pylist()]
    records += [r for r in pq.read_table(f"{source}/stg_users.parquet").to_pylist() if r["user_id"] is not None]
    parent = {r["user_id"]: r["user_id"] for r in records}
    owner = {}
    for r in records:
        tokens = []
        if r["email"] is not None and r["email"].strip():
            tokens.append("e:" + r["email"].strip().lower())
        if r["phone"] is not None:
            digits = re.sub(r"[^0-9]", "", r["phone"].split("x", 1)[0])
            if len(digits) >= 7:
                tokens.append("p:" + digits)
        for t in tokens:
            if t in owner:
                a, b = _find(parent, owner[t]), _find(parent, r["user_id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[t] = r["user_id"]
    groups = {}
    for u in parent:
        groups.setdefault(_find(parent, u), []).append(u)
    return {u: min(g) for g in groups.values() for u in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_links_match_union_find(spark, folder):
    source = f"{data_root()}/{folder}"
    got = {r.user_id: r.person_id for r in jobs.link_user_identities(spark, source).collect()}
    assert got == brute_force(source)


def test_long_chain_links_into_one_group(spark):
    # Made-up users: each shares a phone with the next, forming one long chain.
    from shelfstar.operators.identity import link_user_identities

    n = 200
    rows = [(i, None, f"+1 555 {i:07d}") for i in range(n)] + [(i, None, f"+1 555 {i + 1:07d}") for i in range(n)]
    users = spark.createDataFrame(rows[:n], "user_id bigint, email string, phone string")
    staged = spark.createDataFrame(rows[n:], "user_id bigint, email string, phone string")
    got = {r.user_id: r.person_id for r in link_user_identities(users, staged).collect()}
    assert got == {i: 0 for i in range(n)}


def test_one_phone_shared_by_most_users(spark):
    # Made-up users: most share one placeholder phone number.
    from shelfstar.operators.identity import link_user_identities

    users = spark.createDataFrame(
        [(i, f"user{i}@example.com", "+1 555 0000000" if i % 10 else None) for i in range(300)],
        "user_id bigint, email string, phone string",
    )
    staged = spark.createDataFrame([(5000, "USER0@example.com ", None)], "user_id bigint, email string, phone string")
    got = {r.user_id: r.person_id for r in link_user_identities(users, staged).collect()}
    assert all(got[i] == 1 for i in range(300) if i % 10)
    assert got[0] == 0 and got[5000] == 0
    assert all(got[i] == i for i in range(10, 300, 10))


def test_users_without_links_are_left_out_of_the_search(spark, monkeypatch):
    # Made-up users without a common contact.
    from shelfstar.operators import identity

    monkeypatch.setattr(identity, "_followed", None)
    users = spark.createDataFrame([(i, f"user{i}@example.com", None) for i in range(20)], "user_id bigint, email string, phone string")
    got = {r.user_id: r.person_id for r in identity.link_user_identities(users, users).collect()}
    assert got == {i: i for i in range(20)}
