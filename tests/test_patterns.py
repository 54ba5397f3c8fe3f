"""Purchase sequences and product matches against plain searches through all possibilities. Small tables are made up."""

import datetime as dt
import itertools
import random
import re
import unicodedata

import pytest

from shelfstar import jobs
from shelfstar.operators.matching import matching_products
from shelfstar.operators.sequences import purchase_sequences
from tests.conftest import data_root


def follows(pattern, history):
    after = None
    for category in pattern:
        later = [day for day, bought in history if bought == category and (after is None or day > after)]
        if not later:
            return False
        after = min(later)
    return True


def plain_sequences(histories, min_share):
    found, level = {}, [()]
    categories = {c for h in histories.values() for _, c in h}
    while level:
        level = [(*p, c) for p in level for c in categories]
        counts = {p: sum(follows(p, h) for h in histories.values()) for p in level}
        level = [p for p, n in counts.items() if n and n / len(histories) >= min_share]
        found |= {p: counts[p] for p in level}
    return found


@pytest.mark.parametrize("min_share", [0.1, 0.35, 1.0])
def test_sequences_equal_a_plain_search(spark, min_share):
    draw = random.Random(5)
    category = {1: "a", 2: "b", 3: "b", 4: "A ", 5: None}
    lines = [
        (draw.choice([None, *range(10)]), draw.choice([None, *range(1, 7)]), draw.choice([None, 1, 1, 1, 2, 3, 4, 5, 6]))
        for _ in range(120)
    ]
    histories = {}
    for customer, day, product in lines:
        if None not in (customer, day, category.get(product)):
            histories.setdefault(customer, set()).add((day, category[product]))
    fact = spark.createDataFrame(
        [(c, d and dt.date(2024, 1, d), p) for c, d, p in lines], "customer_id long, sale_date date, product_id long"
    )
    products = spark.createDataFrame(list(category.items()), "product_id long, category string")
    got = purchase_sequences(fact, products, min_share).collect()
    assert {tuple(r["pattern"]): r["customers"] for r in got} == plain_sequences(histories, min_share)
    assert len({tuple(r["pattern"]) for r in got}) == len(got)
    assert all(r["share"] == r["customers"] / len(histories) for r in got)


def test_sequences_of_no_sales_are_none(spark):
    fact = spark.createDataFrame([], "customer_id long, sale_date date, product_id long")
    products = spark.createDataFrame([], "product_id long, category string")
    assert purchase_sequences(fact, products).count() == 0


def words(name, brand):
    text = " ".join(t for t in (name, brand) if t is not None).lower()
    marked = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text)
    return frozenset(marked.split())


def plain_matches(products):
    groups = {}
    for number, name, brand in products:
        found = words(name, brand)
        if found:
            groups.setdefault(frozenset(w for w in found if re.search(r"\d", w)), []).append((number, found))
    pairs = {}
    for members in groups.values():
        for (a, x), (b, y) in itertools.combinations(sorted(members, key=lambda m: m[0]), 2):
            if 5 * len(x & y) >= 3 * len(x | y):
                pairs[a, b] = len(x & y) / len(x | y)
    return pairs


def check_matches(df, products):
    got = df.collect()
    want = plain_matches(products)
    assert {(r["product_a"], r["product_b"]): r["similarity"] for r in got} == want
    assert len(got) == len(want)
    return want


def test_matches_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(8)
    pool = ["Red", "red", "lamp", "Desk", "éco", "éco", "x1", "200", "٣", "big", "-", "old", "new", "7b"]
    products = [(n, " ".join(draw.choices(pool, k=draw.randint(0, 7))), draw.choice([None, "", "Lamp & Co."])) for n in range(500)]
    products += [(900, None, None), (901, "...", None), (902, "1 2 3 a", None), (903, "3;2;1 B", None), (904, "1 2 3", None)]
    df = matching_products(spark.createDataFrame(products, "product_id long, product_name string, brand string"))
    want = check_matches(df, products)
    assert (902, 903) in want and (903, 904) in want and len(want) > 500


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_products_match_as_in_a_comparison_of_all_pairs(spark, folder):
    source = f"{data_root()}/{folder}"
    upserted = jobs.upsert_products_latest(spark, source).select("product_id", "product_name", "brand").collect()
    check_matches(jobs.match_products(spark, source), [tuple(r) for r in upserted])
