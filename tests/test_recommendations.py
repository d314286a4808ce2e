"""Recommended products: never a bought one, and better than bestsellers where tastes differ."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from salesmart.analytics.recommendations import product_recommendations

SALES = "customer_email string, product_name string, product_category string, sale_quantity int"


def _sales_by_taste():
    """Made-up customers of four tastes, each with its 15 products, and 10 products for all."""
    draw = random.Random(5)
    for c in range(240):
        liked = [f"taste {c % 4} product {n}" for n in range(15)]
        for name in draw.sample(liked, 7) + draw.sample([f"common {n}" for n in range(10)], 4):
            yield f"c{c}@example.com", name, "toys", 1


@pytest.fixture(scope="module")
def split():
    rows, held = defaultdict(list), {}
    for row in _sales_by_taste():
        rows[row[0]].append(row)
    for customer, mine in rows.items():
        held[customer] = mine.pop(random.Random(customer).randrange(len(mine)))[1]
    return [r for mine in rows.values() for r in mine], held


def test_better_than_bestsellers_on_later_purchases(spark, split):
    rows, held = split
    known = defaultdict(set)
    for customer, name, _, _ in rows:
        known[customer].add(name)
    found = product_recommendations(spark.createDataFrame(rows, SALES), count=5).collect()
    assert Counter(r.customer_email for r in found) == {c: 5 for c in known}
    assert not [r for r in found if r.product_name in known[r.customer_email]]
    hits = sum(held[r.customer_email] == r.product_name for r in found)
    sold = [name for name, _ in Counter(r[1] for r in rows).most_common()]
    bestseller_hits = sum(held[c] in [n for n in sold if n not in known[c]][:5] for c in held)
    assert hits > 1.5 * bestseller_hits


def test_blocks_of_products_change_nothing(spark, split):
    sales = spark.createDataFrame(split[0], SALES).coalesce(1)
    whole, parts = ({(r.customer_email, r.position): r.score for r in product_recommendations(sales, 5, block=b).collect()}
                    for b in (1000, 7))
    assert whole.keys() == parts.keys()
    assert all(parts[k] == pytest.approx(score, abs=1e-3) for k, score in whole.items())


def test_returns_nulls_and_no_sales(spark):
    rows = [("a", "x", "toys", 1), ("a", "y", "toys", 2), ("b", "x", "toys", 1), ("b", "y", "toys", -1),
            ("c", "x", "toys", 3), (None, "z", "toys", 1), ("c", None, "toys", 1), ("c", "x", "food", None)]
    sales = spark.createDataFrame(rows, SALES)
    assert [(r[0], r[1], r[2]) for r in product_recommendations(sales).collect()] == [("c", 1, "y")]
    assert product_recommendations(sales.limit(0)).collect() == []
