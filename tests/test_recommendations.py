"""Recommended products are new to the customer and fit what similar customers buy."""

from __future__ import annotations

import random
from collections import defaultdict

from salesmart.plans import recommendations
from salesmart.plans.recommendations import recommend_products

SCHEMA = "invoice string, customer_id long, stock_code string, quantity int"


def _two_tastes():
    """Made-up sales: even customers buy codes a.., odd ones b..; all buy the best seller. One purchase each is held back."""
    rng, rows, hidden = random.Random(3), [], {}
    for customer in range(120):
        codes = [f"{'ab'[customer % 2]}{k}" for k in rng.sample(range(14), 9)]
        hidden[customer] = codes.pop()
        rows += [(f"{customer}-{k}", customer, code, 1) for k, code in enumerate([*codes, "bag"])]
    return rows, hidden


def test_held_back_purchases_are_found_more_often_than_by_best_sellers(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "CUSTOMERS_PER_BLOCK", 50)
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_BLOCK", 7)
    rows, hidden = _two_tastes()
    bought, sold = defaultdict(set), defaultdict(int)
    for _, customer, code, _ in rows:
        bought[customer].add(code)
        sold[code] += 1
    found = defaultdict(dict)
    for r in recommend_products(spark.createDataFrame(rows, SCHEMA), 5).collect():
        found[r["customer_id"]][r["rank"]] = r["stock_code"]
    assert found.keys() == hidden.keys() and all(sorted(f) == [1, 2, 3, 4, 5] for f in found.values())
    assert not any(set(f.values()) & bought[c] for c, f in found.items())
    sellers = sorted(sold, key=lambda code: -sold[code])
    by_sales = sum(hidden[c] in [s for s in sellers if s not in bought[c]][:5] for c in hidden)
    assert sum(hidden[c] in f.values() for c, f in found.items()) > 1.3 * by_sales


def test_odd_sales(spark):
    rows = [("1", 7, "a", 1), ("1", 7, "a", 1), ("2", 7, "b", 2), ("3", 8, "a", 1), ("C4", 9, "a", -1), (None, 9, "a", 1),
            ("5", None, "a", 1), ("6", 8, None, 1), ("7", 8, "c", None)]
    lines = spark.createDataFrame(rows, SCHEMA)
    assert [(r["customer_id"], r["rank"], r["stock_code"]) for r in recommend_products(lines).collect()] == [(8, 1, "b")]
    assert recommend_products(lines.where("false")).collect() == []
