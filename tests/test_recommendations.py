import datetime as dt
import random
from collections import Counter
from itertools import pairwise

import pytest

from salesledger.operators.recommendations import followers, product_recommendations
from salesledger.sources.schemas import FACT_ORDERS

START = dt.datetime(2024, 1, 1)
PRODUCTS = [(p, f"Product {p}", "Beauty") for p in range(20)]


def tables(spark, orders):
    """Completed lines and order fact from (customer, day or None, products)."""
    facts = [(i, customer, day if day is None else START + dt.timedelta(days=day), *[None] * 3, "Completed", *[None] * 6)
             for i, (customer, day, _) in enumerate(orders)]
    lines = [(i, product) for i, (_, _, products) in enumerate(orders) for product in products]
    return spark.createDataFrame(lines, "order_id bigint, product_id bigint"), spark.createDataFrame(facts, FACT_ORDERS)


def recommended(spark, orders, customers, top=3):
    found = product_recommendations(
        *tables(spark, orders), spark.createDataFrame([(c,) for c in customers], "customer_id bigint"),
        spark.createDataFrame(PRODUCTS, "product_id bigint, product_name string, category string"), top).collect()
    return {c: [(r.product_id, r.because_of) for r in sorted(found, key=lambda r: r.rank) if r.customer_id == c] for c in customers}


def test_followers_match_brute_force(spark):
    rng = random.Random(3)
    orders = [(rng.choice([None, *range(2, 12)]), rng.choice([None, *range(0, 9), 0.25, 0.5]), rng.sample(range(20), 3)) for _ in range(90)]
    lines = {}
    for number, (customer, day, products) in enumerate(orders):
        if customer and day is not None:
            lines.setdefault(customer, []).append((day, number, products))
    expected = Counter((a, b) for line in lines.values() for one, two in pairwise(sorted(line)) for a in one[2] for b in two[2])
    found = followers(*tables(spark, orders)).collect()
    assert {(r.product_id, r.next_id): r.times for r in found} == expected
    for r in found:
        before, after = (sum(n for pair, n in expected.items() if pair[i] == p) for i, p in enumerate((r.product_id, r.next_id)))
        assert r.by_chance == pytest.approx(before * after / expected.total())


def test_tastes_are_learned_and_beat_the_best_sellers(spark):
    """Two made-up groups of customers buy from one half of the catalog each; the last order is held out."""
    rng = random.Random(5)
    orders, last = [], {}
    for customer in range(2, 302):
        own = range(10) if customer % 3 else range(10, 20)
        orders += [(customer, day, rng.sample(own, 2)) for day in range(5)]
        last[customer] = set(rng.sample(own, 2))
    found = recommended(spark, orders, list(last))
    sales = Counter(p for _, _, products in orders for p in products)
    sellers = {p for p, _ in sales.most_common(3)}
    hits = sum(len(last[c] & {p for p, _ in chosen}) for c, chosen in found.items())
    assert hits > 1.3 * sum(len(bought & sellers) for bought in last.values())
    minority = [p for c, chosen in found.items() if c % 3 == 0 for p, _ in chosen]
    assert sum(p >= 10 for p in minority) > 0.95 * len(minority)


def test_customers_without_orders_get_the_best_sellers_and_shared_accounts_nothing(spark):
    orders = [(1, 1, [4, 5, 99]), (1, 2, [4, 5]), (2, None, [4, 7]), (None, 1, [4])]
    assert recommended(spark, orders, [1, 2, 3]) == {1: [], 2: [(4, None), (5, None), (7, None)], 3: [(4, None), (5, None), (7, None)]}
    assert recommended(spark, [], [3]) == {3: []}
