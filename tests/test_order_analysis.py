import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from salesledger.operators.fact_load import replay_fact_sales
from salesledger.operators.order_analysis import customer_retention, product_affinity
from salesledger.operators.stale_sales import stale_sales
from salesledger.plans.fact_store import FactSalesStore
from salesledger.sources.schemas import FACT_ORDERS
from tests.rows import BATCH_1, BATCH_2, frame, sale


def test_pairs_match_brute_force_however_large_the_order(spark):
    orders = {i: {i % 5, i % 7, 10 + i % 3} for i in range(60)} | {100: set(range(90)), 101: {3}}
    together = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    sold = Counter(product for products in orders.values() for product in products)
    baskets = spark.createDataFrame([(o, p) for o, products in orders.items() for p in products], "order_id long, product_id long")
    for block in (7, 1000):
        found = {(r.product_a, r.product_b): r for r in product_affinity(baskets, block).collect()}
        assert {pair: r.orders_together for pair, r in found.items()} == together
        for (a, b), r in found.items():
            assert (r.orders_a, r.orders_b) == (sold[a], sold[b])
            assert r.lift == pytest.approx(together[a, b] * len(orders) / (sold[a] * sold[b]), rel=1e-12)


def order(number, customer, when, status="Completed", net="10.00"):
    return (number, customer, when, when and when.year, when and when.month, None, status, None, None, None,
            Decimal(net), Decimal("1.00"), Decimal("0.00"))


def test_retention_counts_every_order_once(spark):
    at = dt.datetime
    rows = [order(1, 1, at(2024, 11, 30)), order(2, 1, at(2024, 11, 1)), order(3, 1, at(2025, 1, 31)), order(4, 2, at(2024, 11, 5)),
            order(5, 3, at(2024, 11, 5), "Returned"), order(6, 3, at(2025, 1, 1)), order(7, 3, None), order(8, 4, at(2024, 11, 9))]
    found = customer_retention(spark.createDataFrame(rows, FACT_ORDERS)).collect()
    assert sorted(map(tuple, found)) == [
        (dt.date(2024, 11, 1), 0, 3, 3, 4, 40.0, 100.0), (dt.date(2024, 11, 1), 2, 3, 1, 1, 10.0, 33.3),
        (dt.date(2025, 1, 1), 0, 1, 1, 1, 10.0, 100.0)]


def test_stale_sales_name_what_a_correction_left_behind(spark):
    raw = frame(spark, [
        sale("SALE-1", 100.0, 1, batch=BATCH_1), sale("SALE-1", 100.0, 6, category=None, batch=BATCH_2),
        sale("SALE-2", 10.0, 1, category=None, batch=BATCH_1), sale("SALE-2", 10.0, 1, category=None, batch=BATCH_2),
        sale("SALE-3", 10.0, 1, batch=BATCH_2),
    ])
    [row] = stale_sales(replay_fact_sales(raw), raw).collect()
    assert tuple(row) == (
        "SALE-1", BATCH_2, "category,quantity,gross_revenue_ghs,cost_ghs,gross_profit_ghs,is_high_value,revenue_tier",
        Decimal("600.00"), Decimal("50.00"), Decimal("300.00"))


def test_the_stale_sales_are_all_among_the_updated_ones(spark, scratch_dir):
    raw = frame(spark, [
        sale("SALE-1", 100.0, 1, batch=BATCH_1), sale("SALE-1", 100.0, 6, batch=BATCH_2),
        sale("SALE-2", 10.0, 1, batch=BATCH_1), sale("SALE-2", 10.0, 1, batch=BATCH_2),
        sale("SALE-3", 10.0, 1, batch=BATCH_1), sale("SALE-4", 10.0, 1, batch=BATCH_2), sale("SALE-4", 10.0, 1, batch=BATCH_2),
    ])
    store = FactSalesStore(spark, scratch_dir)
    store.catch_up(raw)
    assert sorted(r.transaction_id for r in store.updated_sales().collect()) == ["SALE-1", "SALE-2"]
    assert stale_sales(store.updated_sales(), raw).collect() == stale_sales(store.table(), raw).collect() != []
