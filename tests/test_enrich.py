import datetime as dt
from decimal import Decimal

import pytest

from salesledger.operators.enrich import enrich_transactions
from salesledger.sources.schemas import FACT_SALES
from salesledger.sources.transactions import nan_to_null
from tests.rows import frame, sale

AT = dt.datetime(2025, 3, 2, 4, 0)

# price, qty, discount, ratio -> gross, discount amount, net, cost, profit, margin, tier, high value
EDGES = [
    (50.00, 1, 0.0, 0.50, "50.00", "0.00", "50.00", "25.00", "25.00", "50.00", "Micro (<50)", False),
    (100.00, 2, 0.0, 0.50, "200.00", "0.00", "200.00", "100.00", "100.00", "50.00", "Small (50-200)", False),
    (250.00, 2, 0.0, 0.60, "500.00", "0.00", "500.00", "300.00", "200.00", "40.00", "Medium (200-500)", True),
    (1000.00, 2, 0.0, 0.45, "2000.00", "0.00", "2000.00", "900.00", "1100.00", "55.00", "Large (500-2k)", True),
    (2000.01, 1, 0.0, 0.60, "2000.01", "0.00", "2000.01", "1200.01", "800.00", "40.00", "Premium (2k+)", True),
    (0.50, 1, 0.25, 0.50, "0.50", "0.12", "0.38", "0.19", "0.19", "50.00", "Micro (<50)", False),
    (4.06, 1, 0.25, 0.60, "4.06", "1.01", "3.05", "1.83", "1.22", "40.00", "Micro (<50)", False),
    (10.00, 1, 1.00, 0.50, "10.00", "10.00", "0.00", "0.00", "0.00", "0.00", "Micro (<50)", False),
    (10.00, -1, 0.0, 0.50, "-10.00", "0.00", "-10.00", "-5.00", "-5.00", "50.00", None, False),
]


@pytest.mark.parametrize("edge", EDGES, ids=[f"{e[0]}x{e[1]}-{e[2]}" for e in EDGES])
def test_edge_rows(spark, edge):
    price, qty, disc, ratio, *expected = edge
    row = enrich_transactions(frame(spark, [sale("SALE-1", price, qty, disc, ratio)]), AT).first()
    got = [row.gross_revenue_ghs, row.discount_amount_ghs, row.net_revenue_ghs, row.cost_ghs, row.gross_profit_ghs,
           row.profit_margin_pct]
    assert got == [Decimal(v) for v in expected[:6]]
    assert row.revenue_tier == expected[6]
    assert row.is_high_value is expected[7]


def test_schema_and_row_count(spark):
    rows = [sale(f"SALE-{i}", 10.0 + i, 1) for i in range(5)] + [sale("SALE-1", 11.0, 1)]
    out = enrich_transactions(frame(spark, rows), AT)
    assert out.schema.simpleString() == FACT_SALES.simpleString()
    assert out.count() == 6


def test_missing_and_nan_inputs(spark):
    rows = [
        sale("SALE-N1", None, 2, 0.1, 0.5),
        sale("SALE-N2", float("nan"), 2, 0.1, 0.5),
        sale("SALE-N3", 20.0, 2, None, 0.5),
        sale("SALE-N4", 20.0, 2, 0.0, float("nan")),
        sale("SALE-N5", 20.0, None, 0.0, 0.5, ts=None),
    ]
    out = {r.transaction_id: r for r in enrich_transactions(nan_to_null(frame(spark, rows)), AT).collect()}
    for tid in ("SALE-N1", "SALE-N2"):
        assert out[tid].gross_revenue_ghs is None and out[tid].net_revenue_ghs is None
        assert out[tid].profit_margin_pct == Decimal("0.00") and out[tid].is_high_value is False
        assert out[tid].revenue_tier is None
    assert out["SALE-N3"].gross_revenue_ghs == Decimal("40.00") and out["SALE-N3"].net_revenue_ghs is None
    assert out["SALE-N3"].is_discounted is False
    assert out["SALE-N4"].net_revenue_ghs == Decimal("40.00") and out["SALE-N4"].cost_ghs is None
    assert out["SALE-N4"].profit_margin_pct == Decimal("0.00")
    n5 = out["SALE-N5"]
    assert n5.sale_date is None and n5.day_of_week is None and n5.is_weekend is False and n5.sale_hour is None


def test_calendar_fields(spark):
    stamps = [dt.datetime(2025, 3, 7, 5, 59), dt.datetime(2025, 3, 8, 21, 0), dt.datetime(2025, 3, 9, 12, 0),
              dt.datetime(2025, 3, 10, 0, 1)]
    rows = [sale(f"SALE-{i}", ts=t) for i, t in enumerate(stamps)]
    out = enrich_transactions(frame(spark, rows), AT).orderBy("transaction_id").collect()
    assert [r.day_of_week for r in out] == ["Friday", "Saturday", "Sunday", "Monday"]
    assert [r.is_weekend for r in out] == [False, True, True, False]
    assert [r.sale_hour for r in out] == [5, 21, 12, 0]
    assert [(r.sale_month, r.sale_quarter, r.sale_year) for r in out] == [(3, 1, 2025)] * 4
    assert all(r.processed_at == AT for r in out)


def test_plan_stays_in_the_jvm(spark):
    plan = enrich_transactions(frame(spark, [sale("SALE-1")]), AT)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_values_too_large_for_their_column_are_null(spark):
    rows = [sale("SALE-1", 10.0, 40_000), sale("SALE-2", 10.0, 1, 0.0, 200.0), sale("SALE-3", 1e13, 1), sale("SALE-4", 10.0, 1, 1e4)]
    many, ratio, price, discount = enrich_transactions(frame(spark, rows), AT).orderBy("transaction_id").collect()
    assert many.quantity is None and many.net_revenue_ghs == Decimal("400000.00")
    assert ratio.profit_margin_pct is None and ratio.cost_ghs == Decimal("2000.00")
    assert price.unit_price_ghs is None and price.net_revenue_ghs is None
    assert discount.discount_pct is None
