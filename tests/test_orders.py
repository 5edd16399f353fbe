from decimal import Decimal

from salesledger.operators import order_reports as R
from salesledger.operators.order_facts import build_fact_items, build_fact_orders, completed_items
from salesledger.sources import schemas

ORDERS = [
    (1, 10, 1, "2024-01-05 10:00:00", "Completed", "Cash", "Coastal"),
    (2, 11, 2, "2024-01-20 12:30:00", "Completed", "Credit", None),
    (3, 10, 3, "2024-02-02 09:00:00", "Completed", "Cash", "Coastal"),
    (4, 12, 1, "unknown", "Returned", None, "Coastal"),
    (5, 12, 9, "", "Pending", "Cash", "Lake Basin"),
    (6, 13, 2, None, " completed", "Cash", "Lake Basin"),
    (7, 14, 1, "2024-02-10 08:00:00", "Completed", "Cash", "Coastal"),     # no lines
]
ITEMS = [
    (1, 1, 100, 2, 50.0, 10.0),
    (2, 1, 101, 1, 20.0, None),
    (3, 2, 100, 1, 50.0, 0.0),
    (4, 3, 102, 3, 9.99, 5.0),
    (5, 4, 100, 1, 50.0, 0.0),
    (6, 5, 999, 1, 5.0, 0.0),          # unknown product
    (7, 99, 100, 1, 50.0, 0.0),        # unknown order
    (8, 6, 101, 2, 20.0, 0.0),
]
PRODUCTS = [(100, "Lamp", "Home", 50.0, 30.0, 5), (101, "Pen", "Office", 20.0, None, 9), (102, "Cup", "Home", 9.99, 6.0, 1)]
PEOPLE = [(1, "Ama Mensah", "Coastal", "2020-01-01", 1.0), (2, "Kofi Owusu", "Coastal", "2021-01-01", 1.0),
          (3, "Ama Mensah", "Lake Basin", "2022-01-01", 1.0)]


def _facts(spark):
    orders = spark.createDataFrame(ORDERS, schemas.SALES_ORDERS)
    items = build_fact_items(spark.createDataFrame(ITEMS, schemas.ORDER_ITEMS), spark.createDataFrame(PRODUCTS, schemas.PRODUCTS))
    return build_fact_orders(orders, items, spark.createDataFrame(PEOPLE, schemas.SALESPERSONS)), items


def test_fact_items_amounts_and_nulls(spark):
    _, items = _facts(spark)
    got = {r.item_id: r for r in items.collect()}
    assert (got[1].gross_revenue, got[1].discount_amount, got[1].net_revenue, got[1].gross_profit) == (
        Decimal("100.00"), Decimal("10.00"), Decimal("90.00"), Decimal("30.00"))
    assert got[2].discount_amount is None and got[2].net_revenue is None and got[2].gross_profit is None
    assert got[4].gross_revenue == Decimal("29.97") and got[4].discount_amount == Decimal("1.50")
    assert got[6].category is None and got[6].gross_profit is None
    assert got[7].category == "Home"


def test_fact_orders_totals_dates_and_names(spark):
    orders, _ = _facts(spark)
    got = {r.order_id: r for r in orders.collect()}
    assert len(got) == 7
    assert got[1].total_net == Decimal("90.00") and got[1].total_profit == Decimal("30.00")
    assert got[1].total_discount == Decimal("10.00") and got[1].order_month_name == "January"
    assert got[4].order_date is None and got[4].order_year is None and got[5].order_date is None
    assert got[7].total_net == Decimal("0.00") and got[5].salesperson_name is None
    assert got[3].salesperson_name == "Ama Mensah"


def test_completed_items_is_exact_status_semi_join(spark):
    orders, items = _facts(spark)
    assert sorted(r.item_id for r in completed_items(items, orders).collect()) == [1, 2, 3, 4]


def test_reports_reconcile_with_summary(spark):
    orders, items = _facts(spark)
    summary = R.executive_summary(orders).first()
    assert summary.total_orders == 7 and summary.completed_orders == 4 and summary.returned_orders == 1
    assert summary.return_rate_pct == 14.3
    for report, net_col in ((R.monthly_order_revenue, "Net_Revenue"), (R.salesperson_performance, "Net_Revenue"),
                            (R.regional_revenue, "Net_Revenue"), (R.payment_methods, "Net_Revenue")):
        rows = report(orders).collect()
        assert sum(r.Orders for r in rows) == summary.completed_orders
        assert round(sum(r[net_col] for r in rows), 2) == summary.completed_net_revenue
    people = {r.salesperson_name: r for r in R.salesperson_performance(orders).collect()}
    assert people["Ama Mensah"].Orders == 3 and people["Ama Mensah"].Customers == 2


def test_top_products_ranks_and_margin(spark):
    orders, items = _facts(spark)
    top = R.top_products(completed_items(items, orders), n=2).collect()
    assert [(r.product_id, r.rank) for r in top] == [(100, 1), (102, 2)]
    assert top[0].Net_Revenue == 140.0 and top[0].Margin_pct == round(50.0 / 140.0 * 100, 1)


def test_returns_and_empty_input(spark):
    orders, _ = _facts(spark)
    r = R.returns_summary(orders).first()
    assert (r.returned_orders, r.revenue_lost) == (1, 50.0)
    empty = R.executive_summary(orders.where("false")).first()
    assert empty.total_orders == 0 and empty.completed_net_revenue == 0.0 and empty.avg_order_value is None
    assert empty.return_rate_pct is None and empty.margin_pct == 0.0
    assert R.returns_summary(orders.where("false")).first().return_rate_pct is None
