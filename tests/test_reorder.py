import datetime as dt
import random

from pyspark.sql import functions as F

from salesledger.operators.reorder import demand_forecast, reorder_plan, weekly_demand


def test_weeks_are_whole_and_include_those_without_sales(spark):
    start = dt.datetime(2025, 1, 1, 9)
    orders = spark.createDataFrame([(1, start), (2, start + dt.timedelta(days=3)), (3, start + dt.timedelta(days=22)), (4, None)],
                                   "order_id long, order_date timestamp_ntz")
    items = spark.createDataFrame([(1, 7, 5), (2, 7, 2), (2, 8, 1), (3, 7, 4), (4, 7, 9)], "order_id long, product_id long, quantity long")
    # 23 days are three whole weeks; the two oldest days are left out.
    found = {r.product_id: r.weeks for r in weekly_demand(items, orders).collect()}
    assert found == {7: [2.0, 0.0, 4.0], 8: [1.0, 0.0, 0.0]}
    assert weekly_demand(items, orders.limit(0)).count() == 0


def test_forecast_beats_the_mean_on_held_out_weeks(spark):
    """Made-up demand that comes in bursts; a third of the products fade out, a third grow."""
    draw = random.Random(4)
    rows = []
    for product in range(90):
        weeks = [float(draw.randint(1, 9)) if draw.random() < (0.5, 0.6 - 0.006 * w, 0.1 + 0.006 * w)[product % 3] else 0.0
                 for w in range(100)]
        rows.append((product, weeks[:88], sum(weeks[88:]) / 12, sum(weeks[:88]) / 88))
    found = spark.createDataFrame(rows, "product_id long, weeks array<double>, later double, mean double").withColumn(
        "f", demand_forecast(F.col("weeks")))
    error, plain = found.agg(F.avg(F.abs(F.col("f.mean") - F.col("later"))), F.avg(F.abs(F.col("mean") - F.col("later")))).first()
    assert error < 0.8 * plain


def test_plan_orders_what_runs_out(spark):
    products = spark.createDataFrame(
        [(1, "steady", "x", 0), (2, "steady", "x", 45), (3, "unsold", "x", 5), (4, "steady", "x", None)],
        "product_id long, product_name string, category string, stock_qty long")
    demand = spark.createDataFrame([(p, [5.0] * 50) for p in (1, 2, 4, 9)], "product_id long, weeks array<double>")
    plan = {r.product_id: (r.weekly_demand, r.safety_stock, r.reorder_point, r.order_in_weeks, r.order_quantity)
            for r in reorder_plan(demand, products).collect()}
    assert plan == {1: (5.0, 0, 20, 0, 60), 2: (5.0, 0, 20, 5, 40), 3: (0.0, 0, 0, None, 0), 4: (5.0, 0, 20, 0, 60)}
