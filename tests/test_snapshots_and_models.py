import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from salesledger.operators.forecast import monthly_revenue_forecast
from salesledger.operators.return_risk import order_features, return_probability, return_risk_scores, risk_model
from salesledger.sources.schemas import FACT_ORDERS
from salesledger.sources.snapshots import read_latest_snapshot, write_snapshot


def _orders(spark, rows):
    return spark.createDataFrame(rows, FACT_ORDERS)


def _order(i, status="Completed", net="10.00", when=dt.datetime(2024, 1, 5, 10, 0), region=" Coastal",
           salesperson="A B", payment="Cash"):
    from decimal import Decimal

    return (i, 1 + i % 5, when, when.year if when else None, when.month if when else None,
            when.strftime("%B") if when else None, status, payment, region, salesperson, Decimal(net),
            Decimal("1.00"), Decimal("0.00"))


def test_latest_snapshot_round_trip(spark, scratch_dir):
    rows = [_order(1), _order(2, status="Returned", region=None, salesperson=None), _order(3, when=None, region=" x\t")]
    orders = _orders(spark, rows)
    write_snapshot(orders.limit(1), scratch_dir, "fact_orders", dt.datetime(2026, 1, 1, 3, 0, 0))
    write_snapshot(orders, scratch_dir, "fact_orders", dt.datetime(2026, 1, 2, 3, 0, 0))
    back = read_latest_snapshot(spark, scratch_dir, "fact_orders", FACT_ORDERS)
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0
    assert not any(n.startswith("_writing") for n in os.listdir(scratch_dir))
    with pytest.raises(FileNotFoundError):
        read_latest_snapshot(spark, scratch_dir, "fact_items", FACT_ORDERS)
    assert read_latest_snapshot(spark, scratch_dir, "fact_items", FACT_ORDERS, required=False).count() == 0


def test_forecast_recovers_a_linear_trend(spark):
    months = [dt.datetime(2024, m, 10) for m in range(1, 13)]
    rows = [_order(i, net=f"{1000 + 50 * i}.00", when=w) for i, w in enumerate(months)]
    out = monthly_revenue_forecast(_orders(spark, rows), horizon=2).collect()
    assert [(r.delivery_region, r.forecast_month, r.forecast_net_revenue) for r in out] == [
        ("Coastal", dt.date(2025, 1, 1), 1600.0), ("Coastal", dt.date(2025, 2, 1), 1650.0)]


def test_return_risk_learns_a_planted_signal(spark, scratch_dir):
    from decimal import Decimal

    rows, items = [], []
    for i in range(600):
        returned = i % 3 == 0
        status = "Returned" if returned else "Completed"
        pay = "Credit" if (returned if i % 10 else not returned) else "Cash"
        rows.append(_order(i, status=status, payment=pay))
        items.append((i, i, 1, 1, "Home", Decimal("10.00"), Decimal("0.00"), Decimal("10.00"), Decimal("2.00")))
    rows += [_order(1000, status="Pending", payment="Credit"), _order(1001, status="Pending", payment="Cash")]
    orders = _orders(spark, rows)
    item_df = spark.createDataFrame(items, "item_id long, order_id long, product_id long, quantity long, category string, "
                                           "gross_revenue decimal(14,2), discount_amount decimal(14,2), "
                                           "net_revenue decimal(14,2), gross_profit decimal(14,2)")
    scores = {r.order_id: r.return_probability for r in return_risk_scores(orders, item_df).collect()}
    assert set(scores) == {1000, 1001} and scores[1000] > scores[1001]
    features = order_features(orders, item_df)
    assert features.where("label is null").count() == 2
    model = risk_model().fit(features.where("label is not null"))
    strange = features.where("is_open").withColumn("payment", F.concat("payment", F.lit(" new"))).unionByName(features)
    # A fitted model keeps the session in its training summary, and Spark can't send that to tasks once a query was observed.
    model.write().save(os.path.join(scratch_dir, "model"))
    stored = PipelineModel.load(os.path.join(scratch_dir, "model"))
    for row in stored.transform(strange).withColumn("ours", return_probability(model)).collect():
        assert row.ours == pytest.approx(row.probability[1])
