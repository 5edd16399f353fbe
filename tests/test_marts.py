import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from salesledger.operators.fact_load import replay_fact_sales
from salesledger.operators.staging import stage_sales
from tests.rows import frame, sale


def _raw(spark):
    rows = [
        sale("SALE-1", 120.0, 2, 0.1, 0.5, category=" grocery", channel="in-STORE ", payment="MoMo",
             customer=" cust1 ", ts=dt.datetime(2025, 1, 4, 9, 0)),
        sale("SALE-2", 80.0, 1, 0.0, 0.6, category="Grocery", channel="Mobile App", payment="Momo",
             customer="CUST1", ts=dt.datetime(2025, 1, 5, 13, 0)),
        sale("SALE-3", 700.0, 1, 0.0, 0.45, category=None, channel="Online", payment="Cash",
             customer="CUST2", ts=dt.datetime(2025, 2, 3, 18, 0)),
        sale("SALE-4", 33.33, 3, 0.05, 0.55, category="ELECTRONICS", channel="Agent", payment="Card",
             customer=None, ts=dt.datetime(2025, 4, 1, 22, 0)),
        sale("SALE-5", 10.0, 1, 1.0, 0.5, category="Grocery"),           # zero net: not staged
        sale("SALE-6", 10.0, -2, 0.0, 0.5, category="Grocery"),          # negative net: not staged
        sale("SALE-7", 19.99, 1, 0.0, 0.5, category="Electronics", ts=None, channel="Online"),
    ]
    return frame(spark, rows)


def _mean2(values):
    values = [v for v in values if v is not None]
    if not values:
        return None
    return float((sum(values) / len(values)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_staging_cleans_labels_and_filters(spark):
    staged = {r.transaction_id: r for r in stage_sales(replay_fact_sales(_raw(spark))).collect()}
    assert set(staged) == {"SALE-1", "SALE-2", "SALE-3", "SALE-4", "SALE-7"}
    assert staged["SALE-1"].category == "Grocery" and staged["SALE-1"].channel == "In-Store"
    assert staged["SALE-1"].customer_id == "CUST1" and staged["SALE-1"].payment_method == "Momo"
    assert staged["SALE-4"].category == "Electronics"
    assert staged["SALE-7"].quarter_label == "Q4" and staged["SALE-7"].time_of_day == "Night (21+)"
    assert staged["SALE-1"].time_of_day == "Morning (6-12)" and staged["SALE-3"].time_of_day == "Evening (17-21)"
    assert staged["SALE-4"].quarter_label == "Q2"
