import datetime as dt
from statistics import median

from salesledger.operators.fact_load import replay_fact_sales
from salesledger.operators.history import sale_history, version_starts
from salesledger.operators.product_catalog import product_catalog
from salesledger.operators.restatement import revenue_restatement
from salesledger.operators.staging import stage_sales
from salesledger.operators.store_days import store_day_anomalies
from tests.rows import BATCH_1, BATCH_2, BATCH_3, frame, sale

FIRST = dt.datetime(2025, 3, 1, 12)


def staged(spark, rows):
    return stage_sales(replay_fact_sales(frame(spark, rows)))


def test_a_closed_day_stands_out(spark):
    takings = {"STR001": [100.0 + day % 5 for day in range(40)], "STR002": [50.0] * 40}
    takings["STR001"][35] = 0.0
    rows = [sale(f"SALE-{store}-{day}", net, ts=FIRST + dt.timedelta(days=day), store=store)
            for store, nets in takings.items() for day, net in enumerate(nets) if net]
    rows += [sale("SALE-X", 5.0, ts=FIRST + dt.timedelta(days=38), store=None), sale("SALE-Y", 5.0, ts=None)]
    got = {(r.store_id, (r.sale_date - FIRST.date()).days): r for r in store_day_anomalies(staged(spark, rows)).collect()}
    assert len(got) == 40 + 40 + 2
    for day, net in enumerate(takings["STR001"]):
        row, past = got["STR001", day], takings["STR001"][max(0, day - 28) : day]
        assert (row.net_revenue, row.sales) == (net, int(net > 0))
        if len(past) < 28:
            assert (row.usual_revenue, row.spread, row.deviation) == (None, None, None)
        else:
            usual = median(past)
            spread = median(abs(x - usual) for x in past)
            assert (row.usual_revenue, row.spread, row.deviation) == (usual, spread, (net - usual) / spread)
    assert min(got.values(), key=lambda r: r.deviation or 0) is got["STR001", 35]
    assert (got["STR002", 39].spread, got["STR002", 39].deviation) == (0.0, None)
    assert got[None, 39].sales == 0


def test_catalog_settles_names_and_categories_apart(spark):
    rows = [
        sale("SALE-1", 10.0, name="Lamp", category="Fashion"), sale("SALE-2", 20.0, name="Lamp", category="Grocery"),
        sale("SALE-3", 40.0, name="Light", category="Grocery"), sale("SALE-4", 80.0, name=None, category=None),
        sale("SALE-5", 1.0, product="PROD00002", name="B", category=None), sale("SALE-6", 2.0, product="PROD00002", name="A", category=None),
        sale("SALE-7", 4.0, product=None),
    ]
    assert sorted(map(tuple, product_catalog(staged(spark, rows)).collect())) == [
        ("PROD00001", "Lamp", "Grocery", 2, 2, 4, 150.0, 2, 90.0),
        ("PROD00002", "A", None, 2, 0, 2, 3.0, 2, 3.0),
    ]
    assert product_catalog(staged(spark, [])).count() == 0


def test_restatement_follows_corrections_between_months(spark):
    march, april = dt.date(2025, 3, 1), dt.date(2025, 4, 1)
    rows = [
        sale("SALE-A", 10.0), sale("SALE-A", 12.0, batch=BATCH_2), sale("SALE-A", 12.0, batch=BATCH_3, ts=dt.datetime(2025, 4, 2)),
        sale("SALE-B", 5.0, batch=BATCH_2), sale("SALE-B", 5.0, batch=BATCH_3), sale("SALE-C", None, ts=None, batch=BATCH_3),
    ]
    got = revenue_restatement(sale_history(version_starts(frame(spark, rows)))).collect()
    assert {tuple(r) for r in got} == {
        (march, BATCH_1, 1, 0, 10.0, 0.0, 10.0), (march, BATCH_2, 1, 1, 5.0, 2.0, 17.0), (march, BATCH_3, 0, 1, 0.0, -12.0, 5.0),
        (april, BATCH_3, 0, 1, 0.0, 12.0, 12.0), (None, BATCH_3, 1, 0, 0.0, 0.0, 0.0),
    }
