import json
import os

import pytest
from pyspark.sql import functions as F

from salesledger.plans.daily_batch import export_fact_sales, notification_file, run_daily_batch
from salesledger.plans.fact_store import FactSalesStore
from salesledger.sources.warehouse import (
    BatchRejected, WarehouseSettings, WarehouseUnavailable, export_batch, overlong_values, upsert_sql,
)
from salesledger.operators.fact_load import replay_fact_sales
from tests.rows import BATCH_1, BATCH_2, frame, sale


def test_daily_batch_reports_and_notifies(spark, scratch_dir):
    raw = frame(spark, [sale("SALE-1", 100.0, 1, batch=BATCH_1), sale("SALE-1", 100.0, 2, batch=BATCH_2),
                        sale("SALE-2", 10.0, 1, batch=BATCH_2), sale("SALE-2", 10.0, 1, batch=BATCH_2)])
    store = FactSalesStore(spark, os.path.join(scratch_dir, "fact"))
    store.catch_up(raw.where(F.col("extracted_at") < BATCH_2))
    row = run_daily_batch(store, raw, BATCH_2, BATCH_2, notify=notification_file(spark, scratch_dir)).first()
    assert (row.rows_read, row.inserted, row.updated, row.rejected) == (3, 1, 1, 0)
    assert row.net_revenue_ghs == 220.0
    with open(os.path.join(scratch_dir, f"batch_{BATCH_2.strftime('%Y%m%d_%H%M%S')}.json"), encoding="utf-8") as file:
        told = json.load(file)
    assert told["sink"] == store.root and (told["inserted"], told["updated"]) == (1, 1)


def test_unreachable_warehouse_writes_the_fallback_file(spark, scratch_dir):
    raw = frame(spark, [sale("SALE-1", 100.0, 1, batch=BATCH_1)])
    fallback = os.path.join(scratch_dir, "fallback")
    row = run_daily_batch(FactSalesStore(spark, "nosuchstore://nowhere/fact"), raw, BATCH_1, BATCH_1,
                          fallback_dir=fallback).first()
    assert (row.rows_read, row.inserted, row.updated) == (1, 0, 0)
    names = os.listdir(fallback)
    assert names == [f"sales_{BATCH_1.strftime('%Y%m%d_%H%M%S')}.csv"]
    back = spark.read.option("header", True).csv(os.path.join(fallback, names[0]))
    assert back.count() == 1 and "net_revenue_ghs" in back.columns


def test_warehouse_rules_without_a_server(spark, scratch_dir):
    long_name = "x" * 51
    raw = frame(spark, [sale("SALE-1", 10.0, 1, batch=BATCH_1), sale("SALE-2", 10.0, 1, name=long_name, batch=BATCH_2)])
    assert overlong_values(replay_fact_sales(raw)) == {"product_name": 1}
    settings = WarehouseSettings(url="jdbc:nosuchdatabase://nowhere/db")
    with pytest.raises(BatchRejected):
        export_batch(replay_fact_sales(raw), settings, "b2")
    with pytest.raises(WarehouseUnavailable):
        export_batch(replay_fact_sales(raw.where(F.col("transaction_id") == "SALE-1")), settings, "b1")
    assert 'ON CONFLICT ("transaction_id") DO UPDATE SET "net_revenue_ghs"' in upsert_sql(settings, "s")
    outcomes = export_fact_sales(raw, settings, os.path.join(scratch_dir, "fallback"))
    assert [o["applied"] for o in outcomes] == [0, 0]
    assert len(os.listdir(os.path.join(scratch_dir, "fallback"))) == 2
