"""Builders of small raw-extract rows for tests."""

import datetime as dt

from salesledger.sources.schemas import TRANSACTIONS_RAW

BATCH_1 = dt.datetime(2025, 3, 2, 3, 0)
BATCH_2 = dt.datetime(2025, 3, 3, 3, 0)
BATCH_3 = dt.datetime(2025, 3, 4, 3, 0)


def sale(tid, price=10.0, qty=1, disc=0.0, ratio=0.5, *, ts=dt.datetime(2025, 3, 1, 10, 30), customer="CUST00000001",
         product="PROD00001", name="Thing", category="Grocery", region="Coastal", channel="In-Store",
         payment="Cash", salesperson="SP0001", store="STR001", batch=BATCH_1):
    return (tid, ts, customer, product, name, category, region, channel, payment, price, qty, disc, salesperson,
            store, ratio, batch)


def frame(spark, rows):
    return spark.createDataFrame(rows, TRANSACTIONS_RAW)
