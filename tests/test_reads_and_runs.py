import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from salesledger.plans import order_runs, order_system
from salesledger.sources import schemas
from salesledger.sources.order_model import OrderModel, read_report, type_dates
from salesledger.sources.snapshots import write_snapshot
from salesledger.sources.tables import SchemaMismatch, read_declared
from salesledger.sources.transactions import extract_report, nan_to_null
from tests.rows import frame, sale


def test_extract_report_counts_rules(spark):
    rows = [sale("SALE-1", 10.0, 1), sale("SALE-1", 10.0, 1), sale("SALE-1", 11.0, 1), sale("SALE-2", float("nan"), 0, 1.5),
            sale("SALE-3", 0.0, -1, None)]
    got = {r.rule: r.violations for r in extract_report(nan_to_null(frame(spark, rows))).collect()}
    assert got == {"repeated_transaction_id": 1, "unit_price_not_positive": 2, "quantity_not_positive": 2,
                   "discount_outside_0_1": 2}


def test_declared_read_rejects_missing_or_retyped_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t.parquet")
    spark.createDataFrame([(1, "x")], "order_id int, order_status string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, schemas.SALES_ORDERS)
    ok = T.StructType([T.StructField("order_status", T.StringType())])
    assert read_declared(spark, path, ok).columns == ["order_status"]


def test_read_report_counts_unparsed_dates(spark):
    orders = spark.createDataFrame([(1, 1, 1, "2024-01-01 10:00:00", "Completed", None, None),
                                    (2, 1, 1, "unknown", "Completed", None, None),
                                    (3, 1, 1, "", "Completed", None, None),
                                    (4, 1, 1, "2024-1-1 10:00:00", "Completed", None, None)], schemas.SALES_ORDERS)
    customers = spark.createDataFrame([(1, "A", "B", None, None, None, None, "F", 30, "2020-02-30")], schemas.CUSTOMERS)
    def empty(schema):
        return spark.createDataFrame([], schema)

    model = OrderModel(orders, empty(schemas.ORDER_ITEMS), customers, empty(schemas.PRODUCTS), empty(schemas.SALESPERSONS))
    got = {r.table: (r.rows_read, r.unparsed_dates) for r in read_report(model).collect()}
    assert got["sales_orders"] == (4, 3) and got["customers"] == (1, 1) and got["products"] == (0, 0)
    typed = type_dates(model)
    assert [r.order_date is None for r in typed.orders.orderBy("order_id").collect()] == [False, True, True, True]


def test_order_system_run_files_agree(spark, data_root, scratch_dir):
    out = order_runs.order_system_run(spark, os.path.join(data_root, "sf0.001"), scratch_dir)
    files = {r.file: r.rows for r in out.collect()}
    assert set(files) == {"fact_orders", "fact_items", *order_runs.REPORT_FILES}
    reports = os.path.join(scratch_dir, "reports")
    totals = set()
    for name in ("monthly_revenue", "salesperson_performance", "regional_revenue", "payment_methods"):
        df = spark.read.option("header", True).csv(os.path.join(reports, f"{name}.csv"))
        rows = df.collect()
        totals.add((sum(int(r.Orders) for r in rows), round(sum(float(r.Net_Revenue) for r in rows), 2)))
    assert len(totals) == 1
    assert "Margin_pct" not in spark.read.option("header", True).csv(os.path.join(reports, "regional_revenue.csv")).columns


def test_without_a_line_snapshot_only_the_product_report_is_left_out(spark, data_root, scratch_dir):
    orders = order_system.build_fact_orders_job(spark, os.path.join(data_root, "sf0.001"))
    snapshots, reports = os.path.join(scratch_dir, "snapshots"), os.path.join(scratch_dir, "reports")
    write_snapshot(orders, snapshots, "fact_orders", dt.datetime(2026, 1, 1))
    written = {r.report: r.rows for r in order_runs.reports_from_snapshots(spark, snapshots, reports).collect()}
    assert set(written) == set(order_runs.REPORT_FILES) - {"top_products"}
    returned = orders.where("order_status = 'Returned'")
    assert written["returns_analysis"] == returned.count() > 0
    exported = order_system.returned_orders_export_job(spark, os.path.join(data_root, "sf0.001"))
    assert exported.dtypes == returned.dtypes and sorted(exported.collect(), key=str) == sorted(returned.collect(), key=str)
