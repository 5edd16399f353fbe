"""Plan properties: filters reach the scan, scans read only needed columns, no Python on row paths."""

import os

import pytest

from salesledger.plans import order_system, quality_runs, store_sales


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_and_pruning_reach_the_order_scan(spark, data_root):
    plan = _plan(order_system.payment_methods_job(spark, os.path.join(data_root, "sf0.001")))
    scan = next(line for line in plan.splitlines() if "sales_orders.parquet" in line)
    assert "EqualTo(order_status,Completed)" in scan
    assert "customer_id" not in scan.split("ReadSchema")[-1]


@pytest.mark.parametrize("job", [
    store_sales.mart_sales_by_category_job, store_sales.revenue_leaders_job, store_sales.stage_sales_job,
    order_system.top_products_job, order_system.customer_demographics_job,
])
def test_no_python_evaluation_in_plans(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_catalogues_are_broadcast(spark, data_root):
    plan = _plan(order_system.build_fact_items_job(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_marts_scan_only_their_columns_of_the_stored_table(spark, data_root):
    plan = _plan(store_sales.mart_sales_by_region_job(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("transactions_raw" not in s and "product_name" not in s for s in scans)
    assert "GreaterThan(net_revenue_ghs,0" in scans[0]


def test_frequent_keys_are_added_up_before_their_join(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(quality_runs.check_references_job(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    final = plan.split("== Initial Plan ==")[0]
    assert "SortMergeJoin" in final
    assert "partial_count(1)" in final[final.index("SortMergeJoin"):]
