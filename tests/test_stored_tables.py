"""Tables and files that jobs leave behind for others to read."""

import os

from salesledger.operators.fact_load import replay_fact_sales
from salesledger.plans.marts_refresh import refresh_marts, stored_mart
from salesledger.plans.quality_runs import run_quality_report
from salesledger.plans.store_sales import fact_sales
from salesledger.sources.fs import content_version
from tests.rows import frame, sale


def test_a_refresh_replaces_the_stored_marts(spark, scratch_dir):
    first = replay_fact_sales(frame(spark, [sale("SALE-1", 10.0, 1), sale("SALE-2", 5.0, 1, category="Fashion")]))
    second = replay_fact_sales(frame(spark, [sale("SALE-3", 7.0, 2)]))
    summary = refresh_marts(first, scratch_dir).collect()
    assert {(r.total_transactions, r.total_net_revenue_ghs) for r in summary} == {(2, 15.0)} and len(summary) == 4
    refresh_marts(second, scratch_dir)
    rows = stored_mart(spark, scratch_dir, "mart_sales_by_category").collect()
    assert [(r.category, r.total_net_revenue_ghs) for r in rows] == [("Grocery", 14.0)]


def test_quality_run_stores_its_report_and_status(spark, scratch_dir):
    clean = replay_fact_sales(frame(spark, [sale("SALE-1", 10.0, 1)]))
    broken = replay_fact_sales(frame(spark, [sale("SALE-1", 10.0, 1), sale("SALE-2", None, 1)]))
    for name, fact, status in (("clean", clean, "passed"), ("broken", broken, "failed")):
        folder = os.path.join(scratch_dir, name)
        failed = {(r.target, r.check, r.column): r.violations for r in run_quality_report(fact, folder).collect() if r.status == "fail"}
        with open(os.path.join(folder, "status"), encoding="utf-8") as file:
            assert file.read() == status
        assert bool(failed) == (status == "failed")
    assert failed["fact_sales", "not_null", "net_revenue_ghs"] == 1


def test_a_replaced_file_changes_the_version(spark, scratch_dir):
    nested = os.path.join(scratch_dir, "a", "b")
    os.makedirs(nested)
    versions = set()
    for seconds, name in ((1, "x"), (2, "x"), (2, "y"), (2, "y")):
        with open(os.path.join(nested, name), "w", encoding="utf-8") as file:
            file.write("same")
        os.utime(os.path.join(nested, name), (seconds, seconds))
        versions.add(content_version(spark, scratch_dir))
    assert len(versions) == 3


def test_the_fact_table_is_loaded_again_when_the_extract_changes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "transactions_raw.parquet")
    frame(spark, [sale("SALE-1", 10.0, 1)]).write.parquet(path)
    assert fact_sales(spark, scratch_dir).count() == 1
    frame(spark, [sale("SALE-2", 10.0, 1)]).write.mode("append").parquet(path)
    assert fact_sales(spark, scratch_dir).count() == 2
