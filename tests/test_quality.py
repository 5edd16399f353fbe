from pyspark.sql import functions as F

from salesledger.operators import quality as Q
from salesledger.operators.enrich import enrich_transactions
from salesledger.plans.quality_runs import order_model_integrity_job
from salesledger.sources.schemas import CUSTOMERS, ORDER_ITEMS, PRODUCTS, SALES_ORDERS, SALESPERSONS
from tests.rows import BATCH_1, frame, sale


def _by_column(df):
    return {r.column: r for r in df.collect()}


def test_each_rule_catches_a_planted_violation(spark):
    good = sale("SALE-1", 10.0, 1, 0.1)
    bad = [
        sale("SALE-2", 0.0, 1), sale("SALE-3", 10.0, 0), sale("SALE-4", 10.0, 1, 1.5),
        sale("SALE-5", 10.0, 1, category="grocery", region=None, channel="Shop"),
    ]
    raw = frame(spark, [good, *bad])
    enriched = enrich_transactions(raw, BATCH_1)
    ranges = _by_column(Q.check_range(enriched, "enrich_transactions"))
    assert ranges["unit_price_ghs"].violations == 1 and ranges["quantity"].violations == 1
    assert ranges["discount_pct"].violations == 1 and ranges["net_revenue_ghs"].violations == 3
    accepted = _by_column(Q.check_accepted(raw, "transactions_raw"))
    assert (accepted["category"].violations, accepted["region"].violations, accepted["channel"].violations) == (1, 1, 1)
    assert accepted["region"].distinct_bad == 0
    implied = _by_column(Q.check_implies(enriched, "enrich_transactions"))
    assert implied["discount_lowers_net"].violations == 0
    stale = enriched.withColumn("is_high_value", F.lit(True))
    assert _by_column(Q.check_implies(stale, "x"))["is_high_value"].violations == 5


def test_unique_counts_values_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("A",), (None,), (None,), ("b",)], "k string")
    assert Q.check_unique(df, "t", "k").first().violations == 1
    assert Q.check_unique(df.where("false"), "t", "k").first().violations == 0


def test_references_and_row_count(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "id long")
    r = Q.check_references(child, parent, "child", "id").first()
    assert (r.violations, r.distinct_missing) == (2, 1)
    rc = Q.check_row_count(child, parent).first()
    assert (rc.rows_before, rc.rows_after, rc.ok) == (4, 2, False)


def test_columns_check_reads_no_rows(spark):
    schema = frame(spark, []).schema
    got = {r.column: r.present for r in Q.check_columns(spark, schema, "t", ["transaction_id", "Timestamp"]).collect()}
    assert got == {"transaction_id": True, "Timestamp": False}


def test_integrity_run_counts_planted_violations(spark, scratch_dir):
    """A made-up order database with one repeated product, one line of an unknown order and one unknown seller."""
    tables = {
        "sales_orders": (SALES_ORDERS, [(1, 1, 1, "2025-01-01 10:00:00", "Completed", None, None), (2, 1, 9, None, "Pending", None, None)]),
        "order_items": (ORDER_ITEMS, [(1, 1, 1, 1, 2.0, 0.0), (2, 7, 1, 1, 2.0, 0.0)]),
        "customers": (CUSTOMERS, [(1, "A", "B", None, None, None, None, None, None, None)]),
        "products": (PRODUCTS, [(1, "P", "C", 2.0, 1.0, 5), (1, "Q", "C", 2.0, 1.0, 5)]),
        "salespersons": (SALESPERSONS, [(1, "S", None, None, None)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    found = {(r.target, r.column): r.violations for r in order_model_integrity_job(spark, scratch_dir).collect() if r.violations}
    assert found == {("products", "product_id"): 1, ("order_items", "order_id"): 1, ("sales_orders", "salesperson_id"): 1}
