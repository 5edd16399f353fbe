"""Quality jobs over the store extract, the sales fact and the order database."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from salesledger.operators import quality as Q
from salesledger.operators.staging import stage_sales
from salesledger.plans import store_sales
from salesledger.session import work_folder
from salesledger.sources import fs
from salesledger.sources.order_model import read_order_tables
from salesledger.sources.tables import table_path

log = logging.getLogger(__name__)

RAW_REQUIRED = (
    "transaction_id", "timestamp", "customer_id", "product_id", "category", "region", "channel", "payment_method",
    "unit_price_ghs", "quantity", "discount_pct",
)
ENRICHED_REQUIRED = (
    "gross_revenue_ghs", "net_revenue_ghs", "cost_ghs", "gross_profit_ghs", "sale_date", "sale_month", "sale_quarter",
    "sale_hour", "is_weekend", "revenue_tier", "processed_at",
)
STAGED_NOT_NULL = ("transaction_id", "net_revenue_ghs", "category")
ENRICHED_NOT_NULL = ("net_revenue_ghs", "revenue_tier")


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_order_tables(spark, data_dir)
    return Q.union_all([
        Q.check_unique(store_sales.raw_transactions(spark, data_dir), "transactions_raw", "transaction_id"),
        Q.check_unique(store_sales.staged(spark, data_dir), "stage_sales", "transaction_id"),
        Q.check_unique(m.customers, "customers", "email"),
        Q.check_unique(m.orders, "sales_orders", "order_id"),
        Q.check_unique(m.order_items, "order_items", "item_id"),
    ])


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.union_all([
        Q.check_not_null(store_sales.staged(spark, data_dir), "stage_sales", STAGED_NOT_NULL),
        Q.check_not_null(store_sales.enriched(spark, data_dir), "enrich_transactions", ENRICHED_NOT_NULL),
    ])


def check_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_schema = spark.read.parquet(table_path(data_dir, "transactions_raw")).schema
    enriched_schema = store_sales.enriched(spark, data_dir).schema
    return Q.check_columns(spark, raw_schema, "transactions_raw", RAW_REQUIRED).unionByName(
        Q.check_columns(spark, enriched_schema, "enrich_transactions", ENRICHED_REQUIRED)
    )


def check_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_range(store_sales.enriched(spark, data_dir), "enrich_transactions")


def check_accepted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_accepted(store_sales.raw_transactions(spark, data_dir), "transactions_raw")


def check_implies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_implies(store_sales.enriched(spark, data_dir), "enrich_transactions")


def check_row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = store_sales.raw_transactions(spark, data_dir)
    return Q.check_row_count(raw, store_sales.enriched(spark, data_dir))


def reference_checks(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    m = read_order_tables(spark, data_dir)
    return [
        Q.check_references(m.orders, m.customers, "sales_orders", "customer_id"),
        Q.check_references(m.orders, m.salespersons, "sales_orders", "salesperson_id"),
        Q.check_references(m.order_items, m.orders, "order_items", "order_id"),
        Q.check_references(m.order_items, m.products, "order_items", "product_id"),
    ]


def check_references_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.union_all(reference_checks(spark, data_dir))


def order_model_integrity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_order_tables(spark, data_dir)
    parts = [
        Q.check_unique(m.orders, "sales_orders", "order_id"),
        Q.check_unique(m.order_items, "order_items", "item_id"),
        Q.check_unique(m.customers, "customers", "customer_id"),
        Q.check_unique(m.products, "products", "product_id"),
        Q.check_unique(m.salespersons, "salespersons", "salesperson_id"),
        Q.check_unique(m.customers, "customers", "email"),
        Q.check_not_null(m.customers, "customers", ("first_name", "last_name")),
        *[r.drop("distinct_missing") for r in reference_checks(spark, data_dir)],
    ]
    return Q.union_all(parts)


def quality_report(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Every rule over the loaded fact table and its staged view, with pass or fail."""
    rules = Q.union_all([
        Q.check_not_null(staged, "stage_sales", STAGED_NOT_NULL),
        Q.check_rows(fact, "fact_sales",
                     Q.not_null_rules(ENRICHED_NOT_NULL) + Q.range_rules() + Q.accepted_rules() + Q.implication_rules()),
        Q.check_unique(fact, "fact_sales", "transaction_id"),
    ])
    return Q.with_status(rules)


def run_quality_report(fact: DataFrame, folder: str) -> DataFrame:
    """Store the report in ``folder/report`` and the run's status, ``passed`` or ``failed``, in ``folder/status``."""
    spark, path = fact.sparkSession, os.path.join(folder, "report")
    quality_report(fact, stage_sales(fact)).repartition(1).write.mode("errorifexists").parquet(path)
    report = spark.read.parquet(path).select("target", "check", "column", "violations", "status")
    failed = report.where("status = 'fail'").count()
    fs.write_text(spark, os.path.join(folder, "status"), "failed" if failed else "passed")
    log.log(logging.WARNING if failed else logging.INFO, "quality run: %d rules failed, report in %s", failed, path)
    return report


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality rules over the loaded sales and store the report as a table.

    The report is written to a new folder; the fact table is only read. A
    failing rule shows as ``fail`` in the report and leaves the data as it is.
    """
    fact = store_sales.fact_sales(spark, data_dir)
    return run_quality_report(fact, work_folder(spark, "quality_report"))
