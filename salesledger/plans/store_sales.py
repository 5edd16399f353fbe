"""Store-sales jobs over a data folder holding ``transactions_raw.parquet``.

The extract is loaded into the sales fact table once per version of the
extract. Marts and analyses then read that stored table, so each scans only its
own columns and its filters reach the scan.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.operators import extract_summary, marts, sales_analysis
from salesledger.operators.enrich import enrich_transactions
from salesledger.operators.fact_load import load_log, load_metrics
from salesledger.operators.staging import stage_sales
from salesledger.plans.fact_store import FactSalesStore
from salesledger.session import checkpoint_root, work_folder
from salesledger.sources import fs
from salesledger.sources.schemas import FACT_SALES
from salesledger.sources.tables import table_path
from salesledger.sources.transactions import read_transactions

# One processing time for runs that enrich a whole extract at once, fixed so that reruns agree.
RUN_TIME = _dt.datetime(2026, 1, 1, 3, 30, 0)


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, table_path(data_dir, "transactions_raw"))


def enriched(spark: SparkSession, data_dir: str, processed_at: _dt.datetime = RUN_TIME) -> DataFrame:
    return enrich_transactions(raw_transactions(spark, data_dir), processed_at)


def loaded_store(spark: SparkSession, data_dir: str) -> FactSalesStore:
    """The shared fact table after every extract batch; loaded first when this version of the extract is new."""
    extract = fs.content_version(spark, table_path(data_dir, "transactions_raw"))
    store = FactSalesStore(spark, os.path.join(checkpoint_root(spark), "fact_sales", extract))
    if not store.is_loaded():
        store.catch_up(raw_transactions(spark, data_dir))
    return store


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale of the shared fact table."""
    return loaded_store(spark, data_dir).table()


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_sales(fact_sales(spark, data_dir))


def read_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_transactions(spark, data_dir)


def enrich_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched(spark, data_dir)


def stage_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir)


def mart_sales_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_sales_by_category(staged(spark, data_dir))


def mart_sales_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_sales_by_region(staged(spark, data_dir))


def mart_sales_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_sales_by_channel(staged(spark, data_dir))


def mart_monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_monthly_revenue(staged(spark, data_dir))


def run_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_summary.run_summary(enriched(spark, data_dir))


def revenue_by_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_summary.revenue_by_dimension(enriched(spark, data_dir))


def revenue_tier_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_summary.revenue_tier_distribution(enriched(spark, data_dir))


def load_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = load_metrics(raw_transactions(spark, data_dir))
    return metrics.select(F.col("extracted_at").alias("batch_at"), "rows", "net_revenue_ghs", "gross_profit_ghs").orderBy("batch_at")


def load_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_log(raw_transactions(spark, data_dir)).orderBy("batch_at")


def discount_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_analysis.discount_impact(staged(spark, data_dir))


def customer_revenue_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_analysis.customer_revenue_ranking(staged(spark, data_dir))


def monthly_category_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_analysis.monthly_category_revenue(staged(spark, data_dir))


def channel_payment_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_analysis.channel_payment_matrix(staged(spark, data_dir))


def hourly_sales_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_analysis.hourly_sales_profile(staged(spark, data_dir))


def weekday_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_analysis.weekday_sales(staged(spark, data_dir))


def salesperson_sales_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_analysis.salesperson_sales_ranking(staged(spark, data_dir))


def sales_by_time_of_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_analysis.sales_by_time_of_day(staged(spark, data_dir))


def sales_by_quarter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_analysis.sales_by_quarter(staged(spark, data_dir))


def revenue_leaders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_analysis.revenue_leaders(staged(spark, data_dir))


def store_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_analysis.store_performance(staged(spark, data_dir))


def fact_schema_columns() -> list[str]:
    return [f.name for f in FACT_SALES.fields]


def fact_store(spark: SparkSession, name: str = "fact_sales") -> FactSalesStore:
    """A new, empty fact table of its own."""
    return FactSalesStore(spark, work_folder(spark, name))


def load_fact_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every extract batch into a new fact table and read the stored table back."""
    store = fact_store(spark)
    store.catch_up(raw_transactions(spark, data_dir))
    return store.table()


def approx_unique_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesledger.operators.approx import approx_unique_customers

    return approx_unique_customers(staged(spark, data_dir))


def approx_daily_unique_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesledger.operators.approx import approx_daily_unique_customers

    return approx_daily_unique_customers(staged(spark, data_dir))


def approx_net_revenue_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesledger.operators.approx import approx_net_revenue_quantiles

    return approx_net_revenue_quantiles(staged(spark, data_dir))


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesledger.operators.segments import customer_segments

    return customer_segments(staged(spark, data_dir))


def extract_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of the raw extract, one row per rule."""
    from salesledger.sources.transactions import extract_report

    return extract_report(raw_transactions(spark, data_dir))


def stale_sales_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sales that a later correction left with an old profit, label or flag."""
    from salesledger.operators.stale_sales import stale_sales

    return stale_sales(loaded_store(spark, data_dir).updated_sales(), raw_transactions(spark, data_dir))


def store_day_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store day with its revenue's distance from the store's recent days."""
    from salesledger.operators.store_days import store_day_anomalies

    return store_day_anomalies(staged(spark, data_dir))


def store_product_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name and category per product, and the revenue booked under wrong categories."""
    from salesledger.operators.product_catalog import product_catalog

    return product_catalog(staged(spark, data_dir))
