"""Order-system jobs over a data folder holding the five order-database tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.operators import order_analysis
from salesledger.operators import order_reports as R
from salesledger.operators.order_facts import build_fact_items, build_fact_orders, completed_items, returned_orders
from salesledger.operators.recommendations import product_recommendations
from salesledger.operators.reorder import reorder_plan, weekly_demand
from salesledger.plans.order_runs import write_report
from salesledger.session import materialize, work_folder
from salesledger.sources.order_model import read_order_model, read_order_tables, read_report
from salesledger.sources.schemas import FACT_ORDERS
from salesledger.sources.snapshots import read_csv


def fact_items(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_order_tables(spark, data_dir)
    return build_fact_items(m.order_items, m.products)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_order_tables(spark, data_dir)
    return build_fact_orders(m.orders, build_fact_items(m.order_items, m.products), m.salespersons)


def completed(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_order_tables(spark, data_dir)
    items = build_fact_items(m.order_items, m.products)
    return completed_items(items, build_fact_orders(m.orders, items, m.salespersons))


def read_order_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_model(spark, data_dir).orders


def read_order_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_report(read_order_tables(spark, data_dir))


def build_fact_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_items(spark, data_dir)


def build_fact_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_orders(spark, data_dir)


def completed_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return completed(spark, data_dir)


def executive_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.executive_summary(fact_orders(spark, data_dir))


def monthly_order_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_order_revenue(fact_orders(spark, data_dir))


def product_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_performance(completed(spark, data_dir))


def top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_products(completed(spark, data_dir))


def salesperson_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.salesperson_performance(fact_orders(spark, data_dir))


def top_salespersons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_salespersons(fact_orders(spark, data_dir))


def regional_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.regional_revenue(fact_orders(spark, data_dir))


def payment_methods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.payment_methods(fact_orders(spark, data_dir))


def returns_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.returns_summary(fact_orders(spark, data_dir))


def returns_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.returns_by_region(fact_orders(spark, data_dir))


def returned_orders_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the returned orders to ``returns_analysis.csv`` in a folder of this run and read the file back."""
    folder = work_folder(spark, "returns")
    write_report(returned_orders(fact_orders(spark, data_dir)), folder, "returns_analysis")
    return read_csv(spark, os.path.join(folder, "returns_analysis.csv"), FACT_ORDERS)


def customer_demographics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_order_tables(spark, data_dir)
    orders = build_fact_orders(m.orders, build_fact_items(m.order_items, m.products), m.salespersons)
    return R.customer_demographics(orders, m.customers)


def order_status_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.order_status_summary(fact_orders(spark, data_dir))


def order_category_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.order_category_revenue(completed(spark, data_dir))


def customer_order_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_order_summary(fact_orders(spark, data_dir))


def monthly_revenue_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesledger.operators.forecast import monthly_revenue_forecast

    return monthly_revenue_forecast(fact_orders(spark, data_dir))


def return_risk_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from salesledger.operators.return_risk import return_risk_scores

    m = read_order_tables(spark, data_dir)
    items = build_fact_items(m.order_items, m.products)
    return return_risk_scores(build_fact_orders(m.orders, items, m.salespersons), items)


def product_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together more often than by chance, over all completed orders."""
    baskets = materialize(completed(spark, data_dir).select("order_id", "product_id").distinct())
    return order_analysis.product_affinity(baskets)


def customer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning customers and their spending, by the month of their first order."""
    return order_analysis.customer_retention(fact_orders(spark, data_dir)).orderBy("cohort_month", "months_since")


def revenue_change_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, price and mix effects behind each month's change in revenue within a year."""
    return order_analysis.revenue_change_drivers(completed(spark, data_dir), fact_orders(spark, data_dir)).orderBy(
        "order_year", "order_month")


def stock_reorder_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to order of each catalog product and when, most urgent first."""
    demand = weekly_demand(completed(spark, data_dir), fact_orders(spark, data_dir))
    return reorder_plan(demand, read_order_tables(spark, data_dir).products).orderBy(
        F.col("order_in_weeks").asc_nulls_last(), F.col("order_quantity").desc(), "product_id")


def product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products that each registered customer is most likely to buy next."""
    m = read_order_tables(spark, data_dir)
    return product_recommendations(completed(spark, data_dir), fact_orders(spark, data_dir), m.customers, m.products)
