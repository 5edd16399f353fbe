"""Least-squares trend forecast of completed net revenue per delivery region and month.

The fit is closed form from five sums per region, so it is a single grouped
aggregation over the monthly totals; no series is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.functions.text import clean_label
from salesledger.operators.order_facts import COMPLETED


def monthly_region_revenue(fact_orders: DataFrame) -> DataFrame:
    """Completed net revenue per cleaned delivery region and calendar month (dated orders only)."""
    done = fact_orders.where((F.col("order_status") == COMPLETED) & F.col("order_date").isNotNull())
    return done.groupBy(
        clean_label(F.col("delivery_region")).alias("delivery_region"),
        F.trunc(F.col("order_date").cast("date"), "month").alias("month"),
    ).agg(F.sum("total_net").cast("double").alias("net_revenue"))


def fit_trends(monthly: DataFrame) -> DataFrame:
    """Per region: intercept and slope of net revenue on the month index, and the last month seen."""
    t = (F.year("month") * 12 + F.month("month")).cast("double")
    sums = monthly.withColumn("_t", t).groupBy("delivery_region").agg(
        F.count("*").alias("history_months"),
        F.sum("_t").alias("_st"), F.sum("net_revenue").alias("_sy"),
        F.sum(F.col("_t") * F.col("net_revenue")).alias("_sty"), F.sum(F.col("_t") * F.col("_t")).alias("_stt"),
        F.max("month").alias("last_month"),
    )
    n = F.col("history_months").cast("double")
    denominator = n * F.col("_stt") - F.col("_st") * F.col("_st")
    slope = F.when(denominator != 0, (n * F.col("_sty") - F.col("_st") * F.col("_sy")) / denominator).otherwise(0.0)
    return sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("_sy") - F.col("slope") * F.col("_st")) / n
    ).select("delivery_region", "history_months", "last_month", "intercept", "slope")


def monthly_revenue_forecast(fact_orders: DataFrame, horizon: int = 3) -> DataFrame:
    """The next ``horizon`` months' completed net revenue per region from its linear trend (never below 0)."""
    trends = fit_trends(monthly_region_revenue(fact_orders))
    ahead = trends.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"))
    month = F.add_months(F.col("last_month"), F.col("months_ahead"))
    t = (F.year(month) * 12 + F.month(month)).cast("double")
    value = F.greatest(F.col("intercept") + F.col("slope") * t, F.lit(0.0))
    return ahead.select(
        "delivery_region", month.alias("forecast_month"), "months_ahead",
        F.round(value, 2).alias("forecast_net_revenue"), "history_months",
        F.round("slope", 2).alias("monthly_trend"),
    ).orderBy(F.col("delivery_region").asc_nulls_last(), "forecast_month")
