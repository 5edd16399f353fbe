"""Summaries of an enriched extract, taken before the staging filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions.money import exact_mean, half_up_quotient, total
from salesledger.functions.ranking import order_desc, with_rank
from salesledger.operators.sales_analysis import DIMENSIONS, NET, by_dimensions


def run_summary(enriched: DataFrame) -> DataFrame:
    """One row: count, gross, net and profit totals, mean margin (1 dp) and flag counts."""
    return enriched.agg(
        F.count("*").alias("transactions"),
        total(F.col("gross_revenue_ghs")).alias("total_gross_revenue_ghs"),
        total(F.col(NET)).alias("total_net_revenue_ghs"),
        total(F.col("gross_profit_ghs")).alias("total_gross_profit_ghs"),
        exact_mean(F.col("profit_margin_pct"), 1).alias("avg_profit_margin_pct"),
        F.count_if(F.col("is_high_value")).alias("high_value_transactions"),
        F.count_if(F.col("is_discounted")).alias("discounted_transactions"),
    )


def revenue_by_dimension(enriched: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Net revenue by raw category, region and channel, each ranked from 1 by net descending."""
    sums = by_dimensions(enriched, dimensions).groupBy("dimension", "value").agg(
        F.count("*").alias("transactions"), total(F.col(NET)).alias("net_revenue_ghs")
    )
    ranked = with_rank(sums, order_desc("net_revenue_ghs", "value"), partition=["dimension"])
    return ranked.select("dimension", "value", "transactions", "net_revenue_ghs", "rank").orderBy("dimension", "rank")


def revenue_tier_distribution(enriched: DataFrame) -> DataFrame:
    """Rows and net revenue per revenue tier (null a tier), with the tier's share of all rows."""
    grouped = enriched.groupBy("revenue_tier").agg(
        F.count("*").alias("transactions"), total(F.col(NET)).alias("net_revenue_ghs")
    )
    all_rows = F.sum("transactions").over(Window.partitionBy())
    return grouped.withColumn("share_pct", half_up_quotient(F.col("transactions"), all_rows, 2, times=100)).orderBy(
        F.col("revenue_tier").asc_nulls_last()
    )


def _sql() -> dict[str, str]:
    from salesledger.functions.money import sql_half_up as hu
    from salesledger.operators.enrich import ENRICHED_TRANSACTIONS_SQL

    enriched = "WITH enriched AS (" + ENRICHED_TRANSACTIONS_SQL + ")\n"
    return {
        "run_summary": enriched + f"""SELECT count(*) AS transactions,
       CAST(coalesce(sum(gross_revenue_ghs), 0) AS DOUBLE) AS total_gross_revenue_ghs,
       CAST(coalesce(sum(net_revenue_ghs), 0) AS DOUBLE) AS total_net_revenue_ghs,
       CAST(coalesce(sum(gross_profit_ghs), 0) AS DOUBLE) AS total_gross_profit_ghs,
       {hu("sum(profit_margin_pct)", "count(profit_margin_pct)", 1)} AS avg_profit_margin_pct,
       count(*) FILTER (WHERE is_high_value) AS high_value_transactions,
       count(*) FILTER (WHERE is_discounted) AS discounted_transactions
FROM enriched""",
        "revenue_tier_distribution": enriched + f""", g AS (
  SELECT revenue_tier, count(*) AS transactions, CAST(coalesce(sum(net_revenue_ghs), 0) AS DOUBLE) AS net_revenue_ghs
  FROM enriched GROUP BY revenue_tier)
SELECT revenue_tier, transactions, net_revenue_ghs,
       {hu("transactions", "sum(transactions) OVER ()", 2, times=100, numerator_scale=0)} AS share_pct
FROM g""",
        "revenue_by_dimension": enriched + """, d AS (
  SELECT 'category' AS dimension, category AS value, net_revenue_ghs FROM enriched
  UNION ALL SELECT 'region', region, net_revenue_ghs FROM enriched
  UNION ALL SELECT 'channel', channel, net_revenue_ghs FROM enriched),
g AS (SELECT dimension, value, count(*) AS transactions, CAST(coalesce(sum(net_revenue_ghs), 0) AS DOUBLE) AS net_revenue_ghs
      FROM d GROUP BY ALL)
SELECT dimension, value, transactions, net_revenue_ghs,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY net_revenue_ghs DESC, value NULLS LAST) AS INTEGER) AS rank
FROM g""",
    }


# Reference SQL (DuckDB) of the extract summaries, keyed by summary name.
EXTRACT_SUMMARY_SQL = _sql()
