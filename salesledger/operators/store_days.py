"""Daily revenue of each store against its own recent days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesledger.operators.staging import _sql_staged_cte

STORE, DAY = "store_id", "sale_date"


def _middle_twice(ordered: Column, size: int) -> Column:
    """Twice the median of a sorted array with ``size`` whole numbers, so that it is whole too."""
    return F.get(ordered, F.lit((size - 1) // 2)) + F.get(ordered, F.lit(size // 2))


def store_days(staged: DataFrame) -> DataFrame:
    """(store_id, sale_date, sales, net_cents): every trading day of each store from its first sale on, zeros included.

    A trading day is a date on which any store sold something. Sales without a date are left out; those without a
    store count as one store.
    """
    sold = staged.where(F.col(DAY).isNotNull()).groupBy(STORE, DAY).agg(
        F.count("*").alias("sales"), (F.sum("net_revenue_ghs") * 100).cast("bigint").alias("net_cents"))
    spans = sold.groupBy(STORE).agg(F.min(DAY).alias("first"), F.max(DAY).alias("last"))
    open_until = F.max("last").over(Window.partitionBy())
    dates = spans.withColumn("last", open_until).select(STORE, F.explode(F.sequence("first", "last")).alias(DAY))
    quiet = dates.join(sold.select(DAY).distinct(), DAY, "left_semi").select(
        STORE, DAY, F.lit(0).cast("bigint").alias("sales"), F.lit(0).cast("bigint").alias("net_cents"))
    return sold.unionByName(quiet).groupBy(STORE, DAY).agg(
        F.sum("sales").alias("sales"), F.sum("net_cents").alias("net_cents"))


def store_day_anomalies(staged: DataFrame, days: int = 28) -> DataFrame:
    """Each store day with its revenue's distance from the median of the ``days`` trading days before.

    The distance is in units of the median absolute deviation. It is null while a store has fewer earlier days, and
    when these days do not vary. Medians are formed on whole cents, so equal days give a spread of exactly zero.
    """
    recent = Window.partitionBy(STORE).orderBy(DAY).rowsBetween(-days, -1)
    past = store_days(staged).withColumn("past", F.sort_array(F.collect_list("net_cents").over(recent)))
    usual = past.withColumn("usual", F.when(F.size("past") == days, _middle_twice(F.col("past"), days)))
    gaps = F.sort_array(F.transform("past", lambda net: F.abs(net * 2 - F.col("usual"))))
    scored = usual.withColumn("spread", _middle_twice(gaps, days))
    return scored.select(
        STORE, DAY, "sales", (F.col("net_cents") / 100.0).cast("double").alias("net_revenue"),
        (F.col("usual") / 200.0).cast("double").alias("usual_revenue"), (F.col("spread") / 400.0).cast("double").alias("spread"),
        F.try_divide(((F.col("net_cents") * 2 - F.col("usual")) * 2).cast("double"), F.col("spread").cast("double")).alias("deviation"),
    )


# Reference SQL (DuckDB) over the extract.
STORE_DAY_ANOMALIES_SQL = "WITH " + _sql_staged_cte() + """,
sold AS (
  SELECT store_id, sale_date, count(*) AS sales, CAST(sum(net_revenue_ghs) * 100 AS BIGINT) AS cents
  FROM staged WHERE sale_date IS NOT NULL GROUP BY ALL
),
stores AS (SELECT store_id, min(sale_date) AS first_day FROM sold GROUP BY ALL),
grid AS (
  SELECT s.store_id, t.sale_date, coalesce(d.sales, 0) AS sales, coalesce(d.cents, 0) AS cents
  FROM stores s JOIN (SELECT DISTINCT sale_date FROM sold) t ON t.sale_date >= s.first_day
  LEFT JOIN sold d ON d.store_id IS NOT DISTINCT FROM s.store_id AND d.sale_date = t.sale_date
),
recent AS (
  SELECT *, list(cents) OVER (PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS past
  FROM grid
),
usual AS (SELECT *, CASE WHEN len(past) = 28 THEN list_aggregate(past, 'median') END AS usual FROM recent),
spread AS (
  SELECT *, CASE WHEN usual IS NOT NULL THEN list_aggregate([abs(x - usual) FOR x IN past], 'median') END AS spread FROM usual
)
SELECT store_id, sale_date, sales, cents / 100.0 AS net_revenue, usual / 100.0 AS usual_revenue, spread / 100.0 AS spread,
       (cents - usual) / nullif(spread, 0) AS deviation
FROM spread"""
