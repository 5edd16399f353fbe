"""One clean catalog entry per store product, settled by its sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.operators.staging import _sql_staged_cte

PRODUCT, NET = "product_id", "net_revenue_ghs"


def _settled(sales: DataFrame, label: str) -> DataFrame:
    """Per product: its sales and net, how many values ``label`` takes, and the most frequent one with its own totals.

    Ties go to the smallest value. Null is no value, but its sales count in the product's totals.
    """
    by_value = sales.groupBy(PRODUCT, label).agg(F.count("*").alias("rows"), F.sum(NET).alias("net"))
    ranked = F.struct((-F.col("rows")).alias("order"), label, "rows", "net")
    return by_value.groupBy(PRODUCT).agg(
        F.sum("rows").alias("sales"), F.sum("net").alias("net"), F.count(label).alias("values"),
        F.min(F.when(F.col(label).isNotNull(), ranked)).alias("top"))


def product_catalog(staged: DataFrame) -> DataFrame:
    """Each product's usual name and category, with the sales and revenue booked under other categories or none.

    Name and category are chosen apart, each by the number of sales that carry it. Sales without a product are left out.
    """
    sales = staged.where(F.col(PRODUCT).isNotNull())
    names = _settled(sales, "product_name").select(
        PRODUCT, F.col("top.product_name").alias("product_name"), F.col("values").alias("names"))
    placed_net = F.coalesce("top.net", F.lit(0))
    return _settled(sales, "category").join(names, PRODUCT).select(
        PRODUCT, "product_name", F.col("top.category").alias("category"), "names", F.col("values").alias("categories"),
        "sales", F.col("net").cast("double").alias("net_revenue"),
        (F.col("sales") - F.coalesce("top.rows", F.lit(0))).alias("misplaced_sales"),
        (F.col("net") - placed_net).cast("double").alias("misplaced_revenue"),
    )


# Reference SQL (DuckDB) over the extract.
PRODUCT_CATALOG_SQL = "WITH " + _sql_staged_cte() + """,
named AS (
  SELECT product_id, product_name FROM staged WHERE product_name IS NOT NULL GROUP BY product_id, product_name
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, product_name) = 1
),
placed AS (
  SELECT product_id, category FROM staged WHERE category IS NOT NULL GROUP BY product_id, category
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) = 1
)
SELECT s.product_id, any_value(n.product_name) AS product_name, any_value(p.category) AS category,
       count(DISTINCT s.product_name) AS names, count(DISTINCT s.category) AS categories, count(*) AS sales,
       CAST(sum(net_revenue_ghs) AS DOUBLE) AS net_revenue,
       count(*) FILTER (s.category IS NULL OR s.category <> p.category) AS misplaced_sales,
       CAST(coalesce(sum(net_revenue_ghs) FILTER (s.category IS NULL OR s.category <> p.category), 0) AS DOUBLE) AS misplaced_revenue
FROM staged s LEFT JOIN named n USING (product_id) LEFT JOIN placed p USING (product_id)
WHERE s.product_id IS NOT NULL GROUP BY s.product_id"""
