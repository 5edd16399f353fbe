"""Analyses of completed orders: products that sell together, customers who come back, and what moved revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions.money import half_up_quotient
from salesledger.operators.order_facts import COMPLETED, _sql_fact_ctes, with_status

# Products of one order that one task pairs with as many others. A larger order is spread over several tasks.
BASKET_BLOCK = 1000


def basket_pairs(baskets: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """(product_a, product_b, orders_together) from ``baskets(order_id, product_id)`` without repeated rows.

    The products of an order are dealt into blocks, and each pair of blocks meets under its own key.
    """
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = baskets.join(sizes, "order_id").withColumn("mine", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("order_id", F.col("mine").alias("row"), every.alias("column"), F.col("product_id").alias("product_a"))
    right = dealt.select("order_id", every.alias("row"), F.col("mine").alias("column"), F.col("product_id").alias("product_b"))
    pairs = left.join(right, ["order_id", "row", "column"]).where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))


def product_affinity(baskets: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Pairs of products that orders hold together, with how much more often than by chance (``lift``).

    ``baskets(order_id, product_id)`` holds each product of an order once. Every pair is listed, however rare.
    """
    orders = baskets.select("order_id").distinct().count()
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    expected = F.col("orders_a") * F.col("orders_b")
    return (
        basket_pairs(baskets, block)
        .join(sold.toDF("product_a", "orders_a"), "product_a").join(sold.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together") * F.lit(orders) / expected).alias("lift"))
    )


def customer_retention(fact_orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in later months, and what they spend.

    Only completed orders with a date count. Orders are added up per customer and month first, so a customer with very
    many orders is a few rows.
    """
    monthly = (
        with_status(fact_orders, COMPLETED).where(F.col("order_date").isNotNull())
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.count("*").alias("orders"), F.sum("total_net").alias("net"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    grid = monthly.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count("*").alias("customers"), F.sum("orders").alias("orders"), F.sum("net").cast("double").alias("net_revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return grid.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "customers", "orders", "net_revenue",
        half_up_quotient(F.col("customers"), size, 1, times=100).alias("retention_pct"))


def revenue_change_drivers(items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Why each month's completed revenue differs from the same month a year earlier: volume, price and product mix.

    ``items`` are completed order lines. The price effect compares mean prices of products sold in both months; what
    neither it nor the number of units explains is mix. Lines without a month or net revenue, and lines with no units,
    are left out.
    """
    months = fact_orders.where(F.col("order_month").isNotNull()).select("order_id", "order_year", "order_month")
    sold = items.where("net_revenue IS NOT NULL AND quantity >= 1").join(months, "order_id").groupBy(
        "order_year", "order_month", "product_id").agg(F.sum("quantity").alias("u1"), F.sum("net_revenue").alias("r1"))
    earlier = sold.select((F.col("order_year") + 1).alias("order_year"), "order_month", "product_id",
                          F.col("u1").alias("u0"), F.col("r1").alias("r0"))
    both = sold.join(earlier, ["order_year", "order_month", "product_id"], "full")
    price = F.col("r1").cast("double") - F.col("u1") * F.col("r0").cast("double") / F.col("u0")
    total = both.groupBy("order_year", "order_month").agg(
        *[F.sum(c).alias(c) for c in ("u1", "u0")], *[F.sum(c).cast("double").alias(c) for c in ("r1", "r0")],
        F.coalesce(F.sum(price), F.lit(0.0)).alias("price_effect"))
    volume = (F.col("u1") - F.col("u0")) * F.col("r0") / F.col("u0")
    return total.where("u1 IS NOT NULL AND u0 IS NOT NULL").select(
        "order_year", "order_month", F.col("r1").alias("net_revenue"), F.col("r0").alias("prior_revenue"),
        volume.alias("volume_effect"), "price_effect",
        (F.col("r1") - F.col("r0") - volume - F.col("price_effect")).alias("mix_effect"))


# Reference SQL (DuckDB) of the analyses over the order tables.
PRODUCT_AFFINITY_SQL = "WITH " + _sql_fact_ctes() + """,
baskets AS (
  SELECT DISTINCT order_id, product_id FROM items
  WHERE order_id IN (SELECT order_id FROM fact_orders WHERE order_status = 'Completed')
),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, x.n AS orders_a, y.n AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (x.n * y.n) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold x ON x.product_id = a.product_id JOIN sold y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id, x.n, y.n"""

CUSTOMER_RETENTION_SQL = "WITH " + _sql_fact_ctes() + """,
done AS (
  SELECT customer_id, total_net, CAST(date_trunc('month', order_date) AS DATE) AS m,
         min(CAST(date_trunc('month', order_date) AS DATE)) OVER (PARTITION BY customer_id) AS cohort_month
  FROM fact_orders WHERE order_status = 'Completed' AND order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM done GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS customers, count(*) AS orders, CAST(sum(total_net) AS DOUBLE) AS net_revenue,
       round(CAST(100 * count(DISTINCT customer_id) AS DECIMAL(18,6)) / cohort_size, 1) AS retention_pct
FROM done JOIN sizes USING (cohort_month) GROUP BY cohort_month, m, cohort_size"""

REVENUE_CHANGE_DRIVERS_SQL = "WITH " + _sql_fact_ctes() + """,
sold AS (
  SELECT order_year AS y, order_month AS m, product_id, sum(quantity) AS u, CAST(sum(net_revenue) AS DOUBLE) AS r
  FROM items JOIN fact_orders USING (order_id)
  WHERE order_status = 'Completed' AND order_month IS NOT NULL AND net_revenue IS NOT NULL AND quantity >= 1
  GROUP BY y, m, product_id
),
months AS (SELECT y, m, sum(u) AS u, sum(r) AS r FROM sold GROUP BY y, m),
prices AS (
  SELECT a.y, a.m, sum(a.r - a.u * b.r / b.u) AS price_effect
  FROM sold a JOIN sold b ON b.y = a.y - 1 AND b.m = a.m AND b.product_id = a.product_id GROUP BY a.y, a.m
),
effects AS (
  SELECT a.y, a.m, a.r AS r1, b.r AS r0, (a.u - b.u) * b.r / b.u AS volume, coalesce(price_effect, 0) AS price
  FROM months a JOIN months b ON b.y = a.y - 1 AND b.m = a.m LEFT JOIN prices p ON p.y = a.y AND p.m = a.m
)
SELECT y AS order_year, m AS order_month, round(r1, 2) AS net_revenue, round(r0, 2) AS prior_revenue,
       volume AS volume_effect, price AS price_effect, r1 - r0 - volume - price AS mix_effect
FROM effects"""
