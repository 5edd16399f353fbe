"""Order-line and order facts built from the order database's tables.

Lines are aggregated per order *before* they meet the orders, so an order's
totals never multiply with its number of lines, and the orders join reuses
the aggregate's partitioning on ``order_id``. Products and salespersons are
fixed catalogues; Spark broadcasts them when their measured size is under the
broadcast threshold and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.functions.calendar import parse_timestamp
from salesledger.functions.money import cents, money
from salesledger.sources.schemas import FACT_ITEMS, FACT_ORDERS

COMPLETED, RETURNED = "Completed", "Returned"
ORDER_DATE_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_order_date(text) -> "F.Column":
    """A local timestamp for text of the exact form ``YYYY-MM-DD HH:MM:SS``; anything else gives null."""
    return F.when(text.rlike(ORDER_DATE_FORM), parse_timestamp(text))


def build_fact_items(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with its product's category and its gross, discount, net and profit.

    The line's ``discount_pct`` is a percentage. Each amount is rounded to
    cents, half to even, before the next one uses it; a missing input makes
    the amounts that depend on it null.
    """
    catalogue = products.select("product_id", "category", "cost_price")
    lines = order_items.join(catalogue, "product_id", "left")
    qty = F.col("quantity").cast("double")
    with_amounts = (
        lines.withColumn("_gross", cents(qty * F.col("unit_price")))
        .withColumn("_discount", cents(F.col("_gross") * F.col("discount_pct") / F.lit(100.0)))
        .withColumn("_net", cents(F.col("_gross") - F.col("_discount")))
        .withColumn("_profit", cents(F.col("_net") - qty * F.col("cost_price")))
    )
    return with_amounts.select(
        "item_id", "order_id", "product_id", "quantity", "category",
        money(F.col("_gross")).alias("gross_revenue"),
        money(F.col("_discount")).alias("discount_amount"),
        money(F.col("_net")).alias("net_revenue"),
        money(F.col("_profit")).alias("gross_profit"),
    )


def order_totals(fact_items: DataFrame) -> DataFrame:
    """Exact per-order sums of net, profit and discount over the order's lines."""
    return fact_items.groupBy("order_id").agg(
        F.sum("net_revenue").alias("_net"),
        F.sum("gross_profit").alias("_profit"),
        F.sum("discount_amount").alias("_discount"),
    )


def build_fact_orders(orders: DataFrame, fact_items: DataFrame, salespersons: DataFrame) -> DataFrame:
    """Each order with its parsed date, calendar fields, salesperson name and line totals.

    An order without lines, or whose lines carry no values, has zero totals.
    Lines of unknown orders belong to no row. Text passes unchanged.
    """
    people = salespersons.select("salesperson_id", F.col("full_name").alias("salesperson_name"))
    dated = orders
    if dict(orders.dtypes)["order_date"] == "string":
        dated = orders.withColumn("order_date", parse_order_date(F.col("order_date")))
    joined = dated.join(order_totals(fact_items), "order_id", "left").join(people, "salesperson_id", "left")
    zero = F.lit(0).cast("decimal(14,2)")
    return joined.select(
        "order_id", "customer_id", "order_date",
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        F.date_format("order_date", "MMMM").alias("order_month_name"),
        "order_status", "payment_method", "delivery_region", "salesperson_name",
        F.coalesce(F.col("_net").cast("decimal(14,2)"), zero).alias("total_net"),
        F.coalesce(F.col("_profit").cast("decimal(14,2)"), zero).alias("total_profit"),
        F.coalesce(F.col("_discount").cast("decimal(14,2)"), zero).alias("total_discount"),
    )


def with_status(fact_orders: DataFrame, status: str) -> DataFrame:
    """Orders whose status is exactly ``status``; case and spaces matter."""
    return fact_orders.where(F.col("order_status") == status)


def completed_items(fact_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Order lines of completed orders, as a semi-join on ``order_id``."""
    completed = with_status(fact_orders, COMPLETED).select("order_id")
    return fact_items.join(completed, "order_id", "left_semi").select(*[f.name for f in FACT_ITEMS.fields])


def returned_orders(fact_orders: DataFrame) -> DataFrame:
    """Every column of each returned order."""
    return with_status(fact_orders, RETURNED).select(*[f.name for f in FACT_ORDERS.fields])


def _sql_fact_ctes() -> str:
    from salesledger.functions.money import sql_cents as c

    return f"""
items AS (
  SELECT item_id, order_id, product_id, quantity, category,
         CAST(g AS DECIMAL(14,2)) AS gross_revenue, CAST(d AS DECIMAL(14,2)) AS discount_amount,
         CAST(n AS DECIMAL(14,2)) AS net_revenue, CAST(p AS DECIMAL(14,2)) AS gross_profit
  FROM (SELECT *, {c("n - CAST(quantity AS DOUBLE) * cost_price")} AS p FROM (
        SELECT *, {c("g - d")} AS n FROM (SELECT *, {c("g * discount_pct / 100.0")} AS d FROM (
        SELECT i.*, pr.category, pr.cost_price, {c("CAST(i.quantity AS DOUBLE) * i.unit_price")} AS g
        FROM order_items i LEFT JOIN products pr USING (product_id)) s1) s2) s3) s4
),
totals AS (
  SELECT order_id, sum(net_revenue) AS n, sum(gross_profit) AS p, sum(discount_amount) AS d FROM items GROUP BY order_id
),
orders AS (
  SELECT o.order_id, o.customer_id,
         CASE WHEN regexp_full_match(o.order_date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN try_strptime(o.order_date, '%Y-%m-%d %H:%M:%S') END AS order_date,
         o.order_status, o.payment_method, o.delivery_region, s.full_name AS salesperson_name,
         CAST(coalesce(t.n, 0) AS DECIMAL(14,2)) AS total_net, CAST(coalesce(t.p, 0) AS DECIMAL(14,2)) AS total_profit,
         CAST(coalesce(t.d, 0) AS DECIMAL(14,2)) AS total_discount
  FROM sales_orders o LEFT JOIN totals t USING (order_id) LEFT JOIN salespersons s USING (salesperson_id)
),
fact_orders AS (
  SELECT order_id, customer_id, order_date, CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(month(order_date) AS INTEGER) AS order_month, monthname(order_date) AS order_month_name,
         order_status, payment_method, delivery_region, salesperson_name, total_net, total_profit, total_discount
  FROM orders
)"""


# Reference SQL (DuckDB) of the two facts over the order tables.
FACT_ITEMS_SQL = "WITH " + _sql_fact_ctes() + "\nSELECT * FROM items"
FACT_ORDERS_SQL = "WITH " + _sql_fact_ctes() + "\nSELECT * FROM fact_orders"
COMPLETED_ITEMS_SQL = (
    "WITH " + _sql_fact_ctes()
    + "\nSELECT * FROM items WHERE order_id IN (SELECT order_id FROM fact_orders WHERE order_status = 'Completed')"
)
