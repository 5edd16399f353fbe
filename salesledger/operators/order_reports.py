"""Business reports over the order and order-line facts.

Completed orders are those whose status is exactly ``Completed``. Sums are
exact decimals; money is rounded half away from zero to 2 dp and percentages
to 1 dp. Null group keys form their own group, so report totals reconcile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.functions.money import exact_mean, half_up, half_up_quotient, share_pct
from salesledger.functions.ranking import grand_total, order_desc, top_n, with_rank
from salesledger.operators.order_facts import COMPLETED, RETURNED, with_status


def _money(x):
    return half_up(F.coalesce(x, F.lit(0)), 2)


def _margin_or_zero(profit, net):
    """profit ÷ net × 100 at 1 dp, 0 unless net > 0."""
    return F.when(net > 0, half_up_quotient(profit, net, 1, times=100)).otherwise(F.lit(0.0))


def executive_summary(fact_orders: DataFrame) -> DataFrame:
    """One row: date range and counts over all orders; revenue, profit and margin of completed ones; returns."""
    done = F.col("order_status") == COMPLETED
    back = F.col("order_status") == RETURNED
    agg = fact_orders.agg(
        F.min("order_date").cast("date").alias("first_order_date"),
        F.max("order_date").cast("date").alias("last_order_date"),
        F.count("*").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_if(done).alias("completed_orders"),
        F.sum(F.when(done, F.col("total_net"))).alias("_net"),
        F.sum(F.when(done, F.col("total_profit"))).alias("_profit"),
        F.sum(F.when(done, F.col("total_discount"))).alias("_discount"),
        exact_mean(F.when(done, F.col("total_net"))).alias("avg_order_value"),
        F.count_if(back).alias("returned_orders"),
    )
    return agg.select(
        "first_order_date", "last_order_date", "total_orders", "unique_customers", "completed_orders",
        _money(F.col("_net")).alias("completed_net_revenue"),
        _money(F.col("_profit")).alias("completed_gross_profit"),
        _money(F.col("_discount")).alias("completed_discount"),
        "avg_order_value",
        _margin_or_zero(F.col("_profit"), F.col("_net")).alias("margin_pct"),
        "returned_orders",
        half_up_quotient(F.col("returned_orders"), F.col("total_orders"), 1, times=100).alias("return_rate_pct"),
    )


def monthly_order_revenue(fact_orders: DataFrame) -> DataFrame:
    """Completed orders, net, profit, mean order value and margin per order month. Chronological."""
    keys = ["order_year", "order_month", "order_month_name"]
    grouped = with_status(fact_orders, COMPLETED).groupBy(*keys).agg(
        F.count("*").alias("Orders"),
        F.round(F.sum("total_net"), 2).alias("_net"),
        F.round(F.sum("total_profit"), 2).alias("_profit"),
        exact_mean(F.col("total_net")).alias("Avg_Order_Val"),
    )
    return grouped.select(
        *keys, "Orders",
        F.col("_net").cast("double").alias("Net_Revenue"),
        F.col("_profit").cast("double").alias("Gross_Profit"),
        "Avg_Order_Val",
        half_up_quotient(F.col("_profit"), F.col("_net"), 1, times=100).alias("Margin_pct"),
    ).orderBy(F.col("order_year").asc_nulls_first(), F.col("order_month").asc_nulls_first())


def product_performance(items: DataFrame) -> DataFrame:
    """Units, net, profit and margin of every product over completed lines, highest net first."""
    grouped = items.groupBy("product_id", "category").agg(
        F.sum("quantity").cast("bigint").alias("Units_Sold"),
        F.sum("net_revenue").alias("_net"),
        F.sum("gross_profit").alias("_profit"),
    )
    out = grouped.select(
        "product_id", "category", "Units_Sold",
        _money(F.col("_net")).alias("Net_Revenue"),
        _money(F.col("_profit")).alias("Gross_Profit"),
        _margin_or_zero(F.col("_profit"), F.col("_net")).alias("Margin_pct"),
    )
    return out.orderBy(F.col("Net_Revenue").desc(), "product_id", F.col("category").asc_nulls_last())


def top_products(items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest completed net revenue, ranked."""
    order = [F.col("Net_Revenue").desc(), F.col("product_id").asc(), F.col("category").asc_nulls_last()]
    top = top_n(product_performance(items), order, n)
    return with_rank(top, order).orderBy("rank")


def salesperson_performance(fact_orders: DataFrame) -> DataFrame:
    """Completed orders, net, profit, mean order value and customers per salesperson name."""
    grouped = with_status(fact_orders, COMPLETED).groupBy("salesperson_name").agg(
        F.count("*").alias("Orders"),
        F.sum("total_net").alias("_net"),
        F.sum("total_profit").alias("_profit"),
        exact_mean(F.col("total_net")).alias("Avg_Order_Val"),
        F.count_distinct("customer_id").alias("Customers"),
    )
    out = grouped.select(
        "salesperson_name", "Orders",
        _money(F.col("_net")).alias("Net_Revenue"),
        _money(F.col("_profit")).alias("Gross_Profit"),
        "Avg_Order_Val", "Customers",
    )
    return out.orderBy(*order_desc("Net_Revenue", "salesperson_name"))


def top_salespersons(fact_orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` salesperson names with the highest completed net revenue, ranked."""
    order = order_desc("Net_Revenue", "salesperson_name")
    top = top_n(salesperson_performance(fact_orders), order, n)
    return with_rank(top, order).orderBy("rank")


def regional_revenue(fact_orders: DataFrame) -> DataFrame:
    """Completed orders, net, profit, customers and margin per raw delivery region."""
    grouped = with_status(fact_orders, COMPLETED).groupBy("delivery_region").agg(
        F.count("*").alias("Orders"),
        F.sum("total_net").alias("_net"),
        F.sum("total_profit").alias("_profit"),
        F.count_distinct("customer_id").alias("Customers"),
    )
    out = grouped.select(
        "delivery_region", "Orders",
        _money(F.col("_net")).alias("Net_Revenue"),
        _money(F.col("_profit")).alias("Profit"),
        "Customers",
        _margin_or_zero(F.col("_profit"), F.col("_net")).alias("Margin_pct"),
    )
    return out.orderBy(*order_desc("Net_Revenue", "delivery_region"))


def payment_methods(fact_orders: DataFrame) -> DataFrame:
    """Completed orders, net revenue and its share per raw payment method."""
    grouped = with_status(fact_orders, COMPLETED).groupBy("payment_method").agg(
        F.count("*").alias("Orders"), F.round(F.coalesce(F.sum("total_net"), F.lit(0)), 2).alias("_net"),
    )
    out = grouped.withColumn("_all", grand_total("_net")).select(
        "payment_method", "Orders",
        F.col("_net").cast("double").alias("Net_Revenue"),
        share_pct(F.col("_net"), F.col("_all"), 1).alias("Revenue_pct"),
    )
    return out.orderBy(*order_desc("Net_Revenue", "payment_method"))


def returns_summary(fact_orders: DataFrame) -> DataFrame:
    """Returned orders, their rate over all orders (pending included) and the net revenue they lost."""
    back = F.col("order_status") == RETURNED
    agg = fact_orders.agg(
        F.count_if(back).alias("returned_orders"),
        F.count("*").alias("_all"),
        F.sum(F.when(back, F.col("total_net"))).alias("_lost"),
    )
    return agg.select(
        "returned_orders",
        half_up_quotient(F.col("returned_orders"), F.col("_all"), 1, times=100).alias("return_rate_pct"),
        F.coalesce(F.col("_lost"), F.lit(0)).cast("double").alias("revenue_lost"),
    )


def returns_by_region(fact_orders: DataFrame) -> DataFrame:
    """Returned-order count per raw delivery region that has any, most returns first."""
    grouped = with_status(fact_orders, RETURNED).groupBy("delivery_region").agg(F.count("*").alias("returns"))
    return grouped.orderBy(*order_desc("returns", "delivery_region"))


def customer_demographics(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed orders, customers and net revenue by customer gender and ten-year age band.

    Orders are added up per customer before the join, so that a customer with very many orders is one row in it.
    """
    people = customers.select(
        "customer_id", "gender", (F.floor(F.col("age") / 10) * 10).cast("bigint").alias("age_band")
    )
    per_customer = with_status(fact_orders, COMPLETED).groupBy("customer_id").agg(
        F.count("*").alias("_orders"), F.sum("total_net").alias("_total")
    )
    grouped = per_customer.join(people, "customer_id", "left").groupBy("gender", "age_band").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("_orders").alias("orders"),
        F.sum("_total").alias("_net"),
    )
    return grouped.select(
        "gender", "age_band", "customers", "orders", half_up(F.col("_net"), 2).alias("net_revenue")
    ).orderBy(F.col("gender").asc_nulls_last(), F.col("age_band").asc_nulls_last())


def order_status_summary(fact_orders: DataFrame) -> DataFrame:
    """Orders, customers, net, profit and discount per raw order status (null a status)."""
    return fact_orders.groupBy("order_status").agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_net").cast("double").alias("net_revenue"),
        F.sum("total_profit").cast("double").alias("gross_profit"),
        F.sum("total_discount").cast("double").alias("discount"),
    ).orderBy(F.col("orders").desc(), F.col("order_status").asc_nulls_last())


def order_category_revenue(items: DataFrame) -> DataFrame:
    """Lines, units, net, profit and net share per product category over completed lines."""
    grouped = items.groupBy("category").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.coalesce(F.sum("net_revenue"), F.lit(0)).alias("_net"),
        F.coalesce(F.sum("gross_profit"), F.lit(0)).cast("double").alias("gross_profit"),
    )
    return grouped.withColumn("_all", grand_total("_net")).select(
        "category", "lines", "units",
        F.col("_net").cast("double").alias("net_revenue"),
        "gross_profit",
        share_pct(F.col("_net"), F.col("_all"), 1).alias("revenue_share_pct"),
    ).orderBy(F.col("net_revenue").desc(), F.col("category").asc_nulls_last())


def customer_order_summary(fact_orders: DataFrame) -> DataFrame:
    """Per customer: all and completed orders, completed net revenue, first and last order dates."""
    done = F.col("order_status") == COMPLETED
    return fact_orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.count_if(done).alias("completed_orders"),
        F.coalesce(F.sum(F.when(done, F.col("total_net"))), F.lit(0)).cast("double").alias("completed_net_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def _with_facts(body: str) -> str:
    from salesledger.operators.order_facts import _sql_fact_ctes

    return "WITH " + _sql_fact_ctes() + ("\n" if body.lstrip().startswith("SELECT") else ",\n") + body


def _sql():
    from salesledger.functions.money import sql_half_up as hu

    money = "CAST(round(coalesce({x}, 0), 2) AS DOUBLE)"
    done = "order_status = 'Completed'"
    margin0 = "CASE WHEN p_ > 0 THEN {q} ELSE 0.0 END"
    return {
        "executive_summary": _with_facts(f"""s AS (
  SELECT CAST(min(order_date) AS DATE) AS first_order_date, CAST(max(order_date) AS DATE) AS last_order_date,
         count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
         count(*) FILTER (WHERE {done}) AS completed_orders,
         sum(total_net) FILTER (WHERE {done}) AS n, sum(total_profit) FILTER (WHERE {done}) AS p,
         sum(total_discount) FILTER (WHERE {done}) AS d,
         count(*) FILTER (WHERE order_status = 'Returned') AS returned_orders
  FROM fact_orders)
SELECT first_order_date, last_order_date, total_orders, unique_customers, completed_orders,
       {money.format(x="n")} AS completed_net_revenue, {money.format(x="p")} AS completed_gross_profit,
       {money.format(x="d")} AS completed_discount, {hu("n", "completed_orders", 2)} AS avg_order_value,
       CASE WHEN n > 0 THEN {hu("p", "n", 1, times=100, denominator_scale=2)} ELSE 0.0 END AS margin_pct,
       returned_orders, {hu("returned_orders", "total_orders", 1, times=100, numerator_scale=0)} AS return_rate_pct
FROM s"""),
        "monthly_order_revenue": _with_facts(f"""g AS (
  SELECT order_year, order_month, order_month_name, count(*) AS "Orders", round(sum(total_net), 2) AS n,
         round(sum(total_profit), 2) AS p, sum(total_net) AS s
  FROM fact_orders WHERE {done} GROUP BY ALL)
SELECT order_year, order_month, order_month_name, "Orders", CAST(n AS DOUBLE) AS "Net_Revenue",
       CAST(p AS DOUBLE) AS "Gross_Profit", {hu("s", '"Orders"', 2)} AS "Avg_Order_Val",
       {hu("p", "n", 1, times=100, denominator_scale=2)} AS "Margin_pct"
FROM g ORDER BY order_year NULLS FIRST, order_month NULLS FIRST"""),
        "salesperson_performance": _with_facts(f"""g AS (
  SELECT salesperson_name, count(*) AS "Orders", sum(total_net) AS n, sum(total_profit) AS p,
         count(DISTINCT customer_id) AS "Customers"
  FROM fact_orders WHERE {done} GROUP BY salesperson_name)
SELECT salesperson_name, "Orders", {money.format(x="n")} AS "Net_Revenue", {money.format(x="p")} AS "Gross_Profit",
       {hu("n", '"Orders"', 2)} AS "Avg_Order_Val", "Customers"
FROM g ORDER BY "Net_Revenue" DESC, salesperson_name NULLS LAST"""),
        "regional_revenue": _with_facts(f"""g AS (
  SELECT delivery_region, count(*) AS "Orders", sum(total_net) AS n, sum(total_profit) AS p,
         count(DISTINCT customer_id) AS "Customers"
  FROM fact_orders WHERE {done} GROUP BY delivery_region)
SELECT delivery_region, "Orders", {money.format(x="n")} AS "Net_Revenue", {money.format(x="p")} AS "Profit",
       "Customers", CASE WHEN n > 0 THEN {hu("p", "n", 1, times=100, denominator_scale=2)} ELSE 0.0 END AS "Margin_pct"
FROM g ORDER BY "Net_Revenue" DESC, delivery_region NULLS LAST"""),
        "payment_methods": _with_facts(f"""g AS (
  SELECT payment_method, count(*) AS "Orders", round(coalesce(sum(total_net), 0), 2) AS n
  FROM fact_orders WHERE {done} GROUP BY payment_method)
SELECT payment_method, "Orders", CAST(n AS DOUBLE) AS "Net_Revenue",
       {hu("n", "sum(n) OVER ()", 1, times=100, denominator_scale=2)} AS "Revenue_pct"
FROM g ORDER BY "Net_Revenue" DESC, payment_method NULLS LAST"""),
        "returns_summary": _with_facts(f"""s AS (
  SELECT count(*) FILTER (WHERE order_status = 'Returned') AS returned_orders, count(*) AS a,
         sum(total_net) FILTER (WHERE order_status = 'Returned') AS lost
  FROM fact_orders)
SELECT returned_orders, {hu("returned_orders", "a", 1, times=100, numerator_scale=0)} AS return_rate_pct,
       CAST(coalesce(lost, 0) AS DOUBLE) AS revenue_lost
FROM s"""),
        "returns_by_region": _with_facts("""SELECT delivery_region, count(*) AS returns FROM fact_orders WHERE order_status = 'Returned'
GROUP BY delivery_region ORDER BY returns DESC, delivery_region NULLS LAST"""),
        "order_status_summary": _with_facts("""SELECT order_status, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(total_net) AS DOUBLE) AS net_revenue, CAST(sum(total_profit) AS DOUBLE) AS gross_profit,
       CAST(sum(total_discount) AS DOUBLE) AS discount
FROM fact_orders GROUP BY order_status"""),
        "customer_order_summary": _with_facts(f"""SELECT customer_id, count(*) AS orders, count(*) FILTER (WHERE {done}) AS completed_orders,
       CAST(coalesce(sum(total_net) FILTER (WHERE {done}), 0) AS DOUBLE) AS completed_net_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_orders GROUP BY customer_id"""),
        "product_performance": _with_facts(f"""c AS (
  SELECT * FROM items WHERE order_id IN (SELECT order_id FROM fact_orders WHERE {done})),
g AS (SELECT product_id, category, CAST(sum(quantity) AS BIGINT) AS "Units_Sold", sum(net_revenue) AS n,
             sum(gross_profit) AS p FROM c GROUP BY product_id, category)
SELECT product_id, category, "Units_Sold", {money.format(x="n")} AS "Net_Revenue",
       {money.format(x="p")} AS "Gross_Profit",
       CASE WHEN n > 0 THEN {hu("p", "n", 1, times=100, denominator_scale=2)} ELSE 0.0 END AS "Margin_pct"
FROM g ORDER BY "Net_Revenue" DESC, product_id"""),
        "customer_demographics": _with_facts(f"""j AS (
  SELECT f.customer_id, f.total_net, c.gender, CAST(floor(c.age / 10) * 10 AS BIGINT) AS age_band
  FROM fact_orders f LEFT JOIN customers c USING (customer_id) WHERE f.{done})
SELECT gender, age_band, count(DISTINCT customer_id) AS customers, count(*) AS orders,
       CAST(round(sum(total_net), 2) AS DOUBLE) AS net_revenue
FROM j GROUP BY gender, age_band"""),
        "order_category_revenue": _with_facts(f"""c AS (
  SELECT * FROM items WHERE order_id IN (SELECT order_id FROM fact_orders WHERE {done})),
g AS (SELECT category, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, coalesce(sum(net_revenue), 0) AS n,
             CAST(coalesce(sum(gross_profit), 0) AS DOUBLE) AS gross_profit FROM c GROUP BY category)
SELECT category, lines, units, CAST(n AS DOUBLE) AS net_revenue, gross_profit,
       {hu("n", "sum(n) OVER ()", 1, times=100, denominator_scale=2)} AS revenue_share_pct
FROM g"""),
    }


# Reference SQL (DuckDB) of the order reports, keyed by report name.
ORDER_REPORTS_SQL = _sql()
