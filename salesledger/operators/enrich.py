"""Enrichment of raw store sales: calendar, revenue, cost, profit, margin, flags and tier.

Every raw row gives exactly one enriched row. Amounts follow the order of the
store's own arithmetic: each step is rounded to cents before the next one
uses it, on doubles, and only the results are stored as decimals.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.functions.calendar import day_name, is_weekend
from salesledger.functions.money import cents, money
from salesledger.sources.schemas import FACT_SALES

HIGH_VALUE_THRESHOLD = 500.0

# Revenue tiers on net revenue: right-closed bins (lower, upper] and their labels.
TIER_EDGES = (-1.0, 50.0, 200.0, 500.0, 2000.0)
TIER_LABELS = ("Micro (<50)", "Small (50-200)", "Medium (200-500)", "Large (500-2k)", "Premium (2k+)")

FACT_COLUMNS = [f.name for f in FACT_SALES.fields]


def add_calendar(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Sale date, month, quarter, year and hour as small integers, English day name and weekend flag."""
    t = F.col(ts)
    return df.withColumns({
        "sale_date": F.to_date(t),
        "sale_month": F.month(t).cast("smallint"),
        "sale_quarter": F.quarter(t).cast("smallint"),
        "sale_year": F.year(t).cast("smallint"),
        "sale_hour": F.hour(t).cast("smallint"),
        "day_of_week": day_name(t),
        "is_weekend": is_weekend(t),
    })


def revenue_tier(net: Column, edges: Sequence[float] = TIER_EDGES, labels: Sequence[str] = TIER_LABELS) -> Column:
    """Right-closed bins: (e0, e1] gets labels[0] … (e3, e4] labels[3]; above e4 the last label; else null."""
    expr = F.when((net > edges[0]) & (net <= edges[1]), labels[0])
    for lo, hi, label in zip(edges[1:-1], edges[2:], labels[1:-1]):
        expr = expr.when((net > lo) & (net <= hi), label)
    return expr.when(net > edges[-1], labels[-1])


def add_measures(
    df: DataFrame,
    cost_ratio: Column | None = None,
    high_value: float = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Gross, discount, net, cost, profit, margin, both flags and the revenue tier.

    ``cost_ratio`` is cost as a fraction of net revenue; it defaults to the
    extract's ``cost_ratio`` column. Null inputs make the amounts that depend
    on them null; the margin is 0 when it is undefined.
    """
    ratio = F.col("cost_ratio") if cost_ratio is None else cost_ratio
    price, qty, disc = F.col("unit_price_ghs"), F.col("quantity").cast("double"), F.col("discount_pct")
    staged = (
        df.withColumn("_gross", cents(price * qty))
        .withColumn("_discount", cents(F.col("_gross") * disc))
        .withColumn("_net", cents(F.col("_gross") - F.col("_discount")))
        .withColumn("_cost", cents(F.col("_net") * ratio))
        .withColumn("_profit", cents(F.col("_net") - F.col("_cost")))
    )
    n = F.col("_net")
    return staged.withColumns({
        "gross_revenue_ghs": money(F.col("_gross")),
        "discount_amount_ghs": money(F.col("_discount")),
        "net_revenue_ghs": money(n),
        "cost_ghs": money(F.col("_cost")),
        "gross_profit_ghs": money(F.col("_profit")),
        "profit_margin_pct": money(
            F.coalesce(cents(F.try_divide(F.col("_profit"), n) * F.lit(100.0)), F.lit(0.0)), 6
        ),
        "is_high_value": F.coalesce(n >= F.lit(high_value), F.lit(False)),
        "is_discounted": F.coalesce(disc > 0, F.lit(False)),
        "revenue_tier": revenue_tier(n),
    }).drop("_gross", "_discount", "_net", "_cost", "_profit")


def enrich_transactions(
    df: DataFrame,
    processed_at: _dt.datetime | Column,
    cost_ratio: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Enrich every raw sale and return the 31 fact columns (plus any ``keep`` columns).

    ``processed_at`` is one processing time for the whole run, or a column when
    each extract batch carries its own run time. A value too large for its fact
    column becomes null, which the not-null checks count.
    """
    at = processed_at if isinstance(processed_at, Column) else F.lit(processed_at).cast("timestamp_ntz")
    enriched = add_measures(add_calendar(df), cost_ratio).withColumns({
        "unit_price_ghs": money(F.col("unit_price_ghs"), 12),
        "quantity": F.col("quantity").try_cast("smallint"),
        "discount_pct": F.col("discount_pct").try_cast("decimal(5,2)"),
        "processed_at": at,
    })
    return enriched.select(*FACT_COLUMNS, *keep)


def _sql_enriched(source: str, processed_at: str, keep: str = "") -> str:
    from salesledger.functions.money import sql_cents as c

    return f"""
SELECT transaction_id, "timestamp", CAST("timestamp" AS DATE) AS sale_date,
       CAST(month("timestamp") AS SMALLINT) AS sale_month, CAST(quarter("timestamp") AS SMALLINT) AS sale_quarter,
       CAST(year("timestamp") AS SMALLINT) AS sale_year, CAST(hour("timestamp") AS SMALLINT) AS sale_hour,
       dayname("timestamp") AS day_of_week, coalesce(dayofweek("timestamp") IN (0, 6), false) AS is_weekend,
       customer_id, product_id, product_name, category, region, channel, payment_method, salesperson_id, store_id,
       CAST(unit_price_ghs AS DECIMAL(12,2)) AS unit_price_ghs, CAST(quantity AS SMALLINT) AS quantity,
       CAST(discount_pct AS DECIMAL(5,2)) AS discount_pct,
       CAST(g AS DECIMAL(14,2)) AS gross_revenue_ghs, CAST(d AS DECIMAL(14,2)) AS discount_amount_ghs,
       CAST(n AS DECIMAL(14,2)) AS net_revenue_ghs, CAST(k AS DECIMAL(14,2)) AS cost_ghs,
       CAST(p AS DECIMAL(14,2)) AS gross_profit_ghs,
       CAST(coalesce({c("p / nullif(n, 0) * 100.0")}, 0.0) AS DECIMAL(6,2)) AS profit_margin_pct,
       coalesce(n >= 500, false) AS is_high_value, coalesce(discount_pct > 0, false) AS is_discounted,
       CASE WHEN n > -1 AND n <= 50 THEN 'Micro (<50)' WHEN n > 50 AND n <= 200 THEN 'Small (50-200)'
            WHEN n > 200 AND n <= 500 THEN 'Medium (200-500)' WHEN n > 500 AND n <= 2000 THEN 'Large (500-2k)'
            WHEN n > 2000 THEN 'Premium (2k+)' END AS revenue_tier,
       {processed_at} AS processed_at{keep}
FROM (SELECT *, {c("n - k")} AS p FROM (SELECT *, {c("n * cost_ratio")} AS k FROM (
      SELECT *, {c("g - d")} AS n FROM (SELECT *, {c("g * discount_pct")} AS d FROM (
      SELECT *, {c("unit_price_ghs * CAST(quantity AS DOUBLE)")} AS g FROM {source}) s1) s2) s3) s4) s5
"""


# The raw extract with NaN amounts read as null.
RAW_TRANSACTIONS_SQL = """
SELECT transaction_id, "timestamp", customer_id, product_id, product_name, category, region, channel, payment_method,
       CASE WHEN isnan(unit_price_ghs) THEN NULL ELSE unit_price_ghs END AS unit_price_ghs, quantity,
       CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END AS discount_pct, salesperson_id, store_id,
       CASE WHEN isnan(cost_ratio) THEN NULL ELSE cost_ratio END AS cost_ratio, extracted_at
FROM transactions_raw
"""

# Every raw sale enriched with one fixed processing time (that of the store-sales jobs).
ENRICHED_TRANSACTIONS_SQL = (
    "WITH raw AS (" + RAW_TRANSACTIONS_SQL + ")"
    + _sql_enriched("raw", "TIMESTAMP '2026-01-01 03:30:00'")
)
