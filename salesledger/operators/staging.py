"""The staged view of the sales fact: standardised ids and labels, period labels, valid sales only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.functions.calendar import quarter_label, time_of_day
from salesledger.functions.text import clean_id, clean_label

ID_COLUMNS = ("customer_id", "product_id", "salesperson_id", "store_id")
LABEL_COLUMNS = ("product_name", "category", "region", "channel", "payment_method")


def standardize_text(df: DataFrame) -> DataFrame:
    """Trim and upper-case ids; trim and title-case labels. ``transaction_id`` is left alone."""
    return df.withColumns(
        {**{c: clean_id(F.col(c)) for c in ID_COLUMNS}, **{c: clean_label(F.col(c)) for c in LABEL_COLUMNS}}
    )


def valid_sales(df: DataFrame) -> DataFrame:
    """Keep sales with an id and a positive net revenue (a null net is dropped)."""
    return df.where(F.col("transaction_id").isNotNull() & (F.col("net_revenue_ghs") > 0))


def stage_sales(fact: DataFrame) -> DataFrame:
    """Staged sales: valid rows, ``timestamp`` renamed ``transaction_timestamp``, plus quarter and time-of-day labels.

    The filter comes first so that it reaches the fact table's scan.
    """
    staged = standardize_text(valid_sales(fact)).withColumnRenamed("timestamp", "transaction_timestamp")
    return staged.withColumns({
        "quarter_label": quarter_label(F.col("sale_month")),
        "time_of_day": time_of_day(F.col("sale_hour")),
    })


def _sql_staged_cte() -> str:
    from salesledger.functions.text import sql_title_case
    from salesledger.operators.enrich import FACT_COLUMNS
    from salesledger.operators.fact_load import _sql_fact_ctes

    def column(c: str) -> str:
        if c == "timestamp":
            return '"timestamp" AS transaction_timestamp'
        if c in ID_COLUMNS:
            return f"upper(trim({c}, ' ')) AS {c}"
        if c in LABEL_COLUMNS:
            return f"{sql_title_case(f'trim({c}, chr(32))')} AS {c}"
        return c

    return _sql_fact_ctes() + f""",
staged AS (
  SELECT {", ".join(column(c) for c in FACT_COLUMNS)},
         CASE WHEN sale_month IN (1, 2, 3) THEN 'Q1' WHEN sale_month IN (4, 5, 6) THEN 'Q2'
              WHEN sale_month IN (7, 8, 9) THEN 'Q3' ELSE 'Q4' END AS quarter_label,
         CASE WHEN sale_hour BETWEEN 6 AND 11 THEN 'Morning (6-12)' WHEN sale_hour BETWEEN 12 AND 16 THEN 'Afternoon (12-17)'
              WHEN sale_hour BETWEEN 17 AND 20 THEN 'Evening (17-21)' ELSE 'Night (21+)' END AS time_of_day
  FROM fact WHERE transaction_id IS NOT NULL AND net_revenue_ghs > 0
)"""


# Staged sales over the replayed fact table.
STAGE_SALES_SQL = "WITH " + _sql_staged_cte() + "\nSELECT * FROM staged"
