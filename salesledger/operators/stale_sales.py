"""Stored sales whose other columns fell behind when a correction updated only their net revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.operators.enrich import FACT_COLUMNS
from salesledger.operators.fact_load import BATCH, KEY, _sql_fact_ctes, applied_rows

COMPARED = [c for c in FACT_COLUMNS if c not in (KEY, "processed_at")]


def differing_columns(left: str, right: str, columns: Sequence[str]) -> Column:
    """Names of the fields that differ between two struct columns, in order; two nulls are equal."""
    return F.array_compact(F.array(*[
        F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in columns]))


def latest_rows(raw: DataFrame) -> DataFrame:
    """(transaction_id, batch_at, latest): each sale as the last batch that applied it has it, enriched."""
    return applied_rows(raw).groupBy(KEY).agg(
        F.max(BATCH).alias("batch_at"), F.max_by(F.struct(*COMPARED), BATCH).alias("latest"))


def stale_sales(fact: DataFrame, raw: DataFrame) -> DataFrame:
    """Sales of ``fact`` that differ from their latest extract row, with the names of the stale columns."""
    stored = fact.select(KEY, F.struct(*COMPARED).alias("stored"))
    compared = stored.join(latest_rows(raw), KEY).withColumn("stale", differing_columns("stored", "latest", COMPARED))
    return compared.where(F.size("stale") > 0).select(
        KEY, "batch_at", F.array_join("stale", ",").alias("stale_columns"), "stored.net_revenue_ghs",
        F.col("stored.gross_profit_ghs").alias("stored_profit_ghs"), F.col("latest.gross_profit_ghs").alias("latest_profit_ghs"))


# Reference SQL (DuckDB) over the extract.
STALE_SALES_SQL = "WITH " + _sql_fact_ctes() + """,
latest AS (SELECT * FROM applied QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) = 1),
compared AS (
  SELECT f.transaction_id, l.extracted_at AS batch_at, f.net_revenue_ghs, f.gross_profit_ghs AS stored_profit_ghs,
         l.gross_profit_ghs AS latest_profit_ghs, concat_ws(',', """ + ", ".join(
    f"CASE WHEN f.\"{c}\" IS DISTINCT FROM l.\"{c}\" THEN '{c}' END" for c in COMPARED) + """) AS stale_columns
  FROM fact f JOIN latest l USING (transaction_id)
)
SELECT * FROM compared WHERE stale_columns <> ''"""
