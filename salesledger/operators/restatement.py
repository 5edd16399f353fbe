"""How late sales and corrections changed each month's revenue, batch by batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesledger.operators.enrich import _sql_enriched, add_measures
from salesledger.operators.fact_load import KEY, _sql_fact_ctes
from salesledger.operators.history import VALUES

AMOUNT = "decimal(15,2)"


def _change(month: Column, new: int, added: Column, corrected: Column) -> Column:
    return F.struct(month.alias("sale_month"), F.lit(new).alias("new"), added.cast(AMOUNT).alias("added"),
                    corrected.cast(AMOUNT).alias("corrected"))


def revenue_restatement(history: DataFrame) -> DataFrame:
    """Per sale month and batch that touched it: new and corrected sales, what each changed, and the revenue afterwards.

    ``history`` is the table of sale versions. A correction that moves a sale to another month counts in both; sales
    without a time form a month of their own, null. A version without a net revenue counts as 0.
    """
    versions = add_measures(history).select(
        KEY, "version", "valid_from", F.trunc("timestamp", "month").alias("month"),
        F.coalesce("net_revenue_ghs", F.lit(0)).cast(AMOUNT).alias("net"))
    before = F.lag(F.struct("month", "net")).over(Window.partitionBy(KEY).orderBy("valid_from"))
    month, net, nothing = F.col("month"), F.col("net"), F.lit(0)
    old_month, old_net = F.col("before.month"), F.col("before.net")
    changes = (
        F.when(F.col("version") == 1, F.array(_change(month, 1, net, nothing)))
        .when(month.eqNullSafe(old_month), F.array(_change(month, 0, nothing, net - old_net)))
        .otherwise(F.array(_change(month, 0, nothing, net), _change(old_month, 0, nothing, -old_net)))
    )
    by_batch = versions.withColumn("before", before).select(F.col("valid_from").alias("batch_at"), F.inline(changes)).groupBy(
        "sale_month", "batch_at").agg(F.sum("new").alias("new_sales"), F.count_if(F.col("new") == 0).alias("corrected_sales"),
                                      F.sum("added").alias("added"), F.sum("corrected").alias("corrected"))
    so_far = Window.partitionBy("sale_month").orderBy("batch_at").rowsBetween(Window.unboundedPreceding, 0)
    return by_batch.select(
        "sale_month", "batch_at", "new_sales", "corrected_sales", F.col("added").cast("double").alias("added_revenue"),
        F.col("corrected").cast("double").alias("corrected_revenue"),
        F.sum(F.col("added") + F.col("corrected")).over(so_far).cast("double").alias("net_revenue"))


_ROW = "row(" + ", ".join(f'"{c}"' for c in VALUES) + ")"

# Reference SQL (DuckDB) over the extract. Revenue is summed anew over the versions valid at each batch.
REVENUE_RESTATEMENT_SQL = "WITH " + _sql_fact_ctes() + f""",
rows_before AS (
  SELECT *, lag({_ROW}) OVER sale AS earlier, row_number() OVER sale AS place
  FROM accepted WINDOW sale AS (PARTITION BY transaction_id ORDER BY extracted_at)
),
starts AS (SELECT * EXCLUDE (earlier, place) FROM rows_before WHERE place = 1 OR earlier IS DISTINCT FROM {_ROW}),
valued AS ({_sql_enriched("starts", "extracted_at", ", extracted_at")}),
versions AS (
  SELECT transaction_id, CAST(date_trunc('month', "timestamp") AS DATE) AS sale_month, coalesce(net_revenue_ghs, 0) AS net,
         extracted_at AS valid_from, lead(extracted_at) OVER sale AS valid_to, row_number() OVER sale AS version
  FROM valued WINDOW sale AS (PARTITION BY transaction_id ORDER BY extracted_at)
),
changes AS (
  SELECT sale_month, valid_from AS batch_at, transaction_id, version = 1 AS is_new, net FROM versions
  UNION ALL SELECT sale_month, valid_to, transaction_id, false, -net FROM versions WHERE valid_to IS NOT NULL
),
batches AS (
  SELECT sale_month, batch_at, count(*) FILTER (is_new) AS new_sales,
         count(DISTINCT transaction_id) FILTER (NOT is_new) AS corrected_sales,
         coalesce(sum(net) FILTER (is_new), 0) AS added, coalesce(sum(net) FILTER (NOT is_new), 0) AS corrected
  FROM changes GROUP BY ALL
)
SELECT b.sale_month, batch_at, new_sales, corrected_sales, CAST(added AS DOUBLE) AS added_revenue,
       CAST(corrected AS DOUBLE) AS corrected_revenue, CAST(coalesce(sum(v.net), 0) AS DOUBLE) AS net_revenue
FROM batches b LEFT JOIN versions v
  ON v.sale_month IS NOT DISTINCT FROM b.sale_month AND v.valid_from <= batch_at AND (v.valid_to IS NULL OR v.valid_to > batch_at)
GROUP BY ALL"""
