"""The category mart after every extract batch, from per-batch changes instead of rebuilds.

Each applied version of a sale changes the staged set by at most one row:
it enters when its net turns positive, leaves when it stops being positive,
and changes the category's net by the difference. Those changes are summed
per (category, batch) and accumulated over the batches in order; distinct
customers are tracked the same way, one level down, by counting each
(category, customer) pair's staged sales and noting when it turns zero or
non-zero. Every window here is partitioned by a sale, a (category,
customer) pair or a category, and holds at most one row per batch, so no
group can grow with the number of rows.

Each step can start from a state that earlier batches left: the sales, pairs
and categories as they stood. A state enters as one more row before the first
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions.money import share_pct
from salesledger.functions.text import clean_id, clean_label
from salesledger.operators.fact_load import BATCH, KEY, applied_rows

MONEY = "decimal(38,2)"


def _zero(kind: str = "bigint"):
    return F.lit(0).cast(kind)


def staged_changes(raw: DataFrame, sales: DataFrame | None = None) -> DataFrame:
    """Per applied (sale, batch): category, customer and net as staged, and the change in rows and net it makes.

    ``sales`` may give earlier results of this function, from which each sale goes on.
    """
    versions = applied_rows(raw).select(
        KEY, BATCH, clean_label(F.col("category")).alias("category"), clean_id(F.col("customer_id")).alias("customer_id"),
        "net_revenue_ghs", F.lit(False).alias("_known"))
    if sales is not None:
        latest = F.max_by(F.struct(BATCH, "category", "customer_id", "net_revenue_ghs"), BATCH).alias("_last")
        touched = sales.join(versions.select(KEY).distinct(), KEY, "left_semi").groupBy(KEY).agg(latest)
        versions = versions.unionByName(touched.select(KEY, "_last.*", F.lit(True).alias("_known")))
    by_sale = Window.partitionBy(KEY).orderBy(BATCH)
    since_insert = by_sale.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = F.coalesce(F.col("net_revenue_ghs") > 0, F.lit(False))
    with_state = versions.select(
        KEY, BATCH, "_known", "net_revenue_ghs",
        F.first("category").over(since_insert).alias("category"),
        F.first("customer_id").over(since_insert).alias("customer_id"),
        staged.cast("bigint").alias("_in"),
        F.when(staged, F.col("net_revenue_ghs")).otherwise(_zero("decimal(14,2)")).alias("_net"),
    )
    return with_state.select(
        KEY, BATCH, "_known", "category", "customer_id", "net_revenue_ghs",
        (F.col("_in") - F.coalesce(F.lag("_in").over(by_sale), _zero())).alias("d_rows"),
        (F.col("_net") - F.coalesce(F.lag("_net").over(by_sale), _zero("decimal(14,2)"))).alias("d_net"),
    ).where(~F.col("_known")).drop("_known")


def pair_changes(changes: DataFrame) -> DataFrame:
    """Change in staged sales per (category, customer, batch)."""
    return changes.where(F.col("customer_id").isNotNull()).groupBy("category", "customer_id", BATCH).agg(
        F.sum("d_rows").alias("d_rows"))


def customer_changes(pairs: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Per (category, batch): customers who gained their first staged sale minus those who lost their last.

    ``earlier`` may give the pair changes of all earlier batches.
    """
    if earlier is not None:
        same = (earlier["category"].eqNullSafe(F.col("_c"))) & (earlier["customer_id"] == F.col("_id"))
        touched = pairs.select(F.col("category").alias("_c"), F.col("customer_id").alias("_id")).distinct()
        counted = earlier.join(touched, same, "left_semi").groupBy("category", "customer_id").agg(F.sum("d_rows").alias("d_rows"))
        # Without a batch it sorts before all of them.
        pairs = pairs.unionByName(counted, allowMissingColumns=True)
    by_pair = Window.partitionBy("category", "customer_id").orderBy(F.col(BATCH).asc_nulls_first())
    running = pairs.withColumn("_n", F.sum("d_rows").over(by_pair.rowsBetween(Window.unboundedPreceding, 0)))
    present = (F.col("_n") > 0).cast("bigint")
    was_present = F.coalesce(F.lag((F.col("_n") > 0).cast("bigint")).over(by_pair), _zero())
    return running.select("category", BATCH, (present - was_present).alias("d_customers")).where(F.col(BATCH).isNotNull())


def category_totals(changes: DataFrame, customers: DataFrame, batches: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """(batch_at, category, total_transactions, unique_customers, net) after each of ``batches``.

    ``before`` may give the rows of the last earlier batch.
    """
    amounts = ("total_transactions", "unique_customers", "net")
    deltas = (
        changes.select("category", BATCH, F.col("d_rows").alias(amounts[0]), _zero().alias(amounts[1]), F.col("d_net").cast(MONEY).alias("net"))
        .unionByName(customers.select("category", BATCH, _zero().alias(amounts[0]), F.col("d_customers").alias(amounts[1]), _zero(MONEY).alias("net")))
        .groupBy("category", BATCH).agg(*[F.sum(a).cast(MONEY if a == "net" else "bigint").alias(a) for a in amounts])
    )
    calendar = batches.select(BATCH, (F.row_number().over(Window.partitionBy().orderBy(BATCH)) - 1).alias("_i"))
    indexed = deltas.join(calendar, BATCH).select("category", "_i", *amounts)
    if before is not None:
        indexed = indexed.unionByName(before.select("category", F.lit(-1).alias("_i"), *amounts))
    by_category = Window.partitionBy("category").orderBy("_i")
    so_far = by_category.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = indexed.select("category", "_i", F.lead("_i").over(by_category).alias("_next"), *[
        F.sum(a).over(so_far).cast(MONEY if a == "net" else "bigint").alias(a) for a in amounts])
    until = F.coalesce("_next", F.lit(batches.count()))
    spread = state.where("total_transactions > 0").select(
        "category", F.explode(F.sequence(F.col("_i"), until - 1)).alias("_i"), *amounts)
    return spread.join(calendar, "_i").select(F.col(BATCH).alias("batch_at"), "category", *amounts)


def with_shares(totals: DataFrame) -> DataFrame:
    """The mart's columns, with each category's share of its batch."""
    return totals.select(
        "batch_at", "category", "total_transactions", "unique_customers",
        F.col("net").cast("double").alias("total_net_revenue_ghs"),
        share_pct(F.col("net"), F.sum("net").over(Window.partitionBy("batch_at"))).alias("revenue_share_pct"),
    )


def category_mart_by_batch(raw: DataFrame) -> DataFrame:
    """``(batch_at, category)`` rows of the category mart as it stands after each batch, from the first one on."""
    changes = staged_changes(raw)
    customers = customer_changes(pair_changes(changes))
    return with_shares(category_totals(changes, customers, raw.select(BATCH).distinct()))
