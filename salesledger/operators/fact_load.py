"""Upsert rules of the sales fact, as merges that do not depend on their order.

A batch is the set of extract rows sharing one ``extracted_at``. Batches apply
in ascending order. Within a batch identical rows count once, and a
``transaction_id`` with two different rows is rejected for that batch. Applying
a row inserts a new ``transaction_id`` with all its columns; a known one keeps
every column from its insert except ``net_revenue_ghs`` and ``processed_at``,
which take the batch's values (an incoming null net included).

So a sale only depends on the first and the last batch that applied it. Rows
carry both as stamps, and ``merge_sales`` takes each column from the right one.
Merging stored rows with any batches, in any order and any number of times,
gives what applying each batch once in order gives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions.money import total
from salesledger.operators.enrich import FACT_COLUMNS, add_measures, enrich_transactions

KEY = "transaction_id"
BATCH = "extracted_at"
UPDATED_ON_MATCH = ("net_revenue_ghs", "processed_at")
INSERTED_BY, UPDATED_BY = "inserted_by", "updated_by"


def batch_run_time(batch_at: Column) -> Column:
    """Processing time of a replayed batch: the time its scheduled run fired."""
    return batch_at


def _row_columns(raw: DataFrame) -> list[str]:
    return [c for c in raw.columns if c not in (KEY, BATCH)]


def batch_versions(raw: DataFrame) -> DataFrame:
    """One row per (transaction_id, batch): the batch's single distinct row, or a rejection.

    Columns: the key, ``extracted_at``, ``rows`` (input rows, repeats included),
    ``rejected`` (two different rows in the batch) and the row's columns
    (null when rejected). Rows are clustered by ``transaction_id`` first, so the
    per-id aggregation that usually follows needs no second shuffle.
    """
    fields = _row_columns(raw)
    row = F.struct(*fields)
    grouped = (
        raw.where(F.col(KEY).isNotNull())
        .repartition(KEY)
        .groupBy(KEY, BATCH)
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"), F.count("*").alias("rows"))
        .withColumn("rejected", ~F.col("_lo").eqNullSafe(F.col("_hi")))
    )
    return grouped.select(
        KEY, BATCH, "rows", "rejected",
        *[F.when(~F.col("rejected"), F.col(f"_lo.{c}")).alias(c) for c in fields],
    )


def stamped_versions(raw: DataFrame) -> DataFrame:
    """``batch_versions`` with what all batches together make of each sale.

    Every version carries the first and the last batch that applied its sale and the net revenue of that last batch.
    So the sales, the batch log and the rejects follow from these rows without bringing a sale's versions together again.
    """
    versions = batch_versions(raw)
    measured = add_measures(versions).select(*versions.columns, "net_revenue_ghs")
    applied, sale = ~F.col("rejected"), Window.partitionBy(KEY)
    return measured.withColumns({
        INSERTED_BY: F.min(F.when(applied, F.col(BATCH))).over(sale),
        "_last": F.max(F.when(applied, F.struct(BATCH, "net_revenue_ghs"))).over(sale),
    }).select(*versions.columns, INSERTED_BY, F.col(f"_last.{BATCH}").alias(UPDATED_BY),
              F.col("_last.net_revenue_ghs").alias("latest_net_ghs"))


def applied_rows(raw: DataFrame, run_time: Callable[[Column], Column] = batch_run_time) -> DataFrame:
    """Enriched rows that a batch applies: one per accepted (transaction_id, batch)."""
    accepted = batch_versions(raw).where(~F.col("rejected")).drop("rows", "rejected")
    return enrich_transactions(accepted, run_time(F.col(BATCH)), keep=(BATCH,))


def merge_sales(rows: DataFrame) -> DataFrame:
    """One row per sale from fact rows that carry the batches that inserted and last updated them.

    Net revenue and processing time come from the latest batch, all other columns from the earliest. A batch applied
    again only brings a newer processing time.
    """
    inserted = F.struct(*[c for c in FACT_COLUMNS if c != KEY and c not in UPDATED_ON_MATCH])
    per_id = rows.groupBy(KEY).agg(
        F.min_by(inserted, F.col(INSERTED_BY)).alias("_first"),
        F.max_by(F.struct(*UPDATED_ON_MATCH), F.struct(UPDATED_BY, "processed_at")).alias("_last"),
        F.min(INSERTED_BY).alias(INSERTED_BY),
        F.max(UPDATED_BY).alias(UPDATED_BY),
    )
    return per_id.select(
        *[
            F.col(f"_last.{c}").alias(c) if c in UPDATED_ON_MATCH
            else F.col(KEY) if c == KEY
            else F.col(f"_first.{c}").alias(c)
            for c in FACT_COLUMNS
        ],
        INSERTED_BY, UPDATED_BY,
    )


def inserting_versions(versions: DataFrame) -> DataFrame:
    """The one row of each sale in ``stamped_versions`` that inserted it."""
    return versions.where(~F.col("rejected") & F.col(BATCH).eqNullSafe(F.col(INSERTED_BY)))


def inserted_sales(rows: DataFrame, run_time: Callable[[Column], Column] = batch_run_time) -> DataFrame:
    """Fact rows of ``inserting_versions``, with the batches that inserted and last updated them."""
    sales = enrich_transactions(rows, run_time(F.col(UPDATED_BY)), keep=(INSERTED_BY, UPDATED_BY, "latest_net_ghs"))
    return sales.withColumn("net_revenue_ghs", F.col("latest_net_ghs")).drop("latest_net_ghs")


def replay_fact_sales(raw: DataFrame, run_time: Callable[[Column], Column] = batch_run_time) -> DataFrame:
    """The fact table after applying every batch of ``raw`` in order to an empty table."""
    return inserted_sales(inserting_versions(stamped_versions(raw)), run_time).select(*FACT_COLUMNS)


def load_log(raw: DataFrame, run_time: Callable[[Column], Column] = batch_run_time,
             versions: DataFrame | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Per batch: rows read, ids inserted, updated and rejected, and the batch's net and profit.

    An id in ``stored``, the table before these batches, counts as updated from its first batch on.

    Net and profit are sums over the batch's enriched rows as read, repeats
    included, so they are the figures observed on the rows being written.
    ``versions`` may pass ``stamped_versions(raw)`` when it is already computed.
    """
    versions = stamped_versions(raw) if versions is None else versions
    is_new = F.col(BATCH) == F.col(INSERTED_BY)
    outcomes = (
        versions.groupBy(BATCH)
        .agg(
            F.count_if(~F.col("rejected") & is_new).alias("inserted"),
            F.count_if(~F.col("rejected") & ~is_new).alias("updated"),
            F.count_if(F.col("rejected")).alias("rejected"),
        )
    )
    if stored is not None:
        # An inner join may send the smaller side, as a rule the batches, to the other, so that the table stays where it is.
        known = inserting_versions(versions).select(KEY, BATCH).join(stored.select(KEY), KEY)
        outcomes = outcomes.join(known.groupBy(BATCH).agg(F.count("*").alias("_known")), BATCH, "left").withColumns({
            "inserted": F.col("inserted") - F.coalesce("_known", F.lit(0)),
            "updated": F.col("updated") + F.coalesce("_known", F.lit(0)),
        })
    return load_metrics(raw, run_time).join(outcomes, BATCH, "left").select(
        F.col(BATCH).alias("batch_at"),
        F.col("rows").alias("rows_read"),
        F.coalesce("inserted", F.lit(0)).alias("inserted"),
        F.coalesce("updated", F.lit(0)).alias("updated"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
        "net_revenue_ghs",
        "gross_profit_ghs",
    )


def load_metrics(raw: DataFrame, run_time: Callable[[Column], Column] = batch_run_time) -> DataFrame:
    """Row count, net revenue and profit of each batch's enriched input rows (map-side combined)."""
    enriched = enrich_transactions(raw, run_time(F.col(BATCH)), keep=(BATCH,))
    return enriched.groupBy(BATCH).agg(
        F.count("*").alias("rows"),
        total(F.col("net_revenue_ghs")).alias("net_revenue_ghs"),
        total(F.col("gross_profit_ghs")).alias("gross_profit_ghs"),
    )


def rejected_rows(raw: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Every input row of a (transaction_id, batch) that was rejected, with its batch."""
    versions = batch_versions(raw) if versions is None else versions
    rejected = versions.where("rejected").select(KEY, BATCH)
    return raw.join(rejected, [KEY, BATCH], "left_semi").withColumn("batch_at", F.col(BATCH))


def _sql_fact_ctes() -> str:
    from salesledger.operators.enrich import RAW_TRANSACTIONS_SQL, _sql_enriched

    columns = ", ".join(f'f."{c}"' if c != "timestamp" else 'f."timestamp"' for c in FACT_COLUMNS
                        if c not in UPDATED_ON_MATCH)
    return f"""
raw AS ({RAW_TRANSACTIONS_SQL}),
accepted AS (
  SELECT * FROM (SELECT DISTINCT * FROM raw WHERE transaction_id IS NOT NULL)
  QUALIFY count(*) OVER (PARTITION BY transaction_id, extracted_at) = 1
),
applied AS ({_sql_enriched("accepted", "extracted_at", ", extracted_at")}),
fact AS (
  SELECT {columns}, l.net_revenue_ghs, l.processed_at
  FROM (SELECT * FROM applied QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at) = 1) f
  JOIN (SELECT transaction_id, net_revenue_ghs, processed_at FROM applied
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC) = 1) l
  USING (transaction_id)
)"""


# The sales fact after every extract batch, each batch processed at its extract time.
FACT_SALES_SQL = "WITH " + _sql_fact_ctes() + "\nSELECT " + ", ".join(f'"{c}"' for c in FACT_COLUMNS) + " FROM fact"
