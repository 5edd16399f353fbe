"""Stored state that new extract batches extend: the history of each sale, and the category mart after every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.operators.fact_load import BATCH
from salesledger.operators.history import VALUES, sale_history, version_starts
from salesledger.operators.incremental_mart import category_totals, customer_changes, pair_changes, staged_changes, with_shares
from salesledger.operators.restatement import revenue_restatement
from salesledger.session import work_folder
from salesledger.sources.loads import BatchedTables, new_load
from salesledger.sources.schemas import TRANSACTIONS_RAW, ddl

STARTS = ddl("transaction_id string, valid_from timestamp_ntz")
for _name in VALUES:
    STARTS.add(TRANSACTIONS_RAW[_name])

SALES = ddl("transaction_id string, extracted_at timestamp_ntz, category string, customer_id string, "
            "net_revenue_ghs decimal(14,2), d_rows bigint, d_net decimal(15,2)")
PAIRS = ddl("category string, customer_id string, extracted_at timestamp_ntz, d_rows bigint")
TOTALS = ddl("batch_at timestamp_ntz, category string, total_transactions bigint, unique_customers bigint, net decimal(38,2)")


class SaleHistory(BatchedTables):
    """Every version of each sale. Only the starts of versions are stored, so a new batch adds rows and changes none."""

    def extend(self, raw: DataFrame) -> None:
        """Add the versions that start in batches newer than those stored; older batches have no effect."""
        load, rows = new_load(), self.newer(raw, BATCH)
        self.append("starts", version_starts(rows, self.read("starts", STARTS)), load)
        self.record(rows.select(BATCH).distinct(), load)

    def table(self) -> DataFrame:
        return sale_history(self.read("starts", STARTS))


class CategoryMart(BatchedTables):
    """The category mart after every batch, kept up from the sales, customers and totals that earlier batches left."""

    def update(self, raw: DataFrame) -> None:
        """Bring the mart up to date with batches newer than those stored, one mart per batch."""
        load, rows = new_load(), self.newer(raw, BATCH)
        batches = self.append("calendar", rows.select(BATCH).distinct(), load)
        totals = self.read("totals", TOTALS)
        last = totals.agg(F.max("batch_at").alias("batch_at"))
        changes = self.append("sales", staged_changes(rows, self.read("sales", SALES)), load)
        earlier = self.read("pairs", PAIRS)
        pairs = self.append("pairs", pair_changes(changes), load)
        self.append("totals", category_totals(changes, customer_changes(pairs, earlier), batches,
                                              totals.join(F.broadcast(last), "batch_at", "left_semi")), load)
        self.record(batches, load)

    def table(self) -> DataFrame:
        return with_shares(self.read("totals", TOTALS))


def _newest_apart(raw: DataFrame) -> list[DataFrame]:
    """The batches before the newest one, and the newest, as a daily run meets them."""
    newest = F.lit(str(raw.agg(F.max(BATCH)).first()[0])).cast("timestamp_ntz")
    return [raw.where(F.col(BATCH) < newest), raw.where(F.col(BATCH) == newest)]


def sale_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of every sale, from a stored history that the newest batch extends."""
    from salesledger.plans.store_sales import raw_transactions

    history = SaleHistory(spark, work_folder(spark, "sale_history"))
    for batches in _newest_apart(raw_transactions(spark, data_dir)):
        history.extend(batches)
    return history.table()


def revenue_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each batch changed in the revenue of each month, from the stored history of sales."""
    return revenue_restatement(sale_history_job(spark, data_dir))


def incremental_mart_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category mart after every batch, from a stored mart that the newest batch brings up to date."""
    from salesledger.plans.store_sales import raw_transactions

    mart = CategoryMart(spark, work_folder(spark, "category_mart"))
    for batches in _newest_apart(raw_transactions(spark, data_dir)):
        mart.update(batches)
    return mart.table().orderBy("batch_at", F.col("total_net_revenue_ghs").desc())
