"""Versions of each sale: which values it had, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.operators.fact_load import BATCH, KEY, batch_versions
from salesledger.sources.schemas import TRANSACTIONS_RAW

VALUES = [c for c in TRANSACTIONS_RAW.fieldNames() if c not in (KEY, BATCH)]


def version_starts(raw: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """(transaction_id, valid_from, values): the applied rows of ``raw`` that differ from the sale's row before.

    Rows apply as in the sales fact: repeats in a batch count once, and two different rows for one sale change nothing.
    ``earlier`` may give the version starts of all earlier batches.
    """
    applied = batch_versions(raw).where(~F.col("rejected")).select(
        KEY, F.col(BATCH).alias("valid_from"), F.struct(*VALUES).alias("row"), F.lit(True).alias("is_new"))
    if earlier is not None:
        last = F.max_by(F.struct("valid_from", F.struct(*VALUES).alias("row")), "valid_from").alias("last")
        current = earlier.join(applied.select(KEY).distinct(), KEY, "left_semi").groupBy(KEY).agg(last)
        applied = applied.unionByName(current.select(KEY, "last.*", F.lit(False).alias("is_new")))
    before = F.lag("row").over(Window.partitionBy(KEY).orderBy("valid_from"))
    changed = applied.withColumn("changed", before.isNull() | ~before.eqNullSafe(F.col("row")))
    return changed.where("is_new AND changed").select(KEY, "valid_from", "row.*")


def sale_history(starts: DataFrame) -> DataFrame:
    """Numbered versions with the time each was valid, its end excluded; the current one has no end."""
    by_sale = Window.partitionBy(KEY).orderBy("valid_from")
    return starts.select(
        KEY, F.row_number().over(by_sale).alias("version"), "valid_from",
        F.lead("valid_from").over(by_sale).alias("valid_to"), *VALUES)
