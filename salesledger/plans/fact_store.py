"""The stored sales fact: Parquet partitioned by sale month, loaded by merging batches into it.

A load merges the months that its batches touch and replaces them by Spark's
dynamic partition overwrite. The merged months are first written aside, so a
load that stops while it replaces them is completed by the next one. The
batch log is written last: a batch without an entry there is applied again,
which does no harm. Run one load at a time.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger.operators.enrich import FACT_COLUMNS
from salesledger.operators.fact_load import (
    BATCH, INSERTED_BY, KEY, UPDATED_BY, batch_run_time, inserted_sales, inserting_versions, load_log, merge_sales, rejected_rows,
    stamped_versions,
)
from salesledger.sources import fs
from salesledger.sources.loads import append_load, finished_loads, new_load, read_loads
from salesledger.sources.schemas import FACT_SALES, TRANSACTIONS_RAW, ddl
from salesledger.sources.warehouse import WarehouseUnavailable

log = logging.getLogger(__name__)

STORED = T.StructType([*FACT_SALES.fields, *ddl(f"{INSERTED_BY} timestamp_ntz, {UPDATED_BY} timestamp_ntz").fields])
REJECTS = T.StructType([*TRANSACTIONS_RAW.fields, *ddl("batch_at timestamp_ntz, load string").fields])
BATCH_LOG = ddl("batch_at timestamp_ntz, rows_read bigint, inserted bigint, updated bigint, rejected bigint, "
                "net_revenue_ghs double, gross_profit_ghs double, load string")


def sale_month() -> Column:
    """The month folder of a sale as one number; 0 for sales without a time."""
    return F.coalesce(F.col("sale_year").cast("int") * 12 + F.col("sale_month"), F.lit(0))


def by_month(sales: DataFrame) -> DataFrame:
    """Rows of a month side by side: a busy month spreads over several files, a quiet one stays in a single file."""
    return sales.hint("rebalance", "sale_year", "sale_month")


@dataclass
class FactSalesStore:
    spark: SparkSession
    root: str

    def _at(self, name: str) -> str:
        return os.path.join(self.root, name)

    def check_reachable(self) -> None:
        """Raises ``WarehouseUnavailable`` when the folder's file system does not answer."""
        try:
            fs.exists(self.spark, self.root)
        except Py4JJavaError as error:
            raise WarehouseUnavailable(f"cannot reach {self.root}: {error.java_exception}") from error

    # -- reads ---------------------------------------------------------------
    def _stored(self) -> DataFrame:
        path = self._at("sales")
        if not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], STORED)
        return self.spark.read.schema(STORED).parquet(path).where(F.col(KEY).isNotNull())

    def table(self) -> DataFrame:
        """Every stored sale (none before the first load)."""
        return self._stored().select(*FACT_COLUMNS)

    def updated_sales(self) -> DataFrame:
        """The stored sales that a later batch than their first one updated. Only these can differ from their latest row."""
        return self._stored().where(~F.col(INSERTED_BY).eqNullSafe(F.col(UPDATED_BY))).select(*FACT_COLUMNS)

    def is_loaded(self) -> bool:
        return bool(finished_loads(self.spark, self._at("batches")))

    def _first_entries(self) -> DataFrame:
        entries = read_loads(self.spark, self._at("batches"), BATCH_LOG)
        return entries.groupBy("batch_at").agg(F.min_by(F.struct("*"), "load").alias("entry")).select("entry.*")

    def batch_log(self) -> DataFrame:
        """Per batch, as it was first applied: rows read, ids inserted, updated and rejected, net revenue and profit."""
        return self._first_entries().drop("load")

    def rejects(self) -> DataFrame:
        """Every rejected extract row of the batches in the log, with its batch."""
        rejected = read_loads(self.spark, self._at("rejects"), REJECTS)
        return rejected.join(self._first_entries(), ["batch_at", "load"], "left_semi").select(REJECTS.fieldNames()[:-1])

    def pending(self, raw: DataFrame) -> DataFrame:
        """Extract rows of batches that are not in the batch log."""
        done = self.batch_log().select(F.col("batch_at").alias(BATCH))
        return raw.join(done, BATCH, "left_anti").select(raw.columns)

    # -- writes --------------------------------------------------------------
    def _replace_months(self, sales: DataFrame) -> None:
        sales.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("sale_year", "sale_month").parquet(self._at("sales"))

    def _complete_last_load(self) -> None:
        """Replace the months of a load that stopped after its merged months were written aside."""
        logged = finished_loads(self.spark, self._at("batches"))
        for load in finished_loads(self.spark, self._at("merged")):
            if not logged or load > logged[-1]:
                self._replace_months(by_month(read_loads(self.spark, self._at("merged"), STORED, [load])))

    def _merge(self, incoming: DataFrame, load: str) -> None:
        """Merge ``incoming``, one row per sale, into the months that hold its sales or will take them."""
        stored = self._stored()
        held = stored.join(incoming.select(KEY), KEY, "left_semi").select(sale_month().alias("month"))
        months = [r.month for r in held.union(incoming.select(sale_month())).distinct().collect()]
        touched = stored.where(sale_month().isin(months))
        # A month is only replaced if it gets a row. One without an id stands in for a month that loses all its sales.
        keepers = touched.select("sale_year", "sale_month").distinct()
        # Most sales are on one side only, so combining before the shuffle would only make rows longer.
        merged = merge_sales(touched.unionByName(incoming).repartition(KEY)).unionByName(keepers, allowMissingColumns=True)
        self._replace_months(by_month(append_load(merged.select(STORED.fieldNames()), self._at("merged"), load)))

    def load(self, raw: DataFrame, run_time: Callable[[Column], Column] = batch_run_time) -> DataFrame:
        """Apply all batches of ``raw``, new, old or known ones; returns their log entries.

        ``run_time`` gives a batch's processing time from its extract time.
        """
        load = new_load()
        self._complete_last_load()
        # The versions of each sale feed the table, the rejects and the log, so they are stored once.
        versions = append_load(stamped_versions(raw), self._at("resolved"), load)
        # Conflicts are few as a rule. In a table of their own Spark sees that, and need not move the extract to find their rows.
        conflicts = append_load(versions.where("rejected").select(KEY, BATCH, "rejected"), self._at("conflicts"), load)
        append_load(rejected_rows(raw, conflicts).withColumn("load", F.lit(load)), self._at("rejects"), load)
        entries = load_log(raw, run_time, versions, self._stored() if self.is_loaded() else None)
        entries = entries.withColumn("load", F.lit(load)).repartition(1)
        inserting = inserting_versions(versions)
        made = [self._at("resolved"), self._at("conflicts")]
        if fs.exists(self.spark, self._at("sales")):
            # Which sales are new shows only before they are merged.
            entries = append_load(entries, self._at("counted"), load)
            self._merge(inserted_sales(inserting, run_time), load)
            made += [self._at(name) for name in ("counted", "merged")]
        else:
            # The extract's columns are fewer than the fact's, so rows move to their months before they are enriched.
            months = {"sale_year": F.year("timestamp"), "sale_month": F.month("timestamp")}
            self._replace_months(inserted_sales(by_month(inserting.withColumns(months)), run_time))
        logged = append_load(entries, self._at("batches"), load).drop("load")
        for table in made:
            fs.delete_tree(self.spark, os.path.join(table, load))
        log.info("load %s merged into %s", load, self._at("sales"))
        return logged

    def catch_up(self, raw: DataFrame) -> DataFrame | None:
        """Apply every batch of ``raw`` that is not in the batch log, in one load; returns their log entries, if any.

        Each batch's processing time is its own run time, so the result equals applying the batches one at a time.
        """
        todo = self.pending(raw) if self.is_loaded() else raw
        return None if todo.isEmpty() else self.load(todo)

    def apply_batch(self, batch_raw: DataFrame, batch_at: _dt.datetime, processed_at: _dt.datetime) -> dict:
        """Apply one extract batch (all rows with ``extracted_at = batch_at``).

        Returns the batch's outcome: rows read, ids inserted, updated and
        rejected, and the net revenue and profit of its enriched rows; zeros
        when the batch has no rows.
        """
        self.check_reachable()
        if batch_raw.isEmpty():
            return {"batch_at": batch_at, **dict.fromkeys(BATCH_LOG.fieldNames()[1:-1], 0)}
        return self.load(batch_raw, lambda _batch: F.lit(processed_at).cast("timestamp_ntz")).first().asDict()
