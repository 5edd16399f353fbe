"""Batches kept in files while the warehouse is unreachable, and loaded into the sales fact afterwards.

A fallback file holds every row of its batch as it was enriched, repeated and
conflicting rows included, and beside it the extract's own values where
enrichment rounds them. So loading the file is loading the batch itself.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger.operators.enrich import enrich_transactions
from salesledger.operators.fact_load import BATCH, batch_run_time
from salesledger.plans.fact_store import FactSalesStore
from salesledger.session import work_folder
from salesledger.sources import fs
from salesledger.sources.loads import append_load, new_load, read_loads
from salesledger.sources.schemas import FACT_SALES, TRANSACTIONS_RAW, ddl
from salesledger.sources.snapshots import EXACT_CSV_OPTIONS, read_csv

log = logging.getLogger(__name__)

# Columns of the file that hold the extract's values of these columns.
EXTRACTED = {"unit_price_ghs": "extracted_price", "quantity": "extracted_quantity", "discount_pct": "extracted_discount"}
FALLBACK = T.StructType([*FACT_SALES.fields, *ddl(
    "extracted_price double, extracted_quantity int, extracted_discount double, cost_ratio double, extracted_at timestamp_ntz").fields])
LOADED_FILES = ddl("file string")


def write_fallback_files(raw: DataFrame, folder: str, run_time: Callable[[Column], Column] = batch_run_time) -> list[str]:
    """Write each batch of ``raw`` as ``sales_YYYYMMDD_HHMMSS.csv``, named by its run time; returns the paths.

    A file is a folder of CSV parts with headers, which Spark reads as one file. All batches are written in one job and
    get their names once complete.
    """
    spark = raw.sparkSession
    name = F.concat(F.lit("sales_"), F.date_format(run_time(F.col(BATCH)), "yyyyMMdd_HHmmss"), F.lit(".csv"))
    # Rows move to their file before they are enriched, while they are short.
    kept = raw.withColumn("file", name).hint("rebalance", "file").withColumns(
        {name: F.col(column) for column, name in EXTRACTED.items()})
    rows = enrich_transactions(kept, run_time(F.col(BATCH)), keep=[*FALLBACK.fieldNames()[len(FACT_SALES):], "file"])
    writing = os.path.join(folder, f"_writing_{new_load()}")
    rows.write.partitionBy("file").options(**EXACT_CSV_OPTIONS).csv(writing)
    paths = []
    for part in fs.list_names(spark, writing, directories=True):
        path = os.path.join(folder, part.removeprefix("file="))
        if fs.exists(spark, path) or not fs.rename(spark, os.path.join(writing, part), path):
            raise FileExistsError(f"could not publish {path}")
        paths.append(path)
    fs.delete_tree(spark, writing)
    return paths


def read_fallback_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The extract rows that fallback files were written from, value for value."""
    rows = read_csv(spark, list(paths), FALLBACK, EXACT_CSV_OPTIONS)
    return rows.select(*[F.col(EXTRACTED.get(c, c)).alias(c) for c in TRANSACTIONS_RAW.fieldNames()])


def load_fallback_files(store: FactSalesStore, folder: str) -> list[str]:
    """Load the files of ``folder`` that were not loaded before into the sales fact; returns their names.

    The table is then what it would be if each batch had been loaded in its turn. Loaded files are recorded beside the
    table. One that is loaded again, because a load stopped before its record, changes nothing.
    """
    record = os.path.join(store.root, "fallback_files")
    known = {r.file for r in read_loads(store.spark, record, LOADED_FILES).collect()}
    names = [n for n in fs.list_names(store.spark, folder) if n.startswith("sales_") and n.endswith(".csv") and n not in known]
    if names:
        store.load(read_fallback_files(store.spark, [os.path.join(folder, n) for n in names]))
        append_load(store.spark.createDataFrame([(n,) for n in names], LOADED_FILES), record)
        log.info("%d fallback files loaded from %s", len(names), folder)
    return names


def replay_fallback_batches(store: FactSalesStore, raw: DataFrame, unreachable: Sequence[_dt.datetime], folder: str) -> DataFrame:
    """Load ``raw`` with the batches in ``unreachable`` kept in ``folder`` first and loaded last; returns the table."""
    missed = F.col(BATCH).isin([F.lit(str(batch)).cast("timestamp_ntz") for batch in unreachable])
    store.catch_up(raw.where(~missed))
    write_fallback_files(raw.where(missed), folder)
    load_fallback_files(store, folder)
    return store.table()


def replay_fallback_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact after an outage at every second batch, once the fallback files are loaded."""
    from salesledger.plans.store_sales import fact_store, raw_transactions

    raw = raw_transactions(spark, data_dir)
    batches = [r[0] for r in raw.select(BATCH).distinct().orderBy(BATCH).collect()]
    return replay_fallback_batches(fact_store(spark), raw, batches[1::2], work_folder(spark, "fallback"))
