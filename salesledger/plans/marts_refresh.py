"""The nightly model build: publish staged sales and rebuild the four mart tables in full.

A stored mart is a folder of versions. A refresh writes the next version whole,
and ``stored_mart`` reads the newest complete one, so a refresh replaces the
table without removing files under a running reader.
"""

from __future__ import annotations

import logging
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.operators.marts import MARTS
from salesledger.operators.quality import check_not_null, check_unique, union_all
from salesledger.operators.staging import stage_sales
from salesledger.sources import fs

log = logging.getLogger(__name__)


def staged_tests(staged: DataFrame) -> DataFrame:
    """The staged view's own tests: id unique and not null, net and category not null."""
    return union_all([
        check_unique(staged, "stage_sales", "transaction_id"),
        check_not_null(staged, "stage_sales", ("transaction_id", "net_revenue_ghs", "category")),
    ])


def stored_mart(spark: SparkSession, marts_dir: str, name: str) -> DataFrame:
    """The mart table as the last complete refresh left it."""
    folder = os.path.join(marts_dir, name)
    for version in reversed(fs.list_names(spark, folder, directories=True)):
        if fs.exists(spark, os.path.join(folder, version, "_SUCCESS")):
            return spark.read.parquet(os.path.join(folder, version))
    raise FileNotFoundError(f"no refreshed mart {name} in {marts_dir}")


def refresh_marts(fact: DataFrame, marts_dir: str, view: str = "stage_sales") -> DataFrame:
    """Publish ``stage_sales`` as a view, test it, and replace each mart table in full; one summary row per mart."""
    spark = fact.sparkSession
    staged = stage_sales(fact)
    staged.createOrReplaceTempView(view)
    for r in staged_tests(staged).collect():
        log.log(logging.INFO if r.violations == 0 else logging.WARNING, "test %s.%s %s: %d violations",
                r.target, r.column, r.check, r.violations)
    summaries, version = [], f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, build in MARTS.items():
        path = os.path.join(marts_dir, name, version)
        build(spark.table(view)).repartition(1).write.mode("errorifexists").parquet(path)
        summaries.append(
            spark.read.parquet(path).agg(
                F.count("*").alias("rows"),
                F.sum("total_transactions").cast("bigint").alias("total_transactions"),
                F.sum(F.col("total_net_revenue_ghs").cast("decimal(24,2)")).cast("double").alias("total_net_revenue_ghs"),
            ).select(F.lit(name).alias("mart"), "rows", "total_transactions", "total_net_revenue_ghs")
        )
    return union_all(summaries)


def refresh_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts kept under the shared work folder."""
    from salesledger.plans.store_sales import fact_sales
    from salesledger.session import checkpoint_root

    return refresh_marts(fact_sales(spark, data_dir), os.path.join(checkpoint_root(spark), "marts"))
