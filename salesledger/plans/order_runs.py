"""Order-system runs: fact snapshots, the report run and the master run.

The facts are built once per run and written to the shared folder; every
report then reads that written copy, so the order tables are scanned once and
a lost executor only costs the stage it was running.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesledger.operators import order_reports as R
from salesledger.operators.order_facts import build_fact_items, build_fact_orders, completed_items, returned_orders
from salesledger.session import work_folder
from salesledger.sources.order_model import OrderModel, read_order_model, read_order_tables, read_report
from salesledger.sources.schemas import FACT_ITEMS, FACT_ORDERS
from salesledger.sources.snapshots import CSV_OPTIONS, latest_snapshot, read_latest_snapshot, write_snapshot

log = logging.getLogger(__name__)

REPORT_FILES = (
    "monthly_revenue", "top_products", "salesperson_performance", "regional_revenue", "payment_methods",
    "returns_analysis",
)
EXPORT_DROPS = {"top_products": ("Margin_pct", "rank"), "regional_revenue": ("Margin_pct",)}


def snapshot_order_facts(fact_orders: DataFrame, fact_items: DataFrame, folder: str,
                         stamp: _dt.datetime | None = None) -> dict[str, str]:
    """Write both facts as snapshots under one stamp; returns their paths."""
    at = stamp or _dt.datetime.now()
    return {
        "fact_orders": write_snapshot(fact_orders, folder, "fact_orders", at),
        "fact_items": write_snapshot(fact_items, folder, "fact_items", at),
    }


def report_frames(orders: DataFrame, items: DataFrame | None) -> dict[str, DataFrame]:
    """The six exported reports; without an item fact the product report is skipped."""
    frames = {
        "monthly_revenue": R.monthly_order_revenue(orders),
        "salesperson_performance": R.salesperson_performance(orders),
        "regional_revenue": R.regional_revenue(orders),
        "payment_methods": R.payment_methods(orders),
        "returns_analysis": returned_orders(orders),
    }
    if items is not None:
        frames["top_products"] = R.top_products(completed_items(items, orders))
    return {name: frames[name].drop(*EXPORT_DROPS.get(name, ())) for name in REPORT_FILES if name in frames}


def write_report(report: DataFrame, out_dir: str, name: str) -> int:
    """Write ``out_dir/NAME.csv`` with a header and return the number of rows written, counted on the way."""
    written = Observation()
    counted = report.observe(written, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("errorifexists").options(**CSV_OPTIONS).csv(os.path.join(out_dir, f"{name}.csv"))
    return written.get.get("rows", 0)


def write_reports(orders: DataFrame, items: DataFrame | None, out_dir: str) -> DataFrame:
    """Write each report to ``out_dir``, a folder of this run; one ``(report, rows)`` row per file.

    Aggregated reports are written as one file; the row-level returns export
    keeps its partitions.
    """
    counts = []
    for name, frame in report_frames(orders, items).items():
        rows = write_report(frame if name == "returns_analysis" else frame.coalesce(1), out_dir, name)
        counts.append((name, rows))
        log.info("report %s: %d rows", name, rows)
    summary = R.executive_summary(orders).first()
    returns = R.returns_summary(orders).first()
    log.info("executive summary: %s", summary.asDict() if summary else None)
    log.info("returns summary: %s", returns.asDict() if returns else None)
    return orders.sparkSession.createDataFrame(counts, "report string, rows bigint")


def reports_from_snapshots(spark: SparkSession, snapshots: str, out_dir: str) -> DataFrame:
    """Write the reports from the newest snapshots; without a line snapshot only the product report is left out."""
    orders, items = read_latest_snapshot(spark, snapshots, "fact_orders", FACT_ORDERS), None
    if latest_snapshot(spark, snapshots, "fact_items") is None:
        log.warning("no fact_items snapshot in %s: the product report is skipped", snapshots)
    else:
        items = read_latest_snapshot(spark, snapshots, "fact_items", FACT_ITEMS)
    return write_reports(orders, items, out_dir)


def build_facts_once(model: OrderModel, folder: str) -> tuple[DataFrame, DataFrame]:
    """Build both facts, write each as Parquet once, and return the written copies.

    The order fact is built from the written line fact, so the lines are
    computed a single time.
    """
    spark = model.orders.sparkSession
    items_path, orders_path = os.path.join(folder, "fact_items"), os.path.join(folder, "fact_orders")
    build_fact_items(model.order_items, model.products).write.mode("errorifexists").parquet(items_path)
    items = spark.read.schema(FACT_ITEMS).parquet(items_path)
    build_fact_orders(model.orders, items, model.salespersons).write.mode("errorifexists").parquet(orders_path)
    return spark.read.schema(FACT_ORDERS).parquet(orders_path), items


def order_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facts once, then write the six reports."""
    folder = work_folder(spark, "order_reports")
    orders, items = build_facts_once(read_order_tables(spark, data_dir), os.path.join(folder, "facts"))
    return write_reports(orders, items, os.path.join(folder, "reports"))


def snapshot_order_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order and line facts as dated snapshots and read the order snapshot back."""
    m = read_order_tables(spark, data_dir)
    items = build_fact_items(m.order_items, m.products)
    orders = build_fact_orders(m.orders, items, m.salespersons)
    folder = work_folder(spark, "snapshots")
    snapshot_order_facts(orders, items, folder)
    return read_latest_snapshot(spark, folder, "fact_orders", FACT_ORDERS)


def read_latest_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two dated order snapshots, then read back only the newest one."""
    m = read_order_tables(spark, data_dir)
    items = build_fact_items(m.order_items, m.products)
    orders = build_fact_orders(m.orders, items, m.salespersons)
    folder = work_folder(spark, "snapshots")
    write_snapshot(orders.where(F.col("order_status") == "Completed"), folder, "fact_orders", _dt.datetime(2026, 1, 1, 3, 0, 0))
    write_snapshot(orders, folder, "fact_orders", _dt.datetime(2026, 1, 2, 3, 0, 0))
    return read_latest_snapshot(spark, folder, "fact_orders", FACT_ORDERS)


def order_system_run(spark: SparkSession, data_dir: str, folder: str, stamp: _dt.datetime | None = None) -> DataFrame:
    """Read the order database, build and snapshot the facts, then write every report from the snapshots.

    Stages run in order; a failing stage is logged and raised, so later
    stages do not run. Returns one ``(file, rows)`` row per file written.
    """
    started = time.monotonic()

    def stage(name, fn):
        t = time.monotonic()
        try:
            result = fn()
        except Exception:
            log.exception("order run: stage %s failed after %.1f s", name, time.monotonic() - t)
            raise
        log.info("order run: stage %s done in %.1f s", name, time.monotonic() - t)
        return result

    model = stage("read_order_model", lambda: read_order_model(spark, data_dir))
    report = stage("read_report", lambda: read_report(read_order_tables(spark, data_dir)).collect())
    log.info("read report: %s", [r.asDict() for r in report])
    orders, items = stage("build_facts", lambda: build_facts_once(model, os.path.join(folder, "facts")))
    snapshots = os.path.join(folder, "snapshots")
    stage("snapshot_order_facts", lambda: snapshot_order_facts(orders, items, snapshots, stamp))
    snap_orders = read_latest_snapshot(spark, snapshots, "fact_orders", FACT_ORDERS)
    snap_items = read_latest_snapshot(spark, snapshots, "fact_items", FACT_ITEMS)
    reports = stage("order_reports", lambda: reports_from_snapshots(spark, snapshots, os.path.join(folder, "reports")))
    facts = spark.createDataFrame(
        [("fact_orders", snap_orders.count()), ("fact_items", snap_items.count())], "file string, rows bigint"
    )
    log.info("order run finished in %.1f s", time.monotonic() - started)
    return facts.unionByName(reports.withColumnRenamed("report", "file"))


def order_system_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_system_run(spark, data_dir, work_folder(spark, "order_system_run"))
