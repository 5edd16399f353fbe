"""The scheduled daily entry point: apply one extract batch to the fact table and report it."""

from __future__ import annotations

import datetime as _dt
import json
import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.operators.fact_load import BATCH, load_log
from salesledger.plans.fact_store import FactSalesStore
from salesledger.plans.fallback import read_fallback_files, write_fallback_files
from salesledger.session import work_folder
from salesledger.sources import fs
from salesledger.sources.warehouse import WarehouseUnavailable

log = logging.getLogger(__name__)

RESULT = (
    "batch_at timestamp_ntz, rows_read bigint, inserted bigint, updated bigint, rejected bigint, "
    "net_revenue_ghs double, gross_profit_ghs double, fallback_rows bigint"
)


def run_daily_batch(
    store: FactSalesStore,
    raw: DataFrame,
    batch_at: _dt.datetime,
    processed_at: _dt.datetime | None = None,
    fallback_dir: str | None = None,
    notify: Callable[[dict], None] | None = None,
) -> DataFrame:
    """Apply the rows of ``raw`` extracted at ``batch_at`` and return the batch's one-row report.

    If the warehouse is unreachable, all rows of the batch go to a file in
    ``fallback_dir`` instead (``fallback_rows``), and nothing counts as inserted
    or updated. ``fallback.load_fallback_files`` loads such files later. The
    metrics, with the sink used, are handed to ``notify``.
    """
    at = processed_at or _dt.datetime.now().replace(microsecond=0)
    batch = raw.where(F.col(BATCH) == F.lit(batch_at).cast("timestamp_ntz"))
    try:
        outcome = store.apply_batch(batch, batch_at, at) | {"fallback_rows": 0, "sink": store.root}
    except WarehouseUnavailable as error:
        if fallback_dir is None:
            raise
        log.warning("the batch goes to a fallback file: %s", error)
        [path] = write_fallback_files(batch, fallback_dir, lambda _batch: F.lit(at).cast("timestamp_ntz")) or [None]
        described = load_log(batch).first()
        outcome = {"batch_at": batch_at, **(described.asDict() if described else dict.fromkeys(
            ("rows_read", "rejected", "net_revenue_ghs", "gross_profit_ghs"), 0)), "inserted": 0, "updated": 0}
        outcome |= {"fallback_rows": read_fallback_files(store.spark, [path]).count() if path else 0, "sink": path}
        if outcome["fallback_rows"] != outcome["rows_read"]:
            raise OSError(f"{path} holds {outcome['fallback_rows']} of {outcome['rows_read']} rows")
    log.info("daily batch %s loaded to %s: %s", batch_at, outcome["sink"], outcome)
    if notify is not None:
        notify(dict(outcome))
    row = (outcome["batch_at"], int(outcome["rows_read"]), int(outcome["inserted"]), int(outcome["updated"]),
           int(outcome["rejected"]), float(outcome["net_revenue_ghs"]), float(outcome["gross_profit_ghs"]),
           int(outcome["fallback_rows"]))
    return store.spark.createDataFrame([row], RESULT)


def notification_file(spark: SparkSession, folder: str) -> Callable[[dict], None]:
    """A notifier that leaves each batch's metrics as a JSON file in ``folder``."""
    def notify(outcome: dict) -> None:
        name = f"batch_{outcome['batch_at'].strftime('%Y%m%d_%H%M%S')}.json"
        fs.write_text(spark, os.path.join(folder, name), json.dumps(outcome, default=str))

    return notify


def daily_sales_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch before the newest one, then run the daily entry point for the newest batch."""
    from salesledger.plans.store_sales import fact_store, raw_transactions

    raw = raw_transactions(spark, data_dir)
    newest = raw.agg(F.max(BATCH)).first()[0]
    store = fact_store(spark)
    store.catch_up(raw.where(F.col(BATCH) < F.lit(newest).cast("timestamp_ntz")))
    return run_daily_batch(store, raw, newest, fallback_dir=work_folder(spark, "fallback"),
                           notify=notification_file(spark, work_folder(spark, "notifications"))).drop("fallback_rows")


def daily_sales_batch_fallback_job(spark: SparkSession, data_dir: str, warehouse: str = "offline://warehouse/fact_sales"
                                   ) -> DataFrame:
    """The daily run for the newest batch against a warehouse that can't be reached: the batch is kept in a file."""
    from salesledger.plans.store_sales import raw_transactions

    raw = raw_transactions(spark, data_dir)
    return run_daily_batch(FactSalesStore(spark, warehouse), raw, raw.agg(F.max(BATCH)).first()[0],
                           fallback_dir=work_folder(spark, "fallback"),
                           notify=notification_file(spark, work_folder(spark, "notifications")))


def export_fact_sales(raw: DataFrame, settings, fallback_dir: str, run_time: Callable[[], _dt.datetime] | None = None
                      ) -> list[dict]:
    """Apply every extract batch, in order, to the relational warehouse; one transaction per batch.

    A batch that cannot be stored (a value too long) or that meets an
    unreachable warehouse is written whole to the fallback folder instead, and
    later batches still apply. Returns one outcome per batch.
    """
    from salesledger.operators.fact_load import replay_fact_sales
    from salesledger.sources.warehouse import BatchRejected, export_batch

    clock = run_time or (lambda: _dt.datetime.now().replace(microsecond=0))
    batches = [r[0] for r in raw.select(BATCH).distinct().orderBy(BATCH).collect()]
    outcomes, previous = [], None
    for batch_at in batches:
        rows = raw.where(F.col(BATCH) == F.lit(batch_at).cast("timestamp_ntz"))
        # Processing times increase by at least a second, so fallback file names never collide.
        at = clock() if previous is None else max(clock(), previous + _dt.timedelta(seconds=1))
        previous = at
        resolved = replay_fact_sales(rows, lambda _b: F.lit(at).cast("timestamp_ntz"))
        try:
            applied = export_batch(resolved, settings, batch_at.strftime("%Y%m%d%H%M%S"))
            outcomes.append({"batch_at": batch_at, "sink": settings.target, "applied": applied})
        except (BatchRejected, WarehouseUnavailable) as error:
            [path] = write_fallback_files(rows, fallback_dir, lambda _b: F.lit(at).cast("timestamp_ntz"))
            log.warning("batch %s went to %s: %s", batch_at, path, error)
            outcomes.append({"batch_at": batch_at, "sink": path, "applied": 0})
    return outcomes
