import datetime as dt
import os

import pytest

from salesledger.operators.fact_load import replay_fact_sales
from salesledger.plans.daily_batch import run_daily_batch
from salesledger.plans.fact_store import FactSalesStore
from salesledger.plans.fallback import load_fallback_files, read_fallback_files, replay_fallback_batches, write_fallback_files
from tests.rows import BATCH_1, BATCH_2, BATCH_3, frame, sale
from tests.test_fact_load import _rows, same_rows

# Made-up product names that a careless CSV file would change.
NAMES = ["", None, " padded\t", 'a "quoted" name', '"', "two\nlines", "two\r\nlines", "\r", "\\", "a\\\"b", "a,b;c", "#x", "null", "é𝒳", "'"]


def odd_rows():
    rows = [sale(f"SALE-{i}", 10.005, 1, 0.333, 0.4567891, name=name, category=name, batch=BATCH_1,
                 ts=dt.datetime(2025, 3, 1, 10, 30, 0, 123456)) for i, name in enumerate(NAMES)]
    # Prices that only differ beyond the cent are a conflict, also after a detour through a file.
    return rows + [rows[0], sale("SALE-X", 10.001, batch=BATCH_1), sale("SALE-X", 10.002, batch=BATCH_1)]


def test_files_keep_every_value(spark, scratch_dir):
    raw = frame(spark, odd_rows())
    paths = write_fallback_files(raw, scratch_dir)
    assert [os.path.basename(p) for p in paths] == ["sales_20250302_030000.csv"] == os.listdir(scratch_dir)
    same_rows(raw, read_fallback_files(spark, paths))


@pytest.mark.parametrize("missed", [[BATCH_1], [BATCH_2], [BATCH_1, BATCH_3], [BATCH_1, BATCH_2, BATCH_3], []])
def test_an_outage_leaves_no_trace(spark, scratch_dir, missed):
    raw = frame(spark, _rows() + odd_rows())
    store, folder = FactSalesStore(spark, os.path.join(scratch_dir, "fact")), os.path.join(scratch_dir, "files")
    table = replay_fallback_batches(store, raw, missed, folder)
    same_rows(table, replay_fact_sales(raw), ignored=["processed_at"])
    assert store.rejects().count() == 4
    assert load_fallback_files(store, folder) == []


def test_daily_run_without_a_warehouse_keeps_all_rows(spark, scratch_dir):
    raw = frame(spark, odd_rows())
    told = []
    reports = [run_daily_batch(FactSalesStore(spark, "offline://nowhere/fact"), raw, BATCH_1, at, scratch_dir, told.append).first()
               for at in (BATCH_2, BATCH_3)]
    assert reports[0] == reports[1]
    row = reports[0]
    assert (row.rows_read, row.inserted, row.updated, row.rejected, row.fallback_rows) == (len(NAMES) + 3, 0, 0, 1, len(NAMES) + 3)
    assert told[0]["sink"].endswith("sales_20250303_030000.csv")
    empty = run_daily_batch(FactSalesStore(spark, "offline://nowhere/fact"), raw, BATCH_3, BATCH_1, scratch_dir).first()
    assert (empty.rows_read, empty.fallback_rows, empty.net_revenue_ghs) == (0, 0, 0.0)
