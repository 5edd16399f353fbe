import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesledger.operators.fact_load import (
    inserted_sales, inserting_versions, load_log, rejected_rows, replay_fact_sales, stamped_versions,
)
from salesledger.plans.fact_store import FactSalesStore
from salesledger.sources.loads import append_load
from tests.rows import BATCH_1, BATCH_2, BATCH_3, frame, sale


def _rows():
    return [
        # batch 1: a plain sale, a sale sent twice identically, two different rows for one id (rejected)
        sale("SALE-A", 100.0, 1, batch=BATCH_1),
        sale("SALE-B", 50.0, 2, batch=BATCH_1),
        sale("SALE-B", 50.0, 2, batch=BATCH_1),
        sale("SALE-C", 10.0, 1, batch=BATCH_1),
        sale("SALE-C", 12.0, 1, batch=BATCH_1),
        # batch 2: a correction of A with a new category and quantity, a null net for B, C finally clean
        sale("SALE-A", 100.0, 3, category="Fashion", batch=BATCH_2),
        sale("SALE-B", None, 2, batch=BATCH_2),
        sale("SALE-C", 12.0, 1, batch=BATCH_2),
        # batch 3: a new sale and a re-extract of A identical to batch 2; ids differing in case are different
        sale("SALE-D", 30.0, 1, batch=BATCH_3),
        sale("sale-d", 31.0, 1, batch=BATCH_3),
        sale("SALE-A", 100.0, 3, category="Fashion", batch=BATCH_3),
    ]


def test_replay_applies_the_upsert_rules(spark):
    fact = {r.transaction_id: r for r in replay_fact_sales(frame(spark, _rows())).collect()}
    assert set(fact) == {"SALE-A", "SALE-B", "SALE-C", "SALE-D", "sale-d"}
    a = fact["SALE-A"]
    assert a.category == "Grocery" and a.quantity == 1 and a.gross_revenue_ghs == Decimal("100.00")
    assert a.net_revenue_ghs == Decimal("300.00") and a.processed_at == BATCH_3
    assert fact["SALE-B"].net_revenue_ghs is None and fact["SALE-B"].gross_revenue_ghs == Decimal("100.00")
    assert fact["SALE-C"].processed_at == BATCH_2 and fact["SALE-C"].net_revenue_ghs == Decimal("12.00")


def test_load_log_counts_per_batch(spark):
    log = {r.batch_at: r for r in load_log(frame(spark, _rows())).collect()}
    assert (log[BATCH_1].rows_read, log[BATCH_1].inserted, log[BATCH_1].updated, log[BATCH_1].rejected) == (5, 2, 0, 1)
    assert (log[BATCH_2].inserted, log[BATCH_2].updated, log[BATCH_2].rejected) == (1, 2, 0)
    assert (log[BATCH_3].inserted, log[BATCH_3].updated, log[BATCH_3].rejected) == (2, 1, 0)
    assert log[BATCH_1].net_revenue_ghs == 100.0 + 100.0 + 100.0 + 10.0 + 12.0
    assert rejected_rows(frame(spark, _rows())).count() == 2


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_stored_versions_give_sales_and_log_without_moving_them_again(spark, scratch_dir):
    raw = frame(spark, _rows())
    versions = append_load(stamped_versions(raw), os.path.join(scratch_dir, "versions"))
    sales = inserted_sales(inserting_versions(versions))
    assert shuffles(stamped_versions(raw)) == 1 and shuffles(sales) == 0
    same_rows(replay_fact_sales(raw), sales)
    # The log only brings counts and sums of batches together.
    plan = load_log(raw, versions=versions)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(transaction_id" not in plan


def test_the_log_of_a_small_batch_does_not_move_a_large_table(spark, scratch_dir):
    raw = frame(spark, _rows())
    versions = append_load(stamped_versions(raw), os.path.join(scratch_dir, "versions"))
    ids = spark.range(2_000_000).select(F.concat(F.lit("OLD-"), "id").alias("transaction_id"))
    stored = ids.union(spark.range(1).select(F.lit("SALE-A")))
    log = load_log(raw, versions=versions, stored=stored)
    assert "hashpartitioning(transaction_id" not in log._jdf.queryExecution().executedPlan().toString()
    counts = {r.batch_at: (r.inserted, r.updated, r.rejected) for r in log.collect()}
    assert counts == {BATCH_1: (1, 1, 1), BATCH_2: (1, 2, 0), BATCH_3: (2, 1, 0)}


def test_rows_move_to_their_months_before_they_are_enriched(spark, scratch_dir, monkeypatch):
    written = []
    monkeypatch.setattr(FactSalesStore, "_replace_months", lambda self, sales: written.append(sales))
    FactSalesStore(spark, scratch_dir).load(frame(spark, _rows()))
    after, before = written[0]._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")
    # The rows that move to their months have the extract's columns, not yet those of the fact.
    assert "is_weekend" in after and "is_weekend" not in before and "Aggregate" not in before


def test_batch_by_batch_equals_replay(spark, scratch_dir):
    raw = frame(spark, _rows())
    store = FactSalesStore(spark, scratch_dir)
    for batch in (BATCH_1, BATCH_2, BATCH_3):
        store.apply_batch(raw.where(F.col("extracted_at") == batch), batch, batch)
    replay = replay_fact_sales(raw)
    table = store.table()
    assert table.exceptAll(replay).count() == 0 and replay.exceptAll(table).count() == 0
    assert store.rejects().count() == 2
    log = {r.batch_at: (r.rows_read, r.inserted, r.updated, r.rejected) for r in store.batch_log().collect()}
    assert log == {BATCH_1: (5, 2, 0, 1), BATCH_2: (3, 1, 2, 0), BATCH_3: (3, 2, 1, 0)}


def test_reapplying_a_batch_changes_only_processed_at(spark, scratch_dir):
    raw = frame(spark, _rows())
    store = FactSalesStore(spark, scratch_dir)
    store.catch_up(raw)
    before = spark.createDataFrame(store.table().collect(), store.table().schema)
    later = dt.datetime(2025, 4, 1, 3, 0)
    outcome = store.apply_batch(raw.where(F.col("extracted_at") == BATCH_3), BATCH_3, later)
    assert (outcome["inserted"], outcome["updated"]) == (0, 3)
    after = store.table()
    same_rows(before, after, ignored=["processed_at"])
    assert after.where(F.col("processed_at") == later).count() == 3


def test_catch_up_applies_the_batches_that_are_missing(spark, scratch_dir):
    raw = frame(spark, _rows())
    store = FactSalesStore(spark, scratch_dir)
    store.catch_up(raw.where(F.col("extracted_at") <= BATCH_2))
    assert store.batch_log().count() == 2
    assert FactSalesStore(spark, scratch_dir).pending(raw).count() == 3
    store.catch_up(raw)
    replay = replay_fact_sales(raw)
    assert store.table().exceptAll(replay).count() == 0 and replay.exceptAll(store.table()).count() == 0
    assert store.catch_up(raw) is None


def test_batches_applied_one_at_a_time_equal_the_replay(spark, scratch_dir):
    raw = frame(spark, _rows())
    store = FactSalesStore(spark, scratch_dir)
    for batch in (BATCH_1, BATCH_2, BATCH_3):
        store.apply_batch(raw.where(F.col("extracted_at") == batch), batch, batch)
    assert store.batch_log().count() == 3
    columns = [c for c in store.table().columns if c != "processed_at"]
    applied, replay = store.table().select(columns), replay_fact_sales(raw).select(columns)
    assert applied.exceptAll(replay).count() == 0 and replay.exceptAll(applied).count() == 0


def test_resumed_load_logs_its_batches(spark, scratch_dir):
    raw = frame(spark, _rows())
    whole, resumed = (FactSalesStore(spark, os.path.join(scratch_dir, name)) for name in ("whole", "resumed"))
    whole.catch_up(raw)
    resumed.catch_up(raw.where(F.col("extracted_at") <= BATCH_1))
    resumed.catch_up(raw)
    assert sorted(resumed.batch_log().collect()) == sorted(whole.batch_log().collect())


def test_a_load_rewrites_only_the_months_it_touches(spark, scratch_dir):
    at = dt.datetime
    raw = frame(spark, [
        sale("SALE-JAN", 10.0, 1, ts=at(2025, 1, 5), batch=BATCH_1), sale("SALE-FEB", 20.0, 1, ts=at(2025, 2, 5), batch=BATCH_1),
        sale("SALE-NONE", 30.0, 1, ts=None, batch=BATCH_1), sale("SALE-FEB", 20.0, 2, ts=at(2025, 2, 5), batch=BATCH_2),
    ])
    store = FactSalesStore(spark, scratch_dir)

    def files():
        found = store._stored().select("sale_month", F.input_file_name()).distinct().collect()
        return {month: name for month, name in found}

    store.catch_up(raw.where(F.col("extracted_at") == BATCH_1))
    before = files()
    store.catch_up(raw)
    after = files()
    assert set(after) == {1, 2, None} and {m for m in after if after[m] != before[m]} == {2}
    same_rows(store.table(), replay_fact_sales(raw))


def same_rows(left, right, ignored=()):
    columns = [c for c in left.columns if c not in ignored]
    left, right = left.select(columns), right.select(columns)
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_batches_in_any_order_and_repeated_give_the_same_table(spark, scratch_dir):
    # An earlier batch that comes later brings the sale's own month, so the sale leaves the month it was stored in.
    raw = frame(spark, [*_rows(), sale("SALE-E", 5.0, 1, ts=dt.datetime(2025, 1, 9), batch=BATCH_1),
                        sale("SALE-E", 7.0, 1, ts=dt.datetime(2025, 2, 9), batch=BATCH_3)])
    store = FactSalesStore(spark, scratch_dir)
    for batch in (BATCH_3, BATCH_1, BATCH_2, BATCH_1, BATCH_3):
        store.apply_batch(raw.where(F.col("extracted_at") == batch), batch, batch)
    same_rows(store.table(), replay_fact_sales(raw))
    assert store.rejects().count() == 2 and store.batch_log().count() == 3


def test_a_load_that_stopped_while_replacing_months_is_completed(spark, scratch_dir, monkeypatch):
    raw = frame(spark, _rows())
    store = FactSalesStore(spark, scratch_dir)
    store.catch_up(raw.where(F.col("extracted_at") == BATCH_1))

    def stop(self, sales):
        # Spark removes a month before it puts the new one in its place.
        shutil.rmtree(os.path.join(scratch_dir, "sales", "sale_year=2025"))
        raise ConnectionError("stopped on purpose")

    with monkeypatch.context() as patch:
        patch.setattr(FactSalesStore, "_replace_months", stop)
        with pytest.raises(ConnectionError):
            store.catch_up(raw.where(F.col("extracted_at") <= BATCH_2))
    assert store.table().count() == 0
    FactSalesStore(spark, scratch_dir).catch_up(raw)
    same_rows(store.table(), replay_fact_sales(raw))
    assert store.batch_log().count() == 3
