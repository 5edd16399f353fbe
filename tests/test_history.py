import datetime as dt
import os

from pyspark.sql import functions as F
from salesledger.operators.incremental_mart import category_mart_by_batch
from salesledger.plans.history import CategoryMart, SaleHistory
from tests.rows import BATCH_1, BATCH_2, BATCH_3, frame, sale
from tests.test_fact_load import _rows, same_rows

BATCH_4 = BATCH_3 + dt.timedelta(days=1)


def more_rows():
    """One sale that leaves and comes back, one that changes only its customer, and one with nulls."""
    return _rows() + [
        sale("SALE-F", 10.0, batch=BATCH_1), sale("SALE-F", -1.0, batch=BATCH_2), sale("SALE-F", 10.0, batch=BATCH_3),
        sale("SALE-F", 10.0, batch=BATCH_4), sale("SALE-G", 5.0, customer="CUST00000002", batch=BATCH_2),
        sale("SALE-G", 5.0, customer=" cust00000009", batch=BATCH_4), sale("SALE-H", None, 1, None, None, category=None, batch=BATCH_3),
        sale("SALE-H", None, 1, None, None, category=None, batch=BATCH_4), sale("SALE-I", 5.0, category=None, batch=BATCH_4),
    ]


def plain_history(rows):
    """Versions by a loop over the batches; a row is (id, values..., batch)."""
    versions = {}
    for batch in sorted({r[-1] for r in rows}):
        for tid in {r[0] for r in rows if r[-1] == batch}:
            new = {r[1:-1] for r in rows if r[-1] == batch and r[0] == tid}
            known = versions.setdefault(tid, [])
            if len(new) == 1 and (not known or known[-1][1] != (row := next(iter(new)))):
                known.append((batch, next(iter(new))))
    return sorted((tid, i + 1, start, known[i + 1][0] if i + 1 < len(known) else None, *values)
                  for tid, known in versions.items() for i, (start, values) in enumerate(known))


def test_history_grows_by_batches(spark, scratch_dir):
    rows = more_rows()
    raw = frame(spark, rows)
    for name, steps in (("once", [BATCH_4]), ("daily", [BATCH_1, BATCH_2, BATCH_3, BATCH_4, BATCH_4])):
        for until in steps:
            history = SaleHistory(spark, os.path.join(scratch_dir, name))
            history.extend(raw.where(F.col("extracted_at") <= until))
        assert sorted(map(tuple, history.table().collect())) == plain_history(rows)


def test_a_load_that_stopped_leaves_the_state(spark, scratch_dir, monkeypatch):
    raw = frame(spark, more_rows())
    mart = CategoryMart(spark, scratch_dir)
    mart.update(raw.where(F.col("extracted_at") <= BATCH_2))
    with monkeypatch.context() as patch:
        patch.setattr(CategoryMart, "record", lambda *_: None)
        mart.update(raw)
    assert mart.table().agg(F.max("batch_at")).first()[0] == BATCH_2
    mart.update(raw)
    same_rows(mart.table(), category_mart_by_batch(raw))
