import datetime as dt

import pytest

from salesledger.sources.snapshots import read_latest_snapshot, write_snapshot

# The payloads below are made up for the tests; some are deliberately not valid JSON.
MESSAGES = "msg_id bigint, topic_partition int, received_at timestamp_ntz, msg_key string, payload string"
GOOD = '{"event_id": "EVT-1", "category": "Grocery", "timestamp": "2025-12-01T10:00:00", "unit_price_ghs": 12.5, "quantity": 2}'


def messages(spark, *payloads):
    at = dt.datetime(2025, 12, 1)
    return spark.createDataFrame([(i, 0, at, None, p) for i, p in enumerate(payloads)], MESSAGES)


def test_snapshot_keeps_empty_text_line_breaks_and_quotes(spark, scratch_dir):
    rows = [(1, ""), (2, None), (3, "two\nlines"), (4, 'a "quote", \\ and comma'), (5, " padded ")]
    df = spark.createDataFrame(rows, "id bigint, name string")
    write_snapshot(df, scratch_dir, "names", dt.datetime(2025, 1, 1))
    assert sorted(tuple(r) for r in read_latest_snapshot(spark, scratch_dir, "names", df.schema).collect()) == rows
