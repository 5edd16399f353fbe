import datetime as dt
import itertools

import numpy as np
import pytest

from salesledger.llm.sharding import hilbert_index, hilbert_shards


@pytest.mark.parametrize(("dims", "bits"), [(2, 1), (2, 3), (3, 2), (4, 2)])
def test_curve_visits_every_cell_and_steps_to_neighbours(dims, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dims)))
    index = hilbert_index(list(cells.T), bits)
    assert sorted(index) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)
    assert set(steps) == {1}


def test_shards_are_even_gapless_and_narrow(spark):
    rows = [(i, f"src{0 if i % 3 == 0 else i % 20}", (i * 37) % 1000, "x") for i in range(1003)]
    rows += [(None, None, None, "x"), (5, "src5", 185, "x")]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, slot string")
    out = hilbert_shards(df, ["source", "size"], 16, ["doc_id"]).toPandas()
    assert len(out) == len(rows)
    counts = out.groupby("shard").size()
    assert list(counts.index) == list(range(16)) and counts.max() - counts.min() <= 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in out.groupby("shard"))
    # A filter on one size touches few shards: most shards cover a part of the size range only.
    spans = out.groupby("shard")["size"].agg(lambda s: s.max() - s.min())
    assert (spans < 700).sum() >= 8


def test_long_shared_beginnings_and_dates_still_separate(spark):
    start = dt.date(2024, 1, 1)
    rows = [(i, f"https://www.example.com/archive/{i * 7 % 400:03d}", start + dt.timedelta(days=i * 11 % 366),
             dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)) for i in range(1600)]
    df = spark.createDataFrame(rows, "doc_id bigint, url string, day date, at timestamp_ntz")
    for dimensions in (["url", "day"], ["url"], ["day", "at"]):
        shards = hilbert_shards(df, dimensions, 16, ["doc_id"]).toPandas().groupby("shard")
        for name, parts in zip(dimensions, (4, 4) if len(dimensions) == 2 else (16,), strict=True):
            assert shards[name].nunique().mean() < 2.2 * df.select(name).distinct().count() / parts


def test_few_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a")], "doc_id bigint, source string")
    out = hilbert_shards(df, ["source"], 16, ["doc_id"]).collect()
    assert len({r.shard for r in out}) == 3 and {r.slot for r in out} == {0}
    assert hilbert_shards(df.limit(0), ["source"], 16, ["doc_id"]).count() == 0


def test_columns_of_any_name_stay(spark):
    names = ["doc_id", "row", "curve", "place", "part", "first", "rank", "_metadata"]
    df = spark.createDataFrame([tuple(range(i, i + len(names))) for i in range(40)], names)
    out = hilbert_shards(df, ["row", "first"], 4, ["doc_id"])
    assert out.columns == [*names, "shard", "slot"]
    assert sorted(tuple(r)[:-2] for r in out.collect()) == [tuple(r) for r in df.collect()]
