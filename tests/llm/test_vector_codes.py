import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from salesledger.llm import vector_codes as module
from salesledger.llm.vector_codes import compress_vectors, exact_products, vector_codes_job

SCHEMA = "vec_id bigint, embedding array<float>, label int, code int"


def rows(count=300, size=32):
    rng = np.random.default_rng(5)
    made = [(i * 7 % 1009, [float(x) for x in rng.normal(size=size).astype("f4") * rng.choice([0.1, 1, 40])], i % 3, 0) for i in range(count)]
    made += [(2000 + i, made[i % 4][1], None, 0) for i in range(40)]
    odd = [None, [], [None] * size, [math.nan] + [1.0] * (size - 1), [math.inf] * size, [1.0] * 5]
    return made + [(i - 10, vector, 0, 0) for i, vector in enumerate(odd)]


def brute_force(table, size=32, parts=16, entries=64):
    """The same codes by Python's own integers, one row at a time."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in table
                  if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v))
    width = size // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut:
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(members[i]) for c in zip(*members[i], strict=True)] if i in members else entry
                        for i, entry in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    errors = [sum(e for e, _ in row) for row in found]
    by_label = defaultdict(int)
    for (_, _, label), error in zip(kept, errors, strict=True):
        by_label[label] += error
    return sorted((i, "".join(f"{c:02x}" for _, c in row), error, by_label[label], digest)
                  for (i, _, label), row, error in zip(kept, found, errors, strict=True))


def test_products_are_exact():
    rng = np.random.default_rng(1)
    left, right = (rng.integers(-(2**31), 2**31, size=(n, 2)) for n in (9, 7))
    expected = [[sum(int(x) * int(y) for x, y in zip(a, b, strict=True)) for b in right // 2] for a in left]
    assert exact_products(left, right // 2).tolist() == expected


def test_codes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "BATCH_ROWS", 50)
    table = rows()
    # The vector of the smallest id sets the length, so the short one is only dropped behind it.
    table[-1] = (5000, *table[-1][1:])
    found = compress_vectors(spark.createDataFrame(table, SCHEMA).repartition(3))
    assert sorted(tuple(r) for r in found.collect()) == brute_force(table)


def test_few_vectors_ties_and_none(spark):
    same = [(i, [1.0] * 16, None, 0) for i in (3, 1, 1)]
    found = compress_vectors(spark.createDataFrame(same, SCHEMA)).collect()
    assert [(r.code, r.error, r.label_error) for r in found] == [("00" * 16, 0, 0)] * 3
    assert compress_vectors(spark.createDataFrame([(1, None, 1, 0)], SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, [1.0], 1, 0)], SCHEMA))


def test_stored_embeddings(spark, scratch_dir):
    table = rows(80)[:80]
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert sorted(tuple(r) for r in vector_codes_job(spark, scratch_dir).collect()) == brute_force(table)
