import os
import random
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesledger.llm.packing import difference_partition, pack_documents, pack_lengths


@lru_cache
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def expected_ids(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def test_differencing_balances_and_fits():
    rng = random.Random(3)
    lengths = [rng.randint(1, 512) for _ in range(800)]
    windows = pack_lengths(lengths, 1024)
    sums = [sum(lengths[i] for i in window) for window in windows]
    assert sorted(i for window in windows for i in window) == list(range(800))
    assert max(sums) <= 1024
    assert sum(sums) >= 0.97 * 1024 * len(windows)
    assert sorted(map(len, difference_partition([8, 7, 6, 5, 4], 2))) == [2, 3]
    assert pack_lengths([], 1024) == []


def test_pieces_rebuild_every_document(spark):
    texts = [None, "", "word", " two  spaces ", "line\n\nbreak é ½ <|endoftext|> x", "same", "same", "w " * 9000]
    texts += [f"text number {i} " * (i % 90) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, start string")
    pieces = pack_documents(docs.repartition(3)).collect()
    built = {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length > 0
        assert piece.start == len(built.setdefault(piece.doc_id, []))
        built[piece.doc_id] += ids
        assert piece.doc_tokens == len(expected_ids(texts[piece.doc_id]))
    assert built == {i: expected_ids(t) for i, t in enumerate(texts)}
    ends = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == ends.get(piece.sequence_id, 0)
        ends[piece.sequence_id] = piece.offset + piece.length
    assert max(ends.values()) <= 1024


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b")], "doc_id bigint, text string")
    rows = pack_documents(docs).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id: r.n for r in rows} == {None: 3, 7: 6}
    assert pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("capacity", [1, 7])
def test_small_windows(spark, capacity):
    docs = spark.createDataFrame([(1, "one two three four five six seven eight nine")], "doc_id bigint, text string")
    assert {r.length <= capacity for r in pack_documents(docs, capacity=capacity).collect()} == {True}
