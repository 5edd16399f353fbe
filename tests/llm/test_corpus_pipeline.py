import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesledger.llm.packing import load_encoding

# Texts and the credential are made up for the test.
SECRET = "token=" + "q7" * 10


@pytest.fixture()
def folder(spark, scratch_dir):
    say = lambda i, n=60: " ".join(f"{w}{i}" for w in ("alpha", "beta", "gamma", "delta") for _ in range(n // 4)).replace("0", "o")
    texts = [None, "", "1234 --", say(1), say(1) + " end", say(2), f"{say(3)} {SECRET} {say(4)}", f"{say(5)} " + " ".join("abcdefghijkl")]
    rows = [(i, t, "en" if i % 2 else None, "s", len(t or ""), {"k": 1}) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[5]], "doc_id bigint, text string, lang string, source string, n_chars bigint, more map<string,int>")
    for name in ("file", "row", "doc", "others", "secrets", "benchmark_hits"):
        docs = docs.withColumn(name, F.lit(name))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, " ".join("abcdefghijkl"))], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_each_stage_acts_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert kept == [[3, 4, 5, 5, 6, 7], [3, 5, 6, 7], [3, 5, 6], [3, 5, 6]]
    row = docs.where("doc_id = 6").first()
    assert SECRET not in row.text and "[REDACTED]" in row.text and row.n_chars == len(row.text)
    assert all(row[name] == name for name in ("file", "row", "doc", "others", "secrets", "benchmark_hits"))


def test_texts_stay_when_no_language_can_be_learned(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 5, 6, 7]


def test_copies_are_dropped_by_row_not_by_id(spark, scratch_dir):
    first, second, third = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(1, first), (2, first + " end"), (2, second), (3, third), (3, third + " end"), (None, second), (None, "a text of its own")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch_dir}/rows")
    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{scratch_dir}/rows"), scratch_dir).collect()
    assert sorted((r.doc_id or 0, r.text[:2]) for r in kept) == [(0, "a "), (1, "a0"), (2, "b0"), (3, "c0")]


def test_run_packs_the_kept_texts(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == {3, 5, 6}
    ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == 6])
    text = load_encoding(os.environ["TOKENIZER_DIR"]).decode(ids[:-1].tolist())
    assert "[REDACTED]" in text and SECRET not in text
