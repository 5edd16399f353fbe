import hashlib
import re

from pyspark.sql import functions as F

from salesledger.llm import fill_in_middle as module
from salesledger.llm.fill_in_middle import fill_in_middle, fill_in_middle_job, original_text

TEXTS = [None, "", "a", "é", "\n", "The cat sat on the mat.", "don't <P stop> <", "has <S> inside", "𝒳y\x00z\r\n ÿ", "word " * 30_000] + [
    f"Line {i}: naïve café number {i * i}\nnext" for i in range(150)]


def plain_python(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", text, None, None
    if h[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_texts_match_plain_python_and_can_be_restored(spark, monkeypatch):
    monkeypatch.setattr(module, "BATCH_BYTES", 100)
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(TEXTS)], "doc_id int, text string, fim string, n int")
    rows = fill_in_middle(docs).withColumn("back", original_text(F.col("fim.form"), F.col("fim.output"))).collect()
    assert len(rows) == len(TEXTS)
    assert {r.fim.form for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        assert tuple(row.fim) == plain_python(row.doc_id, row.text)
        assert row.back == (row.text or "")
        assert row.n == row.doc_id


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id int, text string")
    rows = fill_in_middle(docs).collect()
    assert rows[0] == rows[1]
    assert rows[0].fim.output == plain_python("", "a b")[2]
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_report_holds_digests(spark, scratch_dir):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    for row in fill_in_middle_job(spark, scratch_dir).collect():
        n, form, output, prefix, middle = plain_python(row.doc_id, TEXTS[row.doc_id])
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, TEXTS[row.doc_id] or "")]
        assert tuple(row) == (row.doc_id, n, form, prefix, middle, *digests)
