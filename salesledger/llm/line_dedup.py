"""Removes lines that many documents share, such as menus, notices and license text.

Normalised lines are hashed and counted once per document. Lines over the
threshold go from every document, and the rest are put together by position.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.components import stored
from salesledger.session import work_folder

SPACE = " \t\n\x0b\x0c\r"
# A line met by more than this share of all shared lines' documents is joined by broadcast, so at most as many are.
HOT_LINES = 10_000


def line_hashes(text: Column, least_chars: int) -> Column:
    """One hash per line of ``text``, blank space at the ends and the case of A-Z aside; null for shorter lines."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    keys = F.transform(F.split(lowered, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)))
    return F.transform(keys, lambda key: F.when(F.char_length(key) >= least_chars, F.xxhash64(key)))


def common_lines(docs: DataFrame, least_documents: int, least_chars: int) -> DataFrame:
    """(line, documents): hashes of the lines that at least ``least_documents`` rows of ``docs(text)`` hold."""
    return (
        docs.select(F.explode(F.array_distinct(line_hashes(F.coalesce("text", F.lit("")), least_chars))).alias("line"))
        .where("line IS NOT NULL").groupBy("line").agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= least_documents)
    )


def drop_common_lines(docs: DataFrame, least_documents: int = 10, least_chars: int = 1) -> DataFrame:
    """``docs(doc_id, text, ...)`` without the lines that at least ``least_documents`` of its rows share.

    Lines are told apart without the blank space at their ends and the case of A-Z, by a 64-bit hash. Lines with fewer
    than ``least_chars`` characters then stay. ``line_counts`` holds the number of lines before (``total``) and of those
    ``dropped``; a column of that name is replaced. The other columns are kept.

    A text that loses all lines becomes empty. Null and empty texts are one empty line, and null stays null. Every row
    is a document of its own, also where ids repeat or are null. No rows give none.
    """
    docs = docs.drop("line_counts")
    rest = [name for name in docs.columns if name != "text"]
    text = F.coalesce("text", F.lit(""))
    place = [F.col("doc_id").alias("id"), F.xxhash64(text).alias("digest")]
    common = stored(common_lines(docs, least_documents, least_chars), work_folder(docs.sparkSession, "lines"), "common")

    # A line of a third of all documents would be one key of a shuffle, so the few such lines are looked up in place.
    total = common.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    is_hot = F.col("documents") * HOT_LINES >= total
    hot = F.broadcast(common.where(is_hot).select("line"))
    lines = docs.select(*place, F.posexplode(line_hashes(text, least_chars)).alias("position", "line"))
    found = lines.join(hot, "line", "left_semi").unionByName(
        lines.join(hot, "line", "left_anti").join(common.where(~is_hot), "line", "left_semi"))
    # Rows with the same id and text lose the same positions, so they can share one entry.
    dropped = found.groupBy("id", "digest").agg(F.collect_set("position").alias("dropped"))

    whole = docs.select(F.struct(*rest).alias("row"), *place, F.col("text").isNull().alias("missing"),
                        F.split(text, "\n", -1).alias("lines"))
    joined = whole.join(dropped.withColumnsRenamed({"id": "other", "digest": "digest_"}),
                        F.col("id").eqNullSafe(F.col("other")) & (F.col("digest") == F.col("digest_")), "left")
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    left = F.array_join(F.transform(kept, lambda position: F.get("lines", position)), "\n")
    counts = F.struct(F.size("lines").cast("bigint").alias("total"), F.size(gone).cast("bigint").alias("dropped"))
    return joined.select("row.*", F.when(~F.col("missing"), left).alias("text"), counts.alias("line_counts")).select(
        *docs.columns, "line_counts")


def document_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines it shares with nine or more others: line counts and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", F.col("line_counts.total").alias("n_lines"), F.col("line_counts.dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
