"""Prepares a corpus for training: filter by language, drop near copies and benchmark text, mask secrets, pack.

Every stage takes (spark, docs, data_dir) and returns the rows that go on; all
but the last return the columns of the documents. ``run`` writes each stage to
the shared work folder and reads it back, so a lost executor repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.components import stored
from salesledger.llm.decontamination import find_benchmark_text
from salesledger.llm.language import UNKNOWN, identify_language, train_language_model
from salesledger.llm.near_duplicates import near_duplicates
from salesledger.llm.packing import pack_documents
from salesledger.llm.secret_scan import redact_secrets
from salesledger.session import work_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in which no language can be told: null, empty and letterless texts.

    All texts with a letter stay, also noise and languages that were not learned.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(identify_language(model)("text")["lang"] != UNKNOWN)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies: the one with the smallest id, or any if none has an id.

    Rows are told apart by their place in the files that ``docs`` is read from, so rows that share an id
    are judged by their own texts.
    """
    place = [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    placed = docs.select(F.struct("*").alias("doc"), *place)
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "file", "row")
    groups = near_duplicates(placed.select(key.alias("doc_id"), "doc.text"))
    copies = stored(groups.where("doc_id <> component_id").select("doc_id.file", "doc_id.row"), work_folder(spark, "pipeline"), "copies")
    return placed.join(copies, ["file", "row"], "left_anti").select("doc.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    others = F.struct(*[name for name in docs.columns if name != "text"]).alias("others")
    found = find_benchmark_text(docs.select("text", others), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    columns = ["text" if name == "text" else F.col("others")[name].alias(name) for name in docs.columns]
    return found.where("benchmark_hits.n_hit = 0").select(columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets by a mask and brings the stored text length up to date."""
    masked = redact_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all remaining documents in sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), work_folder(spark, "pipeline")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), folder, name)
    return docs
