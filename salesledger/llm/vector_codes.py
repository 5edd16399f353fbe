"""Compresses vectors to one byte per part, by codebooks that are learned in whole numbers.

Components are rounded down to integers, so every distance, sum and choice is
exact and does not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.components import stored
from salesledger.session import work_folder

SCALE = 256
LIMB_BITS = 16
BATCH_ROWS = 4096
SUMS = {"slot": pa.int64(), "total": pa.int64(), "members": pa.int64()}


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of all rows of two integer matrices, exact for components within 32 bits.

    Each number is split into a high and a low limb. Products of limbs add up to less than 2**53, so fast
    floating-point multiplication makes no error, and the parts are put together as integers.
    """
    (high, low), (high_, low_) = [
        ((m >> LIMB_BITS).astype(float), (m & ((1 << LIMB_BITS) - 1)).astype(float)) for m in (left, right)]
    outer, inner = (high @ high_.T).astype(np.int64), (low @ low_.T).astype(np.int64)
    mixed = (high @ low_.T).astype(np.int64) + (low @ high_.T).astype(np.int64)
    return (outer << 2 * LIMB_BITS) + (mixed << LIMB_BITS) + inner


def integers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as integers, by row, part and position in the part."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    values = values.reshape(len(vectors), parts, -1)
    if 4 * np.square(values).max(initial=0) * values.shape[2] >= 2**63:
        raise OverflowError("a vector has components too large for exact distances")
    return values.astype(np.int64)


def nearest_entries(values: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and part: the number of its nearest codebook entry, the first among equals, and the squared distance."""
    codes, errors = np.empty(values.shape[:2], np.int64), np.empty(values.shape[:2], np.int64)
    for number, book in enumerate(codebooks):
        part = values[:, number]
        squares = (part * part).sum(1)[:, None] - 2 * exact_products(part, book) + (book * book).sum(1)
        codes[:, number] = squares.argmin(1)
        errors[:, number] = squares.min(1)
    return codes, errors


def _sums(codebooks: np.ndarray):
    """Sum and number of the parts nearest to each codebook entry, over one task."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, _ = codebooks.shape
        totals, members = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                values = integers(batch.column(0)[start : start + BATCH_ROWS], parts)
                codes, _ = nearest_entries(values, codebooks)
                for part in range(parts):
                    np.add.at(totals[part], codes[:, part], values[:, part])
                    members[part] += np.bincount(codes[:, part], minlength=entries)
        columns = [np.arange(totals.size), totals.ravel(), np.broadcast_to(members[:, :, None], totals.shape).ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SUMS.values(), strict=True)], list(SUMS))

    return add_up


def usable_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """Rows whose ``embedding`` is whole: finite numbers only, and as long as that of the smallest vec_id."""
    values = F.col("embedding")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf) & ~F.isnan(x))
    whole = vectors.where(finite & (F.size(values) > 0))
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), values).select(F.size(values)).first()
    if first and first[0] % parts:
        raise ValueError(f"vectors of {first[0]} components can't be cut into {parts} equal parts")
    return whole.where(F.size(values) == (first[0] if first else 0))


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (part, entry, position) of usable vectors; they start as the parts of those with the smallest vec_ids.

    In each round every part goes to its nearest entry, and entries become the mean of their parts, rounded down.
    Entries without parts stay. Fewer vectors than ``entries`` give as many entries. Only sums per entry are gathered.
    """
    chosen = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).toArrow()
    codebooks = integers(chosen["embedding"].combine_chunks(), parts).transpose(1, 0, 2)
    for _ in range(rounds):
        sums = vectors.select("embedding").mapInArrow(_sums(codebooks), "slot bigint, total bigint, members bigint")
        means = sums.where("members > 0").groupBy("slot").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members")).collect()
        codebooks = codebooks.copy()
        for slot, total, members in means:
            codebooks.flat[slot] = int(total) // members
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Usable vectors with ``coded``: a ``code`` of two hex digits per part, and its squared ``error``."""
    @F.arrow_udf("code string, error bigint")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            codes: list[str] = []
            errors: list[int] = []
            for start in range(0, len(batch), BATCH_ROWS):
                nearest, squares = nearest_entries(integers(batch[start : start + BATCH_ROWS], len(codebooks)), codebooks)
                codes += [bytes(row).hex() for row in nearest.astype(np.uint8)]
                errors += squares.sum(1).tolist()
            yield pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(errors, pa.int64())], ["code", "error"])

    return vectors.withColumn("coded", coded("embedding"))


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for the usable rows of ``vectors(vec_id, embedding, label)``.

    ``label_error`` is the error summed over all rows of the same label, null being one. ``codebooks_sha256`` tells
    which codebooks the codes belong to.

    Rows are dropped if their vector is null, empty or holds null or non-finite numbers, or if it is not as long as that
    of the smallest vec_id. Repeated rows and ids are coded each; among equal ids the smaller vector comes first. Other
    columns are ignored, and no usable rows give none. Components too large for exact distances raise an error.
    """
    spark = vectors.sparkSession
    folder = work_folder(spark, "vector_codes")
    usable = stored(usable_vectors(vectors.select("vec_id", "embedding", "label"), parts), folder, "usable")
    if usable.isEmpty():
        return usable.selectExpr("vec_id", "'' AS code", "0L AS error", "0L AS label_error", "'' AS codebooks_sha256")
    codebooks = learn_codebooks(usable, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = stored(encode_vectors(usable, codebooks).select("vec_id", "label", "coded.*"), folder, "coded")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all stored embeddings."""
    return compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
