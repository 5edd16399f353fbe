"""Orders rows along a Hilbert curve over several metadata columns and cuts the order into equal shards.

Rows that are near each other in every metadata column lie near each other on
the curve, so each shard covers a small box of the metadata space and a reader
can skip shards by the minimum and maximum of any of the columns.
"""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.session import work_folder


def hilbert_index(levels: list, bits: int):
    """Curve index of integer points (one numpy array per dimension, values below 2**bits).

    Walks from the highest bit down, turning the frame of the lower bits at
    each step so that neighbouring cells stay neighbours, then interleaves the
    Gray-coded bits of all dimensions.
    """
    axes = [level.astype("int64") for level in levels]
    for bit in range(bits - 1, 0, -1):
        high, low = 1 << bit, (1 << bit) - 1
        for d, axis in enumerate(axes):
            turned = (axis & high) != 0
            swap = (axes[0] ^ axis) & low
            swap[turned] = 0
            axes[0] = axes[0] ^ swap ^ (turned * low)
            if d:
                axes[d] = axis ^ swap
    for d in range(1, len(axes)):
        axes[d] = axes[d] ^ axes[d - 1]
    flip = 0 * axes[0]
    for bit in range(bits - 1, 0, -1):
        flip ^= ((axes[-1] >> bit) & 1) * ((1 << bit) - 1)
    index = 0 * flip
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis ^ flip) >> bit) & 1)
    return index


def text_edges(rows: DataFrame, column: str, levels: int) -> list[str]:
    """At most ``levels`` - 1 values that cut the distinct texts of a column into ranges of about equal number."""
    values = rows.select(F.col(column).alias("value")).where("value IS NOT NULL").distinct()
    ranges = values.repartitionByRange(levels, "value").groupBy(F.spark_partition_id()).agg(F.min("value"))
    edges = sorted(edge for _, edge in ranges.collect())
    return edges[:: max(1, -(-len(edges) // (levels - 1)))]


def ordinal(rows: DataFrame, column: str, levels: int) -> Column:
    """A number that orders like the column; null as -1. Texts are told apart by the range of whole texts they fall in."""
    kind, value = dict(rows.dtypes)[column], F.col(column)
    if kind == "string":
        edges = F.array(*[F.lit(edge) for edge in text_edges(rows, column, levels)]).cast("array<string>")
        number = F.when(value.isNotNull(), F.size(F.filter(edges, lambda edge: edge <= value)))
    elif kind == "date":
        number = F.unix_date(value)
    else:
        number = value.cast("timestamp") if kind == "timestamp_ntz" else value
    return F.coalesce(number.cast("double"), F.lit(-1.0))


def hilbert_shards(rows: DataFrame, dimensions: list[str], shards: int, ties: list[str], bits: int = 6) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in the shard), in curve order.

    Dimensions may be numbers, texts, dates or times. Each is quantised at its own quantiles over all rows, to at most
    2**``bits`` levels. Row counts of the shards differ by one at most. ``ties``
    order the rows of one cell, and let a cell with many rows spread over
    tasks; rows equal in them too may take any order among each other.

    The sorted rows are written to the shared work folder, so that positions
    stay fixed when a task is repeated. Only one row count per written
    partition is gathered. Nulls sort first; a column of ``rows`` named shard or
    slot is replaced; no rows give none.
    """
    spark = rows.sparkSession
    values = [ordinal(rows, name, 2**bits) for name in dimensions]
    steps = [step / 2**bits for step in range(1, 2**bits)]
    cuts = rows.select([F.percentile_approx(v, steps, 10_000).alias(f"d{i}") for i, v in enumerate(values)]).first()
    edges = [sorted(set(cut or [])) for cut in cuts]

    @F.pandas_udf("bigint")
    def curve_index(points: pd.DataFrame) -> pd.Series:
        levels = [pd.Series(edge, dtype="float64").searchsorted(points[f"d{i}"]) for i, edge in enumerate(edges)]
        return pd.Series(hilbert_index(levels, bits))

    folder = os.path.join(work_folder(spark, "hilbert"), "sorted")
    order = [F.col("row")[name] for name in ties]
    point = F.struct(*[v.alias(f"d{i}") for i, v in enumerate(values)])
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        rows.select(F.struct("*").alias("row"), curve_index(point).alias("curve"))
        .repartitionByRange(partitions, "curve", *order)
        .sortWithinPartitions("curve", *order)
        .select("row", F.monotonically_increasing_id().alias("place"))
        .write.parquet(folder)
    )
    placed = spark.read.parquet(folder)
    part = F.shiftright("place", 33)
    first, total = {}, 0
    for number, count in sorted(placed.groupBy(part).count().collect()):
        first[number] = total
        total += count
    starts = spark.createDataFrame(pa.table({"part": pa.array(first.keys(), pa.int64()),
                                             "first": pa.array(first.values(), pa.int64())}))
    rank = F.expr(f"first + (place & {(1 << 33) - 1})")
    kept = [F.col("row")[name].alias(name) for name in rows.columns if name not in ("shard", "slot")]
    return (
        placed.join(F.broadcast(starts), part == F.col("part")).withColumn("rank", rank)
        .withColumn("shard", F.expr(f"int(rank * {shards} div {max(total, 1)})"))
        .select(*kept, "shard", (F.col("rank") - F.expr(f"(bigint(shard) * {total} + {shards - 1}) div {shards}")).alias("slot"))
    )


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards ordered by source, language and length."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", "lang",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
    )
    placed = hilbert_shards(docs, ["source", "lang", "size"], 16, ties=["size", "text_crc32", "doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
