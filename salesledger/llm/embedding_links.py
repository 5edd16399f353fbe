"""Exact range join of embeddings under cosine similarity.

On unit vectors a least cosine is a largest distance. Pivots split the vectors
into cells of those nearest to each pivot. A vector is copied to another cell
only if, by the triangle inequality, a vector of that cell can be in reach, so
every cell finds all links of its own vectors without looking at others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.components import connected_components, stored
from salesledger.session import work_folder

BLOCK = 3000
# Every table gets a few pivots, and one more for each so many distinct vectors.
LEAST_PIVOTS, VECTORS_PER_PIVOT = 3, 25_000
PLACED = {"label": pa.string(), "cell": pa.int32(), "home": pa.bool_(), "class": pa.int64(), "n": pa.int64(), "vector": pa.binary()}


def unit(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first keeps very large and small ones finite."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def cells_within(vectors: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Nearest pivot of each unit vector, and for each pivot whether its cell can hold a vector within ``reach``.

    How far a vector lies from the plane between two pivots bounds its distance to everything beyond it.
    """
    squares = 2 - 2 * vectors @ pivots.T
    home = squares.argmin(axis=1)
    gaps = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-18))[home]
    near = squares - squares[np.arange(len(vectors)), home][:, None] <= 2 * (reach + 1e-9) * gaps + 1e-9
    near[np.arange(len(vectors)), home] = True
    return home, near


def _place(pivots: list[list[float]], reach: float):
    """Each class in its own cell and, as a guest, in the cells it can reach."""
    sized: dict[int, list] = {}
    for pivot in pivots:
        sized.setdefault(len(pivot), []).append(pivot)
    matrices = {size: np.unique(unit(np.array(rows, float)), axis=0) for size, rows in sized.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[int, list] = {}
            for row in batch.to_pylist():
                groups.setdefault(len(row["vector"]), []).append(row)
            for size, rows in groups.items():
                vectors = unit(np.array([row["vector"] for row in rows], float))
                home, near = cells_within(vectors, matrices.get(size, vectors[:1]), reach) if size in matrices else (
                    np.zeros(len(rows), int), np.ones((len(rows), 1), bool))
                who, cell = np.nonzero(near)
                columns = [[f"{rows[i]['label']}:{size}" for i in who], cell, home[who] == cell,
                           [rows[i]["class"] for i in who], [rows[i]["n"] for i in who], [vectors[i].tobytes() for i in who]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, PLACED.values(), strict=True)], list(PLACED))

    return place


def _links(cosine: float):
    """Links of one block of a cell's own vectors with one block of all vectors in the cell."""
    def find(table: pa.Table) -> pa.Table:
        vectors = np.stack([np.frombuffer(v.as_buffer()) for v in table["vector"]])
        number, weight = table["class"].to_numpy(), table["n"].to_numpy()
        own, others = (np.flatnonzero(table[side].to_numpy()) for side in ("asks", "answers"))
        leader = np.arange(len(number))
        linked = np.zeros(len(number), np.int64)

        def lead(i: int) -> int:
            while leader[i] != i:
                leader[i] = leader[leader[i]]
                i = leader[i]
            return i

        for start in range(0, len(own), 500):
            part = own[start : start + 500]
            near = vectors[part] @ vectors[others].T >= cosine
            near |= number[part][:, None] == number[others][None, :]
            linked[part] = near @ weight[others]
            for i, row in zip(part, near, strict=True):
                for j in np.unique(leader[others[row]]):
                    leader[lead(int(j))] = lead(int(i))
        heads = number[[lead(int(i)) for i in range(len(number))]]
        return pa.table({"class": number, "links": linked, "head": heads})

    return find


def similar_embeddings(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors(vec_id, embedding, label)``.

    Rows link when their labels are equal and their cosine is at least ``cosine``, in double precision.
    ``component_id`` is the smallest vec_id that links reach; ``kept`` marks the row that stands for its component.

    Equal vectors are compared once. Rows without a label, and vectors that are null, empty, zero or hold null
    or non-finite numbers, link with nothing, as do vectors of different lengths. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = work_folder(spark, "embeddings")
    values = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf) & ~F.isnan(x))
              & F.exists(values, lambda x: x != 0))
    rows = stored(vectors.select(
        "vec_id", F.when(usable, F.xxhash64("label", values)).alias("class"), F.when(usable, F.col("label").cast("string")).alias("label"),
        F.when(usable, values).alias("vector")), folder, "rows")
    classes = stored(rows.where("class IS NOT NULL").groupBy("class", "label", "vector").agg(F.count("*").alias("n")), folder, "classes")
    count = LEAST_PIVOTS + classes.count() // VECTORS_PER_PIVOT
    pivots = [r[0] for r in classes.orderBy("class").select("vector").limit(count).collect()]
    placed = stored(classes.select("label", "class", "n", "vector").mapInArrow(
        _place(pivots, math.sqrt(2 - 2 * cosine)), "label string, cell int, home boolean, class bigint, n bigint, vector binary"),
        folder, "placed")

    sizes = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    asks = F.when(F.col("home"), F.transform(others, lambda b: F.struct(mine.alias("row"), b.alias("column")))).otherwise(F.array())
    answers = F.transform(others, lambda b: F.struct(b.alias("row"), mine.alias("column")))
    dealt = placed.join(sizes, ["label", "cell"]).withColumn("at", F.explode(F.array_union(asks, answers))).select(
        "label", "cell", "at", "class", "n", "vector",
        (F.col("home") & (F.col("at.row") == mine)).alias("asks"), (F.col("at.column") == mine).alias("answers"))
    found = stored(dealt.groupBy("label", "cell", "at").applyInArrow(
        _links(cosine), "class bigint, links bigint, head bigint"), folder, "found")

    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    joined = connected_components(found.where("class <> head").select(F.col("class").alias("a"), F.col("head").alias("b")).distinct())
    known = links.join(joined.withColumnRenamed("node", "class"), "class", "left").select(
        "class", "links", F.coalesce("component", "class").alias("component"))
    named = rows.select("vec_id", "class").join(known, "class", "left")
    smallest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        "vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every stored embedding."""
    return similar_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
