"""Connected components of a graph given as edges, by minimum labels and pointer jumping."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.session import work_folder


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written below ``folder`` and read back; later steps then survive lost executors without repeating it."""
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; the component is its smallest node.

    Each round takes the smallest label among a node's neighbours, then the
    label of that label, so long chains shrink by halves. Labels are aggregated
    before they are joined, and nothing is gathered but the count of changes.
    """
    folder = work_folder(edges.sparkSession, "components")
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), folder, "edges")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("component")), folder, "labels0")
    changed, number = True, 0
    while changed:
        number += 1
        near = (
            both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
            .join(labels, F.col("a") == F.col("node"))
            .select("node", F.least("near", "component").alias("near"), F.col("component").alias("before"))
        )
        far = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        step = stored(near.join(far, "near", "left").select(
            "node", F.coalesce(F.least("near", "far"), "near").alias("component"), "before"), folder, f"labels{number}")
        changed = step.where("component <> before").limit(1).count() > 0
        labels = step.select("node", "component")
    return labels
