"""What the text classifiers share: bounded samples of labelled documents and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesledger.llm.components import stored
from salesledger.session import work_folder


def fold(key: str, folds: int) -> Column:
    """Number from 0 to ``folds`` - 1 that depends on the key alone; null for a null key."""
    return F.crc32(F.encode(F.col(key).cast("string"), "UTF-8")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, max_bytes: int = 1 << 16) -> list[tuple]:
    """(text, label) of at most ``per_label`` documents for each label, chosen by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` has doc_id and label. The choice is among documents of at most
    ``max_bytes``, so long ones take no place in the sample. The ids that are sent to the scan are as few as the sample.
    """
    fitting = docs.where(F.octet_length("text") <= max_bytes).select("doc_id")
    labels = stored(labels.where("doc_id IS NOT NULL AND label IS NOT NULL").distinct().join(fitting, "doc_id", "left_semi"),
                    work_folder(docs.sparkSession, "sample"), "labels")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    order = Window.partitionBy("label").orderBy(place, "doc_id")
    # About three times the sample is ranked, however many rows a label has.
    chosen = (
        labels.join(F.broadcast(labels.groupBy("label").agg(F.count("*").alias("of"))), "label")
        .where(place.cast("double") * F.col("of") < 3.0 * per_label * (1 << 30))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_label).select("doc_id", "label")
    )
    texts = docs.where(F.octet_length("text") <= max_bytes).join(F.broadcast(chosen), "doc_id")
    return sorted(tuple(row) for row in texts.select("text", "label").collect())


def fit_logistic(features: np.ndarray, targets: np.ndarray, rounds: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Weights (last row: intercepts) of one logistic regression for each column of 0/1 ``targets``.

    Full-batch Adam steps on the mean log loss; the same input gives the same weights.
    """
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    weights = np.zeros((x.shape[1], targets.shape[1]), features.dtype)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        gap = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - targets
        slope = x.T @ gap / len(x) + decay * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights
