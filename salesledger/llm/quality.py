"""Scores text quality with a small byte-level convolutional network in numpy.

Filters slide over the bytes of the whole document. Their responses are
averaged over overlapping chunks, the strongest chunk of each filter is kept,
and the pooled responses are combined into one probability. A short stretch of
junk in a long document therefore still counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.learning import fold, labelled_sample

#: Kinds of bytes that the filters tell apart; what is in none of them is other punctuation.
BYTE_KINDS = [b" ", b"\n\r\t", b"aeiouy", b"bcdfghjklmnpqrstvwxz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".",
              b",;:", b"|<>{}[]/\\", bytes(range(128, 256))]
KIND = np.full(256, len(BYTE_KINDS), np.uint8)
for number, members in enumerate(BYTE_KINDS):
    KIND[list(members)] = number
CHANNELS = len(BYTE_KINDS) + 2
WIDTH, STRIDE, FILTERS = 6, 3, 16
CHUNK, CHUNK_STEP = 84, 42
#: A byte counts as repeated when the four bytes from it on stood at most this far before it.
REPEAT_REACH = 24


def windows_of(text: str) -> np.ndarray:
    """One row of ``WIDTH`` one-hot byte kinds and repetition flags for every ``STRIDE`` bytes of the text."""
    data = np.frombuffer(text.encode("utf-8", "replace").ljust(WIDTH), np.uint8)
    data = np.concatenate([data, np.full(-(len(data) - WIDTH) % STRIDE, 32, np.uint8)])
    hot = np.zeros((len(data), CHANNELS), np.float32)
    hot[np.arange(len(data)), KIND[data]] = 1
    wide = data.astype(np.uint32)
    fours = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    for lag in range(2, min(REPEAT_REACH, len(fours) - 1) + 1):
        hot[lag : len(fours), -1] += fours[lag:] == fours[:-lag]
    np.minimum(hot[:, -1], 1, out=hot[:, -1])
    view = np.lib.stride_tricks.sliding_window_view(hot.reshape(-1), WIDTH * CHANNELS)
    return view[:: STRIDE * CHANNELS]


def chunks_of(windows: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one window of each chunk; chunks overlap by half and cover all windows."""
    first = np.arange(0, max(1, windows - CHUNK_STEP), CHUNK_STEP)
    return first, np.minimum(first + CHUNK, windows)


@dataclass
class ByteNetwork:
    filters: np.ndarray
    bias: np.ndarray
    mix: np.ndarray
    base: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 1) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.3, (WIDTH * CHANNELS, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                   rng.normal(0, 0.3, FILTERS).astype(np.float32), np.zeros(1, np.float32))

    def pooled(self, windows: np.ndarray):
        """Strongest chunk response of each filter, that chunk's number, and all window responses."""
        response = np.maximum(windows @ self.filters + self.bias, 0)
        first, last = chunks_of(len(windows))
        sums = np.concatenate([np.zeros((1, FILTERS)), np.cumsum(response, axis=0, dtype=np.float64)])
        means = (sums[last] - sums[first]) / (last - first)[:, None]
        return means.max(axis=0), means.argmax(axis=0), response

    def score(self, text: str | None) -> float:
        """Probability of label 1. Long texts go through the filters in blocks that share a chunk's overlap."""
        strongest = np.zeros(FILTERS)
        text = text or ""
        block = 1 << 18
        for start in range(0, max(1, len(text)), block):
            part = text[max(0, start - CHUNK * STRIDE) : start + block]
            strongest = np.maximum(strongest, self.pooled(windows_of(part))[0])
        return float(1 / (1 + np.exp(-np.clip(strongest @ self.mix + self.base[0], -30, 30))))


def train_network(sample: list[tuple[str, int]], epochs: int = 6, batch: int = 16, rate: float = 0.01) -> ByteNetwork:
    """Adam on the log loss. Only the strongest chunk of a filter passes its gradient back."""
    net = ByteNetwork.fresh()
    if len({label for _, label in sample}) < 2:
        net.mix[:] = 0
        net.base[:] = 4.0 if sample and sample[0][1] else -4.0 if sample else 0.0
        return net
    weights = [net.filters, net.bias, net.mix, net.base]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    rng, step = np.random.default_rng(2), 0
    for _ in range(epochs):
        for picked in np.array_split(rng.permutation(len(sample)), max(1, len(sample) // batch)):
            slopes = [np.zeros_like(w) for w in weights]
            for text, label in (sample[i] for i in picked):
                windows = windows_of(text)
                strongest, where, response = net.pooled(windows)
                gap = 1 / (1 + np.exp(-np.clip(strongest @ net.mix + net.base[0], -30, 30))) - label
                slopes[2] += gap * strongest
                slopes[3] += gap
                first, last = chunks_of(len(windows))
                for f, chunk in enumerate(where):
                    inside = slice(first[chunk], last[chunk])
                    back = (response[inside, f] > 0) * np.float32(gap * net.mix[f] / (last[chunk] - first[chunk]))
                    slopes[0][:, f] += back @ windows[inside]
                    slopes[1][f] += back.sum()
            step += 1
            for weight, slope, (mean, square) in zip(weights, slopes, moments, strict=True):
                mean += 0.1 * (slope / len(picked) - mean)
                square += 0.01 * ((slope / len(picked)) ** 2 - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return net


def score_quality(net: ByteNetwork):
    """A function of a text column that gives the probability of good quality; null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([net.score(text.as_py()) for text in texts], pa.float64())

    return F.arrow_udf(score, "double")


def document_quality_job(spark: SparkSession, data_dir: str, per_label: int = 1200) -> DataFrame:
    """Quality score of every document; one fifth of the labelled ones is held out from training.

    At most ``per_label`` documents of each label are learned from.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    sample = labelled_sample(docs, labels.select("doc_id", F.col("quality").alias("label")), per_label)
    scored = docs.select("doc_id", held_out.alias("held_out"), score_quality(train_network(sample))("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
