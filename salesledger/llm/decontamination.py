"""Finds benchmark passages in documents by Wu-Manber multi-pattern search.

Patterns are runs of ``window`` consecutive words of a benchmark item. The
search looks at the last block of bytes of a candidate position: a shift table
says how far the search may jump, and a block that ends some pattern selects
the few patterns that are then compared with the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.session import work_folder

#: Bytes of UTF-8 text that belong to words, with A-Z mapped to a-z; every other byte becomes a space.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
BLOCK = 8
#: Odd multiplier of the hashes.
FACTOR = 0x9E3779B97F4A7C15
#: Positions of a text whose shifts are looked up at once.
SLICE = 1 << 20
HITS = "_benchmark_hits"
HIT_TYPE = "struct<n_words:bigint,first:array<bigint>,length:array<bigint>,item:array<string>>"
SUMMARY_TYPE = "struct<n_words:bigint,n_hit:bigint,items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def framed(words: list[bytes]) -> bytes:
    """Words with one space before and after each, so that a match starts and ends at word borders."""
    return b" " + b" ".join(words) + b" "


def block_codes(text: bytes, block: int) -> np.ndarray:
    """The ``block`` (at most 8) bytes from each position of the text as one integer."""
    codes = np.ndarray(len(text), "<u8", text + bytes(BLOCK), strides=(1,))
    return codes if block == BLOCK else codes & np.uint64((1 << 8 * block) - 1)


def run_codes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code of each run of bytes, equal for equal runs: a polynomial, moved to power zero, modulo 2**64."""
    powers, inverse = (np.full(len(text) + 1, base, np.uint64) for base in (FACTOR, pow(FACTOR, -1, 1 << 64)))
    powers[0] = inverse[0] = 1
    np.cumprod(powers, out=powers)
    np.cumprod(inverse, out=inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.frombuffer(text, np.uint8) * powers[:-1])])
    return (sums[ends] - sums[starts]) * inverse[starts]


class PatternSet:
    """Shift table and suffix buckets of runs of one text, searched together.

    Runs are kept as places in the text, never as copies. Equal runs form one pattern that lists their owners.
    """

    def __init__(self, text: bytes, starts: np.ndarray, ends: np.ndarray, owners: np.ndarray):
        self.least = int((ends - starts).min())
        self.block = min(BLOCK, self.least)
        codes = block_codes(text, self.block)
        self.bits = np.uint64(64 - max(16, (4 * len(text)).bit_length()))
        self.shift = np.full(1 << (64 - int(self.bits)), min(self.least - self.block + 1, 255), np.uint8)
        for step in range(self.least - self.block, -1, -1):
            self.shift[self._slots(codes[starts + (self.least - self.block - step)])] = min(step, 255)

        tails, whole = codes[starts + (self.least - self.block)], run_codes(text, starts, ends)
        order = np.lexsort((whole, tails))
        starts, ends, tails, whole = starts[order], ends[order], tails[order], whole[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (tails[1:] != tails[:-1]) | (whole[1:] != whole[:-1])
        for i in np.flatnonzero(~fresh):
            fresh[i] = text[starts[i] : ends[i]] != text[starts[i - 1] : ends[i - 1]]
        self.text, self.owners = text, owners[order]
        self.starts, self.ends = starts[fresh], ends[fresh]
        self.first_owner = np.append(np.flatnonzero(fresh), len(order))
        self.tails, self.first = np.unique(tails[fresh], return_index=True)
        self.first = np.append(self.first, len(self.starts))

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(FACTOR)) >> self.bits

    def search(self, text: bytes) -> Iterator[tuple[int, int, np.ndarray]]:
        """Start, length and owners of every occurrence, in order of the starts."""
        codes, skip = block_codes(text, self.block), self.least - self.block
        shifts = b"".join(self.shift[self._slots(codes[i : i + SLICE])].tobytes() for i in range(0, len(text), SLICE))
        at, last = skip, len(text) - self.block
        while at <= last:
            step = shifts[at]
            if step:
                at += step
                continue
            bucket = self.tails.searchsorted(codes[at])
            if bucket < len(self.tails) and self.tails[bucket] == codes[at]:
                for i in range(self.first[bucket], self.first[bucket + 1]):
                    pattern = self.text[self.starts[i] : self.ends[i]]
                    if text.startswith(pattern, at - skip):
                        yield at - skip, len(pattern), self.owners[self.first_owner[i] : self.first_owner[i + 1]]
            at += 1


class BenchmarkIndex:
    """Windows of benchmark items. Items shorter than a window are patterns of their own, searched apart."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int):
        self.names: list[str | None] = []
        lines, places, size = [], {True: [], False: []}, 0
        for name, text in items:
            words = words_of(text)
            if not words:
                continue
            line = framed(words)
            spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20) + size
            run = min(window, len(words))
            starts, ends = spaces[:-run], spaces[run:] + 1
            places[run == window].append((starts, ends, np.full(len(starts), len(self.names), np.int32)))
            self.names.append(name)
            lines.append(line)
            size += len(line)
        held = b"".join(lines)
        self.sets = [PatternSet(held, *map(np.concatenate, zip(*part, strict=True))) for part in places.values() if part]

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str | None]]:
        """Words of the text, the (first word, number of words) of every occurrence, and the items found."""
        words = words_of(text)
        runs, items, line = [], set(), framed(words)
        for patterns in self.sets:
            word, seen = 0, 0
            for start, length, owners in patterns.search(line):
                word, seen = word + line.count(b" ", seen, start), start
                runs.append((word, line.count(b" ", start, start + length) - 1))
                items.update(self.names[owner] for owner in owners)
        return len(words), runs, items


def covered(runs: list[tuple[int, int]]) -> int:
    """Words that lie in at least one run."""
    total = end = 0
    for first, length in sorted(runs):
        total += max(0, first + length - max(first, end))
        end = max(end, first + length)
    return total


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                        max_pattern_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` with a struct column ``benchmark_hits``: n_words, n_hit (words inside any occurrence), items.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case. ``benchmark`` has item_id
    and text. Each pass over the documents holds an index of about ``max_pattern_bytes`` of item text, known by
    an exact sum; a larger benchmark takes several passes with the hits written in between.

    Null or wordless texts have no words and no hits; wordless items match nothing; an item that is repeated
    counts once, and an item without an id marks words but is not listed. A column of ``docs`` named
    benchmark_hits is replaced. No benchmark rows leave every document clean.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // max_pattern_bytes) or 1
    rows = docs.drop("benchmark_hits")
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        index = spark.sparkContext.broadcast(BenchmarkIndex(map(tuple, part.toLocalIterator()), window))
        rows = rows.withColumn(f"{HITS}{number}", _scanner(index)("text"))
        if number + 1 < passes:
            folder = os.path.join(work_folder(spark, "benchmark"), "hits")
            rows.write.parquet(folder)
            rows = spark.read.parquet(folder)
    names = [f"{HITS}{number}" for number in range(passes)]
    return rows.withColumn("benchmark_hits", F.arrow_udf(_summary, SUMMARY_TYPE)(*names)).drop(*names)


def _scanner(index):
    @F.arrow_udf(HIT_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            n_words, runs, items = index.value.scan(text.as_py())
            found.append({"n_words": n_words, "first": [r[0] for r in runs], "length": [r[1] for r in runs],
                          "item": sorted(i for i in items if i is not None)})
        longs = pa.list_(pa.int64())
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("first", longs), ("length", longs),
                                          ("item", pa.list_(pa.string()))]))

    return scan


def _summary(*passes: pa.Array) -> pa.Array:
    rows = []
    for hits in zip(*passes, strict=True):
        parts = [hit.as_py() for hit in hits]
        runs = [run for part in parts for run in zip(part["first"], part["length"], strict=True)]
        rows.append({"n_words": parts[0]["n_words"], "n_hit": covered(runs),
                     "items": sorted({item for part in parts for item in part["item"]})})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                                     ("items", pa.list_(pa.string()))]))


def contaminated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and from how many items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    hits = find_benchmark_text(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return hits.select(
        "doc_id", "benchmark_hits.n_words", "benchmark_hits.n_hit",
        F.size("benchmark_hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("benchmark_hits.items", ","), 256).alias("items_sha256"),
        (F.col("benchmark_hits.n_hit") > 0).alias("contaminated"),
    )
