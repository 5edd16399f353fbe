"""Packs tokenized documents into fixed-length training windows with little padding.

Documents longer than a window give whole windows first. What is left of each
document is balanced over windows by multiway number differencing
(Karmarkar-Karp): every leftover starts as a partition of its own, and the two
partitions with the largest imbalances are merged with opposing order, the
fullest window of one onto the emptiest of the other, until one remains.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Split pattern and end-of-text token that belong to the byte-level 50k vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
SEPARATOR_ID = 0

PIECE_SCHEMA = (
    "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


@lru_cache(maxsize=2)
def load_encoding(tokenizer_dir: str):
    """The byte-level 50k encoding; it gives the ids that its ``tokenizers`` file gives."""
    import tiktoken

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def difference_partition(lengths: list[int], windows: int) -> list[list[int]]:
    """Item numbers of at most ``windows`` sets with near-equal total length.

    A partition is its non-empty windows, fullest first; its imbalance is the
    fullest window minus the emptiest one.
    """
    heap = [(-length, item, [(length, [item])]) for item, length in enumerate(lengths)]
    heapq.heapify(heap)
    serial = len(lengths)
    while len(heap) > 1:
        one = heapq.heappop(heap)[2]
        other = heapq.heappop(heap)[2]
        room = windows - len(one)
        merged = one + other[:room]
        for (total, items), at in zip(other[room:], range(len(one) - 1, -1, -1), strict=False):
            merged[at] = (one[at][0] + total, one[at][1] + items)
        merged.sort(key=lambda window: -window[0])
        emptiest = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (emptiest - merged[0][0], serial, merged))
        serial += 1
    return [items for _, items in heap[0][2]] if heap else []


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Near-equal windows of at most ``capacity``: the window count rises until the fullest one fits."""
    windows = -(-sum(lengths) // capacity)
    while True:
        packed = difference_partition(lengths, windows)
        if all(sum(lengths[item] for item in items) <= capacity for items in packed):
            return packed
        windows += 1


class _Packer:
    """Pieces of one task's documents; leftovers wait until they fill ``group_windows`` windows."""

    def __init__(self, capacity: int, group_windows: int, max_leftover: int, first_sequence: int):
        self._capacity, self._group_windows, self._max_leftover = capacity, group_windows, max_leftover
        self._next = first_sequence
        self._waiting: list[tuple] = []
        self._waiting_tokens = 0

    def add(self, key: tuple, ids: bytes) -> Iterator[tuple]:
        tokens = len(ids) // 4
        whole = tokens - tokens % self._capacity
        for start in range(0, whole, self._capacity):
            yield self._piece(key, ids, start, self._capacity, self._next, 0)
            self._next += 1
        parts = -(-(tokens - whole) // self._max_leftover)
        for part in range(parts):
            start = whole + (tokens - whole) * part // parts
            length = whole + (tokens - whole) * (part + 1) // parts - start
            self._waiting.append(self._piece(key, ids, start, length, None, None))
            self._waiting_tokens += length
        if self._waiting_tokens >= self._group_windows * self._capacity:
            yield from self.flush()

    @staticmethod
    def _piece(key, ids, start, length, sequence, offset):
        return (*key, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, offset)

    def flush(self) -> Iterator[tuple]:
        waiting, self._waiting, self._waiting_tokens = self._waiting, [], 0
        for items in pack_lengths([piece[-5] for piece in waiting], self._capacity):
            offset = 0
            for item in items:
                yield (*waiting[item][:-2], self._next, offset)
                offset += waiting[item][-5]
            self._next += 1


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 1024,
    group_windows: int = 256,
    max_leftover: int = 512,
) -> DataFrame:
    """Token pieces of ``docs(doc_id, text)`` placed in sequences of at most ``capacity`` tokens.

    Every document is its byte-level BPE ids and one separator id. Returns one
    row per piece: doc_id, start (the document's ids before it), length, ids
    (little-endian 32-bit), doc_tokens, sequence_id and offset in the sequence.

    Each task packs the documents that it reads, so nothing is shuffled and a
    repeated task gives the same sequences. Leftovers over ``max_leftover``
    tokens are halved. A task holds the leftovers of ``group_windows`` windows.

    Null and empty texts are the separator alone; repeated rows are packed
    once each; null ids are kept; other columns are ignored; no rows give none.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    key_type = docs.schema["doc_id"].dataType
    separator = SEPARATOR_ID.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(folder).encode_to_numpy
        packer = _Packer(capacity, group_windows, max_leftover, TaskContext.get().partitionId() << 33)
        pieces = []
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encode(text.as_py() or "", allowed_special="all", disallowed_special=())
                pieces.extend(packer.add((key.as_py(),), ids.astype("<u4").tobytes() + separator))
                if len(pieces) >= 2000:
                    yield _record_batch(pieces)
                    pieces = []
        pieces.extend(packer.flush())
        if pieces:
            yield _record_batch(pieces)

    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {key_type.simpleString()}, {PIECE_SCHEMA}")


def _record_batch(pieces: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*pieces, strict=True)], names)


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each token of every document lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
