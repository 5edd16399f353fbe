"""Turns documents into fill-in-the-middle training texts, cut at word borders.

Each batch of texts goes through Arrow's own kernels: texts are split into
units, the units of all texts are numbered within their text, picked by role
and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNIT = "([A-Za-z]+|[^A-Za-z])"
# A byte that UTF-8 text never holds, so it can mark where units end.
END = b"\xff"
BATCH_BYTES = 2 << 20
FORMED = "n bigint, form string, output string, prefix_chars bigint, middle_chars bigint"


def split_at(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[pa.Array, list[pa.Array]]:
    """Number of units of each text, and its units before, between and after two cuts, each joined to one text.

    A cut is a number that is taken modulo the number of places where a text can be cut.
    """
    marked = pc.replace_substring_regex(texts, pattern=UNIT, replacement=rb"\1" + END)
    units = pc.split_pattern(marked.cast(pa.binary()), pattern=END)
    # Every unit ends in a mark, so splitting leaves an empty unit behind the last one. It belongs to the suffix.
    places = pc.list_value_length(units).to_numpy()
    cuts = np.sort([first % places, second % places], axis=0)
    flat, parents = pc.list_flatten(units), pc.list_parent_indices(units).to_numpy()
    ordinals = np.arange(len(flat)) - (np.cumsum(places) - places)[parents]
    pieces = []
    for start, end in ((0 * cuts[0], cuts[0]), (cuts[0], cuts[1]), (cuts[1], places)):
        chosen = flat.filter(pa.array((ordinals >= start[parents]) & (ordinals < end[parents])))
        offsets = pa.array(np.concatenate([[0], np.cumsum(end - start)]), pa.int32())
        pieces.append(pc.binary_join(pa.ListArray.from_arrays(offsets, chosen), b"").cast(pa.string()))
    return pa.array(places - 1, pa.int64()), pieces


def form_texts(texts: pa.Array, draws: list[np.ndarray], fim_percent: int, spm_percent: int) -> pa.StructArray:
    """The training text of each text and how it was formed, from four random numbers per text."""
    n, (prefix, middle, suffix) = split_at(texts, draws[0], draws[1])
    plain = pa.array(draws[2] % 100 >= fim_percent)
    for refused in [pc.equal(texts, ""), *[pc.match_substring(texts, mark) for mark in (PREFIX, SUFFIX, MIDDLE)]]:
        plain = pc.or_(plain, refused)
    suffix_first = pa.array(draws[3] % 100 < spm_percent)
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    none = pa.scalar(None, pa.int64())
    columns = {
        "n": n,
        "form": pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
        "output": pc.if_else(plain, texts, pc.if_else(suffix_first, spm, psm)),
        "prefix_chars": pc.if_else(plain, none, pc.utf8_length(prefix).cast(pa.int64())),
        "middle_chars": pc.if_else(plain, none, pc.utf8_length(middle).cast(pa.int64())),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def fill_in_middle(docs: DataFrame, seed: int = 1, fim_percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """``docs(doc_id, text, ...)`` with ``fim``: the training text, its form and the sizes of its parts.

    A text of ``n`` units (words of A-Z, or single other characters) is cut at two places drawn from ``seed`` and the
    document's id, and its middle moves to the end: as prefix, suffix, middle (``psm``), or for ``spm_percent`` of them
    as suffix, prefix, middle (``spm``). Other texts stay as they are (``plain``): all but ``fim_percent`` of them, empty
    ones, and those that hold one of the marks themselves. ``original_text`` undoes the change.

    Null texts count as empty. Rows with equal ids are cut by the same numbers, and a null id counts as an empty one.
    A column named fim is replaced, other columns are kept, and no rows give none.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]

    @F.arrow_udf(FORMED)
    def formed(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *numbers in batches:
            numbers = [number.to_numpy() for number in numbers]
            # Units take many times the room of their text, so few texts are split at once.
            part = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // BATCH_BYTES
            bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
            yield pa.concat_arrays([
                form_texts(texts[start:end], [number[start:end] for number in numbers], fim_percent, spm_percent)
                for start, end in zip(bounds[:-1], bounds[1:], strict=True)])

    return docs.withColumn("fim", formed(F.coalesce("text", F.lit("")), *draws))


def original_text(form: Column, output: Column) -> Column:
    """The text that ``output`` was made of. Its parts hold no marks, so each mark is found where it was put."""
    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        rest = F.substring(output, len(first) + 1, F.char_length(output))
        tail = F.split_part(rest, F.lit(second), F.lit(2))
        return (F.split_part(rest, F.lit(second), F.lit(1)), F.split_part(tail, F.lit(MIDDLE), F.lit(1)),
                F.split_part(tail, F.lit(MIDDLE), F.lit(2)))

    prefix, suffix, middle = parts(PREFIX, SUFFIX)
    suffix_, prefix_, middle_ = parts(SUFFIX, PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(
        form == "spm", F.concat(prefix_, middle_, suffix_)).otherwise(output)


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: its form, sizes and digests of the text and of the original."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2("fim.output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("fim.form"), F.col("fim.output")), 256).alias("restored_sha256"))
