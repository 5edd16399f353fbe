"""Totals, ranks and top-n over already-aggregated rows.

A window without a partition key moves every row into one task, so these are
only ever applied to grouped or limited results, whose size is the number of
groups, never to row-level data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def grand_total(measure: str, *partition: str) -> Column:
    """Sum of ``measure`` over all rows of the (grouped) frame, or per ``partition``."""
    return F.sum(measure).over(Window.partitionBy(*partition))


def order_desc(measure: str, *keys: str, nulls_last_keys: bool = True) -> list[Column]:
    """Sort on a measure, highest first; ties by the keys ascending, null keys last."""
    tie = [F.col(k).asc_nulls_last() if nulls_last_keys else F.col(k).asc() for k in keys]
    return [F.col(measure).desc(), *tie]


def with_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partition: Sequence[str] = ()) -> DataFrame:
    """Position from 1 in the given order; equal values still get different ranks."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))


def top_n(df: DataFrame, order: Sequence[Column], n: int | None) -> DataFrame:
    """The first ``n`` rows in ``order`` (all rows when ``n`` is None), planned as a top-k sort."""
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(n)
