"""Data-quality rules as table operators returning ``(target, check, column, violations)`` rows.

Row rules (not-null, range, accepted values, implications) over one table are
evaluated together in a single aggregation pass; uniqueness and references
need their own grouping or anti-join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT = "target string, check string, column string, violations bigint"

# Accepted labels of the raw store extract, exactly as the store system writes them.
ACCEPTED_LABELS = {
    "category": ("Electronics", "Grocery", "Fashion", "Home & Garden", "Personal Care", "Sports & Outdoors", "Auto Parts"),
    "region": ("Coastal", "Central Highlands", "Northern Plains", "Eastern Hills", "Western Forest", "Lake Basin"),
    "channel": ("In-Store", "Online", "Mobile App", "Agent"),
}


@dataclass(frozen=True)
class RowRule:
    """A rule checked row by row: ``violation`` is true on a failing row."""

    check: str
    column: str
    violation: Column


def _not_true(c: Column) -> Column:
    return ~F.coalesce(c, F.lit(False))


def not_null_rules(columns: Iterable[str]) -> list[RowRule]:
    return [RowRule("not_null", c, F.col(c).isNull()) for c in columns]


def range_rules() -> list[RowRule]:
    """Price, quantity and net above 0; discount in [0, 1]; margin in [0, 100]. A missing value fails."""
    return [
        RowRule("range", "unit_price_ghs", _not_true(F.col("unit_price_ghs") > 0)),
        RowRule("range", "quantity", _not_true(F.col("quantity") > 0)),
        RowRule("range", "discount_pct", _not_true(F.col("discount_pct").between(0, 1))),
        RowRule("range", "net_revenue_ghs", _not_true(F.col("net_revenue_ghs") > 0)),
        RowRule("range", "profit_margin_pct", _not_true(F.col("profit_margin_pct").between(0, 100))),
    ]


def accepted_rules(accepted: Mapping[str, Sequence[str]] = ACCEPTED_LABELS) -> list[RowRule]:
    """Values must be exactly one of the accepted labels; case, spaces and null fail."""
    return [RowRule("accepted", c, _not_true(F.col(c).isin(*values))) for c, values in accepted.items()]


def implication_rules(high_value: float = 500.0) -> list[RowRule]:
    """A discount lowers net; each flag is true exactly when its measure says so."""
    discounted = F.coalesce(F.col("discount_pct") > 0, F.lit(False))
    return [
        RowRule("implies", "discount_lowers_net",
                discounted & _not_true(F.col("net_revenue_ghs") < F.col("gross_revenue_ghs"))),
        RowRule("implies", "is_high_value",
                ~F.col("is_high_value").eqNullSafe(F.coalesce(F.col("net_revenue_ghs") >= high_value, F.lit(False)))),
        RowRule("implies", "is_discounted", ~F.col("is_discounted").eqNullSafe(discounted)),
    ]


def check_rows(df: DataFrame, target: str, rules: Sequence[RowRule]) -> DataFrame:
    """Count violations of every rule in one pass over ``df``; one result row per rule."""
    counts = df.agg(*[F.count_if(r.violation).alias(f"_r{i}") for i, r in enumerate(rules)])
    rows = F.array(*[
        F.struct(F.lit(target).alias("target"), F.lit(r.check).alias("check"), F.lit(r.column).alias("column"),
                 F.col(f"_r{i}").cast("bigint").alias("violations"))
        for i, r in enumerate(rules)
    ])
    return counts.select(F.inline(rows))


def check_not_null(df: DataFrame, target: str, columns: Iterable[str]) -> DataFrame:
    return check_rows(df, target, not_null_rules(columns))


def check_range(df: DataFrame, target: str) -> DataFrame:
    return check_rows(df, target, range_rules())


def check_implies(df: DataFrame, target: str, high_value: float = 500.0) -> DataFrame:
    return check_rows(df, target, implication_rules(high_value))


def check_accepted(df: DataFrame, target: str, accepted: Mapping[str, Sequence[str]] = ACCEPTED_LABELS) -> DataFrame:
    """Rows outside each accepted set, and the number of distinct non-null values outside it."""
    aggs = []
    for c, values in accepted.items():
        bad = _not_true(F.col(c).isin(*values))
        aggs += [F.count_if(bad).alias(f"_v_{c}"), F.count_distinct(F.when(bad, F.col(c))).alias(f"_d_{c}")]
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(target).alias("target"), F.lit("accepted").alias("check"), F.lit(c).alias("column"),
                 F.col(f"_v_{c}").cast("bigint").alias("violations"), F.col(f"_d_{c}").cast("bigint").alias("distinct_bad"))
        for c in accepted
    ])
    return counts.select(F.inline(rows))


def check_unique(df: DataFrame, target: str, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` that occur in more than one row (map-side combined)."""
    repeated = df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")
    return repeated.agg(F.count("*").cast("bigint").alias("violations")).select(
        F.lit(target).alias("target"), F.lit("unique").alias("check"), F.lit(column).alias("column"), "violations"
    )


def check_columns(spark: SparkSession, schema: T.StructType, target: str, required: Iterable[str]) -> DataFrame:
    """Whether the schema has a column of exactly each required name; no rows are read."""
    names = set(schema.fieldNames())
    rows = [(target, c, c in names) for c in required]
    return spark.createDataFrame(rows, "target string, column string, present boolean")


def check_row_count(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows before and after a step that must neither drop nor add rows."""
    tagged = before.select(F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select(F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    counts = tagged.agg(
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("rows_after"),
    )
    return counts.withColumn("ok", F.col("rows_before") == F.col("rows_after"))


def check_references(child: DataFrame, parent: DataFrame, target: str, column: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null key matches no parent key, and the distinct such keys.

    Rows are counted per key before the join, so that a very frequent key is one row in it.
    """
    key = parent_key or column
    keys = parent.select(F.col(key).alias(column)).where(F.col(column).isNotNull())
    counted = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_rows"))
    return counted.join(keys, column, "left_anti").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("violations"), F.count("*").alias("distinct_missing")
    ).select(F.lit(target).alias("target"), F.lit("references").alias("check"), F.lit(column).alias("column"),
             "violations", "distinct_missing")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def with_status(results: DataFrame) -> DataFrame:
    """Add ``status``: ``pass`` when a rule has no violation, else ``fail``."""
    return results.withColumn("status", F.when(F.col("violations") == 0, "pass").otherwise("fail"))
