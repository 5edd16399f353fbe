"""The daily store extract: declared read and its validation report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.sources.schemas import TRANSACTIONS_RAW
from salesledger.sources.tables import read_declared

NAN_AMOUNTS = ("unit_price_ghs", "discount_pct", "cost_ratio")


def nan_to_null(df: DataFrame, columns=NAN_AMOUNTS) -> DataFrame:
    """Turn NaN into null, so that comparisons such as ``NaN >= 500`` cannot come out true."""
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in columns})


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the store extract with its declared sixteen columns; NaN amounts become null.

    Rows are neither dropped nor changed otherwise: repeated rows, repeated ids
    and untrimmed text are kept for the loader and the checks to handle.
    """
    if fmt == "csv":
        raw = spark.read.schema(TRANSACTIONS_RAW).option("header", True).csv(path)
    else:
        raw = read_declared(spark, path, TRANSACTIONS_RAW, fmt)
    return nan_to_null(raw)


def extract_report(raw: DataFrame) -> DataFrame:
    """Rule violations of an extract, one ``(rule, violations)`` row per rule, in one pass.

    ``repeated_transaction_id`` counts id values seen in more than one row;
    the range rules count rows, a null value counting as a violation.
    """
    repeated = (
        raw.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id").count().where("count > 1")
        .agg(F.count("*").alias("v"))
        .select(F.lit("repeated_transaction_id").alias("rule"), F.col("v").alias("violations"))
    )
    ranges = raw.agg(
        F.count_if(~F.coalesce(F.col("unit_price_ghs") > 0, F.lit(False))).alias("unit_price_not_positive"),
        F.count_if(~F.coalesce(F.col("quantity") > 0, F.lit(False))).alias("quantity_not_positive"),
        F.count_if(~F.coalesce(F.col("discount_pct").between(0, 1), F.lit(False))).alias("discount_outside_0_1"),
    )
    stacked = ranges.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("rule"), F.col(c).alias("violations"))
            for c in ("unit_price_not_positive", "quantity_not_positive", "discount_outside_0_1")
        ])).alias("r")
    ).select("r.*")
    return repeated.unionByName(stacked)
