"""The order database: five tables read with declared schemas and typed dates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.functions.calendar import parse_date
from salesledger.operators.order_facts import parse_order_date
from salesledger.sources import schemas
from salesledger.sources.tables import read_table

DATE_FORM = r"^\d{4}-\d{2}-\d{2}$"


@dataclass(frozen=True)
class OrderModel:
    orders: DataFrame
    order_items: DataFrame
    customers: DataFrame
    products: DataFrame
    salespersons: DataFrame


def _typed_date(text):
    return F.when(text.rlike(DATE_FORM), parse_date(text))


def read_order_tables(spark: SparkSession, data_dir: str) -> OrderModel:
    """The five tables as stored, with declared schemas and text dates left as text."""
    return OrderModel(
        orders=read_table(spark, data_dir, "sales_orders", schemas.SALES_ORDERS),
        order_items=read_table(spark, data_dir, "order_items", schemas.ORDER_ITEMS),
        customers=read_table(spark, data_dir, "customers", schemas.CUSTOMERS),
        products=read_table(spark, data_dir, "products", schemas.PRODUCTS),
        salespersons=read_table(spark, data_dir, "salespersons", schemas.SALESPERSONS),
    )


def type_dates(model: OrderModel) -> OrderModel:
    """Parse order, join and hire dates; text of another form becomes null."""
    return OrderModel(
        orders=model.orders.withColumn("order_date", parse_order_date(F.col("order_date"))),
        order_items=model.order_items,
        customers=model.customers.withColumn("joined_date", _typed_date(F.col("joined_date"))),
        products=model.products,
        salespersons=model.salespersons.withColumn("hire_date", _typed_date(F.col("hire_date"))),
    )


def read_order_model(spark: SparkSession, data_dir: str) -> OrderModel:
    """The order database with declared schemas and typed dates."""
    return type_dates(read_order_tables(spark, data_dir))


def read_report(raw: OrderModel) -> DataFrame:
    """Per table: rows read and text dates that fail to parse (null text counts as a failure)."""
    def failures(df: DataFrame, table: str, column: str | None, parse) -> DataFrame:
        failed = F.count_if(parse(F.col(column)).isNull()) if column else F.lit(0).cast("bigint")
        return df.agg(F.count("*").alias("rows_read"), failed.alias("unparsed_dates")).select(
            F.lit(table).alias("table"), F.lit(column).cast("string").alias("date_column"), "rows_read", "unparsed_dates"
        )

    parts = [
        failures(raw.orders, "sales_orders", "order_date", parse_order_date),
        failures(raw.order_items, "order_items", None, None),
        failures(raw.customers, "customers", "joined_date", _typed_date),
        failures(raw.products, "products", None, None),
        failures(raw.salespersons, "salespersons", "hire_date", _typed_date),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
