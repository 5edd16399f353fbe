"""Export of fact-table batches to a relational warehouse over JDBC.

A batch's resolved rows are first written by Spark, in parallel and in pages
of 500 rows, to a staging table; one upsert statement then moves them into
the fact table inside a single transaction, so a batch commits whole or not
at all. The upsert follows the fact table's rules: a new sale is inserted
whole, a known one only takes the new net revenue and processing time.
Statements use the PostgreSQL dialect (``ON CONFLICT``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.operators.enrich import FACT_COLUMNS
from salesledger.operators.fact_load import KEY, UPDATED_ON_MATCH

# Maximum text lengths of the warehouse's fact table columns.
TEXT_LIMITS = {
    "transaction_id": 20, "day_of_week": 12, "customer_id": 12, "product_id": 10, "product_name": 50,
    "category": 30, "region": 50, "channel": 20, "payment_method": 20, "salesperson_id": 8, "store_id": 8,
    "revenue_tier": 20,
}

# Column types of the warehouse's fact table, in column order.
SQL_TYPES = {
    "transaction_id": "VARCHAR(20)", "timestamp": "TIMESTAMP", "sale_date": "DATE", "sale_month": "SMALLINT",
    "sale_quarter": "SMALLINT", "sale_year": "SMALLINT", "sale_hour": "SMALLINT", "day_of_week": "VARCHAR(12)",
    "is_weekend": "BOOLEAN", "customer_id": "VARCHAR(12)", "product_id": "VARCHAR(10)",
    "product_name": "VARCHAR(50)", "category": "VARCHAR(30)", "region": "VARCHAR(50)", "channel": "VARCHAR(20)",
    "payment_method": "VARCHAR(20)", "salesperson_id": "VARCHAR(8)", "store_id": "VARCHAR(8)",
    "unit_price_ghs": "NUMERIC(12,2)", "quantity": "SMALLINT", "discount_pct": "NUMERIC(5,2)",
    "gross_revenue_ghs": "NUMERIC(14,2)", "discount_amount_ghs": "NUMERIC(14,2)", "net_revenue_ghs": "NUMERIC(14,2)",
    "cost_ghs": "NUMERIC(14,2)", "gross_profit_ghs": "NUMERIC(14,2)", "profit_margin_pct": "NUMERIC(6,2)",
    "is_high_value": "BOOLEAN", "is_discounted": "BOOLEAN", "revenue_tier": "VARCHAR(20)", "processed_at": "TIMESTAMP",
}

PAGE_ROWS = 500


class WarehouseUnavailable(ConnectionError):
    """The warehouse could not be reached."""


class BatchRejected(ValueError):
    """The batch cannot be stored as it is (a value longer than its column); nothing of it was applied."""


@dataclass(frozen=True)
class WarehouseSettings:
    url: str
    user: str | None = None
    password: str | None = None
    schema: str = "sales_dw"
    table: str = "fact_sales"

    @classmethod
    def from_environment(cls, prefix: str = "WAREHOUSE_") -> WarehouseSettings:
        """Connection settings from ``WAREHOUSE_URL``, ``WAREHOUSE_USER``, ``WAREHOUSE_PASSWORD`` and friends."""
        env = os.environ
        return cls(
            url=env[f"{prefix}URL"], user=env.get(f"{prefix}USER"), password=env.get(f"{prefix}PASSWORD"),
            schema=env.get(f"{prefix}SCHEMA", "sales_dw"), table=env.get(f"{prefix}TABLE", "fact_sales"),
        )

    @property
    def target(self) -> str:
        return f"{self.schema}.{self.table}"

    def properties(self) -> dict[str, str]:
        props = {"batchsize": str(PAGE_ROWS)}
        if self.user:
            props["user"] = self.user
        if self.password:
            props["password"] = self.password
        return props


def create_table_sql(settings: WarehouseSettings) -> list[str]:
    columns = ", ".join(f'"{c}" {SQL_TYPES[c]}' for c in FACT_COLUMNS)
    return [
        f"CREATE SCHEMA IF NOT EXISTS {settings.schema}",
        f'CREATE TABLE IF NOT EXISTS {settings.target} ({columns}, PRIMARY KEY ("{KEY}"))',
    ]


def upsert_sql(settings: WarehouseSettings, staging: str) -> str:
    columns = ", ".join(f'"{c}"' for c in FACT_COLUMNS)
    updates = ", ".join(f'"{c}" = EXCLUDED."{c}"' for c in UPDATED_ON_MATCH)
    return (f"INSERT INTO {settings.target} ({columns}) SELECT {columns} FROM {staging} "
            f'ON CONFLICT ("{KEY}") DO UPDATE SET {updates}')


def overlong_values(rows: DataFrame) -> dict[str, int]:
    """Rows per text column whose value is longer than the warehouse column allows (one pass)."""
    counts = rows.agg(*[F.count_if(F.length(c) > n).alias(c) for c, n in TEXT_LIMITS.items()]).first()
    return {c: int(counts[c]) for c in TEXT_LIMITS if counts[c]}


def _connect(spark, settings: WarehouseSettings):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in settings.properties().items():
        if k in ("user", "password"):
            props.setProperty(k, v)
    try:
        return jvm.java.sql.DriverManager.getConnection(settings.url, props)
    except Exception as error:
        raise WarehouseUnavailable(str(error)) from error


def export_batch(resolved: DataFrame, settings: WarehouseSettings, batch_tag: str) -> int:
    """Upsert one batch's resolved fact rows (one per sale) into the warehouse in one transaction.

    Raises ``BatchRejected`` before touching the warehouse when a value is too
    long (values are never cut), and ``WarehouseUnavailable`` when no
    connection can be made. Returns the number of rows applied.
    """
    too_long = overlong_values(resolved)
    if too_long:
        raise BatchRejected(f"values longer than their column: {too_long}")
    spark = resolved.sparkSession
    connection = _connect(spark, settings)
    staging = f"{settings.schema}.staging_{batch_tag}"
    try:
        statement = connection.createStatement()
        for sql in create_table_sql(settings):
            statement.execute(sql)
        resolved.select(*FACT_COLUMNS).write.mode("overwrite").jdbc(settings.url, staging, properties=settings.properties())
        connection.setAutoCommit(False)
        applied = int(statement.executeUpdate(upsert_sql(settings, staging)))
        statement.execute(f"DROP TABLE {staging}")
        connection.commit()
        return applied
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def read_warehouse_table(spark, settings: WarehouseSettings, table: str, column: str | None = None,
                         lower: int | None = None, upper: int | None = None, partitions: int = 1) -> DataFrame:
    """Scan a warehouse table over JDBC, split into ``partitions`` ranges of ``column`` when given.

    Filters and column selections on the result are pushed into the queries
    Spark sends to the database.
    """
    reader = spark.read.format("jdbc").option("url", settings.url).option("dbtable", table)
    for key, value in settings.properties().items():
        if key != "batchsize":
            reader = reader.option(key, value)
    if column is not None:
        reader = (reader.option("partitionColumn", column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()
