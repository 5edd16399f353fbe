"""Tables that grow by whole loads.

Every load is a folder of Parquet files of its own and counts once Spark has
marked it as finished, so a load that stopped half-way is never read.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger.sources import fs
from salesledger.sources.schemas import ddl


def new_load() -> str:
    """A name for a load; later loads have greater names."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def finished_loads(spark: SparkSession, table: str) -> list[str]:
    """Names of the finished loads of ``table``, oldest first."""
    return sorted(os.path.basename(os.path.dirname(p)) for p in fs.matching(spark, os.path.join(table, "*", "_SUCCESS")))


def append_load(rows: DataFrame, table: str, load: str | None = None) -> DataFrame:
    """Add ``rows`` to ``table`` as one load and read them back."""
    path = os.path.join(table, load or new_load())
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_loads(spark: SparkSession, table: str, schema: T.StructType, loads: list[str] | None = None) -> DataFrame:
    """Rows of all finished loads, or of those named; empty when there are none."""
    paths = [os.path.join(table, load) for load in (finished_loads(spark, table) if loads is None else loads)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


@dataclass
class BatchedTables:
    """Tables below one folder that grow together, each time by one or more newer batches.

    The batches of a load are recorded last, and only tables of recorded loads are read. So after a stop the next load
    starts from the state that the last whole one left.
    """

    spark: SparkSession
    root: str

    def _at(self, table: str) -> str:
        return os.path.join(self.root, table)

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        return read_loads(self.spark, self._at(table), schema, finished_loads(self.spark, self._at("batches")))

    def newer(self, rows: DataFrame, batch: str) -> DataFrame:
        """The rows of batches after the last recorded one, by the time in column ``batch``."""
        last = read_loads(self.spark, self._at("batches"), ddl("batch_at timestamp_ntz")).agg(F.max("batch_at")).first()[0]
        return rows if last is None else rows.where(F.col(batch) > F.lit(str(last)).cast("timestamp_ntz"))

    def append(self, table: str, rows: DataFrame, load: str) -> DataFrame:
        return append_load(rows, self._at(table), load)

    def record(self, batches: DataFrame, load: str) -> None:
        """Make ``load`` count; ``batches`` holds the times of its batches."""
        append_load(batches.toDF("batch_at").repartition(1), self._at("batches"), load)
