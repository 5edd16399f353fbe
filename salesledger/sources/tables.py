"""Strict reads of Parquet tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A source lacks a declared column or carries it with another type."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``NAME.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType, source: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with the declared type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name} is {found[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


_VERIFIED: dict[tuple[str, str, int], bool] = {}


def _modified(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(jpath).getModificationTime())


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` and return exactly the declared columns, in declared order.

    The file schema is checked against the declaration first (a footer read,
    no data), so a missing or retyped column fails here, not deep in a job.
    A check is remembered for the path's modification time, so repeated reads
    of an unchanged table skip it. The scan then uses the declared schema and
    reads only the declared columns.
    """
    key = (path, schema.simpleString(), _modified(spark, path))
    if key not in _VERIFIED:
        check_schema(spark.read.format(fmt).load(path).schema, schema, path)
        _VERIFIED[key] = True
    return spark.read.format(fmt).schema(schema).load(path)


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema."""
    return read_declared(spark, table_path(data_dir, name), schema)
