"""Dated CSV snapshots of the order facts: written whole, then published under their final name.

A snapshot named ``PREFIX_YYYYMMDD_HHMMSS.csv`` is a folder of CSV part
files with headers, written in parallel under a hidden temporary name and
renamed when complete, so a reader never sees a half-written snapshot.
Spark reads such a folder exactly as it would read one file.
"""

from __future__ import annotations

import datetime as _dt
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesledger.sources import fs

STAMP_FORMAT = "%Y%m%d_%H%M%S"
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The same with all digits of a timestamp, for files that are loaded again.
EXACT_CSV_OPTIONS = CSV_OPTIONS | {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# Nulls are written as nothing and empty text as a quoted nothing. No text equals
# this null mark, so reading keeps the two apart; texts may hold line breaks.
CSV_READ_OPTIONS = {"multiLine": "true", "emptyValue": "", "nullValue": "\u0000"}


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType,
             options: dict[str, str] = CSV_OPTIONS) -> DataFrame:
    """Read back files written with ``options``, value for value."""
    return spark.read.schema(schema).options(**options, **CSV_READ_OPTIONS).csv(path)


def snapshot_name(prefix: str, stamp: _dt.datetime) -> str:
    return f"{prefix}_{stamp.strftime(STAMP_FORMAT)}.csv"


def write_snapshot(df: DataFrame, folder: str, prefix: str, stamp: _dt.datetime) -> str:
    """Write ``df`` as the snapshot ``PREFIX_STAMP.csv`` in ``folder``; earlier snapshots stay."""
    spark = df.sparkSession
    name = snapshot_name(prefix, stamp)
    final = os.path.join(folder, name)
    staging = os.path.join(folder, f"_writing_{name}")
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(staging)
    if not fs.rename(spark, staging, final):
        raise OSError(f"could not publish snapshot {final}")
    return final


def latest_snapshot(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """Path of the snapshot with the greatest name, or None."""
    pattern = re.compile(rf"^{re.escape(prefix)}_\d{{8}}_\d{{6}}\.csv$")
    names = [n for n in fs.list_names(spark, folder) if pattern.match(n)]
    return os.path.join(folder, max(names)) if names else None


def read_latest_snapshot(spark: SparkSession, folder: str, prefix: str, schema: T.StructType,
                         required: bool = True) -> DataFrame:
    """Rows of the newest snapshot, parsed with the declared schema; other snapshots are not read.

    With no snapshot, a required one raises ``FileNotFoundError`` and an
    optional one gives an empty frame.
    """
    path = latest_snapshot(spark, folder, prefix)
    if path is None:
        if required:
            raise FileNotFoundError(f"no {prefix}_YYYYMMDD_HHMMSS.csv snapshot in {folder}")
        return spark.createDataFrame([], schema)
    return read_csv(spark, path, schema)
