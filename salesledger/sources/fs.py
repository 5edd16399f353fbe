"""File-system listing through Hadoop's FileSystem API, so the same code works on local disk, HDFS or object stores."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def content_version(spark: SparkSession, path: str) -> str:
    """A short text that changes when the file at ``path``, or any file below a folder, is added, removed or replaced."""
    fs, p = _fs(spark, path)
    top = fs.getFileStatus(p)
    known = [str(fs.makeQualified(p)), top.getLen(), top.getModificationTime()]
    if top.isDirectory():
        # Spark lists the files in parallel and reads none of them.
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        known += files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha256(repr(known).encode()).hexdigest()[:16]


def list_names(spark: SparkSession, folder: str, directories: bool | None = None) -> list[str]:
    """Names of the entries of ``folder`` (files, directories or both); empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        if directories is None or bool(status.isDirectory()) == directories:
            names.append(status.getPath().getName())
    return sorted(names)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern``, where * stands for any part of a name."""
    fs, p = _fs(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(p) or []]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (such as a commit marker) in one create-and-close."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    return bool(fs.rename(src, dst))


def delete_tree(spark: SparkSession, path: str) -> bool:
    """Remove a folder and everything in it; callers only pass folders they created themselves."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))
