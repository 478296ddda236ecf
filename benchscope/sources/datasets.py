"""Versioned datasets: every write lands in a new folder, nothing is overwritten.

A dataset ``name`` under ``base`` is a folder of versions ``v=<millis>-<id>``.
Readers take the newest committed version (one holding ``_SUCCESS``), so a
new write replaces the earlier one for readers while the older versions stay
readable and no job ever deletes data it did not create.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_version(df: DataFrame, base: str, name: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of dataset ``name``; returns its path."""
    path = f"{base.rstrip('/')}/{name}/v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_and_read(df: DataFrame, base: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Write a new version and read back that version, whatever others write meanwhile."""
    path = write_version(df, base, name)
    reader = df.sparkSession.read
    return (reader.schema(schema) if schema is not None else reader).parquet(path)


def versions(spark: SparkSession, base: str, name: str) -> list[str]:
    """Committed versions of a dataset, oldest first."""
    root = f"{base.rstrip('/')}/{name}"
    fs, hroot = file_system(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith("v="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                found.append(child.toString())
    return sorted(found, key=lambda p: p.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, base: str, name: str) -> str:
    """Path of the newest committed version; raises if there is none."""
    found = versions(spark, base, name)
    if not found:
        raise FileNotFoundError(f"no committed version of dataset {name!r} under {base}")
    return found[-1]


def read_latest(spark: SparkSession, base: str, name: str, schema: StructType | None = None,
                fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(latest_version(spark, base, name))
