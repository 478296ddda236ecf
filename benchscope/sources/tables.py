"""Readers for the benchmark tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from benchscope.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of one table under a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one benchmark table with its declared schema (no inference).

    Column pruning and filter pushdown reach the Parquet scan because the
    plan starts at a plain file relation.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bench_users")


def orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bench_orders")


def runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bench_runs")


def request_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "request_log")


def host_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "host_samples")


def run_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "run_reports")
