"""Jobs over the loaded users and orders: the benchmark read and table profiles.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds the benchmark
tables as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from benchscope.operators import relational
from benchscope.sources import tables


def benchmark_read_query(spark: SparkSession, base_dir: str, limit: int = 50) -> DataFrame:
    """The benchmark's read: name, amount, status of orders of users over 30, 50 rows."""
    return relational.read_query(tables.users(spark, base_dir), tables.orders(spark, base_dir),
                                 limit=limit)


def read_query_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row the benchmark read qualifies before its limit."""
    rows = relational.read_query_rows(tables.users(spark, base_dir), tables.orders(spark, base_dir))
    return relational.order_details(rows)


def orphan_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that reference no user and so vanish from the benchmark join."""
    return relational.orphan_orders(tables.orders(spark, base_dir), tables.users(spark, base_dir))


def top_users_by_orders(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Join-skew profile: the user ids holding the most orders."""
    return relational.top_users_by_orders(tables.orders(spark, base_dir),
                                          tables.users(spark, base_dir), top)


def order_status_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and total amount per normalised status label."""
    return relational.order_status_distribution(tables.orders(spark, base_dir))
