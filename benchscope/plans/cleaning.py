"""Repair of the loaded benchmark tables, with a quarantine for what cannot be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.functions.text import normalised_status
from benchscope.plans.quality import AGE_RANGE, AMOUNT_RANGE, CANONICAL_STATUSES
from benchscope.schemas import BENCH_ORDERS, BENCH_USERS
from benchscope.session import materialise, new_work_dir
from benchscope.sources import catalog, datasets, tables


def judged_users(users: DataFrame) -> DataFrame:
    """Add ``reason``, why a user cannot be kept (NULL for those that can)."""
    return users.withColumn("reason", F.when(F.col("name").isNull(), "name_missing").when(F.col("age").isNull(), "age_missing")
                            .when(~F.col("age").between(*AGE_RANGE), "age_out_of_range"))


def judged_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders with their status in normal form, and ``reason`` and ``source_status`` (as loaded).

    An order falls with its user: ``users`` are judged, and an id counts as
    kept if any of its rows is.
    """
    known = (users.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("user_id"))
             .agg(F.bool_or(F.col("reason").isNull()).alias("user_kept")))
    status, amount = normalised_status(F.col("status")), F.col("amount")
    low, high = (F.lit(limit).cast("decimal(10,2)") for limit in AMOUNT_RANGE)
    reason = (F.when(F.col("user_id").isNull(), "user_missing").when(F.col("user_kept").isNull(), "user_unknown")
              .when(~F.col("user_kept"), "user_rejected")
              .when(amount.isNull(), "amount_missing").when(~amount.between(low, high), "amount_out_of_range")
              .when(status.isNull(), "status_missing").when(~status.isin(CANONICAL_STATUSES), "status_unknown"))
    return orders.join(known, "user_id", "left").select(
        "id", "user_id", "amount", status.alias("status"), reason.alias("reason"), F.col("status").alias("source_status"))


def clean_benchmark_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           names: tuple[str, str] = ("clean_users", "clean_orders")) -> DataFrame:
    """Repair users and orders to what the generator promises; returns the clean orders.

    The catalog tables ``names`` are reset and filled with the rows that can be
    kept.  All others go to the ``rejected_users`` and ``rejected_orders``
    datasets as they were loaded, with a reason, so kept and rejected rows
    together are the source.  Cleaning the clean tables changes nothing.
    """
    target = out_dir or new_work_dir(spark, "clean-tables")
    users = materialise(judged_users(tables.users(spark, base_dir)))
    orders = materialise(judged_orders(tables.orders(spark, base_dir), users))
    for rows, name, schema, limits in ((users, names[0], BENCH_USERS, None), (orders, names[1], BENCH_ORDERS, {"status": 20})):
        catalog.reset_table(spark, name, schema, new_work_dir(spark, name), limits)
        catalog.append_rows(rows.where("reason is null").select(*schema.names), name)
    datasets.write_version(users.where("reason is not null"), target, "rejected_users")
    rejected = orders.where("reason is not null").withColumn("status", F.col("source_status")).drop("source_status")
    datasets.write_version(rejected, target, "rejected_orders")
    return spark.table(names[1])
