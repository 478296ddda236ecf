"""The benchmark's relational workload over users and orders.

The database benchmark times one read (users older than 30 joined to their
orders, any 50 rows) and one keyed status update.  These operators compute
the same rows with DataFrames.  The join is a plain equi-join: Spark picks a
broadcast hash join when one side is small and a sort-merge join otherwise,
and adaptive execution splits the partitions of the few users that hold many
orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benchscope.functions.text import normalised_status

READ_LIMIT = 50
MIN_AGE_EXCLUSIVE = 30


def users_older_than(users: DataFrame, age: int = MIN_AGE_EXCLUSIVE) -> DataFrame:
    """Strictly older than ``age``; NULL ages never qualify."""
    return users.where(F.col("age") > F.lit(age))


def user_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner equi-join of users to their orders (NULL ``user_id`` never matches)."""
    u = users.select(F.col("id").alias("_user_id"), "name", "age")
    o = orders.select(F.col("id").alias("order_id"), "user_id", "amount", "status")
    return u.join(o, u["_user_id"] == o["user_id"], "inner").drop("_user_id")


def order_details(joined: DataFrame) -> DataFrame:
    """Name, amount and status exactly as stored; duplicates kept."""
    return joined.select("name", "amount", "status")


def read_query_rows(users: DataFrame, orders: DataFrame,
                    age: int = MIN_AGE_EXCLUSIVE) -> DataFrame:
    """Every row the benchmark read qualifies before its limit (keeps ``order_id``)."""
    return user_orders(users_older_than(users, age), orders)


def limit_rows(df: DataFrame, n: int = READ_LIMIT, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows; with ``order_by`` the lowest ``n`` (a repeatable top-k)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def read_query(users: DataFrame, orders: DataFrame, age: int = MIN_AGE_EXCLUSIVE,
               limit: int = READ_LIMIT) -> DataFrame:
    """The benchmark read: any ``limit`` qualifying rows.

    Nothing is sorted, so each task stops as soon as it has enough rows.
    """
    return limit_rows(order_details(read_query_rows(users, orders, age)), limit)


def orphan_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders whose ``user_id`` is NULL or matches no user (the join drops them)."""
    ids = users.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull())
    return orders.join(ids, "user_id", "left_anti").select("id", "user_id", "amount", "status")


def top_users_by_orders(orders: DataFrame, users: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` user ids holding the most orders (join-skew profile)."""
    per_user = (orders.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.sum("amount").cast("decimal(20,2)").alias("total_amount")))
    best = per_user.orderBy(F.col("orders").desc(), F.col("user_id").asc()).limit(top)
    # ``best`` holds at most ``top`` rows, so broadcasting it is safe; the
    # users table is only probed, never shuffled.
    known = (users.select(F.col("id").alias("user_id"))
             .join(F.broadcast(best.select("user_id")), "user_id", "left_semi")
             .distinct().withColumn("_known", F.lit(True)))
    ranked = best.join(known, "user_id", "left")
    return ranked.select(
        # a window over at most ``top`` rows, after the limit
        F.row_number().over(Window.orderBy(F.col("orders").desc(), F.col("user_id").asc()))
        .cast("int").alias("rank"),
        "user_id", "orders", "total_amount",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_user"))


def order_status_distribution(orders: DataFrame) -> DataFrame:
    """Orders and total amount per normalised status label."""
    return (orders.withColumn("status_key", normalised_status(F.col("status")))
            .groupBy("status_key")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("amount").cast("decimal(20,2)").alias("total_amount")))
