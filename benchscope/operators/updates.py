"""Keyed status updates of the orders table, as DataFrame transformations.

Parquet tables take no ``UPDATE``; an update is a new version of the table,
computed from the old one and the committed writes and written elsewhere.

Commit order of writes is ``(ended_at, run_id, seq)``; the last write to an
order wins.  Finding the winner is a max over a struct per order id, which
combines map-side, so even the handful of hot order ids that most writes hit
never send their raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchscope.operators.requests import distinct_requests

ORDER_COLUMNS = ["id", "user_id", "amount", "status"]


def committed_writes(log: DataFrame) -> DataFrame:
    """Distinct successful writes (warm-up and late rows included).

    Copies of a request are identical, so the filter comes first and reaches the scan.
    """
    return distinct_requests(
        log.where((F.col("op") == "write") & F.col("error").isNull() & F.col("ended_at").isNotNull()))


def commit_key():
    return F.struct(F.col("ended_at").alias("ended_at"), F.col("run_id").alias("run_id"),
                    F.col("seq").alias("seq"))


def last_writes(writes: DataFrame) -> DataFrame:
    """Per order id: the winning write (``new_status``, ``commit``) and the number of writes."""
    winner = F.max(F.struct(commit_key().alias("commit"), F.col("new_status").alias("new_status")))
    return (writes.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(winner.alias("_w"), F.count(F.lit(1)).alias("writes"))
            .select("order_id", F.col("_w.commit").alias("commit"),
                    F.col("_w.new_status").alias("new_status"), "writes"))


def merge_winners(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Combine two winner tables; the later commit wins, so merging is idempotent."""
    both = current.select("order_id", "commit", "new_status").unionByName(
        incoming.select("order_id", "commit", "new_status"))
    return (both.groupBy("order_id")
            .agg(F.max(F.struct("commit", "new_status")).alias("_w"))
            .select("order_id", F.col("_w.commit").alias("commit"),
                    F.col("_w.new_status").alias("new_status")))


def apply_winners(orders: DataFrame, winners: DataFrame) -> DataFrame:
    """Orders with each written id's status replaced; unknown ids add nothing."""
    w = winners.select(F.col("order_id").alias("_oid"), F.col("new_status").alias("_new"),
                       F.lit(True).alias("_hit"))
    return (orders.join(w, orders["id"] == w["_oid"], "left")
            .select("id", "user_id", "amount",
                    F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("status")).alias("status")))


def apply_updates(orders: DataFrame, writes: DataFrame) -> DataFrame:
    """The orders table after all committed writes, last commit winning."""
    return apply_winners(orders, last_writes(writes))


def update_status(orders: DataFrame, order_id: int, status: str) -> DataFrame:
    """Set one order's status; an unknown id changes nothing and adds nothing."""
    return orders.select("id", "user_id", "amount",
                         F.when(F.col("id") == F.lit(order_id), F.lit(status))
                         .otherwise(F.col("status")).alias("status"))
