"""Jobs that apply the write workload's keyed status updates to the orders table.

Results are written as new versions of an ``orders`` dataset under the
shared folder; the source table is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchscope.functions.time import utc_trunc
from benchscope.operators import sequences, updates
from benchscope.operators.requests import distinct_requests
from benchscope.schemas import BENCH_ORDERS
from benchscope.session import materialise, new_work_dir, shared_dir
from benchscope.sources import datasets, tables

TABLE_FOLDER = "benchscope/tables"
TIME_BLOCK_US = 60_000_000


def table_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    return out_dir or f"{shared_dir(spark)}/{TABLE_FOLDER}"


def _new_orders_version(spark: SparkSession, df: DataFrame, out_dir: str | None) -> DataFrame:
    target = table_dir(spark, out_dir)
    return datasets.write_and_read(df.select(*updates.ORDER_COLUMNS), target, "orders", BENCH_ORDERS)


def apply_status_updates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders after all committed writes of every run, written as a new table version."""
    writes = updates.committed_writes(tables.request_log(spark, base_dir))
    result = updates.apply_updates(tables.orders(spark, base_dir), writes)
    return _new_orders_version(spark, result, out_dir)


def update_order_status(spark: SparkSession, base_dir: str, order_id: int = 1,
                        status: str = "CANCELLED", out_dir: str | None = None) -> DataFrame:
    """Set one order's status by id, written as a new table version."""
    result = updates.update_status(tables.orders(spark, base_dir), order_id, status)
    return _new_orders_version(spark, result, out_dir)


def orders_changed_by_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose status ends up different after all committed writes."""
    writes = updates.committed_writes(tables.request_log(spark, base_dir))
    last = updates.last_writes(writes)
    orders = tables.orders(spark, base_dir)
    return (orders.join(last, orders["id"] == last["order_id"], "inner")
            .where(~F.col("status").eqNullSafe(F.col("new_status")))
            .select("id", F.col("status").alias("old_status"),
                    F.col("new_status").alias("final_status"), "writes"))


def hot_key_contention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes per order id: how many, how many succeeded, from how many runs and hosts."""
    writes = distinct_requests(tables.request_log(spark, base_dir).where(F.col("op") == "write"))
    ok = F.col("error").isNull() & F.col("ended_at").isNotNull()
    return (writes.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("writes"), F.count_if(ok).alias("successful"),
                 F.count_distinct("run_id").alias("runs"), F.count_distinct("host").alias("hosts"),
                 F.min(F.when(ok, F.col("ended_at"))).alias("first_commit"),
                 F.max(F.when(ok, F.col("ended_at"))).alias("last_commit")))


def order_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version history of each order's status with validity intervals.

    The version number is a running count per order in commit order, and the
    end of a version's validity is the next version's start, found by an
    equi-join on ``(order_id, version + 1)``.  Both avoid a window over all
    writes of one hot order id.
    """
    writes = updates.committed_writes(tables.request_log(spark, base_dir))
    ids = tables.orders(spark, base_dir).select(F.col("id").alias("order_id")).distinct()
    known = writes.join(ids, "order_id", "left_semi")
    staged = (known.select("order_id", "new_status", "run_id", "seq", "ended_at",
                           F.unix_micros("ended_at").alias("_t"))
              .withColumn("_block", sequences.block_of(F.col("_t"), TIME_BLOCK_US))
              # the join may leave all writes of an order in one task
              .repartition("order_id", "_block"))
    versioned = materialise(sequences.running_totals(
        staged, ["order_id"], "_block", [F.col("_t"), F.col("run_id"), F.col("seq")],
        {"version": F.lit(1).cast("bigint")}))
    nxt = versioned.select("order_id", (F.col("version") - 1).alias("version"),
                           F.col("ended_at").alias("valid_to"))
    return (versioned.join(nxt, ["order_id", "version"], "left")
            .select("order_id", F.col("version").cast("int").alias("version"), "new_status",
                    "run_id", "seq", F.col("ended_at").alias("valid_from"), "valid_to"))


def merge_status_updates_incremental(spark: SparkSession, base_dir: str, batch_hours: int = 1,
                                     out_dir: str | None = None) -> DataFrame:
    """Merge the batches of committed writes that the orders table does not hold yet.

    Batch ``b`` holds the writes logged in ``[b * batch_hours, (b + 1) * batch_hours)``.
    With an ``out_dir``, a later call goes on where the last one ended: it reads
    only log rows that arrived since, and without any it writes nothing.
    Otherwise all batches are merged into a table of their own.  A batch must be
    complete when it is merged.

    The table is stored as its changes: one row per order and batch that gave
    it another last commit.  Version ``b`` is the stored orders with the latest
    of these up to ``b`` (``orders_as_of_batch``), so every version stays
    readable and merging never rewrites the orders.  A late-arriving write older
    than an order's current one does not replace it.  Returns the newest version.
    """
    if batch_hours <= 0:
        raise ValueError("batch_hours must be positive")
    target = f"{out_dir or new_work_dir(spark, 'merged-orders')}/changes_{int(batch_hours)}h"
    merge_new_batches(tables.request_log(spark, base_dir), target, batch_hours)
    return orders_as_of_batch(tables.orders(spark, base_dir), target)


CHANGES = "order_id bigint, batch bigint, commit struct<ended_at: timestamp, run_id: bigint, seq: bigint>, new_status string"


def _changes(spark: SparkSession, target: str) -> DataFrame:
    found = datasets.versions(spark, target, "merges")
    return spark.read.schema(CHANGES).parquet(*found) if found else spark.createDataFrame([], CHANGES)


def merge_new_batches(log: DataFrame, target: str, batch_hours: int) -> None:
    """Add the changes of all batches after the last one merged into ``target``, in one pass.

    A row without an order marks the last batch, which may have changed nothing.
    """
    spark, batch_us = log.sparkSession, int(batch_hours) * 3_600_000_000
    stored = _changes(spark, target)
    merged = stored.agg(F.max("batch")).first()[0]
    if merged is not None:
        log = log.where(F.col("logged_at") >= F.timestamp_micros(F.lit((merged + 1) * batch_us)))
    last = log.agg(F.floor(F.unix_micros(F.max("logged_at")) / F.lit(batch_us)).cast("bigint")).first()[0]
    if last is None:
        return
    batch = F.floor(F.unix_micros("logged_at") / F.lit(batch_us)).cast("bigint")
    winner = F.max(F.struct(updates.commit_key().alias("commit"), "new_status"))
    arrived = materialise(updates.committed_writes(log).where(F.col("order_id").isNotNull())
                          .groupBy("order_id", batch.alias("batch")).agg(winner.alias("w")))
    current = (stored.join(arrived.select("order_id").distinct(), "order_id", "left_semi")
               .groupBy("order_id").agg(F.max("batch").alias("batch"), F.max(F.struct("commit", "new_status")).alias("w")))
    # One row per order and batch that touched it: bounded by the number of new batches.
    in_turn = Window.partitionBy("order_id").orderBy("batch")
    so_far = F.max("w").over(in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = F.max("w").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    changes = (arrived.unionByName(current).select("order_id", "batch", so_far.alias("w"), earlier.alias("earlier"))
               .where((F.col("batch") > F.lit(-1 if merged is None else merged)) & ~F.col("w").eqNullSafe(F.col("earlier")))
               .select("order_id", "batch", "w.commit", "w.new_status"))
    mark = spark.createDataFrame([(None, last, None, None)], CHANGES)
    datasets.write_version(changes.unionByName(mark).sortWithinPartitions("batch", "order_id"), target, "merges")


def orders_as_of_batch(orders: DataFrame, target: str, batch: int | None = None) -> DataFrame:
    """The merged orders table after ``batch`` (default: the last one)."""
    stored = _changes(orders.sparkSession, target)
    if batch is not None:
        stored = stored.where(F.col("batch") <= F.lit(batch))
    winners = (stored.where(F.col("order_id").isNotNull()).groupBy("order_id")
               .agg(F.max(F.struct("batch", "new_status")).alias("_w"))
               .select("order_id", F.col("_w.new_status").alias("new_status")))
    return updates.apply_winners(orders, winners)


def replica_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that the two databases leave a session with in different states.

    Both begin every session with the stored orders.  Only orders that a
    session wrote on either engine can differ, so the writes are reduced to the
    last one per session, engine and order before they meet the orders.
    """
    engines = ["MySQL", "PostgreSQL"]
    runs = tables.runs(spark, base_dir).where(F.col("engine").isin(engines)).select("run_id", "session_id", "engine")
    both = runs.groupBy("session_id").agg(F.count_distinct("engine").alias("engines")).where("engines = 2")
    writes = updates.committed_writes(tables.request_log(spark, base_dir)).where(F.col("order_id").isNotNull())
    labelled = writes.join(runs.join(both.select("session_id"), "session_id"), "run_id")
    last = [F.max(F.when(F.col("engine") == engine, F.struct(updates.commit_key(), "new_status"))).alias(engine.lower())
            for engine in engines]
    touched = labelled.groupBy("session_id", "order_id").agg(*last)
    orders = tables.orders(spark, base_dir).select(F.col("id").alias("order_id"), "status")
    final = [F.when(F.col(engine.lower()).isNull(), F.col("status")).otherwise(F.col(f"{engine.lower()}.new_status"))
             .alias(f"{engine.lower()}_status") for engine in engines]
    return (touched.join(orders, "order_id").select("session_id", "order_id", *final)
            .where("not (mysql_status <=> postgresql_status)"))


def in_doubt_order_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose status after a session is uncertain: a write without a known end may still have been committed.

    Such a write matters unless a later commit to the same order replaced it.
    Only orders with writes in doubt are looked up among the commits.
    """
    runs = tables.runs(spark, base_dir).select("run_id", "session_id", "engine")
    keys = ["session_id", "engine", "order_id"]
    log = tables.request_log(spark, base_dir).where("op = 'write' and order_id is not null")
    in_doubt = distinct_requests(log.where("ended_at is null")).join(runs, "run_id").select(*keys, "started_at", "new_status")
    winner = F.max(F.struct(updates.commit_key().alias("commit"), F.col("new_status").alias("status"))).alias("last")
    last = updates.committed_writes(log).join(runs, "run_id").groupBy(*keys).agg(winner)
    orders = tables.orders(spark, base_dir).select(F.col("id").alias("order_id"), "status")
    open_writes = (in_doubt.join(last, keys, "left")
                   .where("last is null or last.commit.ended_at <= started_at")
                   .groupBy(*keys, "new_status", "last").agg(F.count(F.lit(1)).alias("writes")))
    known = F.when(F.col("last").isNull(), F.col("status")).otherwise(F.col("last.status"))
    return (open_writes.join(orders, "order_id")
            .select(*keys, F.col("new_status").alias("possible_status"), known.alias("known_status"), "writes")
            .where("not (possible_status <=> known_status)"))


def write_conflict_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often concurrent runs commit writes to the same order within one UTC minute.

    Per order id: minutes with a committed write, minutes where writes of two
    or more runs landed, and that share in percent (unrounded).  Sizes the
    lost-update risk of the mixed workload.
    """
    writes = updates.committed_writes(tables.request_log(spark, base_dir)).where(
        F.col("order_id").isNotNull())
    per_minute = (writes.withColumn("minute", utc_trunc(F.col("ended_at"), "minute"))
                  .groupBy("order_id", "minute")
                  .agg(F.count_distinct("run_id").alias("runs")))
    return (per_minute.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("minutes_written"),
                 F.count_if(F.col("runs") >= 2).alias("contended_minutes"))
            .withColumn("contended_pct",
                        (F.lit(100.0) * F.col("contended_minutes")) / F.col("minutes_written")))


def order_hotness_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Committed writes and writing runs per order id and UTC hour: is contention steady or bursty?

    Writes are first counted per run, so an order that most writes hit is
    spread over the tasks of its runs.
    """
    writes = updates.committed_writes(tables.request_log(spark, base_dir)).where(F.col("order_id").isNotNull())
    per_run = (writes.withColumn("hour_start", utc_trunc(F.col("ended_at"), "hour"))
               .groupBy("order_id", "hour_start", "run_id").agg(F.count(F.lit(1)).alias("writes")))
    return per_run.groupBy("order_id", "hour_start").agg(
        F.sum("writes").alias("writes"), F.count(F.lit(1)).alias("runs"))
