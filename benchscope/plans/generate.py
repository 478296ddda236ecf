"""Jobs that rebuild benchmark inputs and lay out tables for the benchmark query."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.operators import generate, requests, sequences
from benchscope.plans.databases import session_dataset_rows
from benchscope.session import shared_dir
from benchscope.sources import datasets, tables

DEFAULT_SEED = 42
ORDERS_PER_BUCKET = 4_000_000
LEAST_BUCKETS, MOST_BUCKETS = 8, 100_000  # Spark's own limit is the upper one


def generate_benchmark_users(spark: SparkSession, base_dir: str, session_id: int | None = None,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """The users a session ran on: as many seeded users as its recorded dataset size."""
    return generate.generate_users(spark, session_dataset_rows(spark, base_dir, session_id), seed)


def generate_benchmark_orders(spark: SparkSession, base_dir: str, session_id: int | None = None,
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """The orders a session ran on: one seeded order per user."""
    return generate.generate_orders(spark, session_dataset_rows(spark, base_dir, session_id), seed)


def generate_workload(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED,
                      max_key: int = generate.DEFAULT_MAX_KEY) -> DataFrame:
    """Seeded stand-in operation list for every planned run."""
    return generate.generate_workload(tables.runs(spark, base_dir), seed, max_key)


def scenario_grid(spark: SparkSession, base_dir: str, connections: list[int] | None = None,
                  engines: list[str] | None = None) -> DataFrame:
    """Each session's planned scenarios, connections outermost, numbered in run order."""
    return generate.scenario_grid(tables.runs(spark, base_dir), connections or [1, 10],
                                  engines or ["MySQL", "PostgreSQL"])


def assign_request_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive numbers 1..N for distinct requests in (run_id, seq) order.

    A global ``row_number()`` would run in one task; the three-level
    numbering in ``operators.sequences`` keeps every step bounded, however
    many runs there are and however large one run is.
    """
    reqs = requests.distinct_requests(tables.request_log(spark, base_dir).select("run_id", "seq"))
    return sequences.global_numbering(reqs, "run_id", "seq").select("row_number", "run_id", "seq")


def cluster_benchmark_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             buckets: int | None = None) -> DataFrame:
    """Rewrite users range-partitioned and sorted by age, orders bucketed and sorted by user id.

    The age filter then reads few row groups (min/max statistics), and a
    join on ``user_id`` with another table bucketed the same way needs no
    shuffle.  Contents are unchanged; returns the row counts read back.
    Without ``buckets``, their number follows from the number of orders.
    """
    base = out_dir or f"{shared_dir(spark)}/benchscope/clustered"
    users = tables.users(spark, base_dir)
    by_age = users.repartitionByRange("age").sortWithinPartitions("age")
    users_path = datasets.write_version(by_age, base, "users")
    version = uuid.uuid4().hex
    orders_path = f"{base}/orders/v={version}"
    table_name = f"benchscope_orders_{version[:12]}"
    orders = tables.orders(spark, base_dir)
    if buckets is None:  # the count comes from the files' footers
        buckets = min(max(LEAST_BUCKETS, -(-orders.count() // ORDERS_PER_BUCKET)), MOST_BUCKETS)
    # rows of a bucket meet in one task, or in several if a hot user makes it large: few files, no straggler
    bucket = F.pmod(F.hash("user_id"), F.lit(int(buckets)))
    gathered = orders.withColumn("_bucket", bucket).hint("rebalance", F.col("_bucket")).drop("_bucket")
    (gathered.write.bucketBy(int(buckets), "user_id").sortBy("user_id")
     .format("parquet").option("path", orders_path).saveAsTable(table_name))
    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")

    return rows(spark.read.parquet(users_path), "users").unionByName(
        rows(spark.table(table_name), "orders"))
