"""Data checks over the loaded tables and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.functions.rounding import r2
from benchscope.functions.text import error_class
from benchscope.functions.units import to_pct
from benchscope.operators import requests, sequences
from benchscope.sources import tables

CANONICAL_STATUSES = ["COMPLETED", "PENDING", "CANCELLED"]
AGE_RANGE = (18, 70)
AMOUNT_RANGE = ("10.00", "500.00")
SEQ_BLOCK = 4096


def _counted_checks(df: DataFrame, table: str, checks: dict) -> DataFrame:
    """One aggregate pass, then one row per named check."""
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in checks)
    return agg.select(F.expr(f"stack({len(checks)}, {pairs}) AS (check_name, failing_rows)")) \
        .select("check_name", F.lit(table).alias("table_name"),
                F.col("failing_rows").cast("bigint").alias("failing_rows"))


def validate_benchmark_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine counted checks on users and orders; every check always has a row."""
    users = tables.users(spark, base_dir)
    orders = tables.orders(spark, base_dir)
    age = F.col("age")
    user_rows = _counted_checks(users, "users", {
        "users_null_name": F.col("name").isNull(),
        "users_null_age": age.isNull(),
        "users_age_out_of_range": age.isNotNull() & ((age < AGE_RANGE[0]) | (age > AGE_RANGE[1])),
    })
    dup_ids = (users.groupBy("id").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
               .agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("failing_rows"))
               .select(F.lit("users_duplicate_id").alias("check_name"),
                       F.lit("users").alias("table_name"), "failing_rows"))
    known = users.select(F.col("id").alias("_uid")).where(F.col("_uid").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    linked = orders.join(known, orders["user_id"] == known["_uid"], "left")
    amount = F.col("amount")
    lo, hi = (F.lit(v).cast("decimal(10,2)") for v in AMOUNT_RANGE)
    status = F.col("status")
    order_rows = _counted_checks(linked, "orders", {
        "orders_null_user": F.col("user_id").isNull(),
        "orders_unknown_user": F.col("user_id").isNotNull() & F.col("_known").isNull(),
        "orders_null_amount": amount.isNull(),
        "orders_amount_out_of_range": amount.isNotNull() & ((amount < lo) | (amount > hi)),
        "orders_bad_status": status.isNull() | ~status.isin(*CANONICAL_STATUSES),
    })
    return user_rows.unionByName(dup_ids).unionByName(order_rows)


def run_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned (iterations + 3 warm-ups) against logged distinct requests per run."""
    logged = (requests.distinct_requests(tables.request_log(spark, base_dir).select("run_id", "seq"))
              .groupBy("run_id").agg(F.count(F.lit(1)).alias("logged")))
    planned = (tables.runs(spark, base_dir).where(F.col("iterations").isNotNull())
               .select("run_id", (F.col("iterations").cast("bigint") + F.lit(3)).alias("planned")))
    return (planned.join(logged, "run_id", "left")
            .select("run_id", "planned",
                    F.coalesce(F.col("logged"), F.lit(0).cast("bigint")).alias("logged"))
            .withColumn("missing", F.col("planned") - F.col("logged"))
            .withColumn("complete", F.col("logged") == F.col("planned")))


def late_arrival_report(spark: SparkSession, base_dir: str, threshold_s: float = 600.0) -> DataFrame:
    """How late request rows reach the log, per run."""
    reqs = requests.distinct_requests(tables.request_log(spark, base_dir))
    delay_us = F.unix_micros("logged_at") - F.unix_micros(F.coalesce(F.col("ended_at"),
                                                                    F.col("started_at")))
    delay_s = delay_us / F.lit(1e6)
    return (reqs.withColumn("delay_s", delay_s)
            .groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("delay_s") > F.lit(float(threshold_s))).alias("late"),
                 F.max("delay_s").alias("max_delay_s"))
            .select("run_id", "requests", "late",
                    ((F.lit(100.0) * F.col("late")) / F.col("requests")).alias("late_pct"),
                    "max_delay_s"))


def error_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures of each run by error class, with their share of the run's attempts."""
    attempts = requests.attempts_of(tables.request_log(spark, base_dir))
    totals = attempts.groupBy("run_id").agg(F.count(F.lit(1)).alias("attempts"))
    failures = (attempts.where(~F.col("success"))
                .withColumn("error_class", error_class(F.col("error")))
                .groupBy("run_id", "error_class").agg(F.count(F.lit(1)).alias("failures")))
    return (failures.join(totals, "run_id")
            .select("run_id", "error_class", "failures",
                    r2(to_pct(F.col("failures"), F.col("attempts"))).alias("share_pct")))


def error_bursts(spark: SparkSession, base_dir: str, min_length: int = 2) -> DataFrame:
    """Stretches of consecutive failed attempts in issue order, per run.

    A stretch is maximal: the attempts just before and after it (if any)
    succeeded.  Gaps and islands: with p the attempt's position in the run
    and f the running count of failures, ``p - f`` is constant inside a
    stretch.  Both counts come from one two-level running total, so a long
    run is never ordered in one task.  Stretches shorter than
    ``min_length`` are left out.
    """
    attempts = (requests.attempts_of(tables.request_log(spark, base_dir))
                .withColumn("_block", sequences.block_of(F.col("seq"), SEQ_BLOCK)))
    failed = (~F.col("success")).cast("bigint")
    counted = sequences.running_totals(attempts, ["run_id"], "_block", [F.col("seq")],
                                       {"_p": F.lit(1).cast("bigint"), "_f": failed})
    islands = (counted.where(~F.col("success"))
               .withColumn("_island", F.col("_p") - F.col("_f")))
    return (islands.groupBy("run_id", "_island")
            .agg(F.count(F.lit(1)).alias("length"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"), F.min("started_at").alias("started_at"),
                 F.max(F.coalesce(F.col("ended_at"), F.col("started_at"))).alias("ended_at"))
            .where(F.col("length") >= F.lit(int(min_length)))
            .drop("_island"))
