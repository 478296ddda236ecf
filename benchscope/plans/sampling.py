"""Sampling and sketch-based estimates over the request log.

Sampling decisions are a seeded hash of the request key, so a sample is
repeatable for any partitioning or file order and needs no shuffle of its
own; sketches (HyperLogLog++) keep a fixed-size state per group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.functions.random import uniform
from benchscope.operators import requests
from benchscope.sources import tables

LOG_COLUMNS = ["run_id", "seq", "host", "op", "order_id", "new_status", "started_at", "ended_at",
               "error", "logged_at"]


def _keep(fraction: float, seed: int):
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    return uniform(seed, "sample", F.col("run_id"), F.col("seq")) < F.lit(float(fraction))


def sample_request_log(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                       seed: int = 42) -> DataFrame:
    """Each distinct request kept independently with probability ``fraction``.

    The keep decision is evaluated on the raw log before deduplication --
    copies of a request share their key and so their decision -- which
    shrinks the dedup shuffle to the sampled rows.
    """
    log = tables.request_log(spark, base_dir)
    return requests.distinct_requests(log.where(_keep(fraction, seed))).select(*LOG_COLUMNS)


def sampled_run_metrics(spark: SparkSession, base_dir: str, fraction: float = 0.1,
                        seed: int = 42) -> DataFrame:
    """Per-run attempts, availability and mean latency estimated from a sample of attempts."""
    kept = requests.attempts_of(tables.request_log(spark, base_dir)).where(_keep(fraction, seed))
    grouped = (kept.groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("kept"), F.count_if("success").alias("ok"),
                    F.sum("latency_us").alias("lat")))
    return grouped.select(
        "run_id",
        (F.col("kept") / F.lit(float(fraction))).alias("est_attempts"),
        ((F.lit(100.0) * F.col("ok")) / F.col("kept")).alias("est_availability_pct"),
        (F.try_divide(F.col("lat"), F.col("ok")) / F.lit(1000.0)).alias("est_avg_latency_ms"))


def approx_distinct_orders_written(spark: SparkSession, base_dir: str,
                                   rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orders updated per session (HyperLogLog, 1% standard error).

    Each run has a sketch of its own, and only sketches meet in a session.
    Repeated deliveries do not change a sketch, so they stay in.
    """
    size = math.ceil(2 * math.log2(1.04 / rsd))  # log2 of the registers that this error takes
    written = (F.col("op") == "write") & requests.success_flag() & F.col("order_id").isNotNull()
    sketches = (tables.request_log(spark, base_dir).where(written)
                .groupBy("run_id").agg(F.hll_sketch_agg("order_id", size).alias("sketch")))
    runs = tables.runs(spark, base_dir).select("run_id", "session_id")
    return (sketches.join(runs, "run_id", "inner")
            .groupBy("session_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_orders")))
