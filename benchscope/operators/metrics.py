"""Run metrics: the one-row-per-run summary and its slices.

Every metric is derived from exact integer sums and divided once at the
end, so the numbers do not depend on partitioning or on the order partial
aggregates merge in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchscope.operators.requests import (
    WARMUP_REQUESTS, attempts_of, availability_pct, avg_latency_ms, outcome_aggregates,
    throughput_tps,
)
from benchscope.operators.samples import distinct_samples, run_resource_means, tag_samples
from benchscope.session import materialise

METHOD = "measured"


def request_metrics(attempts: DataFrame, keys: list[str]) -> DataFrame:
    """Attempts, successes, mean latency, throughput and availability per ``keys``."""
    return (attempts.groupBy(*keys).agg(*outcome_aggregates())
            .withColumn("avg_latency_ms", avg_latency_ms())
            .withColumn("throughput_tps", throughput_tps())
            .withColumn("availability_pct", availability_pct()))


def run_metrics(log: DataFrame, runs: DataFrame, warmup: int = WARMUP_REQUESTS) -> DataFrame:
    """Request metrics of every registered run with at least one attempt.

    Keeps ``first_start``/``last_end`` (the run span) and the run's host for
    the resource join.
    """
    per_run = request_metrics(attempts_of(log, warmup), ["run_id"])
    dims = runs.select("run_id", "session_id", "engine", "connections", "host")
    return per_run.join(dims, "run_id", "inner")


def run_summary(log: DataFrame, samples: DataFrame, runs: DataFrame,
                warmup: int = WARMUP_REQUESTS) -> DataFrame:
    """One metrics row per run: latency, throughput, CPU, RAM, availability.

    Resource means come from the samples taken on the run's host within its
    span; a run without samples gets 0.0 for both.
    """
    metrics = materialise(run_metrics(log, runs, warmup))  # one row per run, used twice
    spans = metrics.select("run_id", "host", F.col("first_start").alias("span_start"),
                           F.col("last_end").alias("span_end"))
    resources = run_resource_means(tag_samples(distinct_samples(samples), spans))
    return (metrics.join(resources, "run_id", "left")
            .select("run_id", "session_id", "engine", "connections", "avg_latency_ms",
                    "throughput_tps",
                    F.coalesce("cpu_pct", F.lit(0.0)).alias("cpu_pct"),
                    F.coalesce("ram_mb", F.lit(0.0)).alias("ram_mb"),
                    "availability_pct", F.lit(METHOD).alias("method")))
