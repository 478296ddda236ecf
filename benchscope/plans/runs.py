"""Run-metric jobs: from raw request logs and host samples to per-run reports.

Common rules for every job here: repeated log deliveries count once
(``(run_id, seq)`` identifies a request), a request succeeds when it has no
error text and an end time, latency is end minus start, and the three lowest
``seq`` of each run are warm-up requests left out of every metric.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.functions.time import utc_trunc
from benchscope.operators import metrics, queueing, requests
from benchscope.schemas import RUN_RESULTS
from benchscope.session import materialise, shared_dir
from benchscope.sources import datasets, tables

REPORT_FOLDER = "benchscope/reports"
CLI_COLUMNS = ["engine", "connections", "avg_latency_ms", "throughput_tps", "cpu_pct",
               "availability_pct"]


def report_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Where report datasets go: ``out_dir`` or a folder under the shared folder."""
    return out_dir or f"{shared_dir(spark)}/{REPORT_FOLDER}"


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One metrics row per registered run with at least one attempt (not written)."""
    return metrics.run_summary(tables.request_log(spark, base_dir),
                               tables.host_samples(spark, base_dir),
                               tables.runs(spark, base_dir))


def run_summary_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the report's metrics dataset (a new version replaces the earlier one).

    Returns the rows read back from what was written.
    """
    target = report_dir(spark, out_dir)
    return datasets.write_and_read(run_summary(spark, base_dir), target, "metrics", RUN_RESULTS)


def cli_run_summary_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Command-line layout: cli-tool runs, six columns, no memory and no method tag."""
    runs = tables.runs(spark, base_dir)
    cli_runs = runs.where(F.col("tool") == "cli")
    log = tables.request_log(spark, base_dir).join(cli_runs.select("run_id"), "run_id", "left_semi")
    summary = metrics.run_summary(log,
                                  tables.host_samples(spark, base_dir), cli_runs)
    target = report_dir(spark, out_dir)
    return datasets.write_and_read(summary.select(*CLI_COLUMNS), target, "cli_metrics").select(*CLI_COLUMNS)


def _per_run_sums(spark: SparkSession, base_dir: str, extra_keys: list | None = None) -> DataFrame:
    """Attempt, success and latency sums per run (and extra keys), joined to run labels.

    Aggregating per run before the join means only one row per run (and
    key) meets the registry, instead of every request of a large run.
    """
    attempts = requests.attempts_of(tables.request_log(spark, base_dir))
    keys = ["run_id", *(extra_keys or [])]
    sums = attempts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("success")).alias("successes"),
        F.sum("latency_us").alias("latency_sum_us"))
    dims = tables.runs(spark, base_dir).select("run_id", "engine", "connections")
    return sums.join(dims, "run_id", "inner")


def _pooled() -> list:
    """Sums of per-run sums: every request weighs the same."""
    return [F.sum("attempts").alias("attempts"), F.sum("successes").alias("successes"),
            F.sum("latency_sum_us").alias("latency_sum_us")]


def engine_connection_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latency and availability pooled over all requests of each engine and connection count.

    Each request weighs the same whatever its run's size: per-run sums are
    added, not per-run means averaged.
    """
    per_run = _per_run_sums(spark, base_dir)
    return (per_run.groupBy("engine", "connections")
            .agg(F.count(F.lit(1)).alias("runs"), *_pooled())
            .select("engine", "connections", "runs", "attempts", "successes",
                    requests.avg_latency_ms().alias("avg_latency_ms"),
                    requests.availability_pct().alias("availability_pct")))


def hourly_engine_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly (UTC, by request start) latency and availability per engine."""
    per_run_hour = _per_run_sums(spark, base_dir,
                                 [utc_trunc(F.col("started_at"), "hour").alias("hour_start")])
    return (per_run_hour.groupBy("engine", "hour_start").agg(*_pooled())
            .select("engine", "hour_start", "attempts", "successes",
                    requests.avg_latency_ms().alias("avg_latency_ms"),
                    requests.availability_pct().alias("availability_pct")))


def latency_by_operation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read and write metrics separately for each run."""
    attempts = requests.attempts_of(tables.request_log(spark, base_dir))
    return (attempts.groupBy("run_id", "op").agg(*requests.outcome_aggregates())
            .select("run_id", "op", "attempts", "successes",
                    requests.avg_latency_ms().alias("avg_latency_ms"),
                    requests.availability_pct().alias("availability_pct")))


def throughput_per_second(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-second series of each run: attempts started, successes, mean latency."""
    attempts = (requests.attempts_of(tables.request_log(spark, base_dir))
                .withColumn("second_start", utc_trunc(F.col("started_at"), "second")))
    return (attempts.groupBy("run_id", "second_start").agg(*requests.outcome_aggregates())
            .select("run_id", "second_start", "attempts", "successes",
                    requests.avg_latency_ms().alias("avg_latency_ms")))


def sla_compliance(spark: SparkSession, base_dir: str, target_ms: float = 100.0) -> DataFrame:
    """Share of each run's attempts that succeeded within ``target_ms``."""
    attempts = requests.attempts_of(tables.request_log(spark, base_dir))
    target_us = F.lit(float(target_ms) * 1000.0)
    within = F.count_if(F.col("success") & (F.col("latency_us") <= target_us))
    return (attempts.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("attempts"), within.alias("within_target"))
            .withColumn("compliance_pct",
                        requests.availability_pct("within_target", "attempts")))


def session_service_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """``mu`` per session and engine from request throughput alone (no samples needed)."""
    per_run = metrics.run_metrics(tables.request_log(spark, base_dir), tables.runs(spark, base_dir))
    return queueing.service_rates(per_run, ["session_id", "engine"])


REPORTED = ["attempts", "avg_latency_ms", "throughput_tps", "availability_pct"]


def restated_run_metrics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs whose first reported metrics changed because log rows arrived late.

    A run is first reported at the UTC midnight after its registration, from the
    rows logged before it; the corrected report has all rows.  Each report has
    warm-up requests of its own, the lowest issue numbers that it holds.  Both
    are written as versions of the ``nightly_metrics`` dataset, the corrected
    one last, and both stay readable.
    """
    nights = tables.runs(spark, base_dir).select(
        "run_id", (utc_trunc(F.col("created_at"), "day") + F.expr("interval 24 hours")).alias("reported_at"))
    log = requests.with_outcome(tables.request_log(spark, base_dir)).select(
        *requests.REQUEST_KEY, "success", "latency_us", "started_at", "ended_at", "logged_at")
    rows = materialise(requests.distinct_requests(log).join(nights, "run_id"))
    target = report_dir(spark, out_dir)
    first, final = (
        datasets.write_and_read(
            metrics.request_metrics(requests.drop_warmup(part), ["run_id"]).select("run_id", *REPORTED), target, "nightly_metrics")
        for part in (rows.where(F.col("logged_at") < F.col("reported_at")), rows))
    pairs = final.select("run_id", *(F.col(name).alias(f"final_{name}") for name in REPORTED)).join(
        first.select("run_id", *(F.col(name).alias(f"first_{name}") for name in REPORTED)), "run_id", "left")
    pairs = pairs.withColumn("first_attempts", F.coalesce("first_attempts", F.lit(0)))
    same = reduce(and_, (F.col(f"first_{name}").eqNullSafe(F.col(f"final_{name}")) for name in REPORTED))
    return pairs.join(nights, "run_id").select(
        "run_id", "reported_at", *(f"{report}_{name}" for name in REPORTED for report in ("first", "final")), (~same).alias("restated"))
