"""Physical-plan checks: what Spark will actually run for each job."""

import os
import re

import pytest

from benchscope.plans import (
    analysis, generate, latency, model, quality, reports, resources, runs, sampling, updates,
    workload,
)
from tests.conftest import data_root

# Jobs whose plans are inspected (writers and learned models aside).
JOBS = [
    workload.benchmark_read_query, workload.read_query_full, workload.orphan_orders,
    workload.top_users_by_orders, runs.engine_connection_metrics, runs.hourly_engine_metrics,
    runs.throughput_per_second, latency.latency_percentiles_exact,
    latency.engine_connection_percentiles, latency.concurrency_profile, latency.request_stalls,
    latency.steady_state_truncation, latency.top_slowest_requests, quality.error_breakdown,
    quality.error_bursts, quality.validate_benchmark_tables, resources.tag_samples_with_runs,
    resources.sample_coverage, resources.host_contention, resources.sampler_gaps_by_probe,
    model.session_model_curve, model.validation_chart_series, reports.compare_engines_chart,
    analysis.session_over_session_change, analysis.engine_ranking, updates.order_status_history,
    updates.write_conflict_rate, generate.assign_request_numbers, sampling.sampled_run_metrics,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_products_or_row_at_a_time_python(spark, base, job):
    plan = _plan(job(spark, base))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_flagship_pushes_filter_and_prunes_columns(spark, base):
    plan = _plan(workload.benchmark_read_query(spark, base))
    users_scan = [line for line in plan.splitlines() if "bench_users" in line and "FileScan" in line]
    assert users_scan
    assert "GreaterThan(age,30)" in users_scan[0]
    assert "ReadSchema: struct<id:bigint,name:string,age:int>" in users_scan[0]
    # any rows will do: tasks stop early instead of ordering all rows
    assert "Limit" in plan and "TakeOrderedAndProject" not in plan


def test_request_dedup_spreads_on_the_request_key(spark, base):
    plan = _plan(runs.engine_connection_metrics(spark, base))
    assert re.search(r"hashpartitioning\(run_id#\d+L, seq#\d+L", plan)
    # warm-up keys are limited per task before their shuffle
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _largest_share(df) -> float:
    """Share of rows in the fullest partition, with small partitions left unmerged."""
    from pyspark.sql import functions as F
    spark = df.sparkSession
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # tiny test data would otherwise be merged into one partition
    try:
        sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(key, before)
    return max(sizes) / sum(sizes)


def test_one_huge_run_is_spread_over_partitions(spark):
    from benchscope.operators import requests
    from benchscope.schemas import REQUEST_LOG
    from tests.helpers import request_row
    rows = [request_row(1, s, s * 0.001, 1.0) for s in range(6000)]  # half of all rows
    rows += [request_row(r, s, s * 0.01, 1.0) for r in range(2, 62) for s in range(100)]
    log = spark.createDataFrame(rows, REQUEST_LOG).coalesce(1)
    assert _largest_share(requests.attempts_of(log)) < 0.3


def test_busy_host_samples_are_spread_in_the_interval_join(spark):
    from pyspark.sql import functions as F

    from benchscope.operators import samples
    from benchscope.schemas import HOST_SAMPLES
    from tests.helpers import sample_row, ts
    rows = [sample_row("soak", i * 0.5, 10.0, 1000, probe=f"p{i % 4}") for i in range(8000)]
    rows += [sample_row(f"h{k}", i, 10.0, 1000) for k in range(20) for i in range(50)]
    sample_df = spark.createDataFrame(rows, HOST_SAMPLES)
    spans = spark.createDataFrame(
        [(1, "soak", ts(0), ts(4000))] + [(k + 2, f"h{k}", ts(0), ts(49)) for k in range(20)],
        "run_id long, host string, span_start timestamp, span_end timestamp")
    tagged = samples.tag_samples(samples.distinct_samples(sample_df), spans)
    assert tagged.where(F.col("host") == "soak").count() == 8000
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # both test sides are tiny; measure the shuffled (host, bucket) join
    try:
        assert _largest_share(tagged) < 0.3
    finally:
        spark.conf.set(key, before)
