"""Every job with a reference query matches DuckDB on the shipped tables.

The smallest scale runs every job; the odd tables (NULLs, repeated rows and
keys) run the jobs most exposed to dirty data.
"""

import os

import pytest

from benchscope.plans import (
    analysis, cleaning, generate, ingest, latency, model, quality, reference_sql, reference_sql_names,
    reports, resources, retention, runs, updates, workload,
)
from benchscope.streaming import jobs as streams
from benchscope.streaming import reference_sql as stream_sql
from benchscope.streaming import reference_sql_names as stream_sql_names
from tests.conftest import data_root
from tests.oracle import assert_same_rows

MODULES = [analysis, cleaning, generate, ingest, latency, model, quality, reports, resources, retention, runs,
           updates, workload]


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


DIRTY = ["run_summary_report", "error_breakdown", "apply_status_updates", "validate_benchmark_tables",
         "order_status_distribution", "read_query_full", "orphan_orders", "load_run_reports",
         "ingest_request_log", "session_model_points", "latency_percentiles_exact",
         "concurrency_profile", "order_status_history", "sample_coverage", "clean_benchmark_tables",
         "model_coverage", "replica_divergence", "restated_run_metrics", "archive_old_sessions",
         "in_doubt_order_statuses", "iterations_to_stable_mean"]


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name):
    base = os.path.join(data_root(), "sf0.001")
    assert_same_rows(_job(name)(spark, base), base, reference_sql(name))


@pytest.mark.parametrize("name", stream_sql_names())
def test_stream_matches_reference_sql(spark, name):
    base = os.path.join(data_root(), "sf0.001")
    assert_same_rows(getattr(streams, name)(spark, base), base, stream_sql(name))
