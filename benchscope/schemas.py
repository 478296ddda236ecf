"""Explicit schemas of the benchmark tables and of the main result tables."""

from pyspark.sql.types import (
    BooleanType, DecimalType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Users table as loaded into each database under test.
BENCH_USERS = _schema(("id", LongType()), ("name", StringType()), ("age", IntegerType()))

# Orders table as loaded; no foreign key and no check on status.
BENCH_ORDERS = _schema(
    ("id", LongType()), ("user_id", LongType()),
    ("amount", DecimalType(10, 2)), ("status", StringType()))

# One row per run of one (engine, connections) scenario.
BENCH_RUNS = _schema(
    ("run_id", LongType()), ("session_id", LongType()), ("engine", StringType()),
    ("connections", IntegerType()), ("workload", StringType()), ("iterations", IntegerType()),
    ("dataset_rows", LongType()), ("host", StringType()), ("tool", StringType()),
    ("created_at", TimestampType()))

# One row per request attempt as shipped by the load clients.
REQUEST_LOG = _schema(
    ("run_id", LongType()), ("seq", LongType()), ("host", StringType()), ("op", StringType()),
    ("order_id", LongType()), ("new_status", StringType()), ("started_at", TimestampType()),
    ("ended_at", TimestampType()), ("error", StringType()), ("logged_at", TimestampType()))

# Client-host resource samples, about every 0.1 s while a run is active.
HOST_SAMPLES = _schema(
    ("host", StringType()), ("ts", TimestampType()), ("cpu_pct", DecimalType(4, 1)),
    ("rss_bytes", LongType()), ("probe", StringType()))

# Result sheets exported by earlier sessions, either layout.
RUN_REPORTS = _schema(
    ("report_id", LongType()), ("layout", StringType()), ("engine", StringType()),
    ("connections", IntegerType()), ("connections_cli", IntegerType()),
    ("avg_latency_ms", DoubleType()), ("throughput_tps", DoubleType()),
    ("cpu_pct", DoubleType()), ("ram_mb", DoubleType()), ("availability_pct", DoubleType()),
    ("exported_at", TimestampType()))

TABLES = {
    "bench_users": BENCH_USERS,
    "bench_orders": BENCH_ORDERS,
    "bench_runs": BENCH_RUNS,
    "request_log": REQUEST_LOG,
    "host_samples": HOST_SAMPLES,
    "run_reports": RUN_REPORTS,
}

# One metrics row per run, the report's metrics dataset.
RUN_RESULTS = _schema(
    ("run_id", LongType()), ("session_id", LongType()), ("engine", StringType()),
    ("connections", IntegerType()), ("avg_latency_ms", DoubleType()),
    ("throughput_tps", DoubleType()), ("cpu_pct", DoubleType()), ("ram_mb", DoubleType()),
    ("availability_pct", DoubleType()), ("method", StringType()))

# Clean requests table written by the ingest jobs.
CLEAN_REQUESTS = _schema(
    ("run_id", LongType()), ("seq", LongType()), ("session_id", LongType()),
    ("host", StringType()), ("engine", StringType()), ("connections", IntegerType()),
    ("op", StringType()), ("order_id", LongType()), ("new_status", StringType()),
    ("started_at", TimestampType()), ("ended_at", TimestampType()), ("error", StringType()),
    ("latency_us", LongType()), ("success", BooleanType()))
