"""Ingest jobs: raw request-log and sample files to clean, partitioned tables.

Files are read with the declared schema (no inference), repeated deliveries
are dropped on the record key, rows that cannot be right go to a quarantine
dataset with a reason, and the clean table is written as a new version,
partitioned by date.  Re-running over the same files gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.functions.units import BYTES_PER_MIB
from benchscope.functions.time import utc_date
from benchscope.operators import requests, samples
from benchscope.session import materialise, shared_dir
from benchscope.sources import datasets, tables

CLEAN_FOLDER = "benchscope/clean"
REQUEST_COLUMNS = ["run_id", "seq", "session_id", "host", "engine", "connections", "op", "order_id",
                   "new_status", "started_at", "ended_at", "error", "latency_us", "success",
                   "warmup"]
SAMPLE_COLUMNS = ["host", "probe", "ts", "cpu_pct", "rss_bytes", "ram_mb"]


def clean_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or f"{shared_dir(spark)}/{CLEAN_FOLDER}"


def label_requests(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct requests with run labels and a quarantine ``reason`` (NULL when clean)."""
    dims = runs.select("run_id", "session_id", "engine", "connections", F.lit(True).alias("_known"))
    labelled = requests.distinct_requests(log).join(dims, "run_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_run"))
              .when(F.col("ended_at") < F.col("started_at"), F.lit("negative_duration")))
    return labelled.withColumn("reason", reason).drop("_known")


def clean_requests(labelled: DataFrame) -> DataFrame:
    """Outcome, latency (0 on failure) and warm-up flag for the clean rows."""
    return requests.mark_warmup(requests.request_outcomes(labelled.where(F.col("reason").isNull())))


def ingest_request_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean requests table, partitioned by start date; bad rows quarantined with a reason."""
    # feeds both writes below
    labelled = materialise(label_requests(tables.request_log(spark, base_dir), tables.runs(spark, base_dir)))
    target = clean_dir(spark, out_dir)
    datasets.write_version(labelled.where(F.col("reason").isNotNull()), target, "request_quarantine")
    clean = clean_requests(labelled).withColumn("start_date", utc_date(F.col("started_at")))
    # rows of a day meet in few tasks, so that not every task writes a file for every day
    by_day = clean.select(*REQUEST_COLUMNS, "start_date").hint("rebalance", F.col("start_date"))
    path = datasets.write_version(by_day, target, "requests", partition_by=["start_date"])
    return spark.read.parquet(path).select(*REQUEST_COLUMNS)


def ingest_host_samples(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean samples table, partitioned by sample date; impossible values quarantined."""
    distinct = samples.distinct_samples(tables.host_samples(spark, base_dir))
    cpu, rss = F.col("cpu_pct"), F.col("rss_bytes")
    reason = (F.when(cpu.isNotNull() & ((cpu < 0) | (cpu > 100)), F.lit("cpu_out_of_range"))
              .when(rss.isNotNull() & (rss <= 0), F.lit("rss_not_positive")))
    labelled = distinct.withColumn("reason", reason)
    target = clean_dir(spark, out_dir)
    datasets.write_version(labelled.where(F.col("reason").isNotNull()), target, "sample_quarantine")
    clean = (labelled.where(F.col("reason").isNull())
             .withColumn("ram_mb", rss / F.lit(float(BYTES_PER_MIB)))
             .withColumn("sample_date", utc_date(F.col("ts"))))
    path = datasets.write_version(clean.select(*SAMPLE_COLUMNS, "sample_date"), target, "samples",
                                  partition_by=["sample_date"])
    return spark.read.parquet(path).select(*SAMPLE_COLUMNS)
