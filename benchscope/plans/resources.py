"""Resource-sample jobs: tagging samples with runs, coverage, memory growth, utilisation.

A run's span runs from the earliest start to the latest end of its attempts
(distinct requests without the three warm-ups); its host is the one
registered for it.  Samples are deduplicated on ``(host, probe, ts)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.functions.time import utc_trunc
from benchscope.functions.units import BYTES_PER_MIB
from benchscope.functions.moments import centred_sum
from benchscope.operators import requests, samples, sequences
from benchscope.session import materialise
from benchscope.sources import tables

TIME_BLOCK_US = 60_000_000


def run_spans_with_host(spark: SparkSession, base_dir: str, known_only: bool = True) -> DataFrame:
    """``run_id, host, span_start, span_end`` for runs with attempts."""
    spans = requests.run_spans(requests.attempts_of(tables.request_log(spark, base_dir)))
    hosts = tables.runs(spark, base_dir).select("run_id", "host")
    return spans.join(hosts, "run_id", "inner" if known_only else "left")


def _tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    spans = run_spans_with_host(spark, base_dir)
    return samples.tag_samples(samples.distinct_samples(tables.host_samples(spark, base_dir)), spans)


def tag_samples_with_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sample paired with every run active on its host at that time."""
    return _tagged(spark, base_dir).select("run_id", "host", "probe", "ts", "cpu_pct", "rss_bytes")


def sample_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample count and the longest gap between distinct sample times per run."""
    spans = materialise(run_spans_with_host(spark, base_dir, known_only=False).where(
        F.col("span_end").isNotNull()))  # one row per run, read twice
    tagged = samples.tag_samples(samples.distinct_samples(tables.host_samples(spark, base_dir)),
                                 spans.where(F.col("host").isNotNull()))
    # samples per (run, distinct time): their sum is the count, their times give the gaps
    times = (tagged.groupBy("run_id", F.unix_micros("ts").alias("t"))
             .agg(F.count(F.lit(1)).alias("k"))
             .withColumn("_block", sequences.block_of(F.col("t"), TIME_BLOCK_US)))
    gaps = (sequences.previous_value(times, ["run_id"], "_block", "t", "prev_t")
            .groupBy("run_id")
            .agg(F.sum("k").alias("n"), F.max(F.col("t") - F.col("prev_t")).alias("gap_us")))
    span_us = F.unix_micros("span_end") - F.unix_micros("span_start")
    return (spans.join(gaps, "run_id", "left")
            .select("run_id", F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("samples"),
                    (F.col("gap_us") / F.lit(1000.0)).alias("max_gap_ms"),
                    (span_us / F.lit(1000.0)).alias("span_ms")))


def rss_growth_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares slope of client RSS over time per run, in bytes per second.

    Sums of microsecond offsets, bytes, their squares and products are exact
    decimals; the covariance and variance are converted to double once.
    """
    tagged = _tagged(spark, base_dir).where(F.col("rss_bytes").isNotNull())
    x = (F.unix_micros("ts") - F.unix_micros("span_start")).cast("decimal(20,0)")
    y = F.col("rss_bytes").cast("decimal(20,0)")
    grouped = (tagged.groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("samples"),
                    F.count_distinct("ts").alias("_times"),
                    F.sum(x).alias("sx"), F.sum(y).alias("sy"),
                    F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"))
               .where(F.col("_times") >= 2))
    cov = centred_sum(F.col("samples"), F.col("sxy"), F.col("sx"), F.col("sy"))
    var = centred_sum(F.col("samples"), F.col("sxx"), F.col("sx"), F.col("sx"))
    return grouped.select(
        "run_id", "samples",
        ((cov / var) * F.lit(1e6)).alias("slope_bytes_per_s"),
        ((F.col("sy").cast("double") / F.col("samples")) / F.lit(float(BYTES_PER_MIB)))
        .alias("mean_ram_mb"))


def host_utilization_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-host, per-minute sample count, mean CPU and peak client memory."""
    return samples.per_minute_utilisation(tables.host_samples(spark, base_dir))


def run_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each run was registered, warmed up, measured and sampled.

    Per registered run with attempts: registration time, end of the last
    warm-up request, first attempt start and last attempt end (the span),
    and the first and last sample on its host inside the span; plus the
    seconds from registration to the first attempt.  Shows whether warm-ups
    finished before measuring began and whether sampling covered the span.
    """
    reqs = requests.with_outcome(requests.mark_warmup(
        requests.distinct_requests(tables.request_log(spark, base_dir))))
    per_run = (reqs.groupBy("run_id")
               .agg(F.max(F.when(F.col("warmup"), F.col("ended_at"))).alias("warmup_end"),
                    F.min(F.when(~F.col("warmup"), F.col("started_at"))).alias("span_start"),
                    F.max(F.when(~F.col("warmup"), F.col("ended_at"))).alias("span_end"),
                    F.count_if(~F.col("warmup")).alias("attempts"))
               .where(F.col("attempts") > 0))
    runs = tables.runs(spark, base_dir).select("run_id", "host", "created_at")
    spans = materialise(per_run.join(runs, "run_id", "inner"))  # one row per run, read twice
    tagged = samples.tag_samples(samples.distinct_samples(tables.host_samples(spark, base_dir)),
                                 spans.select("run_id", "host", "span_start", "span_end"))
    sampled = tagged.groupBy("run_id").agg(F.min("ts").alias("first_sample"),
                                           F.max("ts").alias("last_sample"))
    lead_us = F.unix_micros("span_start") - F.unix_micros("created_at")
    return (spans.join(sampled, "run_id", "left")
            .select("run_id", F.col("created_at").alias("registered_at"), "warmup_end",
                    F.col("span_start").alias("first_attempt_start"),
                    F.col("span_end").alias("last_attempt_end"), "first_sample", "last_sample",
                    (lead_us / F.lit(1e6)).alias("registration_lead_s")))


def host_contention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client host and UTC minute: runs issuing requests, their request rate and host CPU.

    Tells a busy load host (many runs at once, high CPU) from a slow
    database.  Runs and attempts come from the log (warm-ups left out), CPU
    from the distinct samples of that host and minute.
    """
    attempts = (requests.attempts_of(tables.request_log(spark, base_dir))
                .withColumn("minute_start", utc_trunc(F.col("started_at"), "minute")))
    load = (attempts.groupBy("host", "minute_start")
            .agg(F.count_distinct("run_id").alias("runs"), F.count(F.lit(1)).alias("attempts")))
    cpu = samples.per_minute_utilisation(tables.host_samples(spark, base_dir)).select(
        "host", "minute_start", "avg_cpu_pct")
    return (load.join(cpu, ["host", "minute_start"], "left")
            .select("host", "minute_start", "runs", "attempts",
                    (F.col("attempts") / F.lit(60.0)).alias("attempts_per_s"), "avg_cpu_pct"))


def sampler_gaps_by_probe(spark: SparkSession, base_dir: str, threshold_ms: float = 1000.0,
                          bucket_seconds: int = 3600) -> DataFrame:
    """Sampling gaps longer than ``threshold_ms`` per host and probe, and whether load ran.

    Consecutive distinct sample times per (host, probe) come from the
    two-level previous-value pass.  ``during_run`` tells whether any run
    span on that host overlaps the gap; gaps and spans meet through an
    equi-join on (host, hour bucket) before the exact overlap test.
    """
    times = (samples.distinct_samples(tables.host_samples(spark, base_dir))
             .select("host", "probe", F.unix_micros("ts").alias("t")).distinct()
             .withColumn("_block", sequences.block_of(F.col("t"), TIME_BLOCK_US)))
    gaps = (sequences.previous_value(times, ["host", "probe"], "_block", "t", "prev_t")
            .where(F.col("prev_t").isNotNull()
                   & ((F.col("t") - F.col("prev_t")) > F.lit(float(threshold_ms) * 1000.0)))
            .select("host", "probe", F.col("prev_t").alias("gap_start_us"),
                    F.col("t").alias("gap_end_us")))
    bucket_us = int(bucket_seconds) * 1_000_000

    def buckets(lo, hi):
        return F.explode(F.sequence(sequences.block_of(lo, bucket_us), sequences.block_of(hi, bucket_us)))

    spans = (run_spans_with_host(spark, base_dir)
             .where(F.col("span_end").isNotNull() & (F.col("span_end") >= F.col("span_start")))
             .select("host", F.unix_micros("span_start").alias("s"), F.unix_micros("span_end").alias("e")))
    span_b = spans.select("host", "s", "e", buckets(F.col("s"), F.col("e")).alias("_b"))
    gap_b = gaps.select("*", buckets(F.col("gap_start_us"), F.col("gap_end_us")).alias("_b"))
    overlapping = (gap_b.join(span_b, ["host", "_b"])
                   .where((F.col("s") < F.col("gap_end_us")) & (F.col("e") > F.col("gap_start_us")))
                   .select("host", "probe", "gap_start_us").distinct()
                   .withColumn("during_run", F.lit(True)))
    return (gaps.join(overlapping, ["host", "probe", "gap_start_us"], "left")
            .select("host", "probe", F.timestamp_micros("gap_start_us").alias("gap_start"),
                    F.timestamp_micros("gap_end_us").alias("gap_end"),
                    ((F.col("gap_end_us") - F.col("gap_start_us")) / F.lit(1000.0)).alias("gap_ms"),
                    F.coalesce(F.col("during_run"), F.lit(False)).alias("during_run")))
