"""Resource samples: dedup, interval join to runs, per-run and per-minute means.

Samples carry no run id; a sample belongs to a run when it was taken on the
run's host inside the run's time span.  Joining on ``host`` alone would send
every sample of a busy host (the soak host is sampled by several probes at
once) to one task, so both sides also carry a time bucket: each run span is
exploded into the buckets it touches, each sample falls in exactly one
bucket, and the equi-join is on ``(host, bucket)`` followed by the exact
``ts BETWEEN span_start AND span_end`` test.  A sample matches a run in one
bucket only, so there are no duplicate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchscope.functions.rounding import r2
from benchscope.functions.units import BYTES_PER_MIB
from benchscope.functions.time import utc_trunc

SAMPLE_KEY = ["host", "probe", "ts"]
DEFAULT_BUCKET_SECONDS = 60


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per sample; repeated samples are identical copies (hash-partitioned first)."""
    if samples.isStreaming:
        return samples.dropDuplicates(SAMPLE_KEY)
    return samples.repartition(*SAMPLE_KEY).dropDuplicates(SAMPLE_KEY)


def _bucket(ts_col, bucket_us: int):
    return F.floor(F.unix_micros(ts_col) / F.lit(bucket_us)).cast("bigint")


def tag_samples(samples: DataFrame, spans: DataFrame,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Pair each sample with every run whose span on that host contains it.

    ``spans`` has ``run_id, host, span_start, span_end``; the ends are included.
    """
    bucket_us = int(bucket_seconds) * 1_000_000
    run_buckets = (spans
                   .where(F.col("span_start").isNotNull() & F.col("span_end").isNotNull()
                          & (F.col("span_end") >= F.col("span_start")))
                   .withColumn("_bucket", F.explode(F.sequence(_bucket(F.col("span_start"), bucket_us),
                                                                _bucket(F.col("span_end"), bucket_us)))))
    sample_buckets = samples.withColumn("_bucket", _bucket(F.col("ts"), bucket_us))
    return (sample_buckets.join(run_buckets, ["host", "_bucket"], "inner")
            .where(F.col("ts").between(F.col("span_start"), F.col("span_end")))
            .drop("_bucket"))


def resource_aggregates():
    """Exact sums behind mean CPU (tenths of a percent) and mean RSS (bytes)."""
    return [
        F.count(F.lit(1)).alias("samples"),
        F.sum((F.col("cpu_pct") * F.lit(10)).cast("bigint")).alias("cpu_tenths_sum"),
        F.count("cpu_pct").alias("cpu_values"),
        F.sum("rss_bytes").alias("rss_sum"),
        F.count("rss_bytes").alias("rss_values"),
    ]


def mean_cpu_pct():
    """Unrounded mean of non-NULL CPU percent (NULL without values)."""
    return F.try_divide(F.col("cpu_tenths_sum"), F.col("cpu_values")) / F.lit(10.0)


def mean_ram_mb():
    """Unrounded mean of non-NULL RSS in MiB (NULL without values)."""
    return F.try_divide(F.col("rss_sum"), F.col("rss_values")) / F.lit(float(BYTES_PER_MIB))


def run_resource_means(tagged: DataFrame) -> DataFrame:
    """Per run: sample count, ``cpu_pct`` and ``ram_mb`` rounded, 0.0 without values."""
    return (tagged.groupBy("run_id").agg(*resource_aggregates())
            .select("run_id", "samples",
                    F.coalesce(r2(mean_cpu_pct()), F.lit(0.0)).alias("cpu_pct"),
                    F.coalesce(r2(mean_ram_mb()), F.lit(0.0)).alias("ram_mb")))


def per_minute_utilisation(samples: DataFrame) -> DataFrame:
    """Per host and UTC minute: samples, mean CPU (r2) and peak RSS."""
    return (distinct_samples(samples)
            .withColumn("minute_start", utc_trunc(F.col("ts"), "minute"))
            .groupBy("host", "minute_start")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.sum((F.col("cpu_pct") * F.lit(10)).cast("bigint")).alias("cpu_tenths_sum"),
                 F.count("cpu_pct").alias("cpu_values"),
                 F.max("rss_bytes").alias("max_rss_bytes"))
            .select("host", "minute_start", "samples",
                    r2(mean_cpu_pct()).alias("avg_cpu_pct"), "max_rss_bytes"))
