"""Request-log building blocks: dedup, outcome, warm-up removal, run spans.

Scale notes.  One run (a long soak run) may hold a third of all requests, so
nothing here partitions the log by ``run_id`` alone:

* dedup shuffles on ``(run_id, seq)``, which spreads even the largest run;
* the warm-up rows (the 3 lowest ``seq`` of each run) come from a ranked
  window whose ``rank <= 3`` filter Spark turns into a partial
  ``WindowGroupLimit`` before the exchange, so each map task ships at most
  3 keys per run;
* removing warm-ups is an anti join on ``(run_id, seq)``; the small side is
  a few rows per run, which adaptive execution broadcasts when it is small;
* per-run aggregates combine map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benchscope.functions.rounding import r2
from benchscope.functions.units import micros_between, to_pct

WARMUP_REQUESTS = 3
REQUEST_KEY = ["run_id", "seq"]
REQUESTS_PER_TASK = 500_000


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per logged request; repeated deliveries are identical copies.

    The log is hash-partitioned on the request key first.  Copies are rare,
    so a map-side partial dedup would shrink nothing; partitioning up front
    is the one shuffle the dedup needs anyway, and every later step (the
    anti join on the same key, per-run partial aggregates) then runs on all
    tasks instead of on the scan's few.  A task holds its requests in memory,
    so a large log gets more tasks, not larger ones.
    """
    if log.isStreaming:
        return log.dropDuplicates(REQUEST_KEY)
    tasks = -(-log.count() // REQUESTS_PER_TASK)  # of a stored log, the count comes from the files' footers
    few = tasks <= log.sparkSession.sparkContext.defaultParallelism
    return (log.repartition(*REQUEST_KEY) if few else log.repartition(tasks, *REQUEST_KEY)).dropDuplicates(REQUEST_KEY)


def success_flag() -> Column:
    """A request succeeded when it has no error text and an end time."""
    return F.col("error").isNull() & F.col("ended_at").isNotNull()


def with_outcome(requests: DataFrame) -> DataFrame:
    """Add ``success`` and ``latency_us`` (end minus start; NULL on failure)."""
    success = success_flag()
    return (requests
            .withColumn("success", success)
            .withColumn("latency_us",
                        F.when(success, micros_between(F.col("started_at"), F.col("ended_at")))))


def request_outcomes(log: DataFrame) -> DataFrame:
    """Outcome of each logged attempt: ``success`` and ``latency_us`` (0 on any failure)."""
    return with_outcome(log).withColumn(
        "latency_us", F.coalesce(F.col("latency_us"), F.lit(0).cast("bigint")))


def warmup_keys(requests: DataFrame, warmup: int = WARMUP_REQUESTS) -> DataFrame:
    """Keys ``(run_id, seq)`` of the ``warmup`` lowest issue numbers per run."""
    by_seq = Window.partitionBy("run_id").orderBy("seq")
    return (requests.select(*REQUEST_KEY)
            .withColumn("_seq_rank", F.dense_rank().over(by_seq))
            .where(F.col("_seq_rank") <= warmup)
            .select(*REQUEST_KEY)
            .distinct())


def drop_warmup(requests: DataFrame, warmup: int = WARMUP_REQUESTS, keys: DataFrame | None = None) -> DataFrame:
    """The run's attempts: every request except its warm-up requests.

    ``keys`` are those of the warm-up requests, where they are known already.
    """
    if warmup <= 0:
        return requests
    return requests.join(warmup_keys(requests, warmup) if keys is None else keys, REQUEST_KEY, "left_anti")


def mark_warmup(requests: DataFrame, warmup: int = WARMUP_REQUESTS) -> DataFrame:
    """Add boolean ``warmup`` (true for the run's lowest ``warmup`` seq)."""
    keys = warmup_keys(requests, warmup).withColumn("_is_warmup", F.lit(True))
    return (requests.join(keys, REQUEST_KEY, "left")
            .withColumn("warmup", F.coalesce(F.col("_is_warmup"), F.lit(False)))
            .drop("_is_warmup"))


def attempts_of(log: DataFrame, warmup: int = WARMUP_REQUESTS) -> DataFrame:
    """Distinct requests with outcome, warm-ups left out.

    The outcome is taken before copies are dropped, so that long error texts
    are shuffled only where they are used.  Copies do not change the warm-up keys.
    """
    attempts = distinct_requests(with_outcome(log))
    return attempts if warmup <= 0 else attempts.join(warmup_keys(log, warmup), REQUEST_KEY, "left_anti")


def successful_requests(requests: DataFrame) -> DataFrame:
    """Only the successes: they alone feed latency figures."""
    return with_outcome(requests).where(F.col("success"))


def outcome_aggregates() -> list[Column]:
    """Mergeable per-group sums behind the latency/throughput/availability metrics."""
    return [
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("success")).alias("successes"),
        F.sum("latency_us").alias("latency_sum_us"),
        F.min("started_at").alias("first_start"),
        F.max("ended_at").alias("last_end"),
    ]


def mean_latency_ms(latency_sum_us: Column, successes: Column) -> Column:
    """Unrounded mean success latency in ms (NULL without successes)."""
    return F.try_divide(latency_sum_us, successes) / F.lit(1000.0)


def avg_latency_ms(latency_sum_us: str = "latency_sum_us", successes: str = "successes") -> Column:
    """Rounded mean success latency in ms; 0.0 when nothing succeeded."""
    return F.coalesce(r2(mean_latency_ms(F.col(latency_sum_us), F.col(successes))), F.lit(0.0))


def availability_pct(successes: str = "successes", attempts: str = "attempts") -> Column:
    return r2(to_pct(F.col(successes), F.col(attempts)))


def throughput_tps(attempts: str = "attempts", first_start: str = "first_start",
                   last_end: str = "last_end") -> Column:
    """Attempts per second of wall time, failures included; NULL for a zero or unknown span."""
    span_us = micros_between(F.col(first_start), F.col(last_end))
    return r2(F.col(attempts) / (F.nullif(span_us, F.lit(0)) / F.lit(1e6)))


def run_spans(attempts: DataFrame) -> DataFrame:
    """Per run: earliest attempt start and latest attempt end."""
    return (attempts.groupBy("run_id")
            .agg(F.min("started_at").alias("span_start"), F.max("ended_at").alias("span_end")))
