"""Latency distribution and timing jobs per run.

Exact percentiles come from counted values and running counts, approximate
ones from a fixed-size sketch, never from one run's values in one task; ordered passes over a run (stalls, concurrency, MSER-5)
use the two-level block helpers so one long run does not land in one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchscope.functions.moments import centred_sum
from benchscope.operators import distribution, requests, sequences
from benchscope.session import materialise
from benchscope.sources import tables

PERCENTILES = [50, 95, 99]
TIME_BLOCK_US = 60_000_000  # one minute of wall time per block
SEQ_BLOCK = 4096            # issue numbers per block
MSER_BATCH = 5


def _successes(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.attempts_of(tables.request_log(spark, base_dir)).where(F.col("success"))


def latency_percentiles_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest-rank median, 95th and 99th percentile and maximum per run.

    Computed from per-(run, latency) counts and running counts (see
    ``operators.distribution``), so even the largest run never meets in one task.
    """
    stats = distribution.nearest_rank_percentiles(_successes(spark, base_dir), ["run_id"],
                                                  "latency_us", PERCENTILES)
    return stats.select("run_id", F.col("n").alias("successes"),
                        *[(F.col(f"p{q}") / F.lit(1000.0)).alias(f"p{q}_ms") for q in PERCENTILES],
                        (F.col("max") / F.lit(1000.0)).alias("max_ms"))


def latency_percentiles_approx(spark: SparkSession, base_dir: str,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per run with a Greenwald-Khanna sketch.

    The rank error is at most ``1 / accuracy`` of the run's successes (0.01%
    by default, well inside a one-percent budget); the sketch size does not
    grow with the run.
    """
    qs = F.array(*[F.lit(q / 100) for q in PERCENTILES])
    return (_successes(spark, base_dir).groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("successes"),
                 F.percentile_approx("latency_us", qs, accuracy).alias("_p"))
            .select("run_id", "successes",
                    *[(F.col("_p")[i] / F.lit(1000.0)).alias(f"p{q}_ms")
                      for i, q in enumerate(PERCENTILES)]))


def _binary_digits(d: Column) -> Column:
    """Number of binary digits of a non-negative integer (0 for 0)."""
    return F.when(d == 0, F.lit(0)).otherwise(F.length(F.bin(d)))


def latency_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Power-of-two histogram of successful latencies per run (empty buckets omitted)."""
    bucket = _binary_digits(F.col("latency_us")).cast("int")
    zero = F.lit(0).cast("bigint")
    return (_successes(spark, base_dir).withColumn("bucket", bucket)
            .groupBy("run_id", "bucket").agg(F.count(F.lit(1)).alias("requests"))
            .select("run_id", "bucket",
                    F.when(F.col("bucket") == 0, zero)
                    .otherwise(F.expr("shiftleft(1L, bucket - 1)")).alias("lower_us"),
                    F.when(F.col("bucket") == 0, zero)
                    .otherwise(F.expr("shiftleft(1L, bucket) - 1")).alias("upper_us"),
                    "requests"))


def latency_confidence_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean success latency per run with a normal-approximation 95% interval.

    The variance comes from exact integer sums of microseconds and their
    squares, so it does not depend on summation order.
    """
    d = F.col("latency_us").cast("decimal(20,0)")
    grouped = (_successes(spark, base_dir).groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum(d).alias("s1"), F.sum(d * d).alias("s2"))
               .where(F.col("n") >= 2))
    n = F.col("n").cast("double")
    var_us = centred_sum(F.col("n"), F.col("s2"), F.col("s1"), F.col("s1")) / (n * (n - 1))
    mean_ms = (F.col("s1").cast("double") / F.col("n")) / F.lit(1000.0)
    sd_ms = F.sqrt(var_us) / F.lit(1000.0)
    half = (F.lit(1.96) * F.col("sd_ms")) / F.sqrt(F.col("n").cast("double"))
    return (grouped.select("run_id", "n", mean_ms.alias("mean_ms"), sd_ms.alias("sd_ms"))
            .withColumn("half_width_ms", half)
            .withColumn("low_ms", F.col("mean_ms") - F.col("half_width_ms"))
            .withColumn("high_ms", F.col("mean_ms") + F.col("half_width_ms")))


def top_slowest_requests(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` slowest successful attempts of each run (ties: smaller seq first).

    The ``rank <= top`` filter becomes a partial per-task limit before the
    shuffle, so each task ships at most ``top`` rows per run.
    """
    order = Window.partitionBy("run_id").orderBy(F.col("latency_us").desc(), F.col("seq").asc())
    return (_successes(spark, base_dir)
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("run_id", F.col("rank").cast("int").alias("rank"), "seq", "latency_us",
                    "started_at", "op"))


def warmup_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean latency of the successful warm-up requests against the rest of the run."""
    marked = requests.with_outcome(requests.mark_warmup(
        requests.distinct_requests(tables.request_log(spark, base_dir))))
    ok = F.col("success")
    grouped = (marked.groupBy("run_id")
               .agg(F.sum(F.when(ok & F.col("warmup"), F.col("latency_us"))).alias("ws"),
                    F.count_if(ok & F.col("warmup")).alias("wn"),
                    F.sum(F.when(ok & ~F.col("warmup"), F.col("latency_us"))).alias("ss"),
                    F.count_if(ok & ~F.col("warmup")).alias("sn"))
               .where((F.col("wn") > 0) & (F.col("sn") > 0)))
    warm = (F.col("ws") / F.col("wn")) / F.lit(1000.0)
    steady = (F.col("ss") / F.col("sn")) / F.lit(1000.0)
    return grouped.select(
        "run_id", warm.alias("warmup_latency_ms"), steady.alias("steady_latency_ms"),
        F.when(steady == 0, F.lit(None).cast("double")).otherwise(warm / steady).alias("ratio"))


def request_stalls(spark: SparkSession, base_dir: str, threshold_ms: float = 1000.0) -> DataFrame:
    """Gaps longer than ``threshold_ms`` between consecutive distinct completion times."""
    ends = (requests.attempts_of(tables.request_log(spark, base_dir))
            .where(F.col("ended_at").isNotNull())
            .select("run_id", F.unix_micros("ended_at").alias("end_us"))
            .distinct()
            .withColumn("_block", sequences.block_of(F.col("end_us"), TIME_BLOCK_US)))
    paired = sequences.previous_value(ends, ["run_id"], "_block", "end_us", "prev_us")
    gap_us = F.col("end_us") - F.col("prev_us")
    return (paired.where(F.col("prev_us").isNotNull()
                         & (gap_us > F.lit(float(threshold_ms) * 1000.0)))
            .select("run_id", F.timestamp_micros("prev_us").alias("gap_start"),
                    F.timestamp_micros("end_us").alias("gap_end"),
                    (gap_us / F.lit(1000.0)).alias("gap_ms")))


def concurrency_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest number of requests in flight at once per run, against its connections.

    Each attempt with an end time is the half-open interval [start, end):
    a sweep over +1 (start) and -1 (end) events, ends first at equal times,
    gives the in-flight count after every event; its maximum is the answer.
    """
    spans = (requests.attempts_of(tables.request_log(spark, base_dir))
             .where(F.col("ended_at").isNotNull())
             .select("run_id", F.unix_micros("started_at").alias("s"),
                     F.unix_micros("ended_at").alias("e")))
    # an empty interval (end <= start) contributes one zero event, so its run still appears
    nonempty = F.col("e") > F.col("s")
    ev = F.when(nonempty, F.array(F.struct(F.col("s").alias("t"), F.lit(1).alias("delta")),
                                  F.struct(F.col("e").alias("t"), F.lit(-1).alias("delta")))) \
        .otherwise(F.array(F.struct(F.col("s").alias("t"), F.lit(0).alias("delta"))))
    events = (spans.select("run_id", F.explode(ev).alias("ev"))
              .select("run_id", "ev.t", "ev.delta")
              .withColumn("_block", sequences.block_of(F.col("t"), TIME_BLOCK_US)))
    swept = sequences.running_totals(events, ["run_id"], "_block",
                                     [F.col("t"), F.col("delta")],
                                     {"in_flight": F.col("delta").cast("bigint")})
    peaks = swept.groupBy("run_id").agg(F.max("in_flight").alias("max_in_flight"))
    conns = tables.runs(spark, base_dir).select("run_id", "connections")
    return (peaks.join(conns, "run_id", "left")
            .select("run_id", "connections", "max_in_flight")
            .withColumn("over_limit", F.col("max_in_flight") > F.col("connections")))


def steady_state_truncation(spark: SparkSession, base_dir: str,
                            batch: int = MSER_BATCH) -> DataFrame:
    """MSER-5 warm-up cut per run and the steady-state mean latency after it.

    Successful requests (warm-up included) in seq order form batches of
    ``batch``; for each candidate cut d the statistic is
    ``(m * T2 - T1**2) / m**3`` over the m = k - d batches after the cut,
    with T1, T2 the exact integer sums of batch totals and their squares.
    Positions and suffix sums come from two-level running totals.
    """
    ok = (requests.with_outcome(requests.distinct_requests(tables.request_log(spark, base_dir)))
          .where(F.col("success"))
          .select("run_id", "seq", "latency_us")
          .withColumn("_block", sequences.block_of(F.col("seq"), SEQ_BLOCK)))
    ranked = sequences.running_totals(ok, ["run_id"], "_block", [F.col("seq")],
                                      {"position": F.lit(1).cast("bigint")})
    batches = materialise(ranked.withColumn("j", F.floor((F.col("position") - 1) / F.lit(batch)).cast("bigint") + 1)
               .groupBy("run_id", "j")
               .agg(F.count(F.lit(1)).alias("size"), F.sum("latency_us").alias("total_us"))
               .where(F.col("size") == batch)
               .select("run_id", "j", "total_us"))
    # k = complete batches; incomplete last batch dropped above
    counted = batches.withColumn("_block", sequences.block_of(F.col("j"), SEQ_BLOCK))
    b = F.col("total_us").cast("decimal(20,0)")
    cum = sequences.running_totals(counted, ["run_id"], "_block", [F.col("j")],
                                   {"c1": b, "c2": b * b})
    totals = batches.groupBy("run_id").agg(F.count(F.lit(1)).alias("k"), F.sum(b).alias("t1"),
                                           F.sum(b * b).alias("t2"))
    # one row per block, so that joining totals to batches splits long runs
    block_totals = counted.select("run_id", "_block").distinct().join(totals, "run_id")
    # candidate d = j (cut after batch j) for j in 0..floor(k/2); d = 0 uses no prefix
    none = F.lit(0).cast("decimal(38,0)")
    cands = (cum.join(block_totals, ["run_id", "_block"])
             .select("run_id", F.col("j").alias("d"), "c1", "c2", "k", "t1", "t2")
             .unionByName(totals.select("run_id", F.lit(0).cast("bigint").alias("d"),
                                        none.alias("c1"), none.alias("c2"), "k", "t1", "t2"))
             .where((F.col("k") >= 2) & (F.col("d") <= F.floor(F.col("k") / 2))))
    m = (F.col("k") - F.col("d"))
    s1 = F.col("t1") - F.col("c1")
    s2 = F.col("t2") - F.col("c2")
    stat = centred_sum(m, s2, s1, s1) / (m.cast("double") * m * m)
    best = (cands.select("run_id", "k", "d", stat.alias("stat"),
                         ((s1.cast("double") / m) / F.lit(float(batch) * 1000.0)).alias("steady"))
            .groupBy("run_id", "k")
            .agg(F.min(F.struct("stat", "d", "steady")).alias("best")))
    return best.select("run_id", F.col("k").alias("batches"),
                       F.col("best.d").alias("truncated_batches"),
                       (F.col("best.d") * F.lit(batch)).alias("truncated_requests"),
                       F.col("best.steady").alias("steady_mean_ms"))


def iterations_to_stable_mean(spark: SparkSession, base_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Attempts each run needed until its mean latency stayed within ``tolerance`` of the final mean.

    Failed attempts count as iterations but leave the mean as it is, so the
    answer is the attempt after the last one at which the mean so far is still
    off.  Means are compared as products of whole numbers, hence exactly.
    """
    attempts = (requests.attempts_of(tables.request_log(spark, base_dir)).select("run_id", "seq", "latency_us")
                .withColumn("_block", sequences.block_of(F.col("seq"), SEQ_BLOCK)))
    exact = lambda value: value.cast("decimal(20,0)")
    so_far = materialise(sequences.running_totals(
        attempts, ["run_id"], "_block", [F.col("seq")],
        {"position": F.lit(1).cast("bigint"), "successes": F.when(F.col("latency_us").isNull(), 0).otherwise(1).cast("bigint"),
         "total_us": F.coalesce("latency_us", F.lit(0))}).drop("seq", "latency_us"))
    final = (so_far.groupBy("run_id").agg(F.max(F.struct("position", "successes", "total_us")).alias("end"))
             .select("run_id", F.col("end.position").alias("attempts"), F.col("end.successes").alias("n"), F.col("end.total_us").alias("sum"))
             .where("n >= 1 and sum > 0"))
    # one row per block, so that a long run is joined in many tasks
    ends = so_far.select("run_id", "_block").distinct().join(final, "run_id")
    share = Fraction(str(tolerance))
    miss = F.abs(exact(F.col("total_us")) * exact(F.col("n")) - exact(F.col("sum")) * exact(F.col("successes")))
    allowed = exact(F.col("sum")) * exact(F.col("successes"))
    off = (F.col("successes") == 0) | (miss * F.lit(share.denominator) > allowed * F.lit(share.numerator))
    needed = F.coalesce(F.max(F.when(off, F.col("position"))), F.lit(0)) + 1
    return (so_far.join(ends, ["run_id", "_block"]).groupBy("run_id", "attempts", "n", "sum").agg(needed.alias("iterations_needed"))
            .select("run_id", "attempts", requests.mean_latency_ms(F.col("sum"), F.col("n")).alias("final_mean_ms"), "iterations_needed",
                    (F.col("iterations_needed") <= 200).alias("settled_by_200"),
                    (F.col("iterations_needed") <= 500).alias("settled_by_500")))


def lock_wait_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much slower a status update is while another update of the same order is in flight.

    A sweep over starts and ends counts the updates in flight at each start.
    Every run is compared with its own undisturbed updates, so fast and slow
    runs do not mix.
    """
    runs = tables.runs(spark, base_dir).select("run_id", "engine", "connections")
    start, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    event = lambda at, turn, change, latency, itself: F.struct(
        at.alias("at"), F.lit(turn).alias("turn"), F.lit(change).cast("bigint").alias("change"),
        latency.alias("latency_us"), itself.alias("itself"))
    nothing, lasting = F.lit(None).cast("bigint"), (end > start).cast("int")
    # at one instant all starts and ends come first, then the question how many are in flight
    asked = event(start, 1, 0, F.col("latency_us"), lasting)
    moves = F.array(event(start, 0, 1, nothing, F.lit(0)), event(end, 0, -1, nothing, F.lit(0)), asked)
    events = (requests.attempts_of(tables.request_log(spark, base_dir))
              .where("op = 'write' and order_id is not null and ended_at is not null")
              .select("run_id", "order_id", F.explode(F.when(end > start, moves).otherwise(F.array(asked))).alias("event"))
              .select("run_id", "order_id", "event.*")
              .withColumn("_block", sequences.block_of(F.col("at"), TIME_BLOCK_US)))
    swept = sequences.running_totals(events, ["run_id", "order_id"], "_block", [F.col("at"), F.col("turn")], {"in_flight": F.col("change")})
    contended = F.col("in_flight") > F.col("itself")
    per_run = (swept.where("turn = 1 and latency_us is not null").groupBy("run_id")
               .agg(F.count_if(contended).alias("slow"), F.sum(F.when(contended, F.col("latency_us"))).alias("slow_us"),
                    F.avg(F.when(~contended, F.col("latency_us"))).alias("base_us")))
    pooled = (per_run.where("base_us > 0 and slow > 0").join(runs, "run_id").groupBy("engine", "connections")
              .agg(F.sum("slow").alias("contended_writes"), F.sum("slow_us").alias("slow_us"),
                   F.sum(F.col("slow") * F.col("base_us")).alias("base_us")))
    mean_ms = lambda total: F.col(total) / F.col("contended_writes") / F.lit(1000.0)
    return (pooled.select("engine", "connections", "contended_writes", mean_ms("slow_us").alias("observed_ms"),
                          mean_ms("base_us").alias("expected_ms"))
            .withColumn("slowdown", F.col("observed_ms") / F.col("expected_ms")))


def engine_connection_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest-rank latency percentiles pooled over all runs of each engine and connection count.

    Run means hide tails; this pools every successful attempt of registered
    runs.  A handful of groups hold all rows, so the percentiles come from
    counted values and running counts, never from one group's values in one task.
    """
    runs = tables.runs(spark, base_dir).select("run_id", "engine", "connections")
    per_run = distribution.value_counts(_successes(spark, base_dir), ["run_id"], "latency_us")
    pooled = per_run.join(runs, "run_id", "inner")  # one row per run and distinct latency
    stats = distribution.nearest_rank_percentiles(pooled, ["engine", "connections"],
                                                  "latency_us", PERCENTILES, counts="count")
    return stats.select("engine", "connections", F.col("n").alias("successes"),
                        *[(F.col(f"p{q}") / F.lit(1000.0)).alias(f"p{q}_ms") for q in PERCENTILES])
