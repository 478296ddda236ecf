"""M/M/1 model jobs per benchmark session and engine.

The service rate ``mu`` of a (session, engine) is 1.05 times the best
rounded run throughput among its runs; the curve and the comparison points
follow from it.  Run throughput and latency are exactly those of the run
summary report, but the resource samples are not needed, so these jobs skip
that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.functions.moments import centred_sum
from benchscope.operators import metrics, queueing, requests, sequences
from benchscope.plans.reports import modelled_engines
from benchscope.plans.runs import report_dir
from benchscope.session import materialise
from benchscope.sources import datasets, tables

SESSION_KEYS = ["session_id", "engine"]
POINT_COLUMNS = ["session_id", "run_id", "engine", "connections", "rho", "measured_latency_ms",
                 "model_latency_ms", "residual_ms", "note"]


def _run_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-run metrics, computed once: the rates and the points both read them."""
    return materialise(metrics.run_metrics(tables.request_log(spark, base_dir),
                                           tables.runs(spark, base_dir)))


def model_points(per_run: DataFrame) -> DataFrame:
    rates = queueing.service_rates(per_run, SESSION_KEYS)
    return queueing.mm1_points(per_run, rates, SESSION_KEYS,
                               ["session_id", "run_id", "engine", "connections"])


def model_curve(per_run: DataFrame) -> DataFrame:
    return queueing.mm1_curve(queueing.service_rates(per_run, SESSION_KEYS), SESSION_KEYS)


def session_model_points(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Measured latency against the M/M/1 prediction for every usable run.

    The comparison dataset is written next to the metrics dataset.
    """
    points = model_points(_run_metrics(spark, base_dir)).select(*POINT_COLUMNS)
    target = report_dir(spark, out_dir)
    return datasets.write_and_read(points, target, "points").select(*POINT_COLUMNS)


def session_model_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifty-point M/M/1 latency curve per session and engine."""
    return model_curve(_run_metrics(spark, base_dir))


def capacity_at_latency_target(spark: SparkSession, base_dir: str,
                               target_ms: float = 50.0) -> DataFrame:
    """Highest load each session's engine takes with predicted latency within ``target_ms``."""
    rates = queueing.service_rates(_run_metrics(spark, base_dir), SESSION_KEYS)
    return queueing.capacity_at_target(rates, target_ms).select(
        "session_id", "engine", "mu", "max_tps", "utilisation")


def fit_service_rate_least_squares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares ``mu`` per session and engine over usable runs."""
    usable = (_run_metrics(spark, base_dir)
              .where((F.col("avg_latency_ms") > 0) & F.col("throughput_tps").isNotNull()))
    return queueing.fit_service_rate(usable, SESSION_KEYS)


def _cents(c):
    """An r2-rounded double as exact integer hundredths."""
    return F.round(c * F.lit(100.0)).cast("bigint")


def residual_summary_by_engine(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the model misses, per engine and connection count, over all sessions.

    Residuals are 2-decimal values, so the means are taken over exact
    integer hundredths and divided once.
    """
    points = model_points(_run_metrics(spark, base_dir))
    cents = _cents(F.col("residual_ms"))
    worst = F.max(F.struct(F.abs(F.col("residual_ms")).alias("size"),
                           F.col("residual_ms").alias("value")))
    return (points.groupBy("engine", "connections")
            .agg(F.count(F.lit(1)).alias("points"),
                 F.sum(cents).alias("_sum"), F.sum(F.abs(cents)).alias("_abs_sum"),
                 worst.alias("_worst"))
            .select("engine", "connections", "points",
                    ((F.col("_sum") / F.col("points")) / F.lit(100.0)).alias("mean_residual_ms"),
                    ((F.col("_abs_sum") / F.col("points")) / F.lit(100.0)).alias("mean_abs_residual_ms"),
                    F.col("_worst.value").alias("worst_residual_ms")))


def validation_chart_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table behind the validation chart: model curve and measured points, by series."""
    per_run = _run_metrics(spark, base_dir)
    curve = model_curve(per_run).select(
        "session_id", "engine", F.lit("model").alias("series"), "rho",
        F.col("model_latency_ms").alias("latency_ms"))
    measured = model_points(per_run).select(
        "session_id", "engine", F.lit("measured").alias("series"), "rho",
        F.col("measured_latency_ms").alias("latency_ms"))
    return curve.unionByName(measured)


def multi_server_model_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a queue with one server per connection predicts latency better than M/M/1.

    One server's rate comes from the runs with a single connection of the same
    session and engine.  Runs with more connections are compared.
    """
    per_run = _run_metrics(spark, base_dir)
    one_server = (queueing.service_rates(per_run.where("connections = 1"), SESSION_KEYS).where("mu > 0")
                  .withColumnRenamed("mu", "server_rate"))
    points = (model_points(per_run).where("connections > 1").join(one_server, SESSION_KEYS)
              .join(per_run.select("run_id", "throughput_tps"), "run_id"))
    multi = queueing.multi_server_latency(F.col("throughput_tps"), F.col("server_rate"), F.col("connections"))
    miss = lambda predicted: F.abs(F.col(predicted) - F.col("measured_latency_ms"))
    return points.select(
        "run_id", "session_id", "engine", "connections", "measured_latency_ms",
        F.col("model_latency_ms").alias("single_server_latency_ms"), multi.alias("multi_server_latency_ms"),
    ).withColumn("multi_server_closer",
                 F.coalesce(miss("multi_server_latency_ms") < miss("single_server_latency_ms"), F.lit(False)))


def connection_scaling_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far ten connections pay off over one, per session and engine.

    ``speedup`` is the ratio of mean throughputs, and ``efficiency`` its share
    of linear scaling.  An M/M/1 server holding n requests on average serves
    ``mu * n / (n + 1)`` per second, which gives ``model_speedup``.
    """
    usable = _run_metrics(spark, base_dir).where("throughput_tps is not null and avg_latency_ms > 0")
    mean_at = lambda connections: F.avg(F.when(F.col("connections") == connections, F.col("throughput_tps")))
    speedup = F.col("tps_10") / F.col("tps_1")
    model_speedup = F.lit((10 / 11) / (1 / 2))
    return (usable.groupBy(*SESSION_KEYS).agg(mean_at(1).alias("tps_1"), mean_at(10).alias("tps_10"))
            .where("tps_1 > 0 and tps_10 is not null")
            .select(*SESSION_KEYS, "tps_1", "tps_10", speedup.alias("speedup"), (speedup / 10).alias("efficiency"),
                    model_speedup.alias("model_speedup"), (speedup / model_speedup).alias("speedup_vs_model")))


def model_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which session engines have runs but no usable model, or a rate that failed requests set.

    One row per session and engine of the registry.  Attempts count towards
    throughput even when they fail, so a run without any success can be the
    fastest and set the service rate: ``rate_from_failed_run``.
    """
    per_run = _run_metrics(spark, base_dir)
    curves = modelled_engines(model_curve(per_run), tuple(SESSION_KEYS)).withColumn("has_curve", F.lit(True))
    usable = (F.col("avg_latency_ms") > 0) & F.col("throughput_tps").isNotNull()
    measured = per_run.groupBy(*SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("measured_runs"), F.count_if(usable).alias("usable_runs"),
        # among equally fast runs, one with successes counts
        F.max(F.struct("throughput_tps", "avg_latency_ms")).alias("fastest"))
    registered = tables.runs(spark, base_dir).groupBy(*SESSION_KEYS).agg(F.count(F.lit(1)).alias("runs"))
    has_curve = F.coalesce("has_curve", F.lit(False))
    return (registered.join(measured, SESSION_KEYS, "left").join(curves, SESSION_KEYS, "left")
            .select(*SESSION_KEYS, "runs", F.coalesce("measured_runs", F.lit(0)).alias("measured_runs"),
                    F.when(has_curve, F.col("usable_runs")).otherwise(0).alias("compared_runs"), has_curve.alias("has_curve"),
                    (has_curve & (F.coalesce("fastest.avg_latency_ms", F.lit(0.0)) <= 0)).alias("rate_from_failed_run")))


LATENCY_BLOCK_US = 65_536
TIME_BLOCK_US = 60_000_000


def _coefficient_of_variation(n, total, squares):
    """Sample standard deviation over the mean, from exact sums."""
    variance = centred_sum(n, squares, total, total) / (n.cast("double") * (n - 1))
    return F.sqrt(variance) / (total.cast("double") / n)


def mm1_assumption_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each run is from an M/M/1 queue: exponential latencies and gaps between starts.

    In such a queue both coefficients of variation are near 1.  ``ks_distance``
    is the largest difference between the share of latencies up to any value
    and the exponential distribution with the same mean.  The share only
    jumps at measured latencies, so both sides of every jump are compared.

    Latencies are counted per value first; running counts and gaps go over
    blocks of values and of time, so no run has to fit in one task.
    """
    attempts = materialise(requests.attempts_of(tables.request_log(spark, base_dir))
                           .select("run_id", "success", "latency_us", F.unix_micros("started_at").alias("start_us")))
    square = lambda c: (F.col(c).cast("decimal(19,0)") * F.col(c).cast("decimal(19,0)")).cast("decimal(38,0)")
    counted = materialise(attempts.where("success").groupBy("run_id", "latency_us").agg(F.count(F.lit(1)).alias("n"))
                          .withColumn("block", sequences.block_of(F.col("latency_us"), LATENCY_BLOCK_US)))
    whole = lambda c: c.cast("decimal(38,0)")
    runs = counted.groupBy("run_id").agg(
        F.sum("n").alias("successes"), F.sum(whole(F.col("latency_us").cast("decimal(19,0)") * F.col("n"))).alias("total"),
        F.sum(whole(square("latency_us") * F.col("n"))).alias("squares")).where("successes >= 2 and total > 0")
    mean_us = F.col("total").cast("double") / F.col("successes")
    model = F.greatest(1 - F.exp(-F.col("latency_us") / mean_us), F.lit(0.0))
    gap = lambda count: F.abs(count / F.col("successes") - model)
    distance = (sequences.running_totals(counted, ["run_id"], "block", [F.col("latency_us")], {"up_to": F.col("n")})
                .join(runs, "run_id").groupBy("run_id")
                .agg(F.max(F.greatest(gap(F.col("up_to")), gap(F.col("up_to") - F.col("n")))).alias("ks_distance")))
    # Equal starts are gaps of 0: they count, but add nothing to the sums.
    starts = attempts.select("run_id", "start_us").distinct().withColumn("block", sequences.block_of(F.col("start_us"), TIME_BLOCK_US))
    gaps = (sequences.previous_value(starts, ["run_id"], "block", "start_us").withColumn("gap", F.col("start_us") - F.col("previous"))
            .groupBy("run_id").agg(F.sum(whole(F.col("gap"))).alias("gap_total"), F.sum(square("gap")).alias("gap_squares")))
    counts = attempts.groupBy("run_id").agg((F.count(F.lit(1)) - 1).alias("gaps"))
    gap_cv = F.when((F.col("gaps") >= 2) & (F.col("gap_total") > 0),
                    _coefficient_of_variation(F.col("gaps"), F.col("gap_total"), F.col("gap_squares")))
    return (runs.join(distance, "run_id").join(gaps, "run_id").join(counts, "run_id")
            .select("run_id", "successes", (mean_us / 1000).alias("mean_latency_ms"),
                    _coefficient_of_variation(F.col("successes"), F.col("total"), F.col("squares")).alias("latency_cv"),
                    "ks_distance", gap_cv.alias("start_gap_cv")))
