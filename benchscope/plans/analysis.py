"""Comparisons built on the per-run metrics: rankings, regressions, workload mix, correlation.

Run metrics are 2-decimal values; means and correlations over them are
computed from exact integer hundredths so the answer is the same for any
partitioning and merge order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchscope.functions.moments import centred_sum
from benchscope.functions.rounding import r2
from benchscope.functions.time import utc_trunc
from benchscope.operators import metrics
from benchscope.plans import runs as run_jobs
from benchscope.plans.latency import latency_confidence_interval
from benchscope.session import materialise
from benchscope.sources import tables

SCENARIO = ["engine", "connections", "workload"]


def _hundredths(c: Column) -> Column:
    return F.round(c * F.lit(100.0)).cast("bigint")


def _run_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-run metrics, computed once for the branches that read them."""
    return materialise(metrics.run_metrics(tables.request_log(spark, base_dir),
                                           tables.runs(spark, base_dir)))


def engine_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank runs by throughput within each session and connection count.

    A session holds a handful of runs, so the ranking window is small.
    """
    per_run = _run_metrics(spark, base_dir)
    by_tps = Window.partitionBy("session_id", "connections").orderBy(
        F.col("throughput_tps").desc_nulls_last())
    return per_run.select("run_id", "session_id", "connections", "engine", "throughput_tps",
                          F.rank().over(by_tps).cast("int").alias("tps_rank"))


def session_over_session_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's latency and throughput against the previous session's run of its scenario.

    Runs are first reduced to one row per (scenario, session) -- the
    session's representative run, the one with the largest id.  A scenario
    is one of a handful of keys, so the previous session is found in two
    levels: a lag inside (scenario, day of session start), and for the first
    session of a day the last session of the scenario's previous day with
    sessions (a window over one row per scenario and day).
    """
    runs = tables.runs(spark, base_dir)
    session_start = runs.groupBy("session_id").agg(F.min("created_at").alias("session_start"))
    per_run = (_run_metrics(spark, base_dir)
               .join(runs.select("run_id", "workload"), "run_id")
               .join(session_start, "session_id"))
    representative = (per_run.groupBy(*SCENARIO, "session_id", "session_start")
                      .agg(F.max(F.struct("run_id", "avg_latency_ms", "throughput_tps")).alias("rep")))
    day = utc_trunc(F.col("session_start"), "day")
    reps = representative.withColumn("_day", day)
    inside = Window.partitionBy(*SCENARIO, "_day").orderBy("session_start", "session_id")
    local = reps.withColumn("_local_prev", F.lag("rep").over(inside))
    last_of_day = (reps.groupBy(*SCENARIO, "_day")
                   .agg(F.max(F.struct("session_start", "session_id", "rep")).alias("_last")))
    across = Window.partitionBy(*SCENARIO).orderBy("_day")
    carried = last_of_day.select(*SCENARIO, "_day", F.lag("_last").over(across).alias("_carried"))
    previous = (local.join(carried, SCENARIO + ["_day"])
                .select(*SCENARIO, "session_id",
                        F.coalesce(F.col("_local_prev"), F.col("_carried.rep")).alias("prev")))
    joined = (per_run.join(previous, SCENARIO + ["session_id"], "inner")
              .where(F.col("prev").isNotNull()))

    def change(cur: Column, prev: Column) -> Column:
        return F.when(prev.isNull() | cur.isNull() | (prev == 0), F.lit(None).cast("double")) \
            .otherwise(r2((F.lit(100.0) * (cur - prev)) / prev))

    return joined.select(
        "run_id", F.col("prev.run_id").alias("prev_run_id"),
        "avg_latency_ms", F.col("prev.avg_latency_ms").alias("prev_avg_latency_ms"),
        change(F.col("avg_latency_ms"), F.col("prev.avg_latency_ms")).alias("latency_change_pct"),
        "throughput_tps", F.col("prev.throughput_tps").alias("prev_throughput_tps"),
        change(F.col("throughput_tps"), F.col("prev.throughput_tps")).alias("throughput_change_pct"))


def workload_mix_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run latency and throughput of read-only against mixed workloads."""
    runs = tables.runs(spark, base_dir).select(
        "run_id", F.lower(F.trim(F.col("workload"))).alias("mix"))
    per_run = _run_metrics(spark, base_dir).join(runs, "run_id")
    aggs, cols = [], []
    for mix, label in [("read_only", "read_only"), ("mixed", "mixed")]:
        mine = F.col("mix") == F.lit(mix)
        lat_ok = mine & (F.col("avg_latency_ms") > 0)
        aggs += [F.count_if(mine).alias(f"{label}_runs"),
                 F.sum(F.when(lat_ok, _hundredths(F.col("avg_latency_ms")))).alias(f"{label}_ls"),
                 F.count_if(lat_ok).alias(f"{label}_ln"),
                 F.sum(F.when(mine, _hundredths(F.col("throughput_tps")))).alias(f"{label}_ts"),
                 F.count(F.when(mine, F.col("throughput_tps"))).alias(f"{label}_tn")]
    for label in ["read_only", "mixed"]:
        cols.append((F.try_divide(F.col(f"{label}_ls"), F.nullif(F.col(f"{label}_ln"), F.lit(0)))
                     / F.lit(100.0)).alias(f"{label}_latency_ms"))
    tps_cols = [(F.try_divide(F.col(f"{label}_ts"), F.nullif(F.col(f"{label}_tn"), F.lit(0)))
                 / F.lit(100.0)).alias(f"{label}_tps") for label in ["read_only", "mixed"]]
    return (per_run.groupBy("engine", "connections").agg(*aggs)
            .select("engine", "connections", "read_only_runs", "mixed_runs", *cols, *tps_cols))


def cpu_latency_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of run CPU and run latency per engine and connection count.

    Sums of hundredths, their squares and products are exact decimals; the
    covariance and variance terms are converted to double once each.
    """
    summary = run_jobs.run_summary(spark, base_dir)
    x = _hundredths(F.col("cpu_pct")).cast("decimal(20,0)")
    y = _hundredths(F.col("avg_latency_ms")).cast("decimal(20,0)")
    grouped = (summary.groupBy("engine", "connections")
               .agg(F.count(F.lit(1)).alias("runs"),
                    F.sum(x).alias("sx"), F.sum(y).alias("sy"),
                    F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"),
                    F.sum(x * y).alias("sxy")))
    n = F.col("runs").cast("decimal(20,0)")
    cov = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    vx = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    vy = (n * F.col("syy") - F.col("sy") * F.col("sy")).cast("double")
    corr = F.when((F.col("runs") < 2) | (vx == 0) | (vy == 0), F.lit(None).cast("double")) \
        .otherwise(cov / F.sqrt(vx * vy))
    return grouped.select("engine", "connections", "runs", corr.alias("correlation"))


def latency_regression_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Significance-checked regressions: each run against the previous session's run.

    A run is ``slower`` when its 95% latency interval lies wholly above the
    previous run's, ``faster`` when wholly below, else ``same``.  Pairs come
    from ``session_over_session_change``; intervals from
    ``latency_confidence_interval`` (runs with at least 2 successes).
    """
    pairs = session_over_session_change(spark, base_dir).select("run_id", "prev_run_id")
    ci = latency_confidence_interval(spark, base_dir).select("run_id", "mean_ms", "low_ms", "high_ms")
    prev = ci.select(F.col("run_id").alias("prev_run_id"), F.col("mean_ms").alias("prev_mean_ms"),
                     F.col("low_ms").alias("prev_low_ms"), F.col("high_ms").alias("prev_high_ms"))
    verdict = (F.when(F.col("low_ms") > F.col("prev_high_ms"), F.lit("slower"))
               .when(F.col("high_ms") < F.col("prev_low_ms"), F.lit("faster"))
               .otherwise(F.lit("same")))
    return (pairs.join(ci, "run_id").join(prev, "prev_run_id")
            .select("run_id", "prev_run_id", "mean_ms", "low_ms", "high_ms", "prev_mean_ms",
                    "prev_low_ms", "prev_high_ms", verdict.alias("verdict")))


def engine_head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which database answers faster, and whether beyond noise, per workload and connection count.

    Both engines' runs are paired within their session, which cancels what the
    sessions differ in.  ``latency_ratio`` is the geometric mean of MySQL's over
    PostgreSQL's latency, with a normal-approximation 95% interval; an engine
    wins when the whole interval is on its side of 1.
    """
    labels = tables.runs(spark, base_dir).select("run_id", "workload")
    latency = _run_metrics(spark, base_dir).where(F.col("avg_latency_ms") > 0).join(labels, "run_id")
    mean = lambda engine: F.avg(F.when(F.col("engine") == engine, _hundredths(F.col("avg_latency_ms"))))
    pairs = (latency.groupBy("session_id", "workload", "connections")
             .agg(mean("MySQL").alias("m"), mean("PostgreSQL").alias("p")).where("m is not null and p is not null")
             .withColumn("d", F.log(F.col("m") / F.col("p"))))
    found = pairs.groupBy("workload", "connections").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("m") < F.col("p")).alias("mysql_faster"),
        F.count_if(F.col("p") < F.col("m")).alias("postgresql_faster"), F.avg("d").alias("mean"), F.stddev_samp("d").alias("s"))
    half = F.lit(1.96) * F.col("s") / F.sqrt("pairs")
    return (found.withColumn("latency_ratio", F.exp("mean")).withColumn("ratio_low", F.exp(F.col("mean") - half))
            .withColumn("ratio_high", F.exp(F.col("mean") + half))
            .withColumn("verdict", F.when(F.col("ratio_high") < 1, "MySQL").when(F.col("ratio_low") > 1, "PostgreSQL").otherwise("undecided"))
            .drop("mean", "s"))


def dataset_size_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """How run latency grows with the rows loaded: a least-squares line per engine, connection count and workload.

    Indexed reads should grow little.  Scenarios measured at one size only are left out.
    """
    labels = tables.runs(spark, base_dir).select("run_id", "workload", "dataset_rows")
    runs = (_run_metrics(spark, base_dir).where(F.col("avg_latency_ms") > 0).join(labels, "run_id")
            .withColumn("x", F.col("dataset_rows").cast("decimal(19,0)"))
            .withColumn("y", _hundredths(F.col("avg_latency_ms")).cast("decimal(19,0)")))
    total = lambda c: F.sum(c.cast("decimal(38,0)"))
    x, y, n = F.col("x"), F.col("y"), F.col("runs")
    sums = runs.groupBy(*SCENARIO).agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("dataset_rows").alias("sizes"), total(x).alias("x"), total(y).alias("y"),
        total(x * x).alias("xx"), total(x * y).alias("xy"), total(y * y).alias("yy")).where("sizes >= 2")
    xx, xy, yy = (centred_sum(n, F.col(a + b), F.col(a), F.col(b)) for a, b in ("xx", "xy", "yy"))
    # x counts rows and y hundredths of a millisecond
    slope = xy / xx * 10
    return sums.select(
        *SCENARIO[:2], "workload", "runs", slope.alias("ms_per_1000_rows"),
        ((y.cast("double") / 100 - slope * x.cast("double") / 1000) / n).alias("intercept_ms"),
        F.when(yy != 0, xy / xx * xy / yy).alias("r_squared"))
