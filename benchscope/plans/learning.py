"""Learned models over benchmark runs and requests, trained with Spark MLlib.

Train/test membership is a seeded hash of the row key, so splits are
repeatable for any partitioning.  Each job returns its predictions for every
row with the split marked, so held-out accuracy can be measured downstream.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.functions.random import uniform
from benchscope.functions.time import utc_hour, utc_trunc
from benchscope.operators import requests, samples
from benchscope.plans import runs as run_jobs
from benchscope.session import materialise
from benchscope.sources import tables

TEST_SHARE = 0.2
SEED = 42
ROBUST_Z_LIMIT = 3.5
MAD_SCALE = 1.4826  # makes the MAD a consistent estimator of a normal standard deviation


def _split(*keys: Column) -> Column:
    return F.when(uniform(SEED, "split", *keys) < F.lit(TEST_SHARE), F.lit("test")).otherwise(
        F.lit("train"))


def _features(categorical: list[str], numeric: list[str]) -> list:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical],
                            outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + numeric,
                                outputCol="features", handleInvalid="keep")
    return [*indexers, encoder, assembler]


def run_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per run: scenario, dataset size, host load and the measured metrics."""
    summary = run_jobs.run_summary(spark, base_dir)
    dims = tables.runs(spark, base_dir).select(
        "run_id", F.lower(F.trim(F.col("workload"))).alias("workload"), "dataset_rows")
    return (summary.join(dims, "run_id", "inner")
            .withColumn("log_connections", F.log1p(F.col("connections").cast("double")))
            .withColumn("log_rows", F.log1p(F.col("dataset_rows").cast("double")))
            .withColumn("split", _split(F.col("run_id"))))


def latency_prediction_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict a run's mean latency and throughput from its scenario and host load.

    A random forest per target (all trees grow level by level in one pass
    over the data per level), trained on the train split of usable runs
    (latency > 0 for latency, known throughput for throughput).
    """
    data = materialise(run_features(spark, base_dir))
    stages = _features(["engine", "workload"], ["log_connections", "log_rows", "cpu_pct"])
    out = data
    for target, name in [("avg_latency_ms", "predicted_latency_ms"),
                         ("throughput_tps", "predicted_tps")]:
        usable = F.col(target).isNotNull() & (F.col(target) > 0)
        train = data.where(usable & (F.col("split") == "train"))
        forest = RandomForestRegressor(labelCol=target, featuresCol="features",
                                       predictionCol=name, numTrees=50, maxDepth=5, seed=SEED)
        model = Pipeline(stages=[*stages, forest]).fit(train)
        scored = model.transform(data).select("run_id", name)
        out = out.join(scored, "run_id", "left")
    return out.select("run_id", "split", "engine", "connections", "workload", "dataset_rows",
                      "cpu_pct", "avg_latency_ms", "predicted_latency_ms", "throughput_tps",
                      "predicted_tps")


def request_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per attempt: scenario, operation, hour of day and host CPU at that minute."""
    attempts = requests.attempts_of(tables.request_log(spark, base_dir))
    dims = tables.runs(spark, base_dir).select(
        "run_id", "engine", "connections", F.lower(F.trim(F.col("workload"))).alias("workload"))
    cpu = samples.per_minute_utilisation(tables.host_samples(spark, base_dir)).select(
        "host", "minute_start", F.col("avg_cpu_pct").alias("host_cpu_pct"))
    return (attempts.join(dims, "run_id", "inner")
            .withColumn("minute_start", utc_trunc(F.col("started_at"), "minute"))
            .join(cpu, ["host", "minute_start"], "left")
            .select("run_id", "seq", "engine", "workload", "op",
                    F.log1p(F.col("connections").cast("double")).alias("log_connections"),
                    utc_hour(F.col("started_at")).cast("double").alias("hour"),
                    F.coalesce(F.col("host_cpu_pct"), F.lit(-1.0)).alias("host_cpu_pct"),
                    F.col("host_cpu_pct").isNull().cast("double").alias("cpu_missing"),
                    (~F.col("success")).cast("double").alias("failed"),
                    _split(F.col("run_id"), F.col("seq")).alias("split")))


REQUEST_CATEGORICAL = ["engine", "workload", "op"]
REQUEST_NUMERIC = ["log_connections", "hour", "host_cpu_pct", "cpu_missing"]


def request_failure_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a request fails, by logistic regression on request features.

    Requests with the same feature vector are collapsed before training into
    one failed and one succeeded row weighted by their counts: the weighted
    log-likelihood is exactly that of the individual requests, so the fitted
    model is the same while training reads one row per distinct vector
    instead of one per request.  Every request is then scored in one pass.
    """
    data = request_features(spark, base_dir)
    features = REQUEST_CATEGORICAL + REQUEST_NUMERIC
    counts = (data.where(F.col("split") == "train").groupBy(*features)
              .agg(F.sum("failed").alias("_k"), F.count(F.lit(1)).alias("_n")))
    weighted = materialise(
        counts.select(*features, F.lit(1.0).alias("failed"), F.col("_k").cast("double").alias("w"))
        .unionByName(counts.select(*features, F.lit(0.0).alias("failed"),
                                   (F.col("_n") - F.col("_k")).cast("double").alias("w")))
        .where(F.col("w") > 0))
    # without standardisation the weighted objective is exactly the per-request one
    # (MLlib's weighted feature scaling would shift the penalty slightly)
    lr = LogisticRegression(labelCol="failed", featuresCol="features", weightCol="w",
                            maxIter=100, regParam=0.01, standardization=False)
    model = Pipeline(stages=[*_features(REQUEST_CATEGORICAL, REQUEST_NUMERIC), lr]).fit(weighted)
    return (model.transform(data)
            .select("run_id", "seq", "split", "failed",
                    vector_to_array(F.col("probability"))[1].alias("p_fail")))


def run_anomaly_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Robust z-scores of each run's metrics against runs of the same scenario.

    Per scenario (engine, connections, workload) the median and the median
    absolute deviation of each metric come from bounded quantile sketches;
    a run's score is its largest absolute robust z-score, flagged above 3.5.
    """
    data = materialise(run_features(spark, base_dir))
    scenario = ["engine", "connections", "workload"]
    metrics = ["avg_latency_ms", "throughput_tps", "availability_pct", "cpu_pct"]
    medians = data.groupBy(*scenario).agg(
        F.count(F.lit(1)).alias("scenario_runs"),
        *[F.percentile_approx(m, 0.5, 10000).alias(f"{m}_med") for m in metrics])
    with_med = data.join(medians, scenario, "inner")
    mads = (with_med.groupBy(*scenario)
            .agg(*[F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_med")), 0.5, 10000)
                   .alias(f"{m}_mad") for m in metrics]))
    scored = with_med.join(mads, scenario, "inner")
    zs = []
    for m in metrics:
        spread = F.col(f"{m}_mad") * F.lit(MAD_SCALE)
        z = F.when(spread > 0, (F.col(m) - F.col(f"{m}_med")) / spread)
        scored = scored.withColumn(f"{m}_z", z)
        zs.append(F.abs(F.col(f"{m}_z")))
    score = F.greatest(*[F.coalesce(z, F.lit(0.0)) for z in zs])
    return scored.select(
        "run_id", *scenario, "scenario_runs", *metrics, *[f"{m}_z" for m in metrics],
        score.alias("score"), (score > F.lit(ROBUST_Z_LIMIT)).alias("flagged"))
