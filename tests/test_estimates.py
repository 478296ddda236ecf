"""Sampling, sketches and learned models, checked against exact answers and held-out data."""

import math
import os

import pytest
from pyspark.sql import functions as F

from benchscope.plans import latency, learning, sampling
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


def test_sample_is_repeatable_and_sized(spark, base):
    log = spark.read.parquet(f"{base}/request_log.parquet")
    n = log.select("run_id", "seq").distinct().count()
    a = sampling.sample_request_log(spark, base, fraction=0.05, seed=3)
    b = sampling.sample_request_log(spark, base, fraction=0.05, seed=3)
    rows = sorted(map(tuple, a.collect()))
    assert rows == sorted(map(tuple, b.repartition(7).collect()))
    f = 0.05
    assert abs(len(rows) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert len({(r[0], r[1]) for r in rows}) == len(rows)
    assert a.subtract(log).count() == 0


def test_sampled_metrics_within_stated_error(spark, base):
    f = 0.3
    est = {r.run_id: r for r in sampling.sampled_run_metrics(spark, base, fraction=f).collect()}
    exact = {r.run_id: r for r in latency._successes(spark, base).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("ok"), F.avg("latency_us").alias("lat")).collect()}
    from benchscope.operators import requests
    from benchscope.sources import tables
    attempts = {r.run_id: r.n for r in requests.attempts_of(tables.request_log(spark, base))
                .groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for run_id, e in est.items():
        n = attempts[run_id]
        assert abs(e.est_attempts - n) <= 4 * math.sqrt(n * (1 - f) / f) + 1 / f
        p = exact[run_id].ok / n if run_id in exact else 0.0
        kept = e.est_attempts * f
        assert abs(e.est_availability_pct - 100 * p) <= 400 * math.sqrt(p * (1 - p) / kept) + 1e-9


def test_approx_percentiles_within_rank_window(spark, base):
    exact = {}
    for r in latency._successes(spark, base).select("run_id", "latency_us").collect():
        exact.setdefault(r.run_id, []).append(r.latency_us / 1000.0)
    for row in latency.latency_percentiles_approx(spark, base).collect():
        values = sorted(exact[row.run_id])
        n = len(values)
        assert row.successes == n
        for q, got in [(50, row.p50_ms), (95, row.p95_ms), (99, row.p99_ms)]:
            target = math.ceil(q * n / 100)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)


def test_approx_distinct_within_five_percent(spark, base):
    from benchscope.operators import updates
    from benchscope.sources import tables
    writes = updates.committed_writes(tables.request_log(spark, base)).where(
        F.col("order_id").isNotNull()).join(tables.runs(spark, base), "run_id")
    exact = {r.session_id: r.n for r in writes.groupBy("session_id").agg(
        F.countDistinct("order_id").alias("n")).collect()}
    got = {r.session_id: r.distinct_orders
           for r in sampling.approx_distinct_orders_written(spark, base).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_failure_classifier_beats_chance_on_held_out_requests(spark, base):
    scored = learning.request_failure_classifier(spark, base).where(F.col("split") == "test")
    rows = scored.select("failed", "p_fail").collect()
    pos = [r.p_fail for r in rows if r.failed == 1.0]
    neg = [r.p_fail for r in rows if r.failed == 0.0]
    assert pos and neg
    # rank-based AUC on a sample of pairs
    wins = sum((p > q) + 0.5 * (p == q) for p in pos[:300] for q in neg[:300])
    assert wins / (min(len(pos), 300) * min(len(neg), 300)) > 0.55


def test_latency_model_and_anomaly_scores(spark, base):
    pred = learning.latency_prediction_model(spark, base).collect()
    assert {r.split for r in pred} <= {"train", "test"}
    assert all(r.predicted_latency_ms is not None for r in pred)
    scores = learning.run_anomaly_scoring(spark, base).collect()
    assert len(scores) == len(pred)
    assert all(r.score >= 0 for r in scores)


def test_collapsed_weighted_training_equals_per_row_training(spark):
    import random

    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    rng = random.Random(4)
    rows = []
    for _ in range(3000):
        a, b = rng.randint(0, 3), rng.choice([0.0, 1.0])
        p = 1 / (1 + math.exp(-(0.8 * a - 1.5 + b)))
        rows.append((float(a), b, 1.0 if rng.random() < p else 0.0))
    each = spark.createDataFrame(rows, "a double, b double, y double")
    counts = each.groupBy("a", "b").agg(F.sum("y").alias("k"), F.count(F.lit(1)).alias("n"))
    collapsed = (counts.select("a", "b", F.lit(1.0).alias("y"), F.col("k").alias("w"))
                 .unionByName(counts.select("a", "b", F.lit(0.0).alias("y"),
                                            (F.col("n") - F.col("k")).cast("double").alias("w")))
                 .where(F.col("w") > 0))
    assemble = VectorAssembler(inputCols=["a", "b"], outputCol="features")
    lr = dict(labelCol="y", maxIter=200, regParam=0.01, tol=1e-10, standardization=False)
    full = LogisticRegression(**lr).fit(assemble.transform(each))
    weighted = LogisticRegression(weightCol="w", **lr).fit(assemble.transform(collapsed))
    assert full.intercept == pytest.approx(weighted.intercept, rel=1e-4, abs=1e-6)
    for x, y in zip(full.coefficients, weighted.coefficients):
        assert x == pytest.approx(y, rel=1e-4, abs=1e-6)
