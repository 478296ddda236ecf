import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from benchscope.operators import sequences
from benchscope.plans import generate as generate_jobs
from benchscope.plans import latency
from tests.helpers import request_row, run_row, ts, write_tables


def test_running_totals_equal_a_plain_window(spark):
    rng = random.Random(11)
    rows = [(k, t, rng.randint(-5, 5)) for k in range(4) for t in rng.sample(range(10000), 300)]
    df = spark.createDataFrame(rows, "k long, t long, v long").withColumn(
        "_b", sequences.block_of(F.col("t"), 700))
    got = sequences.running_totals(df, ["k"], "_b", [F.col("t")], {"cum": F.col("v")})
    plain = df.withColumn("cum", F.sum("v").over(
        Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(map(tuple, got.select("k", "t", "cum").collect())) == \
        sorted(map(tuple, plain.select("k", "t", "cum").collect()))


def test_previous_value_equals_lag(spark):
    rng = random.Random(5)
    rows = [(k, t) for k in range(3) for t in set(rng.sample(range(100000), 400))]
    df = spark.createDataFrame(rows, "k long, t long").withColumn(
        "_b", sequences.block_of(F.col("t"), 5000))
    got = sequences.previous_value(df, ["k"], "_b", "t", "p")
    plain = df.withColumn("p", F.lag("t").over(Window.partitionBy("k").orderBy("t")))
    assert sorted(map(tuple, got.select("k", "t", "p").collect())) == \
        sorted(map(tuple, plain.select("k", "t", "p").collect()))


def test_global_numbering_has_no_gaps(spark):
    log = [request_row(r, s, s * 0.01, 1.0) for r in (5, 1, 9) for s in range(0, 9000, 7)]
    log += log[:50]  # repeated deliveries
    folder = write_tables(spark, request_log=log)
    got = generate_jobs.assign_request_numbers(spark, folder).orderBy("row_number").collect()
    keys = sorted({(r[0], r[1]) for r in log})
    assert [(r.run_id, r.seq) for r in got] == keys
    assert [r.row_number for r in got] == list(range(1, len(keys) + 1))


def test_mser_matches_direct_computation(spark):
    rng = random.Random(2)
    lat = [50.0 - i * 0.4 + rng.random() for i in range(60)] + [20 + rng.random() for _ in range(140)]
    log = [request_row(1, i, i * 0.1, v) for i, v in enumerate(lat)]
    folder = write_tables(spark, bench_runs=[run_row(1)], request_log=log)
    row = latency.steady_state_truncation(spark, folder).collect()[0]
    us = [(ts(i * 0.1 + v / 1000.0) - ts(i * 0.1)) // dt.timedelta(microseconds=1)
          for i, v in enumerate(lat)]
    y = [sum(us[5 * j:5 * j + 5]) / 5000 for j in range(len(us) // 5)]
    k = len(y)

    def stat(d):
        tail = y[d:]
        m = sum(tail) / len(tail)
        return sum((v - m) ** 2 for v in tail) / len(tail) ** 2

    best = min(range(k // 2 + 1), key=lambda d: (round(stat(d), 12), d))
    assert (row.batches, row.truncated_batches, row.truncated_requests) == (k, best, 5 * best)
    assert abs(row.steady_mean_ms - sum(y[best:]) / (k - best)) < 1e-9


def test_nearest_rank_percentiles_match_sorting(spark):
    import math

    from benchscope.operators.distribution import nearest_rank_percentiles
    rng = random.Random(9)
    rows = []
    for g in range(4):
        n = [1, 2, 37, 3000][g]
        rows += [(g, rng.choice([rng.randint(0, 10), rng.randint(0, 900000)])) for _ in range(n)]
    rows.append((4, None))  # a group with no values gives no row
    df = spark.createDataFrame(rows, "g long, v long")
    got = {r.g: r for r in nearest_rank_percentiles(df, ["g"], "v", [50, 95, 99]).collect()}
    assert set(got) == {0, 1, 2, 3}
    for g in range(4):
        values = sorted(v for k, v in rows if k == g)
        n = len(values)
        want = [values[math.ceil(q * n / 100) - 1] for q in (50, 95, 99)]
        assert (got[g].n, got[g].p50, got[g].p95, got[g].p99, got[g].max) == (n, *want, values[-1])
