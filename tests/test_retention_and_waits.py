"""Archived sessions, lock waits, settling means, uncertain statuses and the M/M/c model against plain Python."""

import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from benchscope.operators.queueing import multi_server_latency
from benchscope.plans import latency, model, retention, updates
from benchscope.schemas import REQUEST_LOG
from benchscope.sources import datasets
from tests.helpers import order_row, request_row, run_row, write_tables

DAY = 86_400


def test_old_sessions_are_archived_whole_and_only_once(spark, tmp_out):
    runs = [run_row(1, 1), run_row(2, 1, "PostgreSQL"), run_row(3, 2, tool="cli"), run_row(4, 3), run_row(5, 3, "PostgreSQL"), run_row(6, 4)]
    log = [request_row(run, seq, seq, 10.0 * run) for run in (1, 2, 3, 4) for seq in range(6)]
    log += [request_row(5, seq, 9 * DAY + seq, 5.0) for seq in range(6)]     # keeps run 4 of its session
    log += [request_row(77, seq, seq, 5.0) for seq in range(2)] * 2          # unknown run, delivered twice
    log += log[:1]
    sheets = retention.archive_old_sessions(spark, write_tables(spark, bench_runs=runs, request_log=log), out_dir=tmp_out)
    found = {(r.report_id, r.engine): (r.layout, r.connections, r.connections_cli, r.avg_latency_ms, r.ram_mb) for r in sheets.collect()}
    assert found == {(1, "MySQL"): ("ui", 1, None, 10.0, 0.0), (1, "PostgreSQL"): ("ui", 1, None, 20.0, 0.0), (2, "MySQL"): ("cli", None, 1, 30.0, None)}
    remaining = datasets.read_latest(spark, tmp_out, retention.REMAINING_LOG, REQUEST_LOG).collect()
    assert sorted(map(repr, map(tuple, remaining))) == sorted(repr(row) for row in log if row[0] in (4, 5, 77))
    rest = write_tables(spark, bench_runs=runs, request_log=[tuple(row) for row in remaining])
    assert retention.archive_old_sessions(spark, rest, out_dir=tmp_out).count() == 0
    assert retention.archived_sheets(spark, tmp_out).count() == 3
    assert retention.archive_old_sessions(spark, write_tables(spark), out_dir=os.path.join(tmp_out, "empty")).count() == 0


def test_lock_waits_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    log = []
    for run in (1, 2, 3):
        for seq in range(150):
            log.append(request_row(run, seq, round(rng.uniform(50, 70), 1), rng.choice([0.0, 100.0, 300.0 * run]), op=rng.choice(["write", "write", "read"]),
                                   order_id=rng.choice([1, 2, 3, None]), error="x" if rng.random() < 0.1 else None, ended=rng.random() > 0.05))
    runs = [run_row(1, connections=10), run_row(2, connections=10), run_row(3, engine="PostgreSQL", connections=10)]
    pooled = defaultdict(list)
    for run, engine in ((1, "MySQL"), (2, "MySQL"), (3, "PostgreSQL")):
        writes = [r for r in log if r[0] == run and r[1] >= 3 and r[3] == "write" and r[4] is not None and r[7] is not None]
        slow, alone = [], []
        for w in writes:
            waits = any(v is not w and v[4] == w[4] and v[6] <= w[6] < v[7] for v in writes)
            if w[8] is None:
                (slow if waits else alone).append((w[7] - w[6]).total_seconds() * 1000)
        pooled[engine] += [(took, sum(alone) / len(alone)) for took in slow]
    found = {r.engine: r for r in latency.lock_wait_cost(spark, write_tables(spark, bench_runs=runs, request_log=log + log[:9])).collect()}
    assert sorted(found) == sorted(pooled)
    for engine, pairs in pooled.items():
        observed, expected = (sum(values) / len(pairs) for values in zip(*pairs))
        assert found[engine].contended_writes == len(pairs) > 10
        assert (found[engine].observed_ms, found[engine].expected_ms, found[engine].slowdown) == pytest.approx((observed, expected, observed / expected))


def test_iterations_until_the_mean_settles(spark):
    warmup = [request_row(run, seq, seq, 900.0) for run in (1, 2, 3, 4) for seq in range(3)]
    # run 1: the third attempt fails, the fourth brings the mean to 105, exactly 5 % over the final 100 and thus near enough
    latencies = [120.0, 120.0, None, 75.0, 105.0, 80.0]
    log = warmup + [request_row(1, 3 + i, 10 + i, ms, error=None if ms else "down") for i, ms in enumerate(latencies)]
    log += [request_row(2, 3 + i, 10 + i, 7.0) for i in range(3)]            # settled at once
    log += [request_row(3, 3, 10, None, error="down"), request_row(3, 4, 11, 7.0), request_row(4, 3, 10, None, error="down")]
    found = {r.run_id: tuple(r)[1:4] for r in latency.iterations_to_stable_mean(spark, write_tables(spark, request_log=log)).collect()}
    assert found == {1: (6, 100.0, 4), 2: (3, 7.0, 1), 3: (2, 7.0, 2)}


def test_only_the_latest_commit_clears_a_write_in_doubt(spark):
    write = lambda run, seq, at, order, status, **more: request_row(run, seq, at, 100.0, op="write", order_id=order, new_status=status, **more)
    log = [write(1, 0, 10, 1, "PENDING"), write(1, 1, 5, 1, "CANCELLED", ended=False),                # replaced by the later commit
           write(1, 2, 20, 1, "CANCELLED", ended=False), write(1, 3, 21, 1, "CANCELLED", ended=False, error="lost"),
           write(1, 4, 22, 1, "PENDING", ended=False), write(1, 5, 20, 2, None, ended=False),          # the same status; a missing one
           write(1, 6, 20, 9, "PENDING", ended=False), write(2, 0, 1, 1, "PENDING", ended=False)]      # no such order; the other engine
    tables = write_tables(spark, bench_runs=[run_row(1), run_row(2, engine="PostgreSQL")], request_log=log + log,
                          bench_orders=[order_row(1, 1, "1.00", "COMPLETED"), order_row(2, 1, "1.00", "COMPLETED")])
    assert sorted(map(tuple, updates.in_doubt_order_statuses(spark, tables).collect()), key=repr) == [
        (1, "MySQL", 1, "CANCELLED", "PENDING", 2), (1, "MySQL", 2, None, "COMPLETED", 1), (1, "PostgreSQL", 1, "PENDING", "COMPLETED", 1)]


def test_latency_with_several_servers(spark):
    cases = [(tps, mu, c) for c in (1, 2, 10, 100) for mu in (0.5, 40.0) for tps in (0.0, 0.3 * c * mu, 0.99 * c * mu, c * mu)]
    rows = spark.createDataFrame(cases, "tps double, mu double, c int").select("*", multi_server_latency(F.col("tps"), F.col("mu"), F.col("c")).alias("ms"))
    for tps, mu, c, ms in rows.collect():
        if tps >= c * mu:
            assert ms is None
            continue
        a = tps / mu
        busy = a ** c / math.factorial(c) * c / (c - a)
        waiting = busy / (busy + sum(a ** k / math.factorial(k) for k in range(c)))
        assert ms == pytest.approx(1000 * (1 / mu + waiting / (c * mu - tps)), rel=1e-9)


def test_model_points_with_several_servers(spark):
    # one connection: 100 requests a second, 10 ms each; ten connections: 500 a second, 20 ms each
    log = [request_row(1, seq, seq * 0.01, 10.0) for seq in range(103)] + [request_row(2, seq, seq * 0.002, 20.0) for seq in range(503)]
    runs = [run_row(1), run_row(2, connections=10), run_row(3, engine="PostgreSQL", connections=10)]
    row, = model.multi_server_model_points(spark, write_tables(spark, bench_runs=runs, request_log=log)).collect()
    assert (row.run_id, row.measured_latency_ms, row.multi_server_closer) == (2, 20.0, True)
    assert 9 < row.multi_server_latency_ms < 10.5 < 30 < row.single_server_latency_ms
