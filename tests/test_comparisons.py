"""Model assumption, engine comparison and size scaling against plain Python."""

import math
import random
import statistics
from collections import defaultdict

import pytest

from benchscope.plans import analysis, model
from tests.helpers import request_row, run_row, write_tables


def plain_assumption_check(log):
    """Row per run with at least two successes, straight from the definitions."""
    runs = defaultdict(dict)
    for row in log:
        runs[row[0]][row[1]] = row
    found = {}
    for run_id, by_seq in runs.items():
        attempts = [by_seq[seq] for seq in sorted(by_seq)[3:]]
        micros = lambda delta: round(delta.total_seconds() * 1e6)
        latency = sorted(micros(r[7] - r[6]) for r in attempts if r[8] is None and r[7] is not None)
        if len(latency) < 2 or sum(latency) <= 0:
            continue
        mean = statistics.fmean(latency)
        distance = 0.0
        for value in set(latency):
            model_share = 1 - math.exp(-value / mean)
            for share in (sum(x <= value for x in latency), sum(x < value for x in latency)):
                distance = max(distance, abs(share / len(latency) - model_share))
        starts = sorted(r[6] for r in attempts)
        gaps = [micros(b - a) for a, b in zip(starts, starts[1:])]
        gap_cv = statistics.stdev(gaps) / statistics.fmean(gaps) if len(gaps) >= 2 and sum(gaps) else None
        found[run_id] = (len(latency), mean / 1000, statistics.stdev(latency) / mean, distance, gap_cv)
    return found


def test_assumption_check_with_one_run_holding_half_the_log(spark):
    rng = random.Random(5)
    log = [request_row(1, seq, seq * 0.5 + rng.choice([0, 0.25]), rng.expovariate(1 / 300), error="x" if rng.random() < 0.1 else None)
           for seq in range(600)]
    for run_id in range(2, 12):
        log += [request_row(run_id, seq, run_id + seq // 2, float(rng.randint(1, 4)), ended=rng.random() > 0.1) for seq in range(60)]
    log += [request_row(20, seq, 5.0, 7.0) for seq in range(9)]  # all at once: no gaps, equal latencies
    log += [request_row(21, seq, seq, 0.0) for seq in range(9)] + [request_row(22, seq, seq, 3.0) for seq in range(4)]
    folder = write_tables(spark, request_log=log + log[:50])
    got = {r.run_id: tuple(r)[1:] for r in model.mm1_assumption_check(spark, folder).collect()}
    expected = plain_assumption_check(log)
    assert sorted(got) == sorted(expected) == [*range(1, 12), 20]
    for run_id, row in expected.items():
        assert [value is None for value in got[run_id]] == [value is None for value in row]
        assert got[run_id][:4] == pytest.approx(row[:4], rel=1e-9, abs=1e-12)
        assert (got[run_id][4] or 0) == pytest.approx(row[4] or 0, rel=1e-9)


def _runs_with_latency(rows):
    """Tables in which each (session, engine, connections, latency, dataset rows) is a run of six equal requests."""
    runs, log = [], []
    for run_id, (session, engine, connections, latency, size) in enumerate(rows, 1):
        runs.append(run_row(run_id, session, engine, connections, dataset_rows=size))
        log += [request_row(run_id, seq, seq, latency or 1.0, error=None if latency else "down") for seq in range(6)]
    return {"bench_runs": runs, "request_log": log}


def test_engines_are_compared_in_pairs(spark):
    rows = [(1, "MySQL", 1, 10.0, 1), (1, "PostgreSQL", 1, 20.0, 1), (2, "MySQL", 1, 30.0, 1), (2, "PostgreSQL", 1, 75.0, 1),
            (3, "MySQL", 1, 5.0, 1), (3, "MySQL", 1, 7.0, 1), (3, "PostgreSQL", 1, 12.0, 1),
            (4, "MySQL", 1, None, 1), (4, "PostgreSQL", 1, 9.0, 1),  # all failed: no pair
            (1, "MySQL", 10, 8.0, 1), (1, "PostgreSQL", 10, 4.0, 1), (5, "MySQL", 100, 8.0, 1)]
    found = {r.connections: r for r in analysis.engine_head_to_head(spark, write_tables(spark, **_runs_with_latency(rows))).collect()}
    d = [math.log(10 / 20), math.log(30 / 75), math.log(6 / 12)]
    half = 1.96 * statistics.stdev(d) / math.sqrt(3)
    mean = statistics.fmean(d)
    assert sorted(found) == [1, 10]
    one, ten = found[1], found[10]
    assert (one.pairs, one.mysql_faster, one.postgresql_faster, one.verdict) == (3, 3, 0, "MySQL")
    assert (one.latency_ratio, one.ratio_low, one.ratio_high) == pytest.approx((math.exp(mean), math.exp(mean - half), math.exp(mean + half)))
    assert (ten.pairs, ten.postgresql_faster, ten.ratio_low, ten.ratio_high, ten.verdict) == (1, 1, None, None, "undecided")
    assert ten.latency_ratio == pytest.approx(2)


def test_latency_is_fitted_to_dataset_size(spark):
    sizes = [(1000, 10.0), (2000, 12.5), (2000, 11.0), (5000, 21.25)]
    rows = [(i, "MySQL", 1, latency, size) for i, (size, latency) in enumerate(sizes)]
    rows += [(9, "MySQL", 10, 3.0, 1000), (9, "MySQL", 10, 4.0, 1000), (9, "PostgreSQL", 1, 3.0, 1000), (9, "PostgreSQL", 1, 3.0, 2000)]
    found = {(r.engine, r.connections): r for r in analysis.dataset_size_scaling(spark, write_tables(spark, **_runs_with_latency(rows))).collect()}
    assert sorted(found) == [("MySQL", 1), ("PostgreSQL", 1)]
    x, y = [size / 1000 for size, _ in sizes], [latency for _, latency in sizes]
    slope, intercept = statistics.linear_regression(x, y)
    row, flat = found["MySQL", 1], found["PostgreSQL", 1]
    assert (row.runs, row.ms_per_1000_rows, row.intercept_ms) == (4, pytest.approx(slope), pytest.approx(intercept))
    assert row.r_squared == pytest.approx(statistics.correlation(x, y) ** 2)
    assert (flat.ms_per_1000_rows, flat.intercept_ms, flat.r_squared) == (0, pytest.approx(3), None)
