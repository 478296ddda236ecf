import pytest

from benchscope.operators import requests
from benchscope.plans import model
from tests.helpers import request_row, run_row, write_tables


def test_speedup_of_ten_connections_over_one(spark):
    # After three warm-up requests: 3 attempts in 3 s with one connection, 3 in 1.5 s with ten.
    log = [request_row(1, seq, seq, 1000.0) for seq in range(6)]
    log += [request_row(2, seq, seq / 2, 500.0) for seq in range(6)]
    log += [request_row(3, seq, seq, 1000.0) for seq in range(6)]  # an engine without ten connections
    log += [request_row(4, seq, seq, 10.0, error="refused") for seq in range(6)]  # all failed: left out
    runs = [run_row(1), run_row(2, connections=10), run_row(3, engine="PostgreSQL"),
            run_row(4, engine="PostgreSQL", connections=10)]
    row, = model.connection_scaling_efficiency(
        spark, write_tables(spark, request_log=log, bench_runs=runs)).collect()
    assert (row.session_id, row.engine, row.tps_1, row.tps_10, row.speedup) == (1, "MySQL", 1.0, 2.0, 2.0)
    assert row.efficiency == pytest.approx(0.2)
    assert row.speedup_vs_model == pytest.approx(1.1)


def test_a_large_log_gets_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(requests, "REQUESTS_PER_TASK", 10)
    log = spark.range(400).selectExpr("id % 2 as run_id", "id % 200 as seq")
    found = requests.distinct_requests(log)
    assert found.rdd.getNumPartitions() == 40
    assert found.count() == log.distinct().count()
