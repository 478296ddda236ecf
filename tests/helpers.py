"""Small tables built by the tests, written as Parquet folders the jobs can read."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from benchscope.schemas import TABLES

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def ts(seconds: float) -> dt.datetime:
    """A timestamp ``seconds`` after a fixed start (UTC wall clock)."""
    return T0 + dt.timedelta(microseconds=round(seconds * 1_000_000))


def write_tables(spark, **rows) -> str:
    """Write each ``name=[tuples]`` as ``<dir>/<name>.parquet``; missing tables are empty."""
    folder = tempfile.mkdtemp(prefix="benchscope-tables-")
    for name, schema in TABLES.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def run_row(run_id, session_id=1, engine="MySQL", connections=1, workload="read_only",
            iterations=10, dataset_rows=1000, host="h0", tool="ui", created=0.0):
    return (run_id, session_id, engine, connections, workload, iterations, dataset_rows, host,
            tool, ts(created))


def request_row(run_id, seq, start_s, latency_ms=None, error=None, op="read", order_id=None,
                new_status=None, host="h0", logged_s=None, ended=True):
    """A log row; ``latency_ms`` None with ``ended`` True means a zero-length request."""
    start = ts(start_s)
    end = None
    if ended:
        end = ts(start_s + (latency_ms or 0) / 1000.0)
    logged = ts(logged_s if logged_s is not None else start_s + 1)
    return (run_id, seq, host, op, order_id, new_status, start, end, error, logged)


def sample_row(host, at_s, cpu, rss, probe="ui-sampler"):
    return (host, ts(at_s), None if cpu is None else Decimal(str(cpu)), rss, probe)


def order_row(order_id, user_id, amount, status):
    return (order_id, user_id, None if amount is None else Decimal(amount), status)
