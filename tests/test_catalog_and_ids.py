import os
import tempfile

import pytest
from pyspark.sql import functions as F

from benchscope.operators import sequences
from benchscope.plans import reports
from benchscope.schemas import BENCH_USERS
from benchscope.sources import catalog, datasets


def test_reset_table_is_empty_typed_and_enforces_lengths(spark):
    location = os.path.join(tempfile.mkdtemp(prefix="catalog-"), "users")
    table = catalog.reset_table(spark, "bench_users_reset_check", BENCH_USERS, location,
                                varchar={"name": 5})
    assert table.count() == 0
    catalog.append_rows(spark.createDataFrame([(1, "User_", 40)], BENCH_USERS),
                        "bench_users_reset_check")
    assert spark.table("bench_users_reset_check").count() == 1
    with pytest.raises(Exception):
        catalog.append_rows(spark.createDataFrame([(2, "too long", 40)], BENCH_USERS),
                            "bench_users_reset_check")
    again = catalog.reset_table(spark, "bench_users_reset_check", BENCH_USERS,
                                location + "_v2", varchar={"name": 5})
    assert again.count() == 0


def test_consecutive_ids_start_at_one_without_gaps(spark):
    df = spark.createDataFrame([(k * 37,) for k in range(5000)], "k long").repartition(9)
    ids = sequences.consecutive_ids(df, ["k"], block_width=1000).orderBy("k").collect()
    assert [r.id for r in ids] == list(range(1, 5001))
    assert spark.createDataFrame([], "k long").transform(
        lambda d: sequences.consecutive_ids(d, ["k"])).count() == 0


def test_report_layouts_and_dataset_versions(spark):
    base = tempfile.mkdtemp(prefix="reports-")
    rows = spark.createDataFrame([("MySQL", 1, 2.0, 3.0, 4.0, 5.0, 6.0)],
                                 "engine string, connections int, avg_latency_ms double, "
                                 "throughput_tps double, cpu_pct double, ram_mb double, "
                                 "availability_pct double")
    assert reports.report_columns(rows, "cli").columns == reports.CLI_LAYOUT
    first = datasets.write_version(reports.report_columns(rows), base, "metrics")
    second = datasets.write_version(reports.report_columns(rows).withColumn(
        "cpu_pct", F.lit(9.0)), base, "metrics", fmt="parquet")
    names = [v.rsplit("/", 1)[-1] for v in datasets.versions(spark, base, "metrics")]
    assert names == sorted(p.rsplit("/", 1)[-1] for p in [first, second])
    assert datasets.read_latest(spark, base, "metrics").first().cpu_pct == 9.0
    assert spark.read.parquet(first).first().cpu_pct == 4.0  # earlier version kept readable
    with pytest.raises(FileNotFoundError):
        datasets.read_latest(spark, base, "missing")
