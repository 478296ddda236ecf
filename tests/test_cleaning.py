"""Cleaning keeps, repairs or quarantines every row, and changes nothing the second time."""

import os
import tempfile
from collections import Counter

from benchscope.plans import cleaning
from benchscope.schemas import BENCH_ORDERS
from benchscope.sources import datasets
from tests.helpers import order_row, write_tables

USERS = [(1, "User_0", 18), (2, " user_1 ", 70), (3, None, 30), (4, "User_3", None), (5, "User_4", 130), (6, "User_5", 17)]
ORDERS = [order_row(1, 1, "10.00", " pending\t\n"), order_row(2, 2, "500.00", "COMPLETED"), order_row(3, 3, "20.00", "PENDING"),
          order_row(4, None, "20.00", "PENDING"), order_row(5, 9, "20.00", "PENDING"), order_row(6, 1, "9.99", "PENDING"),
          order_row(7, 1, None, "PENDING"), order_row(8, 1, "20.00", None), order_row(9, 1, "20.00", "REFUNDED")]


def test_kept_and_rejected_rows_are_the_source(spark, tmp_out):
    folder = write_tables(spark, bench_users=USERS, bench_orders=ORDERS)
    clean = cleaning.clean_benchmark_tables(spark, folder, tmp_out, ("cleaned_users", "cleaned_orders"))
    kept = sorted(tuple(row) for row in clean.collect())
    assert [(row[0], row[3]) for row in kept] == [(1, "PENDING"), (2, "COMPLETED")]
    rejected = datasets.read_latest(spark, tmp_out, "rejected_orders").collect()
    assert {row.id: row.reason for row in rejected} == {
        3: "user_rejected", 4: "user_missing", 5: "user_unknown", 6: "amount_out_of_range", 7: "amount_missing",
        8: "status_missing", 9: "status_unknown"}
    assert Counter((r.id, r.user_id, r.amount, r.status) for r in rejected) == Counter(
        tuple(row) for row in spark.createDataFrame(ORDERS, BENCH_ORDERS).collect() if row.id > 2)
    users = {tuple(row) for row in spark.table("cleaned_users").collect()}
    assert users == {USERS[0], USERS[1]}
    assert {r.id: r.reason for r in datasets.read_latest(spark, tmp_out, "rejected_users").collect()} == {
        3: "name_missing", 4: "age_missing", 5: "age_out_of_range", 6: "age_out_of_range"}

    again = tempfile.mkdtemp(prefix="cleaned-")
    spark.table("cleaned_users").write.parquet(os.path.join(again, "bench_users.parquet"))
    clean.write.parquet(os.path.join(again, "bench_orders.parquet"))
    assert sorted(tuple(row) for row in cleaning.clean_benchmark_tables(spark, again, tmp_out).collect()) == kept
    assert datasets.read_latest(spark, tmp_out, "rejected_orders").isEmpty()
