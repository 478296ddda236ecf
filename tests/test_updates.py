import datetime as dt

from benchscope.operators import updates
from benchscope.plans import updates as update_jobs
from benchscope.schemas import BENCH_ORDERS, REQUEST_LOG
from benchscope.sources import datasets
from tests.helpers import order_row, request_row, ts, write_tables


def _write(run_id, seq, at_s, order_id, status, logged_s=None, error=None):
    return request_row(run_id, seq, at_s, 5.0, error=error, op="write", order_id=order_id,
                       new_status=status, logged_s=logged_s)


ORDERS = [order_row(1, 1, "10.00", "PENDING"), order_row(2, 2, "20.00", None),
          order_row(3, 3, "30.00", " odd ")]
LOG = [
    _write(7, 5, 10.0, 1, "COMPLETED", logged_s=20.0),
    _write(8, 2, 12.0, 1, "CANCELLED", logged_s=5000.0),  # later commit, arrives late
    _write(8, 2, 12.0, 1, "CANCELLED", logged_s=5000.0),  # repeated delivery
    _write(7, 9, 30.0, 1, "PENDING", error="deadlock"),   # failed writes change nothing
    _write(7, 6, 11.0, 2, "PENDING", logged_s=9000.0),
    _write(9, 1, 11.0, 2, "COMPLETED", logged_s=20.0),    # same commit time, larger run wins
    _write(7, 7, 13.0, 42, "COMPLETED"),                  # unknown id adds no row
]


def test_last_commit_wins_and_is_idempotent(spark):
    orders = spark.createDataFrame(ORDERS, BENCH_ORDERS)
    writes = updates.committed_writes(spark.createDataFrame(LOG, REQUEST_LOG))
    once = updates.apply_updates(orders, writes)
    got = {r.id: r.status for r in once.collect()}
    assert got == {1: "CANCELLED", 2: "COMPLETED", 3: " odd "}
    twice = updates.apply_updates(once, writes)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_single_update(spark):
    orders = spark.createDataFrame(ORDERS, BENCH_ORDERS)
    got = {r.id: r.status for r in updates.update_status(orders, 2, "REFUNDED").collect()}
    assert got == {1: "PENDING", 2: "REFUNDED", 3: " odd "}
    unchanged = updates.update_status(orders, 99, "X").collect()
    assert sorted(map(tuple, unchanged)) == sorted(map(tuple, orders.collect()))


def test_merge_does_not_depend_on_batch_length(spark):
    folder = write_tables(spark, bench_orders=ORDERS, request_log=LOG)
    expected = sorted(map(tuple, update_jobs.apply_status_updates(spark, folder).collect()))
    for hours in (1, 2, 24):
        merged = update_jobs.merge_status_updates_incremental(spark, folder, batch_hours=hours)
        assert sorted(map(tuple, merged.collect())) == expected


def test_history_versions_and_changes(spark):
    folder = write_tables(spark, bench_orders=ORDERS, request_log=LOG)
    hist = sorted((r.order_id, r.version, r.new_status, r.valid_to is None)
                  for r in update_jobs.order_status_history(spark, folder).collect())
    assert hist == [(1, 1, "COMPLETED", False), (1, 2, "CANCELLED", True),
                    (2, 1, "PENDING", False), (2, 2, "COMPLETED", True)]
    changed = {r.id: (r.old_status, r.final_status, r.writes)
               for r in update_jobs.orders_changed_by_runs(spark, folder).collect()}
    assert changed == {1: ("PENDING", "CANCELLED", 2), 2: (None, "COMPLETED", 2)}
    hot = {r.order_id: (r.writes, r.successful, r.runs)
           for r in update_jobs.hot_key_contention(spark, folder).collect()}
    assert hot[1] == (3, 2, 2) and hot[42] == (1, 1, 1)


def test_order_hotness_counts_writes_and_runs_per_hour(spark):
    later = _write(7, 10, 3700.0, 1, "PENDING")
    folder = write_tables(spark, request_log=[*LOG, later])
    got = {(r.order_id, r.hour_start): (r.writes, r.runs)
           for r in update_jobs.order_hotness_over_time(spark, folder).collect()}
    first, second = ts(0), ts(3600)
    assert got == {(1, first): (2, 2), (2, first): (2, 2), (42, first): (1, 1), (1, second): (1, 1)}


def test_later_batches_are_merged_into_the_stored_table(spark, tmp_out):
    orders = spark.createDataFrame(ORDERS, BENCH_ORDERS)
    hour = int(ts(0).replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
    early, late = [row for row in LOG if row[9] < ts(3600)], [row for row in LOG if row[9] >= ts(3600)]
    merge = lambda rows: update_jobs.merge_status_updates_incremental(
        spark, write_tables(spark, bench_orders=ORDERS, request_log=rows), out_dir=tmp_out)
    state = lambda table: {row.id: row.status for row in table.collect()}
    assert state(merge(early)) == {1: "COMPLETED", 2: "COMPLETED", 3: " odd "}
    # Rows of merged batches are not read again: without them the later ones still find the right winners.
    assert state(merge(late)) == {1: "CANCELLED", 2: "COMPLETED", 3: " odd "}
    target = f"{tmp_out}/changes_1h"
    written = datasets.versions(spark, target, "merges")
    assert state(merge(LOG)) == {1: "CANCELLED", 2: "COMPLETED", 3: " odd "}
    assert datasets.versions(spark, target, "merges") == written
    versions = [state(update_jobs.orders_as_of_batch(orders, target, hour + after)) for after in (-1, 0, 1, 2)]
    assert [(one[1], one[2]) for one in versions] == [
        ("PENDING", None), ("COMPLETED", "COMPLETED"), ("CANCELLED", "COMPLETED"), ("CANCELLED", "COMPLETED")]
