from decimal import Decimal

from benchscope.operators import relational
from benchscope.schemas import BENCH_ORDERS, BENCH_USERS
from benchscope.plans import workload
from tests.helpers import order_row, write_tables


def test_age_filter_is_strict_and_drops_null(spark):
    users = spark.createDataFrame([(1, "a", 30), (2, "b", 31), (3, "c", None)], BENCH_USERS)
    assert [r.id for r in relational.users_older_than(users).collect()] == [2]


def test_join_drops_orphans_and_keeps_duplicates(spark):
    users = spark.createDataFrame([(1, "a", 40), (2, "nobody-orders", 50)], BENCH_USERS)
    orders = spark.createDataFrame([
        order_row(10, 1, "5.00", "PENDING"), order_row(11, 1, "5.00", "PENDING"),
        order_row(12, 99, "7.00", "COMPLETED"), order_row(13, None, "8.00", "COMPLETED")],
        BENCH_ORDERS)
    rows = relational.order_details(relational.read_query_rows(users, orders)).collect()
    assert sorted(tuple(r) for r in rows) == [("a", Decimal("5.00"), "PENDING")] * 2
    orphans = relational.orphan_orders(orders, users).collect()
    assert sorted(r.id for r in orphans) == [12, 13]


def test_limit_takes_at_most_fifty(spark):
    for n, want in [(49, 49), (50, 50), (51, 50)]:
        users = [(i, f"User_{i - 1}", 40) for i in range(1, n + 1)]
        orders = [order_row(i, i, "1.00", "PENDING") for i in range(1, n + 1)]
        folder = write_tables(spark, bench_users=users, bench_orders=orders)
        assert workload.benchmark_read_query(spark, folder).count() == want


def test_top_users_and_status_distribution(spark):
    orders = [order_row(i, 1, "1.00", " pending") for i in range(1, 5)]
    orders += [order_row(10 + i, 2, None, "PENDING") for i in range(3)]
    orders += [order_row(20, 3, "2.50", None), order_row(21, None, "1.00", "REFUNDED")]
    folder = write_tables(spark, bench_users=[(1, "a", 40), (3, "c", 20)], bench_orders=orders)
    top = workload.top_users_by_orders(spark, folder).orderBy("rank").collect()
    assert [(r.rank, r.user_id, r.orders, r.known_user) for r in top] == [
        (1, 1, 4, True), (2, 2, 3, False), (3, 3, 1, True)]
    assert top[1].total_amount is None
    dist = {r.status_key: (r.orders, r.total_amount)
            for r in workload.order_status_distribution(spark, folder).collect()}
    assert dist["PENDING"] == (7, Decimal("4.00"))
    assert dist[None] == (1, Decimal("2.50"))
    assert dist["REFUNDED"] == (1, Decimal("1.00"))
