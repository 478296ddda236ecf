from benchscope.plans import latency, resources, runs
from tests.helpers import request_row, run_row, sample_row, write_tables


def _warmups(run_id, start=0.0):
    return [request_row(run_id, s, start + s * 0.001, 1.0) for s in range(3)]


def test_metrics_with_one_failure(spark):
    # successes of 10, 20 and 30 ms and one failure over 2 s
    log = _warmups(1) + [
        request_row(1, 3, 1.0, 10.0), request_row(1, 4, 1.5, 20.0),
        request_row(1, 5, 2.0, 30.0), request_row(1, 6, 2.5, 500.0, error="boom"),
        request_row(1, 6, 2.5, 500.0, error="boom"),  # repeated delivery
        request_row(1, 7, 2.97, None, ended=False, error="lost"),
    ]
    # attempts end at 3.0 s at the latest: last end is seq 6 at 3.0 s
    folder = write_tables(spark, bench_runs=[run_row(1)], request_log=log)
    row = runs.run_summary(spark, folder).collect()[0]
    assert row.avg_latency_ms == 20.0
    assert row.availability_pct == 60.0
    assert row.throughput_tps == 2.5  # 5 attempts over 2.0 s
    assert row.cpu_pct == 0.0 and row.ram_mb == 0.0  # no samples


def test_all_failures_and_warmup_only_runs(spark):
    log = _warmups(1) + [request_row(1, 3 + i, i * 0.5, 100.0, error="x") for i in range(4)]
    log += _warmups(2)  # a run of three requests has no attempts
    folder = write_tables(spark, bench_runs=[run_row(1), run_row(2)], request_log=log)
    rows = runs.run_summary(spark, folder).collect()
    assert [r.run_id for r in rows] == [1]
    r = rows[0]
    assert (r.avg_latency_ms, r.availability_pct) == (0.0, 0.0)
    assert r.throughput_tps == 2.5  # 4 attempts over 1.6 s


def test_resource_means_and_interval_join(spark):
    log = _warmups(1) + [request_row(1, 3, 10.0, 10.0), request_row(1, 4, 20.0, 10.0)]
    samples = [sample_row("h0", 9.0, 90.0, 1), sample_row("h0", 10.0, 10.0, 104857600),
               sample_row("h0", 15.0, 20.0, 209715200), sample_row("h0", 15.0, 20.0, 209715200),
               sample_row("h0", 20.01, None, None), sample_row("h1", 15.0, 99.0, 5)]
    folder = write_tables(spark, bench_runs=[run_row(1)], request_log=log, host_samples=samples)
    row = runs.run_summary(spark, folder).collect()[0]
    assert row.cpu_pct == 15.0
    assert row.ram_mb == 150.0
    tagged = resources.tag_samples_with_runs(spark, folder).collect()
    assert sorted(r.ts.second for r in tagged) == [10, 15, 20]


def test_percentiles_histogram_and_interval(spark):
    lat = [1.0, 2.0, 3.0, 4.0, 100.0]
    log = _warmups(1) + [request_row(1, 3 + i, i, v) for i, v in enumerate(lat)]
    folder = write_tables(spark, bench_runs=[run_row(1)], request_log=log)
    p = latency.latency_percentiles_exact(spark, folder).collect()[0]
    assert (p.successes, p.p50_ms, p.p95_ms, p.p99_ms, p.max_ms) == (5, 3.0, 100.0, 100.0, 100.0)
    hist = {r.bucket: (r.lower_us, r.upper_us, r.requests)
            for r in latency.latency_histogram(spark, folder).collect()}
    # 1000 us has 10 binary digits, 100000 us has 17
    assert hist[10] == (512, 1023, 1) and hist[17] == (65536, 131071, 1)
    assert sum(v[2] for v in hist.values()) == 5
    ci = latency.latency_confidence_interval(spark, folder).collect()[0]
    import statistics
    assert abs(ci.mean_ms - statistics.mean(lat)) < 1e-9
    assert abs(ci.sd_ms - statistics.stdev(lat)) < 1e-9
    assert abs(ci.half_width_ms - 1.96 * statistics.stdev(lat) / 5 ** 0.5) < 1e-9


def test_concurrency_half_open_intervals(spark):
    # [0, 1) and [1, 2) touch but do not overlap; [0.5, 1.5) overlaps both
    log = _warmups(1, start=-10) + [request_row(1, 3, 0.0, 1000.0), request_row(1, 4, 1.0, 1000.0)]
    folder = write_tables(spark, bench_runs=[run_row(1, connections=1)], request_log=log)
    row = latency.concurrency_profile(spark, folder).collect()[0]
    assert (row.max_in_flight, row.over_limit) == (1, False)
    log.append(request_row(1, 5, 0.5, 1000.0))
    folder = write_tables(spark, bench_runs=[run_row(1, connections=1)], request_log=log)
    row = latency.concurrency_profile(spark, folder).collect()[0]
    assert (row.max_in_flight, row.over_limit) == (2, True)


def test_stalls_cross_block_boundaries(spark):
    # completions minutes apart fall in different time blocks
    ends = [0.0, 0.5, 70.0, 70.2, 200.0]
    log = _warmups(1, start=-10) + [request_row(1, 3 + i, e, None) for i, e in enumerate(ends)]
    folder = write_tables(spark, bench_runs=[run_row(1)], request_log=log)
    gaps = sorted(r.gap_ms for r in latency.request_stalls(spark, folder).collect())
    assert gaps == [69500.0, 129800.0]


def test_time_buckets_are_utc_whatever_the_session_zone(spark):
    log = _warmups(1) + [request_row(1, 3, 3599.5, 1.0), request_row(1, 4, 3600.5, 1.0)]
    folder = write_tables(spark, bench_runs=[run_row(1)], request_log=log)
    before = sorted((r.hour_start, r.attempts) for r in runs.hourly_engine_metrics(spark, folder).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # a half-hour offset
    try:
        rows = runs.hourly_engine_metrics(spark, folder).collect()
        got = sorted((r.hour_start.isoformat(), r.attempts) for r in rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [a for _, a in before] == [1, 1]
    # collected timestamps are shown in the test process zone (UTC): whole UTC hours,
    # where a session-zone truncation would give 09:30 and 10:30
    assert got == [("2026-03-02T10:00:00", 1), ("2026-03-02T11:00:00", 1)]


def test_request_outcomes_give_zero_latency_on_any_failure(spark):
    from benchscope.operators import requests as ops
    from benchscope.schemas import REQUEST_LOG
    # the error texts below are made up for the test
    rows = [request_row(1, 0, 0.0, 12.5), request_row(1, 1, 1.0, 30.0, error="timeout"),
            request_row(1, 2, 2.0, None, ended=False)]
    got = {r.seq: (r.success, r.latency_us)
           for r in ops.request_outcomes(spark.createDataFrame(rows, REQUEST_LOG)).collect()}
    assert got == {0: (True, 12500), 1: (False, 0), 2: (False, 0)}


def test_modelled_engines_are_those_with_a_curve(spark):
    from benchscope.operators import queueing
    from benchscope.plans import reports
    rates = spark.createDataFrame([("A", 100.0), ("B", 0.0), ("C", 5.0)], "engine string, mu double")
    curve = queueing.mm1_curve(rates, ["engine"])
    assert sorted(r.engine for r in reports.modelled_engines(curve).collect()) == ["A", "C"]
