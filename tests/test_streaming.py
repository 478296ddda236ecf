"""Streaming jobs over several arriving files, with a restart, equal their batch answers."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from benchscope.operators import metrics, requests
from benchscope.schemas import REQUEST_LOG
from benchscope.streaming import common, deliveries, jobs, live_runs, reference_sql
from tests.helpers import order_row, request_row, run_row, sample_row, ts, write_tables
from tests.oracle import assert_same_rows


def _log():
    rng = random.Random(3)
    rows = []
    for run in (1, 2, 3, 99):  # run 99 is not registered
        for seq in range(40):
            err = "Timeout " if rng.random() < 0.2 else None
            op = "write" if rng.random() < 0.3 else "read"
            rows.append(request_row(run, seq, run * 100 + seq * 0.7, rng.uniform(1, 900),
                                    error=err, op=op,
                                    order_id=rng.randint(1, 5) if op == "write" else None,
                                    new_status=rng.choice(["PENDING", "CANCELLED"])
                                    if op == "write" else None,
                                    host="h0" if run != 3 else "h1",
                                    logged_s=run * 100 + seq * 0.7 + rng.choice([1, 1, 1, 90000]),
                                    ended=rng.random() > 0.05))
    return rows


def _arrivals(rows, parts, rng):
    """Split rows into arrival files: late rows last, low seqs of run 1 late, some twice."""
    order = sorted(rows, key=lambda r: r[9])
    late = [r for r in order if r[0] == 1 and r[1] < 3]
    order = [r for r in order if not (r[0] == 1 and r[1] < 3)] + late
    order += rng.sample(order, 25)  # repeated deliveries in later files
    size = len(order) // parts + 1
    return [order[i:i + size] for i in range(0, len(order), size)]


def _write_files(spark, folder, batches, schema, start=0):
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{start + i:04d}"))


@pytest.fixture(scope="module")
def streamed(spark):
    # few state partitions: each stateful step opens one state store per partition per batch
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    rng = random.Random(8)
    log = _log()
    samples = [sample_row("h0" if i % 3 else "h1", 100 + i * 0.5, (i * 7) % 101, 10_000 + i,
                          probe="p1" if i % 2 else "p2") for i in range(600)]
    samples += samples[:40]
    orders = [order_row(i, i, "1.00", "PENDING") for i in range(1, 5)]
    runs = [run_row(1), run_row(2, engine="PostgreSQL"), run_row(3, host="h1", connections=10)]
    folder = write_tables(spark, bench_runs=runs, request_log=log, host_samples=samples,
                          bench_orders=orders)
    log_files = _arrivals(log, 6, rng)
    sample_files = [samples[i::5] for i in range(5)][::-1]
    yield folder, log_files, sample_files
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_interrupted_batch_is_written_anew_and_replays_are_skipped(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "out")
    write = common.batch_writer(out)
    # what a stopped process leaves: files of an attempt, but no mark of success
    left = os.path.join(out, f"{common.BATCH_COLUMN}=0", f"{common.ATTEMPT_COLUMN}=left")
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(left)
    write(spark.range(5), 0)
    write(spark.range(7), 0)
    write(spark.range(10, 12), 1)
    assert sorted(r.id for r in common.read_appended(spark, out).collect()) == [0, 1, 2, 3, 4, 10, 11]


def test_used_output_goes_on_with_its_own_checkpoint_only(spark):
    out = tempfile.mkdtemp(prefix="sink-")
    checkpoint, _ = common.job_dirs(spark, "any", None, out)
    assert checkpoint.startswith(out)
    common.batch_writer(f"{out}/clean")(spark.range(1), 0)
    with pytest.raises(ValueError):
        common.job_dirs(spark, "any", None, out)
    os.makedirs(checkpoint)
    assert common.job_dirs(spark, "any", None, out) == (checkpoint, out)


def test_run_rows_are_right_after_every_batch(spark, streamed, monkeypatch):
    monkeypatch.setattr(common, "SNAPSHOT_BATCHES", 2)
    folder, log_files, _ = streamed
    source, out = (tempfile.mkdtemp(prefix=f"live-{name}-") for name in ("src", "out"))
    _write_files(spark, source, log_files, REQUEST_LOG)
    columns = ["run_id", "attempts", "successes", "avg_latency_ms", "throughput_tps", "availability_pct"]
    seen = []
    live = jobs.live_run_metrics

    def check(batch_id):
        log = spark.createDataFrame([row for part in log_files[:batch_id + 1] for row in part], REQUEST_LOG)
        expected = metrics.request_metrics(requests.attempts_of(log), ["run_id"]).select(columns)
        assert sorted(map(tuple, live(spark, folder, out).select(columns).collect())) == sorted(map(tuple, expected.collect()))
        seen.append(batch_id)

    advance = jobs._advance_runs

    def advance_and_check(folder):
        write = advance(folder)
        return lambda batch, batch_id: (write(batch, batch_id), check(batch_id))

    monkeypatch.setattr(jobs, "_advance_runs", advance_and_check)
    jobs.stream_request_metrics(spark, folder, source=source, out_dir=out, files_per_trigger=1)
    assert seen == list(range(len(log_files)))


def test_repeated_deliveries_are_counted_at_any_age(spark, streamed, monkeypatch):
    monkeypatch.setattr(common, "SNAPSHOT_BATCHES", 2)
    _, log_files, _ = streamed
    odd = [request_row(5, None, 1.0), request_row(5, None, 1.0), request_row(5, 40_000, 1.0, host=None),
           request_row(5, 0, 1.0, host=None), request_row(5, 0, 1.0, host="H0")]
    parts = [*log_files[:3], odd, *log_files[3:], odd[:1]]
    folder = write_tables(spark, request_log=[row for part in parts for row in part])
    source, out = (tempfile.mkdtemp(prefix=f"copies-{name}-") for name in ("src", "out"))
    for first, last in ((0, 4), (4, len(parts))):  # the second call goes on where the first one stopped
        _write_files(spark, source, parts[first:last], REQUEST_LOG, start=first)
        report = jobs.stream_redelivery_report(spark, folder, source=source, out_dir=out, files_per_trigger=1)
    assert_same_rows(report, folder, reference_sql("stream_redelivery_report"))


def test_first_deliveries_are_told_from_copies(spark):
    out, rng, known = tempfile.mkdtemp(prefix="first-"), random.Random(6), set()
    for batch_id in range(3):
        keys = [(rng.choice(["a", None]), 1, rng.choice([None, *range(-9, 9), *range(32_760, 32_775), 10**12])) for _ in range(40)]
        keys = [(host, 1 if host else 2, seq) for host, _, seq in keys]
        batch = spark.createDataFrame(keys, "host string, run_id bigint, seq bigint")
        for _ in range(2):  # a replayed batch gives the same rows
            found = [tuple(row) for row in deliveries.first_deliveries(batch, out, batch_id).collect()]
            assert sorted(found, key=repr) == sorted(set(keys) - known, key=repr)
        known |= set(keys)


def test_a_log_without_any_good_row_leaves_an_empty_clean_table(spark, streamed):
    folder, _, _ = streamed
    source, out = (tempfile.mkdtemp(prefix=f"bad-{name}-") for name in ("src", "out"))
    _write_files(spark, source, [[request_row(77, 1, 5.0, 3.0)]], REQUEST_LOG)  # no such run
    assert jobs.stream_ingest_request_log(spark, folder, source=source, out_dir=out).count() == 0
    assert common.read_appended(spark, f"{out}/quarantine").count() == 1


def test_a_batch_is_read_once_for_its_bitmaps_and_once_for_its_requests(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(key):
        read.add(1)
        return key

    keys = [("a", 1, seq % 30) for seq in range(40)] + [("a", 1, None), ("b", None, 3)]
    batch = spark.createDataFrame(spark.sparkContext.parallelize(keys, 2).map(counted), "host string, run_id bigint, seq bigint")
    found = deliveries.first_deliveries(batch, tempfile.mkdtemp(prefix="read-"), 0, lambda rows: rows.withColumn("odd", F.when(F.col("seq").isNull(), "x")))
    assert sorted(map(tuple, found.drop("odd").collect()), key=repr) == sorted(set(keys), key=repr)
    assert read.value == 2 * len(keys)
    # the added column is stored, so files without such rows can be skipped
    odd = found.where(F.col("odd").isNotNull())
    assert "IsNotNull(odd)" in odd._jdf.queryExecution().executedPlan().toString()
    assert [tuple(row) for row in odd.collect()] == [("a", 1, None, "x")]


def test_rejected_requests_are_quarantined_once_with_their_reason(spark, streamed):
    folder, _, _ = streamed
    source, out = (tempfile.mkdtemp(prefix=f"rejected-{name}-") for name in ("src", "out"))
    good = [request_row(1, 1, 5.0), request_row(1, 2, 5.0, error=""), request_row(2, 1, 5.0, ended=False)]
    bad = [request_row(77, 1, 5.0), request_row(1, 3, 5.0, -3.0)]  # no such run; ended before it started
    _write_files(spark, source, [good + bad, good[:2] + bad[1:], [request_row(77, 2, 6.0), *good]], REQUEST_LOG)
    clean = jobs.stream_ingest_request_log(spark, folder, source=source, out_dir=out, files_per_trigger=1)
    assert sorted((r.run_id, r.seq, r.engine is not None, r.success) for r in clean.collect()) == [
        (1, 1, True, True), (1, 2, True, False), (2, 1, True, False)]
    rejected = common.read_appended(spark, f"{out}/quarantine").select("run_id", "seq", "reason").collect()
    assert sorted(map(tuple, rejected)) == [(1, 3, "negative_duration"), (77, 1, "unknown_run"), (77, 2, "unknown_run")]


def test_run_states_advance_with_two_reads_of_a_batch(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(request):
        read.add(1)
        return request

    def advanced(states, numbers):
        rows = [(run, seq, seq != 4, 1000, ts(seq or 0), ts((seq or 0) + 1)) for run, seq in numbers]
        batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), f"run_id bigint, {live_runs.REQUEST}")
        return spark.createDataFrame(live_runs.advanced(states, batch).collect(), live_runs.STATE)

    def summary(states):
        return sorted((r.run_id, r.attempts, r.successes, r.first_start, r.last_end, [q.seq for q in r.lowest]) for r in states.collect())

    # a request without a number takes the place of the lowest one, but counts as an attempt
    first = advanced(spark.createDataFrame([], live_runs.STATE), [(1, 5), (1, 4), (1, 8), (1, 6), (2, 1), (3, None), (3, 0), (3, 1), (3, 2), (None, 1)])
    assert read.value == 2 * 10
    assert summary(first) == [(1, 1, 1, ts(8), ts(9), [4, 5, 6]), (2, 0, 0, None, None, [1]), (3, 2, 2, ts(0), ts(3), [0, 1])]
    # lower numbers push 5 and 6 out of the warm-up; runs without new requests have no new state
    assert summary(advanced(first, [(1, 2), (1, 3), (1, 9)])) == [(1, 4, 4, ts(5), ts(10), [2, 3, 4])]
    assert summary(advanced(first, [])) == []
