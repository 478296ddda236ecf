"""Structured Streaming jobs over arriving request-log and host-sample files.

Every job:

* reads Parquet files as they arrive, with the declared schema;
* drops repeated deliveries, so copies days apart still count once: run
  metrics, model points and the clean log by stored bitmaps of the delivered
  requests (``deliveries``), the others with streaming ``dropDuplicates``, whose
  state remembers every key;
* keeps its progress in a checkpoint, so a stopped job restarts where it
  left off without losing or double counting rows;
* writes through an idempotent sink (see ``common``) and returns the final
  result as a batch DataFrame read back from that sink.

Run metrics, model points and the orders table are brought up to date with
every batch: readers of the sink see complete rows between two batches.

State sizes: ``dropDuplicates`` keeps one key per distinct record; aggregations
keep one small row per group (run, minute, order id ...), never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.functions.rounding import r2
from benchscope.functions.text import error_class
from benchscope.functions.time import utc_date, utc_trunc
from benchscope.operators import queueing, requests, samples
from benchscope.operators.updates import ORDER_COLUMNS, last_writes, merge_winners
from benchscope.schemas import BENCH_ORDERS, HOST_SAMPLES, REQUEST_LOG
from benchscope.session import materialise
from benchscope.sources import tables
from benchscope.streaming import common, deliveries, live_runs


def _log_stream(spark: SparkSession, base_dir: str, source: str | None,
                files_per_trigger: int) -> DataFrame:
    if source:
        return common.read_files_stream(spark, source, REQUEST_LOG, None, files_per_trigger)
    return common.table_stream(spark, base_dir, "request_log", REQUEST_LOG, files_per_trigger)


def _sample_stream(spark: SparkSession, base_dir: str, source: str | None,
                   files_per_trigger: int) -> DataFrame:
    if source:
        return common.read_files_stream(spark, source, HOST_SAMPLES, None, files_per_trigger)
    return common.table_stream(spark, base_dir, "host_samples", HOST_SAMPLES, files_per_trigger)


def _changelog_job(stream: DataFrame, name: str, keys: list[str], checkpoint: str | None,
                   out_dir: str | None, output_mode: str = "update") -> DataFrame:
    spark = stream.sparkSession
    ckpt, out = common.job_dirs(spark, name, checkpoint, out_dir)
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(common.changelog_writer(out, keys, stream.schema))
    common.run_until_idle(writer, ckpt)
    return common.read_changelog(spark, out, keys, stream.schema)


def latest_run_states(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    schema = spark.createDataFrame([], live_runs.STATE).schema
    return common.read_changelog(spark, f"{out.rstrip('/')}/runs", ["run_id"], schema, before)


def live_run_metrics(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Metrics of every run from the requests in the complete batches so far."""
    return live_runs.run_metrics(latest_run_states(spark, out_dir), tables.runs(spark, base_dir)).drop("session_id")


def _advance_runs(out: str):
    """``foreachBatch`` function that brings the states of the runs in a batch up to date."""
    write_states = common.changelog_writer(f"{out.rstrip('/')}/runs", ["run_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = deliveries.first_deliveries(batch, out, batch_id).drop("host")
        write_states(live_runs.advanced(latest_run_states(batch.sparkSession, out, batch_id), arrived), batch_id)

    return write


def stream_request_metrics(spark: SparkSession, base_dir: str, source: str | None = None,
                           checkpoint: str | None = None, out_dir: str | None = None,
                           files_per_trigger: int = common.DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Per-run latency, throughput and availability, current after each batch of arriving log files.

    ``live_run_metrics`` reads them from ``out_dir`` while the stream goes on.
    """
    log = live_runs.outcomes(_log_stream(spark, base_dir, source, files_per_trigger))
    ckpt, out = common.job_dirs(spark, "request_metrics", checkpoint, out_dir)
    common.run_until_idle(log.writeStream.foreachBatch(_advance_runs(out)), ckpt)
    return live_run_metrics(spark, base_dir, out)


MODEL_KEYS = ["session_id", "engine"]
MODEL_POINTS = ("session_id bigint, engine string, points array<struct<run_id: bigint, connections: int, rho: double, "
                "measured_latency_ms: double, model_latency_ms: double, residual_ms: double, note: string>>")


def live_model_points(spark: SparkSession, out_dir: str) -> DataFrame:
    """The M/M/1 comparison of all sessions from the requests in the complete batches so far."""
    schema = spark.createDataFrame([], MODEL_POINTS).schema
    latest = common.read_changelog(spark, f"{out_dir.rstrip('/')}/points", MODEL_KEYS, schema)
    point = [f"point.{name}" for name in ("rho", "measured_latency_ms", "model_latency_ms", "residual_ms", "note")]
    return (latest.select(*MODEL_KEYS, F.explode("points").alias("point"))
            .select("session_id", "point.run_id", "engine", "point.connections", *point))


def stream_session_model_points(spark: SparkSession, base_dir: str, source: str | None = None,
                                checkpoint: str | None = None, out_dir: str | None = None,
                                files_per_trigger: int = common.DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """M/M/1 comparison per session and engine, refreshed for the sessions whose runs a batch changes.

    One run can set the service rate of its engine, so all points of a session
    and engine are replaced together.  ``live_model_points`` reads them while
    the stream goes on.
    """
    log = live_runs.outcomes(_log_stream(spark, base_dir, source, files_per_trigger))
    ckpt, out = common.job_dirs(spark, "session_model_points", checkpoint, out_dir)
    advance, runs = _advance_runs(out), tables.runs(spark, base_dir)
    write_points = common.changelog_writer(f"{out.rstrip('/')}/points", MODEL_KEYS)

    def write(batch: DataFrame, batch_id: int) -> None:
        advance(batch, batch_id)
        session = batch.sparkSession
        states = latest_run_states(session, out, batch_id + 1)
        changed = common.read_batch(session, f"{out.rstrip('/')}/runs", batch_id).select("run_id")
        touched = runs.join(changed, "run_id", "left_semi").select(*MODEL_KEYS).distinct()
        members = runs.join(touched, MODEL_KEYS, "left_semi")
        per_run = materialise(live_runs.run_metrics(states.join(members, "run_id", "left_semi"), members))
        points = queueing.mm1_points(per_run, queueing.service_rates(per_run, MODEL_KEYS), MODEL_KEYS,
                                     [*MODEL_KEYS, "run_id", "connections"])
        point = F.struct("run_id", "connections", "rho", "measured_latency_ms", "model_latency_ms", "residual_ms", "note")
        # The runs of one session and engine are a handful.  Without usable ones the earlier points go.
        grouped = points.groupBy(*MODEL_KEYS).agg(F.collect_list(point).alias("points"))
        write_points(touched.join(grouped, MODEL_KEYS, "left"), batch_id)

    common.run_until_idle(log.writeStream.foreachBatch(write), ckpt)
    return live_model_points(spark, out)


def stream_throughput_per_minute(spark: SparkSession, base_dir: str, source: str | None = None,
                                 checkpoint: str | None = None, out_dir: str | None = None,
                                 files_per_trigger: int = common.DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Per-run, per-minute started requests, successes and mean latency, late rows included."""
    distinct = requests.with_outcome(requests.distinct_requests(_log_stream(spark, base_dir, source, files_per_trigger)))
    agg = (distinct.withColumn("minute_start", utc_trunc(F.col("started_at"), "minute"))
           .groupBy("run_id", "minute_start")
           .agg(F.count(F.lit(1)).alias("attempts"), F.count_if("success").alias("successes"),
                F.sum("latency_us").alias("latency_sum_us")))
    latest = _changelog_job(agg, "throughput_per_minute", ["run_id", "minute_start"],
                            checkpoint, out_dir)
    return latest.select("run_id", "minute_start", "attempts", "successes",
                         requests.avg_latency_ms().alias("avg_latency_ms"))


def stream_error_counts(spark: SparkSession, base_dir: str, source: str | None = None,
                        checkpoint: str | None = None, out_dir: str | None = None,
                           files_per_trigger: int = common.DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Live failure counts per engine and error class."""
    log = _log_stream(spark, base_dir, source, files_per_trigger)
    # Copies are equal, so only failures need to be remembered.
    failed = requests.distinct_requests(log.where(F.col("error").isNotNull() | F.col("ended_at").isNull()))
    engines = tables.runs(spark, base_dir).select("run_id", "engine")
    agg = (failed.join(engines, "run_id", "left")
           .withColumn("error_class", error_class(F.col("error")))
           .groupBy("engine", "error_class").agg(F.count(F.lit(1)).alias("failures")))
    return _changelog_job(agg, "error_counts", ["engine", "error_class"], checkpoint, out_dir)


def stream_host_utilization_per_minute(spark: SparkSession, base_dir: str,
                                       source: str | None = None, checkpoint: str | None = None,
                                       out_dir: str | None = None,
                                       files_per_trigger: int = common.DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Live per-host, per-minute CPU and client memory, out-of-order samples included."""
    distinct = samples.distinct_samples(_sample_stream(spark, base_dir, source, files_per_trigger))
    agg = (distinct.withColumn("minute_start", utc_trunc(F.col("ts"), "minute"))
           .groupBy("host", "minute_start")
           .agg(F.count(F.lit(1)).alias("samples"),
                F.sum((F.col("cpu_pct") * F.lit(10)).cast("bigint")).alias("cpu_tenths_sum"),
                F.count("cpu_pct").alias("cpu_values"),
                F.max("rss_bytes").alias("max_rss_bytes")))
    latest = _changelog_job(agg, "host_utilization_per_minute", ["host", "minute_start"],
                            checkpoint, out_dir)
    return latest.select("host", "minute_start", "samples",
                         r2(samples.mean_cpu_pct()).alias("avg_cpu_pct"), "max_rss_bytes")


def stream_resource_usage(spark: SparkSession, base_dir: str, source: str | None = None,
                          checkpoint: str | None = None, out_dir: str | None = None,
                           files_per_trigger: int = common.DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Mean CPU and client memory per run from arriving samples.

    Run spans are static (computed from the request log); each arriving
    sample is joined to the spans of its host through the same (host, time
    bucket) equi-join as the batch job.
    """
    attempts = requests.attempts_of(tables.request_log(spark, base_dir))
    spans = (requests.run_spans(attempts)
             .join(tables.runs(spark, base_dir).select("run_id", "host"), "run_id"))
    distinct = samples.distinct_samples(_sample_stream(spark, base_dir, source, files_per_trigger))
    agg = samples.tag_samples(distinct, spans).groupBy("run_id").agg(*samples.resource_aggregates())
    latest = _changelog_job(agg, "resource_usage", ["run_id"], checkpoint, out_dir)
    return latest.select("run_id", "samples",
                         F.coalesce(r2(samples.mean_cpu_pct()), F.lit(0.0)).alias("cpu_pct"),
                         F.coalesce(r2(samples.mean_ram_mb()), F.lit(0.0)).alias("ram_mb"))


def live_orders(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The orders table after the writes in the complete batches so far."""
    changed = common.read_changelog(spark, f"{out_dir.rstrip('/')}/orders", ["id"], BENCH_ORDERS)
    return tables.orders(spark, base_dir).join(changed, "id", "left_anti").unionByName(changed)


def stream_order_status_upserts(spark: SparkSession, base_dir: str, source: str | None = None,
                                checkpoint: str | None = None, out_dir: str | None = None,
                                files_per_trigger: int = common.DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Merge arriving committed writes into the orders table, batch by batch.

    Each batch writes the orders it changes under ``orders/``, which replace
    those of the stored table when read (``live_orders``), and the last commit
    to each order under ``commits/``.  A late write older than that commit does
    not replace it.  The last of equal commits is the same commit, so repeated
    deliveries need not be remembered.
    """
    log = _log_stream(spark, base_dir, source, files_per_trigger)
    writes = log.where((F.col("op") == "write") & F.col("error").isNull()
                       & F.col("ended_at").isNotNull() & F.col("order_id").isNotNull())
    ckpt, out = common.job_dirs(spark, "order_status_upserts", checkpoint, out_dir)
    commits, changed_orders = f"{out.rstrip('/')}/commits", f"{out.rstrip('/')}/orders"
    schema = last_writes(tables.request_log(spark, base_dir)).drop("writes").schema
    write_commits = common.changelog_writer(commits, ["order_id"], schema)
    write_orders = common.changelog_writer(changed_orders, ["id"], BENCH_ORDERS)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrived = materialise(last_writes(batch).drop("writes"))
        known = common.read_changelog(session, commits, ["order_id"], schema, before=batch_id)
        write_commits(merge_winners(known.join(arrived, "order_id", "left_semi"), arrived), batch_id)
        winners = common.read_batch(session, commits, batch_id, schema)
        orders = tables.orders(session, base_dir).drop("status")
        write_orders(orders.join(winners, orders["id"] == winners["order_id"])
                     .withColumnRenamed("new_status", "status").select(*ORDER_COLUMNS), batch_id)

    common.run_until_idle(writes.writeStream.foreachBatch(write), ckpt)
    return live_orders(spark, base_dir, out)


def stream_ingest_request_log(spark: SparkSession, base_dir: str, source: str | None = None,
                              checkpoint: str | None = None, out_dir: str | None = None,
                              files_per_trigger: int = common.DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Append arriving requests to the clean table once each; quarantine bad rows.

    Clean rows land under ``clean/`` partitioned by start date, rejected rows
    under ``quarantine/`` with their reason.
    """
    log = _log_stream(spark, base_dir, source, files_per_trigger)
    runs = tables.runs(spark, base_dir).select("run_id", "session_id", "engine", "connections",
                                               F.lit(True).alias("_known"))

    def labelled(rows: DataFrame) -> DataFrame:
        return rows.join(runs, "run_id", "left").withColumn(
            "reason", F.when(F.col("_known").isNull(), F.lit("unknown_run"))
            .when(F.col("ended_at") < F.col("started_at"), F.lit("negative_duration"))).drop("_known")

    ckpt, out = common.job_dirs(spark, "ingest_request_log", checkpoint, out_dir)
    clean_writer = common.batch_writer(f"{out}/clean", partition_by=["start_date"])
    quarantine_writer = common.batch_writer(f"{out}/quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = deliveries.first_deliveries(batch, out, batch_id, labelled)
        good = (requests.request_outcomes(rows.where(F.col("reason").isNull()))
                .withColumn("start_date", utc_date(F.col("started_at")))
                .drop("reason", "logged_at"))
        clean_writer(good, batch_id)
        quarantine_writer(rows.where(F.col("reason").isNotNull()), batch_id)

    common.run_until_idle(log.writeStream.foreachBatch(write), ckpt)
    clean_schema = (requests.request_outcomes(labelled(log).drop("reason", "logged_at"))
                    .withColumn("start_date", utc_date(F.col("started_at"))).schema)
    return common.read_appended(spark, f"{out}/clean", clean_schema).select(
        "run_id", "seq", "session_id", "host", "engine", "connections", "op", "order_id",
        "new_status", "started_at", "ended_at", "error", "latency_us", "success")


def stream_redelivery_report(spark: SparkSession, base_dir: str, source: str | None = None,
                             checkpoint: str | None = None, out_dir: str | None = None,
                             files_per_trigger: int = common.DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Repeated log deliveries per client host, to find clients that resend.

    The rows of a host are published with every batch that holds some of its
    requests; ``deliveries.live_redeliveries`` reads them from ``out_dir``.
    """
    log = _log_stream(spark, base_dir, source, files_per_trigger).select("host", "run_id", "seq")
    ckpt, out = common.job_dirs(spark, "redelivery_report", checkpoint, out_dir)
    common.run_until_idle(log.writeStream.foreachBatch(deliveries.advance_redeliveries(out)), ckpt)
    return deliveries.live_redeliveries(spark, out)
