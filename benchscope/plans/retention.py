"""Retention: result sheets of finished sessions are kept, their raw log rows are not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchscope.operators import metrics
from benchscope.plans.runs import report_dir
from benchscope.schemas import REQUEST_LOG, RUN_REPORTS
from benchscope.session import materialise
from benchscope.sources import datasets, tables

SHEETS = "archived_sheets"
REMAINING_LOG = "remaining_log"


def archive_old_sessions(spark: SparkSession, base_dir: str, keep_days: int = 7, out_dir: str | None = None) -> DataFrame:
    """Export the result sheets of sessions without log rows in the last ``keep_days`` days, and keep the other rows.

    Time is measured from the latest row of the log.  A session goes as a whole,
    and only after its sheet is written; a row without arrival time keeps its
    session.  The remaining log, with repeated rows and those of unknown runs,
    is a new version of the ``remaining_log`` dataset.  The source is not
    changed.  Returns the sheets exported by this call; ``archived_sheets``
    reads those of all calls.
    """
    log, runs = tables.request_log(spark, base_dir), tables.runs(spark, base_dir)
    arrivals = materialise(log.groupBy("run_id").agg(
        F.max("logged_at").alias("last"), F.count_if(F.col("logged_at").isNull()).alias("unknown")))
    latest = arrivals.agg(F.unix_micros(F.max("last"))).first()[0]
    now = F.timestamp_micros(F.lit(latest).cast("bigint"))
    old = (F.max("last") < now - F.make_dt_interval(hours=F.lit(24 * int(keep_days)))) & (F.sum("unknown") == 0)
    finished = (runs.select("run_id", "session_id").join(arrivals, "run_id")
                .groupBy("session_id").agg(old.alias("old")).where("old").select("session_id"))
    archived = materialise(runs.join(finished, "session_id", "left_semi"))
    gone = archived.select("run_id").distinct()
    summary = metrics.run_summary(log.join(gone, "run_id", "left_semi"), tables.host_samples(spark, base_dir), archived)
    cli = F.col("layout").eqNullSafe("cli")
    sheets = (summary.join(archived.select("run_id", F.col("tool").alias("layout")).distinct(), "run_id")
              .withColumns({"report_id": F.col("session_id"), "connections_cli": F.when(cli, F.col("connections")),
                            "exported_at": now})
              .withColumns({"connections": F.when(~cli, F.col("connections")), "ram_mb": F.when(~cli, F.col("ram_mb"))})
              .select(*RUN_REPORTS.names))
    target = report_dir(spark, out_dir)
    exported = datasets.write_and_read(sheets, target, SHEETS, RUN_REPORTS)
    datasets.write_version(log.join(gone, "run_id", "left_anti").select(*REQUEST_LOG.names), target, REMAINING_LOG)
    return exported


def archived_sheets(spark: SparkSession, out_dir: str | None = None) -> DataFrame:
    """Sheets exported so far; of a session exported again after an interrupted call, the newest."""
    target = report_dir(spark, out_dir)
    found = datasets.versions(spark, target, SHEETS)
    if not found:
        return spark.createDataFrame([], RUN_REPORTS)
    rows = spark.read.option("basePath", f"{target.rstrip('/')}/{SHEETS}").parquet(*found)
    newest = F.max("v").over(Window.partitionBy("report_id"))  # a session has a handful of runs
    return rows.withColumn("_newest", newest).where(F.col("v") == F.col("_newest")).select(*RUN_REPORTS.names)
