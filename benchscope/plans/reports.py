"""Jobs over exported result sheets and the combined results table.

Sheets come in two layouts: the interactive one stores the connection count
in ``connections`` and the mean client memory in ``ram_mb``; the
command-line one stores the count in ``connections_cli`` and no memory.
Both are read with one explicit schema and unified here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.operators import queueing
from benchscope.plans import runs as run_jobs
from benchscope.sources import tables

REPORT_KEYS = ["report_id", "engine"]
ENGINES = ["MySQL", "PostgreSQL"]
CHART_METRICS = ["avg_latency_ms", "throughput_tps", "availability_pct"]


# The two sheet layouts: the interactive one has memory, the command-line one does not.
UI_LAYOUT = ["engine", "connections", "avg_latency_ms", "throughput_tps", "cpu_pct", "ram_mb",
             "availability_pct"]
CLI_LAYOUT = ["engine", "connections", "avg_latency_ms", "throughput_tps", "cpu_pct",
              "availability_pct"]
RESULT_COLUMNS = UI_LAYOUT


def report_columns(results: DataFrame, layout: str = "ui") -> DataFrame:
    """Results in a sheet layout (``ui``: 7 columns, ``cli``: 6), without the method tag."""
    if layout not in ("ui", "cli"):
        raise ValueError("layout must be 'ui' or 'cli'")
    return results.select(*(UI_LAYOUT if layout == "ui" else CLI_LAYOUT))


def modelled_engines(curve: DataFrame, keys: tuple[str, ...] = ("engine",)) -> DataFrame:
    """Distinct engines (or other ``keys``, such as session and engine) that have a model curve."""
    return curve.select(*keys).distinct()


def sheet_connections() -> Column:
    """The connection count of a sheet row in either layout."""
    return F.when(F.col("layout") == "cli", F.col("connections_cli")).otherwise(F.col("connections"))


def unify_reports(sheets: DataFrame) -> DataFrame:
    """One results schema for sheets of both layouts; every row kept, nothing re-rounded."""
    return sheets.select("report_id", "layout", "engine", sheet_connections().alias("connections"),
                         "avg_latency_ms", "throughput_tps", "cpu_pct", "ram_mb",
                         "availability_pct", "exported_at", F.lit("measured").alias("method"))


def load_run_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read exported sheets (a missing path fails the job) into one results schema."""
    return unify_reports(tables.run_reports(spark, base_dir))


def report_service_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """``mu`` per exported report and engine: 1.05 x the best reported throughput."""
    return queueing.service_rates(tables.run_reports(spark, base_dir), REPORT_KEYS)


def report_model_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifty-point M/M/1 curve per exported report and engine."""
    rates = queueing.service_rates(tables.run_reports(spark, base_dir), REPORT_KEYS)
    return queueing.mm1_curve(rates, REPORT_KEYS)


def report_model_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measured against predicted latency for each exported sheet row."""
    sheets = unify_reports(tables.run_reports(spark, base_dir))
    rates = queueing.service_rates(sheets, REPORT_KEYS)
    return queueing.mm1_points(sheets, rates, REPORT_KEYS, ["report_id", "engine", "connections"])


def _hundredths(c: Column) -> Column:
    """A 2-decimal metric as exact integer hundredths, so means do not depend on sum order."""
    return F.round(c * F.lit(100.0)).cast("bigint")


def compare_engines_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per metric and connection count, the mean for each engine (one column per engine)."""
    sheets = unify_reports(tables.run_reports(spark, base_dir))
    aggs = []
    for metric in CHART_METRICS:
        for engine in ENGINES:
            mine = F.col("engine") == F.lit(engine)
            aggs.append(F.sum(F.when(mine, _hundredths(F.col(metric)))).alias(f"{metric}|{engine}|s"))
            aggs.append(F.count(F.when(mine, F.col(metric))).alias(f"{metric}|{engine}|n"))
    wide = sheets.groupBy("connections").agg(*aggs)

    def mean(metric, engine):
        s, n = F.col(f"`{metric}|{engine}|s`"), F.col(f"`{metric}|{engine}|n`")
        return (F.try_divide(s, F.nullif(n, F.lit(0))) / F.lit(100.0))

    per_metric = [wide.select(F.lit(m).alias("metric"), "connections",
                              mean(m, "MySQL").alias("mysql"),
                              mean(m, "PostgreSQL").alias("postgresql"))
                  for m in CHART_METRICS]
    out = per_metric[0]
    for part in per_metric[1:]:
        out = out.unionByName(part)
    return out


def combine_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run metrics computed from the logs plus metrics imported from sheets, duplicates kept."""
    computed = run_jobs.run_summary(spark, base_dir).select(
        F.lit("run").alias("origin"), F.col("run_id").alias("source_id"), *RESULT_COLUMNS)
    imported = load_run_reports(spark, base_dir).select(
        F.lit("report").alias("origin"), F.col("report_id").alias("source_id"), *RESULT_COLUMNS)
    return computed.unionByName(imported, allowMissingColumns=True)
