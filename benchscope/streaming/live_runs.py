"""Run metrics that are brought up to date with every batch of arriving requests.

A run's warm-up requests are its 3 lowest issue numbers, which are only known
for sure once every row has arrived.  So each run's state keeps the 3 lowest
requests seen so far apart from running sums over all others.  A request that
lower ones push out can never be a warm-up again and is added to the sums.
The state is of constant size, and after each batch it equals what a batch job
would compute from the requests so far, in whatever order they arrived.

Only runs with requests in the batch are read, merged and written.  The batch
itself is read twice: for the lowest requests of its runs, and for the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benchscope.operators import requests
from benchscope.session import materialise

SUMS = "attempts bigint, successes bigint, latency_sum_us bigint, first_start timestamp, last_end timestamp"
REQUEST = "seq bigint, success boolean, latency_us bigint, started_at timestamp, ended_at timestamp"
STATE = f"run_id bigint, {SUMS}, lowest array<struct<{REQUEST}>>"

_SUM_COLUMNS = [field.split()[0] for field in SUMS.split(", ")]
_REQUEST_COLUMNS = [field.split()[0] for field in REQUEST.split(", ")]


def outcomes(log: DataFrame) -> DataFrame:
    """What the state needs of each request, and its host; error texts are left behind."""
    return requests.with_outcome(log).select("host", "run_id", *_REQUEST_COLUMNS)


def lowest_requests(arrived: DataFrame) -> DataFrame:
    """The requests of each run that are its warm-up if no lower ones have arrived before."""
    rank = F.dense_rank().over(Window.partitionBy("run_id").orderBy("seq"))
    return arrived.withColumn("_rank", rank).where(F.col("_rank") <= requests.WARMUP_REQUESTS).drop("_rank")


def advanced(states: DataFrame, arrived: DataFrame) -> DataFrame:
    """New states of the runs in ``arrived``, distinct outcomes that are stored and not yet in ``states``."""
    candidates = materialise(lowest_requests(arrived))  # a few of every run in the batch
    before = states.join(candidates.select("run_id").distinct(), "run_id", "left_semi")
    earlier = before.select("run_id", F.inline("lowest"))
    candidates = candidates.unionByName(earlier)
    lowest = materialise(candidates.join(requests.warmup_keys(candidates), requests.REQUEST_KEY, "left_semi"))
    counted = (requests.drop_warmup(arrived.unionByName(earlier), keys=lowest.select(*requests.REQUEST_KEY))
               .groupBy("run_id").agg(*requests.outcome_aggregates()))
    sums = (before.select("run_id", *_SUM_COLUMNS).unionByName(counted).groupBy("run_id")
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS[:3]),
                 F.min("first_start").alias("first_start"), F.max("last_end").alias("last_end")))
    # At most 3 requests per run.
    return (lowest.groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct(*_REQUEST_COLUMNS))).alias("lowest"))
            .join(sums, "run_id", "left")
            .select("run_id", F.coalesce("attempts", F.lit(0)).alias("attempts"), F.coalesce("successes", F.lit(0)).alias("successes"),
                    *_SUM_COLUMNS[2:], "lowest"))


def run_metrics(states: DataFrame, runs: DataFrame) -> DataFrame:
    """Latency, throughput and availability of every run with attempts; unknown runs have no labels."""
    labels = runs.select("run_id", "engine", "connections", "session_id")
    return (states.where(F.col("attempts") > 0).join(labels, "run_id", "left")
            .select("run_id", "session_id", "engine", "connections", "attempts", "successes",
                    requests.avg_latency_ms().alias("avg_latency_ms"), requests.throughput_tps().alias("throughput_tps"),
                    requests.availability_pct().alias("availability_pct")))
