"""Which requests of an endless log have been delivered, in one bit each.

Issue numbers of a run are dense, so the delivered ones are kept as bitmaps of
32,768 numbers in a stored table.  A batch reads and rewrites only the bitmaps
that its own requests fall in.  Copies are recognised at any age, and the stream
itself holds no state that grows with the log.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.operators.requests import REQUEST_KEY
from benchscope.session import materialise
from benchscope.streaming import common

BITMAP_KEYS = ["host", "run_id", "bucket"]
BITMAPS = "host string, run_id bigint, bucket bigint, deliveries bigint, requests bigint, bits binary"
HOST_ROWS = "host string, deliveries bigint, requests bigint, repeats bigint, repeat_pct double, resent_runs bigint"


def delivered(log: DataFrame) -> DataFrame:
    """Bitmaps of the requests in ``log``.  Requests without a number share an empty bitmap and count as one."""
    number = F.col("seq")
    return with_requests(log.select("host", "run_id", F.bitmap_bucket_number(number).alias("bucket"), F.bitmap_bit_position(number).alias("bit"))
                         .groupBy(*BITMAP_KEYS).agg(F.count(F.lit(1)).alias("deliveries"), F.bitmap_construct_agg("bit").alias("bits")))


def with_requests(bitmaps: DataFrame) -> DataFrame:
    requests = F.when(F.col("bucket").isNull(), F.lit(1).cast("bigint")).otherwise(F.bitmap_count("bits"))
    return bitmaps.select(*BITMAP_KEYS, "deliveries", requests.alias("requests"), "bits")


def merged(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """The bitmaps that ``arrived`` touches, with what was known of them."""
    keys = arrived.select(*(F.col(name).alias(f"_{name}") for name in BITMAP_KEYS))
    same = reduce(and_, (F.col(name).eqNullSafe(F.col(f"_{name}")) for name in BITMAP_KEYS))
    return with_requests(known.join(keys, same, "left_semi").unionByName(arrived).groupBy(*BITMAP_KEYS)
                         .agg(F.sum("deliveries").alias("deliveries"), F.bitmap_or_agg("bits").alias("bits")))


def first_deliveries(batch: DataFrame, out_dir: str, batch_id: int,
                     labelled: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Requests of ``batch`` that no earlier batch held, once each; its bitmaps are stored under ``out_dir``.

    Every use of ``batch`` reads the arrived files anew and in full: once for
    the bitmaps, once for the requests.  The requests are stored with the
    columns that ``labelled`` adds, so readers can filter on them in the scan.
    """
    known = bitmaps_so_far(batch.sparkSession, out_dir, batch_id)
    arrived = materialise(delivered(batch))
    common.changelog_writer(_bitmap_folder(out_dir), BITMAP_KEYS)(merged(known, arrived), batch_id)
    bit = F.bitmap_bit_position("seq")
    stored = known.select(*(F.col(name).alias(f"_{name}") for name in BITMAP_KEYS), "bits")
    same = (F.col("host").eqNullSafe(F.col("_host")) & F.col("run_id").eqNullSafe(F.col("_run_id"))
            & F.bitmap_bucket_number("seq").eqNullSafe(F.col("_bucket")))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    seen_before = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    first = (batch.dropDuplicates(REQUEST_KEY).join(stored, same, "left")
             .where(F.col("bits").isNull() | ~seen_before).select(*batch.columns))
    return materialise(labelled(first) if labelled else first)


def host_rows(bitmaps: DataFrame) -> DataFrame:
    """Deliveries, distinct requests and repeats per host, and the runs with repeats."""
    per_run = bitmaps.groupBy("host", "run_id").agg(F.sum("deliveries").alias("deliveries"), F.sum("requests").alias("requests"))
    repeats = F.col("deliveries") - F.col("requests")
    return (per_run.groupBy("host").agg(F.sum("deliveries").alias("deliveries"), F.sum("requests").alias("requests"),
                                        F.count_if(repeats > 0).alias("resent_runs"))
            .select("host", "deliveries", "requests", repeats.alias("repeats"),
                    (F.lit(100.0) * repeats / F.col("deliveries")).alias("repeat_pct"), "resent_runs"))


def _bitmap_folder(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/bitmaps"


def bitmaps_so_far(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    schema = spark.createDataFrame([], BITMAPS).schema
    return common.read_changelog(spark, _bitmap_folder(out_dir), BITMAP_KEYS, schema, before)


def live_redeliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Host rows as published by the complete batches so far."""
    schema = spark.createDataFrame([], HOST_ROWS).schema
    return common.read_changelog(spark, f"{out_dir.rstrip('/')}/hosts", ["host"], schema)


def advance_redeliveries(out_dir: str):
    """``foreachBatch`` function that stores the bitmaps of a batch and publishes the rows of its hosts."""
    write_bitmaps = common.changelog_writer(_bitmap_folder(out_dir), BITMAP_KEYS)
    write_hosts = common.changelog_writer(f"{out_dir.rstrip('/')}/hosts", ["host"])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = materialise(delivered(batch))
        write_bitmaps(merged(bitmaps_so_far(spark, out_dir, batch_id), arrived), batch_id)
        hosts = arrived.select(F.col("host").alias("_host")).distinct()
        current = bitmaps_so_far(spark, out_dir, batch_id + 1).drop("bits")
        write_hosts(host_rows(current.join(hosts, F.col("host").eqNullSafe(F.col("_host")), "left_semi")), batch_id)

    return write
