"""Shards of nearly equal size for documents that must stay together (Karmarkar-Karp differencing).

Rows with equal texts form one indivisible group.  A partial partition is a
list of subset sizes, one per shard.  The two with the largest spread between
their subsets are combined over and over, the largest subset of one with the
smallest of the other, until one is left: its subsets are the shards.

Groups are dealt into buckets of bounded size that are differenced in parallel;
what each bucket leaves is again a partial partition, and those are differenced
in turn, level by level.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchscope.session import materialise

ROW_BYTES = 8
BUCKET_GROUPS = 20_000
FAN_IN = 1_000


def difference(subsets: list[list[int]], shards: int) -> list[list[int]]:
    """For each partial partition (up to ``shards`` subset sizes), the shard that takes each of its subsets."""
    parent: list[int] = []
    heap = []
    for sizes in subsets:
        parts = [(size, len(parent) + place) for place, size in enumerate(sizes)]
        parent += [-1] * len(sizes)
        parts = sorted([(0, -1)] * (shards - len(parts)) + parts, reverse=True)
        heap.append((parts[-1][0] - parts[0][0], len(heap), parts))
    heapq.heapify(heap)
    turn = len(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        parts = []
        for (size_a, a), (size_b, b) in zip(one, reversed(other)):
            node = max(a, b)
            if a >= 0 and b >= 0:
                node = len(parent)
                parent.append(-1)
                parent[a] = parent[b] = node
            parts.append((size_a + size_b, node))
        parts.sort(reverse=True)
        heapq.heappush(heap, (parts[-1][0] - parts[0][0], turn, parts))
        turn += 1
    shard = [0] * len(parent)
    for place, (_, node) in enumerate(heap[0][2] if heap else []):
        if node >= 0:
            shard[node] = place
    for node in range(len(parent) - 1, -1, -1):  # a parent always has a higher number
        if parent[node] >= 0:
            shard[node] = shard[parent[node]]
    found, at = [], 0
    for sizes in subsets:
        found.append(shard[at:at + len(sizes)])
        at += len(sizes)
    return found


def assign_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` to the stored table ``groups(group_id, bytes)``."""
    count = groups.count()
    buckets = max(1, -(-count // BUCKET_GROUPS))

    def start(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bytes", "group_id"], ascending=False)
        return rows.assign(part=[one[0] for one in difference([[size] for size in rows["bytes"].tolist()], shards)])

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bucket", "part"])
        by_bucket = [one["bytes"].tolist() for _, one in rows.groupby("bucket")]
        return rows.assign(next_part=np.concatenate(difference(by_bucket, shards)))[
            ["bucket", "part", "next_part"]]

    placed = materialise(
        groups.withColumn("bucket", F.pmod(F.xxhash64("group_id"), F.lit(buckets)))
        .groupBy("bucket").applyInPandas(start, "group_id binary, bytes bigint, bucket bigint, part bigint"))
    while buckets > 1:
        sums = placed.groupBy("bucket", "part").agg(F.sum("bytes").alias("bytes"))
        moves = sums.groupBy(F.floor(F.col("bucket") / FAN_IN).alias("above")).applyInPandas(
            combine, "bucket bigint, part bigint, next_part bigint")
        placed = materialise(placed.join(moves, ["bucket", "part"]).select(
            "group_id", "bytes", F.floor(F.col("bucket") / FAN_IN).alias("bucket"), F.col("next_part").alias("part")))
        buckets = -(-buckets // FAN_IN)
    return placed.select("group_id", F.col("part").cast("int").alias("shard"))


def balance_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Put every row of ``documents(doc_id, text)`` into one of ``shards`` shards of nearly equal bytes.

    A row counts the UTF-8 bytes of its text and 8 more; a null text counts as
    an empty one and stays with those.  ``slot`` numbers the rows of a shard
    from 0 without gaps; repeated rows get a slot each.  A group larger than
    its fair share fills a shard alone.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = materialise(documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("group_id")))
    groups = materialise(rows.groupBy("group_id").agg(F.sum("size").alias("bytes")))
    blocks = max(1, rows.count() // 50_000)
    placed = rows.join(assign_groups(groups, shards), "group_id").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    placed = placed.withColumn("place", F.row_number().over(inside))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return placed.join(offsets, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))


def balanced_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    placed = balance_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
