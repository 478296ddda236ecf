"""Exact nearest vectors by inner product, in tiles of 8-bit products with error bounds.

Vectors are stored in blocks, and every block of queries meets every block of
candidates in one tile.  There, both are rounded to 8-bit numbers with one scale
per vector.  The product of the rounded vectors is off by at most |u| |e_v| + |e_u| |v'|, where v'
is a rounded vector and e_v what rounding lost.  A candidate whose upper bound
is below the k-th best lower bound cannot be among the nearest; the others are
recomputed in double precision.  Heaps keep the best of each tile and merge
those of the tiles a task has seen.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchscope.session import materialise

BLOCK_ROWS = 8192
QUERY_ROWS = 512
HELD_BLOCKS = 64

# Sums of products of 8-bit numbers are exact in single precision up to this many dimensions.
_SINGLE_DIMENSIONS = 2 ** 24 // 127 ** 2

BLOCK = "dim int, block bigint, ids binary, vectors binary"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows with an id and a finite vector other than zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)))


def blocks_of(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of equal dimension in blocks of about ``rows``; of equal ids, the smallest vector stays."""
    count = max(1, -(-vectors.count() // rows))

    def gather(table: pa.Table) -> pa.Table:
        held = {}
        for vec_id, vector in zip(table.column("vec_id").to_pylist(), table.column("embedding").to_pylist()):
            held[vec_id] = min(held.get(vec_id, vector), vector)
        ids = sorted(held)
        return pa.table({
            "dim": table.column("dim").slice(0, 1), "block": table.column("block").slice(0, 1),
            "ids": [np.array(ids, "<i8").tobytes()], "vectors": [np.array([held[i] for i in ids], "<f8").tobytes()]})

    return (vectors.withColumn("dim", F.size("embedding")).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
            .groupBy("dim", "block").applyInArrow(gather, BLOCK))


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit numbers, scales, and the lengths of the vectors, of their rounded copies and of the errors."""
    scales = np.abs(vectors).max(axis=1, keepdims=True) / 127
    scales[scales == 0] = np.finfo(float).tiny
    whole = np.rint(vectors / scales)
    length = lambda x: np.sqrt(np.square(x).sum(axis=1))
    return whole.astype(np.int8), scales[:, 0], length(vectors), length(whole * scales), length(vectors - whole * scales)


def best_in_tile(ids: np.ndarray, queries: np.ndarray, others: np.ndarray, vectors: np.ndarray,
                 k: int) -> Iterator[list[tuple[float, int]]]:
    """For each query, its ``k`` best candidates as sorted (negative product, id)."""
    exact = np.float32 if queries.shape[1] <= _SINGLE_DIMENSIONS else np.float64
    small_q, scale_q, length_q, _, error_q = rounded(queries)
    small_v, scale_v, _, length_v, error_v = rounded(vectors)
    small_v = small_v.astype(exact).T
    for first in range(0, len(ids), QUERY_ROWS):
        part = slice(first, first + QUERY_ROWS)
        about = (small_q[part].astype(exact) @ small_v) * scale_q[part, None] * scale_v
        most = (length_q[part, None] * error_v + error_q[part, None] * length_v) * (1 + 1e-9) + 1e-12 * np.abs(about)
        same = ids[part, None] == others
        lower = np.where(same, -np.inf, about - most)
        enough = np.partition(lower, -k, axis=1)[:, -k] if lower.shape[1] > k else np.full(len(lower), -np.inf)
        rows, columns = np.nonzero((about + most >= enough[:, None]) & ~same)
        products = np.einsum("ij,ij->i", queries[part][rows], vectors[columns])
        cuts = np.searchsorted(rows, np.arange(len(lower) + 1))
        found = list(zip((-products).tolist(), others[columns].tolist()))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield heapq.nsmallest(k, found[a:b])


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` nearest other vectors of every query row by inner product, best first.

    Equal products are ordered by id.  Rows with a null id, or a vector that is
    null, zero, or holds null or non-finite numbers take no part; vectors are
    compared within their dimension.  Of rows with equal ids one is used.
    """
    good = materialise(usable(vectors))
    candidates, queries = (materialise(blocks_of(x, BLOCK_ROWS)) for x in (good, good.where(is_query)))
    grid = [table.select("dim", F.col("block").alias(name)) for table, name in ((queries, "q"), (candidates, "c"))]
    tiles = grid[0].join(grid[1], "dim")  # one row per tile: a block holds thousands of vectors
    side = lambda table, name: table.select(
        "dim", F.col("block").alias(name), F.col("ids").alias(f"{name}_ids"), F.col("vectors").alias(f"{name}_vectors"))
    work = (tiles.join(side(queries, "q"), ["dim", "q"]).repartition("dim", "q", "c")
            .join(side(candidates, "c"), ["dim", "c"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, dict[int, list]] = {}
        for batch in batches:
            for tile in range(batch.num_rows):
                row = {name: batch.column(name)[tile] for name in batch.schema.names}
                ids, others = (np.frombuffer(row[n].as_buffer(), "<i8") for n in ("q_ids", "c_ids"))
                sides = [np.frombuffer(row[n].as_buffer(), "<f8").reshape(len(i), -1)
                         for n, i in (("q_vectors", ids), ("c_vectors", others))]
                best = held.setdefault((row["dim"].as_py(), row["q"].as_py()), {})
                for query, found in zip(ids.tolist(), best_in_tile(ids, sides[0], others, sides[1], k)):
                    best[query] = list(islice(heapq.merge(best.get(query, ()), found), k))
                if len(held) > HELD_BLOCKS:
                    yield from _result(held)
                    held = {}
        yield from _result(held)

    found = work.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _result(held: dict) -> Iterator[pa.RecordBatch]:
    for best in held.values():
        rows = [(query, vec_id, -score) for query, found in best.items() for score, vec_id in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["query_id", "vec_id", "score"])


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)
