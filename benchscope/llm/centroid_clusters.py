"""Centroid clustering of integer vectors, with zone maps along a Hilbert curve.

Vectors are sorted along a Hilbert curve and stored in blocks with the least
and greatest value of every component.  The distances from a centroid to the
nearest and the farthest corner of that box bound its distance to every vector
of the block.  A centroid whose nearest corner is farther than another's
farthest one cannot win there; only the others are compared with the vectors.
A block with one candidate is assigned as a whole, from its stored sums.

All arithmetic is on integers, so results do not depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.session import materialise

DIMENSIONS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10

BLOCK_ROWS = 256
CURVE_BITS = 2
# With components up to this, squared distances fit in 64-bit integers.
MOST = 1 << 27

BLOCKS = "ids binary, no_id binary, vectors binary, least binary, greatest binary, total binary"


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and the components as integers ``floor(scale * x)``, of vectors that can take part.

    Vectors that are null, of another length, or that hold a null, non-finite
    or huge (over 2^27 once scaled) component take no part.
    """
    whole = lambda x: F.floor(F.lit(float(scale)) * x)
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale <= MOST)
    return (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where((F.size("embedding") == dimensions) & F.forall("embedding", fits))
            .select("vec_id", F.transform("embedding", whole).alias("vector")))


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Position on the Hilbert curve of each row of ``cells`` (numbers below ``2 ** bits``), as sortable bytes.

    Coordinates are rotated and reflected into the curve's order from the
    highest bit down, then Gray-decoded and interleaved.
    """
    axes = cells.astype(np.uint32).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = np.uint32((1 << bit) - 1)
        for axis in axes:
            high = (axis >> np.uint32(bit) & np.uint32(1)).astype(bool)
            swap = np.where(high, 0, (axes[0] ^ axis) & low).astype(np.uint32)
            axes[0] ^= np.where(high, low, swap).astype(np.uint32)
            axis ^= swap
    for place in range(1, len(axes)):
        axes[place] ^= axes[place - 1]
    flips = np.zeros(axes.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> np.uint32(bit) & np.uint32(1), np.uint32((1 << bit) - 1), np.uint32(0))
    axes ^= flips
    planes = [(axes >> np.uint32(bit) & np.uint32(1)).T.astype(np.uint8) for bit in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes, axis=1), axis=1)]


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), dimensions)


def curve_blocks(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """The stored ``vectors`` along the curve, in blocks of up to ``BLOCK_ROWS`` with their boxes and sums."""
    # The curve's grid spans the usual range of all components: its middle half and as much on either side.
    parts = vectors.select(F.explode("vector").alias("x")).approxQuantile("x", [0.25, 0.75], 0.01) or [0, 0]
    low, width = 1.5 * parts[0] - 0.5 * parts[1], max(2 * (parts[1] - parts[0]), 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor((_matrix(batch.column("vector"), dimensions) - low) / width * (1 << CURVE_BITS))
            keys = hilbert_keys(cells.clip(0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), *batch.columns], names=["curve", "vec_id", "vector"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(first, BLOCK_ROWS)
                ids, values = rows.column("vec_id"), _matrix(rows.column("vector"), dimensions)
                arrays = (np.asarray(ids.fill_null(0)), np.asarray(ids.is_null()), values, values.min(axis=0),
                          values.max(axis=0), values.sum(axis=0))
                yield pa.RecordBatch.from_arrays([pa.array([one.tobytes()], pa.binary()) for one in arrays],
                                                 names=[field.split()[0] for field in BLOCKS.split(", ")])

    placed = materialise(vectors.mapInArrow(place, "curve binary, vec_id bigint, vector array<bigint>"))
    # The id spreads vectors that lie on one point of the curve.
    return (placed.repartitionByRange("curve", "vec_id").sortWithinPartitions("curve", "vec_id")
            .select("vec_id", "vector").mapInArrow(gather, BLOCKS))


def candidates(least: np.ndarray, greatest: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector of the box (``least``, ``greatest``)."""
    below, above = least - centroids, centroids - greatest
    nearest = np.square(np.maximum(np.maximum(below, above), 0)).sum(axis=1)
    farthest = np.square(np.maximum(np.abs(below), np.abs(above))).sum(axis=1)
    return np.flatnonzero(nearest <= farthest.min())


def _blocks(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[dict, np.ndarray]]:
    """Each block's arrays and the centroids to compare its vectors with."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: np.frombuffer(batch.column(name)[row].as_buffer(), bool if name == "no_id" else np.int64)
                     for name in batch.schema.names}
            yield block, candidates(block["least"], block["greatest"], centroids)


def _nearest(vectors: np.ndarray, centroids: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest of the numbered centroids for each vector, the smaller number on ties, and its squared distance."""
    distances = np.stack([np.square(vectors - centroids[number]).sum(axis=1) for number in numbers])
    best = distances.argmin(axis=0)
    return numbers[best], distances[best, np.arange(len(vectors))]


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floored mean of the vectors nearest to each."""
    count, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, sizes = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
        for block, numbers in _blocks(batches, centroids):
            if len(numbers) == 1:
                totals[numbers[0]] += block["total"]
                sizes[numbers[0]] += len(block["ids"])
                continue
            vectors = block["vectors"].reshape(-1, dimensions)
            cluster, _ = _nearest(vectors, centroids, numbers)
            for number in np.unique(cluster):
                totals[number] += vectors[cluster == number].sum(axis=0)
                sizes[number] += np.count_nonzero(cluster == number)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(count), dimensions)), pa.array(np.tile(np.arange(dimensions), count)),
             pa.array(totals.ravel()), pa.array(np.repeat(sizes, dimensions))], names=["cluster", "place", "total", "size"])

    found = (blocks.select("ids", "vectors", "least", "greatest", "total")
             .mapInArrow(sums, "cluster bigint, place bigint, total bigint, size bigint").groupBy("cluster", "place")
             .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("size").alias("size")).collect())
    after = centroids.copy()
    for row in found:  # one row per component of each centroid
        if row["size"]:
            after[row["cluster"], row["place"]] = int(row["total"]) // row["size"]
    return after


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3,
                    dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """Cluster and squared distance of every vector that can take part (see ``whole_vectors``).

    The first centroids are the ``clusters`` vectors with the smallest sha256
    of ``<seed>:<vec_id>``, all of them if there are fewer.  Each round assigns
    every vector to the nearest centroid, the smaller number on ties, and moves
    each centroid that has vectors to their floored mean.  Repeated rows each
    count; a vector without an id is clustered but is the last to be a first
    centroid.  ``inertia`` is the sum of the squared distances.
    """
    spark = vectors.sparkSession
    whole = materialise(whole_vectors(vectors, dimensions, scale))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    result = ("vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, "
              "centroid_sha256 string")
    if not starts:
        return spark.createDataFrame([], result)
    centroids = np.array([row["vector"] for row in starts], np.int64)
    blocks = materialise(curve_blocks(whole, dimensions))
    for _ in range(rounds):
        centroids = moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, numbers in _blocks(batches, centroids):
            cluster, distance = _nearest(block["vectors"].reshape(-1, dimensions), centroids, numbers)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["ids"], mask=block["no_id"]), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])

    placed = materialise(blocks.select("ids", "no_id", "vectors", "least", "greatest")
                         .mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"))
    inertia = {row["cluster"]: row["inertia"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = spark.createDataFrame(
        [(number, inertia.get(number, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, one)).encode()).hexdigest())
         for number, one in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select(*(field.split()[0] for field in result.split(", ")))


def clustered_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings of 64 components in 8 clusters after 10 rounds."""
    return cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
