"""Training sequences of fixed length: concatenate all documents, then cut.

Two passes give every id its place without sorting or moving texts.  The first
encodes each partition and counts its ids; prefix sums over the partition
totals say where each partition begins.  The second cuts every document at the
multiples of the sequence length, with Spark's own functions, so that no ids go
through Python again.  All sequences are full but the last one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchscope.llm.encoding import encoder, word_vocabulary
from benchscope.llm.words import slices
from benchscope.session import TEXTS_TO_PYTHON, materialise

SEQUENCE_TOKENS = 2048
ID = np.dtype("<u4")

ENCODED = "part int, before bigint, doc_id bigint, ids binary"


def encode_partitions(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of every document, numbered within its partition.

    ``before`` counts the ids of the documents that precede it there; ``ids``
    are little-endian unsigned 32-bit numbers.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, part, before = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, starts = model.encode(rows.column("text"), end_id)
                edges = pa.py_buffer((starts * ID.itemsize).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(rows.num_rows, part, np.int32)), pa.array(before + starts[:-1]), rows.column("doc_id"),
                    pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, edges, pa.py_buffer(ids.astype(ID))])],
                    names=["part", "before", "doc_id", "ids"])
                before += len(ids)

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(encode, ENCODED)


def pack_sequences(documents: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` ids.

    Every row gives at least one piece: a null or empty text is its end id
    alone, and repeated rows are packed each.  ``ids`` are the piece's ids as
    little-endian unsigned 32-bit numbers; ``cut_before`` and ``cut_after``
    mark pieces whose document goes on in the sequence before or after.
    """
    encoded = materialise(encode_partitions(documents, tokenizer, end_id), "zstd", TEXTS_TO_PYTHON).withColumn(
        "doc_tokens", F.expr(f"octet_length(ids) div {ID.itemsize}"))
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("n_ids"))
    # One row per partition of the first pass: small enough for a single window and a broadcast.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("base"))

    placed = encoded.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("before"))
    pieces = placed.withColumn("sequence_id", F.explode(F.expr(
        f"sequence(at div {length}, (at + doc_tokens - 1) div {length})")))
    # Where the sequence begins, counted from the document's first id: below 0 if other documents come first.
    begin = F.col("sequence_id") * length - F.col("at")
    start, stop = F.greatest(begin, F.lit(0)), F.least(begin + length, "doc_tokens")
    ids = F.substring("ids", (start * ID.itemsize + 1).cast("int"), ((stop - start) * ID.itemsize).cast("int"))
    return pieces.select("doc_id", start.alias("start"), (stop - start).alias("length"), ids.alias("ids"), "doc_tokens",
                         "sequence_id", (start - begin).alias("offset"), (start > 0).alias("cut_before"),
                         (stop < F.col("doc_tokens")).alias("cut_after"))


def packed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 ids; one row per piece with its checksum."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_sequences(documents, word_vocabulary(), end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "cut_before", "cut_after")
