"""Token ids of a corpus in bit-packed files with random access.

Each id takes the fewest bits that hold the vocabulary.  A file holds, in this
order: packed blocks of 4,096 ids, an index (document ids, whether each is
null, where each document starts, where each block starts), and a trailer of
fixed size.  64 ids of ``b`` bits fill ``b`` little-endian 64-bit words, so
numpy packs and unpacks whole runs of blocks at once.

Files follow the order of the document ids: rows are range-partitioned and
sorted, null ids first, and equal ids by text.  A null text is an empty one.  Each task writes
under a name of its own and renames when complete, so a task that is run again
after losing its executor leaves the same file.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from benchscope.llm.encoding import encoder, word_vocabulary
from benchscope.llm.words import slices
from benchscope.session import new_work_dir

BLOCK_IDS = 4096
RUN_IDS = 256 * BLOCK_IDS
WRITTEN = pa.schema([("part", pa.int32()), ("file", pa.string()), ("n_documents", pa.int64()), ("n_ids", pa.int64())])
TRAILER = struct.Struct("<QQQII8s")
MAGIC = b"BITIDS01"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` (padded with 0 to a multiple of 64) in ``bits`` bits each."""
    lanes = np.zeros(-(-len(ids) // 64) * 64, dtype=np.uint64)
    lanes[:len(ids)] = ids
    lanes = np.ascontiguousarray(lanes.reshape(-1, 64).T)
    words = np.zeros((bits, lanes.shape[1]), dtype="<u8")
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        words[word] |= lanes[lane] << np.uint64(shift)
        if shift + bits > 64:
            words[word + 1] |= lanes[lane] >> np.uint64(64 - shift)
    return words.T.tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """The ids that ``pack`` stored, with its padding, as 32-bit numbers."""
    words = np.ascontiguousarray(np.frombuffer(data, dtype="<u8").reshape(-1, bits).T)
    lanes = np.empty((64, words.shape[1]), dtype="<u4")
    mask = np.uint64((1 << bits) - 1)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        value = words[word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | words[word + 1] << np.uint64(64 - shift)
        lanes[lane] = value & mask
    return lanes.T.reshape(-1)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder URI; any store that pyarrow knows."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


class TokenFileWriter:
    """Appends documents to one file, keeping one run of blocks and the index in memory."""

    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = self.at = 0
        self.documents: list[int | None] = []
        self.starts: list[int] = []
        self.blocks: list[int] = []

    def add(self, document: int | None, ids: np.ndarray) -> None:
        self.documents.append(document)
        self.starts.append(self.n_ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= RUN_IDS:
            self._flush(self.n_waiting // BLOCK_IDS * BLOCK_IDS)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, np.uint32)
        data = pack(ids[:count], self.bits)
        self.blocks += range(self.at, self.at + len(data), BLOCK_IDS * self.bits // 8)
        self.at += len(data)
        self.stream.write(data)
        self.waiting, self.n_waiting = [ids[count:].copy()], len(ids) - count

    def close(self) -> None:
        self._flush(self.n_waiting)
        for values in (np.array([0 if d is None else d for d in self.documents], "<i8"),
                       np.array([d is None for d in self.documents], "<u8"),
                       np.array([*self.starts, self.n_ids], "<u8"), np.array([*self.blocks, self.at], "<u8")):
            self.stream.write(values.tobytes())
        self.stream.write(TRAILER.pack(self.at, len(self.documents), len(self.blocks), self.bits, BLOCK_IDS, MAGIC))


class TokenFile:
    """Random access to one file: reads the index, then only the blocks that are asked for."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        source.seek(source.size() - TRAILER.size)
        at, documents, blocks, self.bits, self.block_ids, magic = TRAILER.unpack(source.read(TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        source.seek(at)
        read = lambda kind, count: np.frombuffer(source.read(8 * count), kind)
        self.documents, self.is_null = read("<i8", documents), read("<u8", documents).astype(bool)
        self.starts, self.blocks = read("<u8", documents + 1).astype(np.int64), read("<u8", blocks + 1).astype(np.int64)

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids number ``first`` to ``last`` (exclusive) of the file."""
        if first >= last:
            return np.empty(0, dtype="<u4")
        block, end = first // self.block_ids, -(-last // self.block_ids)
        self.source.seek(int(self.blocks[block]))
        run = unpack(self.source.read(int(self.blocks[end] - self.blocks[block])), self.bits)
        return run[first - block * self.block_ids:last - block * self.block_ids]


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``text`` of all rows, append ``end_id`` to each, and write them to ``folder`` by ``doc_id``.

    Returns the manifest, stored beside the files: ``part``, ``file``,
    ``n_documents``, ``n_ids`` and ``first_id`` (ids in all files before).
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, part = encoder(tokenizer), TaskContext.get().partitionId()
        store, path = open_folder(folder)
        name, draft = f"{path}/ids/part-{part:06d}.ids", f"{path}/ids/.{uuid.uuid4().hex}"
        bits = max(int(model.vocabulary - 1).bit_length(), int(end_id).bit_length(), 1)
        writer = stream = None
        for batch in batches:
            for rows in slices(batch, "text"):
                if writer is None:
                    store.create_dir(f"{path}/ids", recursive=True)
                    stream = store.open_output_stream(draft)
                    writer = TokenFileWriter(stream, bits)
                ids, starts = model.encode(rows.column("text"), end_id)
                for document, first, last in zip(rows.column("doc_id").to_pylist(), starts[:-1], starts[1:]):
                    writer.add(document, ids[first:last])
        if writer is not None:
            writer.close()
            stream.close()
            store.move(draft, name)
            yield pa.RecordBatch.from_pylist([{
                "part": part, "file": name.rsplit("/", 1)[-1], "n_documents": len(writer.documents),
                "n_ids": writer.n_ids}], WRITTEN)

    ordered = (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .repartitionByRange(F.col("doc_id").asc_nulls_first())
               .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text"))
    written = ordered.mapInArrow(write, "part int, file string, n_documents bigint, n_ids bigint")
    written.write.parquet(f"{folder}/written")
    # one row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = documents.sparkSession.read.parquet(f"{folder}/written").withColumn(
        "first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    manifest.write.parquet(f"{folder}/manifest")
    return documents.sparkSession.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``, ``ids``.

    ``ids`` are the bytes of little-endian unsigned 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/ids/{row['file']}") as source:
                    file = TokenFile(source)
                    yield from _documents(file, row["first_id"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    files = manifest.count()
    return (manifest.repartitionByRange(max(files, 1), "part").select("file", "first_id")
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def _documents(file: TokenFile, first_id: int) -> Iterator[pa.RecordBatch]:
    starts, document = file.starts, 0
    while document < len(file.documents):
        last = int(np.searchsorted(starts, starts[document] + RUN_IDS, side="right")) - 1
        last = min(max(last, document + 1), len(file.documents))
        data = file.ids(int(starts[document]), int(starts[last])).tobytes()
        cuts = (starts[document:last + 1] - starts[document]) * 4
        yield pa.RecordBatch.from_arrays([
            pa.array(file.documents[document:last], mask=file.is_null[document:last]),
            pa.array(first_id + starts[document:last]), pa.array(np.diff(starts[document:last + 1])),
            pa.array([data[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
        ], names=["doc_id", "start", "n_tokens", "ids"])
        document = last


def encoded_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: position, length and checksum of each."""
    folder = new_work_dir(spark, "token-files")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_token_files(documents, folder, word_vocabulary(), end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
