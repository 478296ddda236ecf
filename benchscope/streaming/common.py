"""Shared pieces of the streaming jobs: file sources, idempotent sinks, latest-row readers.

Sinks never rewrite data:

* a *changelog* sink appends every micro-batch's updated rows, tagged with
  the batch id, under ``stream_batch=<id>/attempt=<name>``.  A batch that is
  replayed after a restart is skipped if one of its attempts is complete, and
  written anew if it was interrupted; readers see complete attempts only.
  Per key they take the row of the highest batch.
* an *append-once* sink does the same for tables whose rows are final
  (each request appears in exactly one batch).

A long change log is summed up from time to time: a snapshot holds the latest
row of every key, and readers only look at the batches after the newest one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from benchscope.session import new_work_dir
from benchscope.sources import datasets

BATCH_COLUMN = "stream_batch"
ATTEMPT_COLUMN = "attempt"
SNAPSHOT_FOLDER = "snapshots"
SNAPSHOT_BATCHES = 32

DEFAULT_FILES_PER_TRIGGER = 64


def read_files_stream(spark: SparkSession, path: str, schema: StructType,
                      file_name: str | None = None,
                      max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Parquet files arriving anywhere under ``path`` as a stream, oldest first.

    ``file_name`` restricts the stream to files with that name (a folder of
    several tables).
    """
    reader = (spark.readStream.schema(schema).option("maxFilesPerTrigger", int(max_files_per_trigger))
              .option("latestFirst", "false").option("recursiveFileLookup", "true"))
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(path)


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Stream of one table under a folder of tables: ``<name>.parquet`` as a folder of
    arriving files, or as a single file (then the folder is watched for that name)."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if datasets.is_directory(spark, path):
        return read_files_stream(spark, path, schema, None, max_files_per_trigger)
    return read_files_stream(spark, base_dir, schema, f"{name}.parquet", max_files_per_trigger)


def complete_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write has been completed."""
    fs, path = datasets.file_system(spark, f"{pattern}/_SUCCESS")
    return [str(status.getPath().getParent()) for status in fs.globStatus(path) or []]


def _batch_of(folder: str) -> int:
    return int(folder.rsplit(f"{BATCH_COLUMN}=", 1)[1].split("/", 1)[0])


def _read_folders(spark: SparkSession, base: str, folders: list[str], schema: StructType | None) -> DataFrame:
    reader = spark.read.option("basePath", base)
    if schema is not None:  # batches without rows have no files to infer it from
        reader = reader.schema(StructType([*schema, StructField(BATCH_COLUMN, LongType())]))
    return reader.parquet(*folders).drop(ATTEMPT_COLUMN)


def _committed_rows(spark: SparkSession, out_path: str, schema: StructType | None, before: int | None = None) -> DataFrame:
    """Rows of all complete batches (those numbered below ``before``); without any, empty with ``schema``.

    Where a snapshot exists, it stands for the batches up to its own.
    """
    base = out_path.rstrip("/")
    pattern = f"{BATCH_COLUMN}=*/{ATTEMPT_COLUMN}=*"
    wanted = lambda folders: [one for one in folders if before is None or _batch_of(one) < before]
    found = wanted(complete_attempts(spark, f"{base}/{pattern}"))
    newest = max(wanted(complete_attempts(spark, f"{base}/{SNAPSHOT_FOLDER}/{pattern}")), key=_batch_of, default=None)
    if newest is not None:
        found = [one for one in found if _batch_of(one) > _batch_of(newest)]
    parts = [_read_folders(spark, folder, paths, schema)
             for folder, paths in ((base, found), (f"{base}/{SNAPSHOT_FOLDER}", [newest] if newest else [])) if paths]
    if not parts and schema is not None:
        return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(0))
    return reduce(DataFrame.unionByName, parts)


def batch_writer(out_path: str, partition_by: list[str] | None = None) -> Callable:
    """``foreachBatch`` function writing each batch once under ``batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{out_path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}"
        if complete_attempts(spark, f"{folder}/{ATTEMPT_COLUMN}=*"):
            return  # replay of a batch that was already committed
        target = f"{folder}/{ATTEMPT_COLUMN}=a{uuid.uuid4().hex}"
        writer = batch.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)

    return write


def read_changelog(spark: SparkSession, out_path: str, keys: list[str],
                   schema: StructType | None = None, before: int | None = None) -> DataFrame:
    """Latest row per key of a changelog sink (NULL keys form their own group).

    A sink that never received a batch reads as empty with ``schema``.
    ``before`` gives the rows as they were before that batch.
    """
    rows = _committed_rows(spark, out_path, schema, before)
    latest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return (rows.withColumn("_pick", F.row_number().over(latest)).where(F.col("_pick") == 1)
            .drop("_pick", BATCH_COLUMN))


def read_batch(spark: SparkSession, out_path: str, batch_id: int, schema: StructType | None = None) -> DataFrame:
    """The rows that one complete batch wrote."""
    base = out_path.rstrip("/")
    found = complete_attempts(spark, f"{base}/{BATCH_COLUMN}={int(batch_id)}/{ATTEMPT_COLUMN}=*")
    return _read_folders(spark, base, found, schema).drop(BATCH_COLUMN)


def changelog_writer(out_path: str, keys: list[str], schema: StructType | None = None) -> Callable:
    """A ``batch_writer`` that sums the change log up after every ``SNAPSHOT_BATCHES`` batches."""
    write, snapshot = batch_writer(out_path), batch_writer(f"{out_path.rstrip('/')}/{SNAPSHOT_FOLDER}")

    def write_and_sum_up(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if batch_id % SNAPSHOT_BATCHES == SNAPSHOT_BATCHES - 1:
            snapshot(read_changelog(batch.sparkSession, out_path, keys, schema, before=batch_id + 1), batch_id)

    return write_and_sum_up


def read_appended(spark: SparkSession, out_path: str, schema: StructType | None = None) -> DataFrame:
    """All rows of an append-once sink (empty with ``schema`` if nothing arrived)."""
    return _committed_rows(spark, out_path, schema).drop(BATCH_COLUMN)


def run_until_idle(writer, checkpoint: str) -> None:
    """Process everything available, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def job_dirs(spark: SparkSession, name: str, checkpoint: str | None,
             out_dir: str | None) -> tuple[str, str]:
    """Checkpoint and output folders for a streaming job (fresh ones when not given).

    The progress of a given ``out_dir`` is kept in it unless ``checkpoint``
    names another folder.  An output that already has batches needs the
    checkpoint they were written with: with a new one, batch numbers would
    start again and new rows would be taken for replays.
    """
    output = out_dir or f"{new_work_dir(spark, f'streams/{name}')}/output"
    progress = checkpoint or f"{output.rstrip('/')}/_checkpoint"
    used = any(complete_attempts(spark, f"{output.rstrip('/')}{inner}/{BATCH_COLUMN}=*/{ATTEMPT_COLUMN}=*")
               for inner in ("", "/*"))
    if used and not datasets.path_exists(spark, progress):
        raise ValueError(f"{output} already holds batches, but {progress} does not exist")
    return progress, output
