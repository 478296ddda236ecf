"""Lines that recur across documents, found with sorted runs of line keys.

Every key seen so far lies in one of several runs: tables bucketed and sorted
by key that say which document holds the line.  A new batch of documents is
reduced to one row per key, merge-anti-joined with all runs, and what is new
becomes a run of its own.  Runs are kept in levels; when a level is full, its
runs are merged into one on the next level, so there are never many of them.
A line stays only in the document that holds its key.

Since runs and batches are dealt by key into the same buckets, adding a batch
moves the batch's keys, never those of the runs.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchscope.session import new_work_dir
from benchscope.sources import datasets

WHITE_SPACE = " \t\n\x0b\f\r"
LEAST_CHARACTERS = 10
LEVEL_RUNS = 3
CORPUS_BATCHES = 4

KEY = ["key_a", "key_b"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _text_key():
    """Tells apart different texts under one id."""
    return F.xxhash64("text").alias("text_key")


def keyed_lines(documents: DataFrame, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """``doc_id, text_key, place`` and the two-part key of every line that is long enough to count.

    A key ignores white space at both ends of the line and the case of A-Z.
    Rows without an id have none.
    """
    line = F.translate(F.btrim("line", F.lit(WHITE_SPACE)), _UPPER, _LOWER)
    return (documents.where("doc_id is not null and text is not null")
            .select(F.col("doc_id").cast("bigint").alias("doc_id"), _text_key(),
                    F.posexplode(F.split("text", "\n")).alias("place", "line"))
            .withColumn("line", line).where(F.length("line") >= least_characters)
            .select("doc_id", "text_key", "place", F.xxhash64("line").alias("key_a"),
                    F.xxhash64(F.lit(1), "line").alias("key_b")))


class LineRuns:
    """The lines seen so far, kept under ``folder`` from one job to the next."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        """Open the runs under ``folder``, or begin without any.

        ``buckets`` is the number of parts of each run, by default the
        session's number of shuffle partitions; it is fixed by the first batch.
        """
        self.spark, self.folder = spark, folder.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.runs: list[tuple[int, str]] = []
        if datasets.versions(spark, self.folder, "state"):
            state = datasets.read_latest(spark, self.folder, "state").collect()
            self.runs = [(row.level, row.path) for row in state if row.path]
            self.buckets = state[0].buckets

    def _table(self, path: str, rows: DataFrame | None = None) -> DataFrame:
        """The run at ``path``, written from ``rows`` if given; Spark knows how it is bucketed and sorted.

        Only a table of the catalog carries that knowledge, so the run is one
        for a moment; dropping it leaves its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        if rows is not None:
            (rows.repartition(self.buckets, *KEY).write.format("parquet").option("path", path)
             .bucketBy(self.buckets, *KEY).sortBy(*KEY).saveAsTable(name))
        else:
            self.spark.sql(f"CREATE TABLE {name} (key_a BIGINT, key_b BIGINT, holder BIGINT) USING parquet "
                           f"CLUSTERED BY (key_a, key_b) SORTED BY (key_a, key_b) INTO {self.buckets} BUCKETS "
                           f"LOCATION '{path}'")
        table = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return table

    def _write(self, level: int, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/runs/{uuid.uuid4().hex}"
        table = self._table(path, rows.select(*KEY, "holder"))
        self.runs.append((level, path))
        return table

    def _merge_full_levels(self) -> None:
        level = 0
        while self.runs and level <= max(level for level, _ in self.runs):
            full = [path for at, path in self.runs if at == level]
            if len(full) >= LEVEL_RUNS:
                merged = reduce(DataFrame.union, map(self._table, full))
                self._write(level + 1, merged)
                self.runs = [run for run in self.runs if run[1] not in full]
            level += 1

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch of keyed lines; returns ``key_a, key_b, holder`` of the lines it is the first to hold.

        Within the batch the smallest id holds a line.  Adding a batch once more
        gives the same answer, so an interrupted job can simply be repeated.
        """
        self._merge_full_levels()
        fresh = lines.groupBy(*KEY).agg(F.min("doc_id").alias("holder"))
        for _, path in self.runs:
            known = self._table(path).select(*KEY, F.col("holder").alias("earlier"))
            same = [fresh[name] == known[name] for name in KEY]
            fresh = fresh.join(known, [*same, fresh["holder"] != known["earlier"]], "left_anti")
        fresh = self._write(0, fresh)
        state = self.spark.createDataFrame([(*run, self.buckets) for run in self.runs], "level int, path string, buckets int")
        datasets.write_version(state.coalesce(1), self.folder, "state")
        return fresh


def drop_repeated_lines(documents: DataFrame, runs: LineRuns, batches: int = 1,
                        least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """``documents`` without the lines that an earlier document holds, and ``n_lines`` and ``n_dropped``.

    Earlier are all documents that ``runs`` has seen, then those with smaller
    ids.  Lines of fewer than ``least_characters`` always stay, and so do
    repetitions within the holding document; rows that share an id count as
    one document.  Rows without an id stay as they are.  A null text stays null
    and counts as one empty line.  Columns named like the two new ones are
    replaced.

    ``batches`` cuts the documents by id into parts that are added in turn.
    """
    spark = documents.sparkSession
    shares = [part / batches for part in range(1, batches)]
    cuts = sorted(set(documents.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", shares, 0.01))) if shares else []
    batch = sum((F.when(F.col("doc_id") > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    path = new_work_dir(spark, "lines")
    keyed_lines(documents, least_characters).withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    lines = spark.read.schema("doc_id bigint, text_key bigint, place int, key_a bigint, key_b bigint, batch int").parquet(path)
    held = reduce(DataFrame.union, [runs.add(lines.where(F.col("batch") == part)) for part in range(len(cuts) + 1)])
    dropped = (lines.join(held.withColumnRenamed("holder", "doc_id"), [*KEY, "doc_id"], "left_anti")
               .groupBy("doc_id", "text_key").agg(F.collect_list("place").alias("dropped"))
               .select(F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_key"), "dropped"))
    # The lines are a column of their own below the join, so that they are split once and not for each line.
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id"), _text_key(),
                            F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    found = rows.join(dropped, [F.col("id") == F.col("dropped_id"), F.col("text_key") == F.col("dropped_key")], "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
        F.concat_ws("\n", F.transform(kept, lambda place: F.get("lines", place))))
    others = [name for name in documents.columns if name not in ("n_lines", "n_dropped")]
    return found.select(
        *(text.alias(name) if name == "text" else F.col("row").getField(name).alias(name) for name in others),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("lines") - F.size(kept)).cast("bigint").alias("n_dropped"))


def corpus_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's line counts and the checksum of the text that is left of it."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    runs = LineRuns(spark, new_work_dir(spark, "line-runs"))
    return drop_repeated_lines(documents, runs, CORPUS_BATCHES).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
