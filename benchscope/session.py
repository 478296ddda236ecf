"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every benchscope job relies on: UTC wall clock for minute/hour
# buckets, adaptive execution for skewed keys and small runtime sides.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # streaming dedup keeps every key: keep that state in RocksDB, off the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROWS_TO_PYTHON = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_TO_PYTHON = 1000  # whole texts are long: some MB at a time


def build_session(master: str = "local[*]", app_name: str = "benchscope",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written datasets.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh private folder of its own.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="benchscope-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), "benchscope", purpose, uuid.uuid4().hex)


def pickle_by_value(module_name: str) -> None:
    """Ship a module's functions inside pandas-function closures.

    Workers then need only numpy and pandas, not this package, on their
    path.  On clusters that distribute the package (``--py-files``) this is
    harmless.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules[module_name]
    if module_name not in cloudpickle.list_registry_pickle_by_value():
        cloudpickle.register_pickle_by_value(module)


def materialise(df, compression: str = "snappy", rows_to_python: int | None = None):
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Used where a derived table feeds several branches of one job (so the
    branches do not each recompute it) and before iterative algorithms.  The
    table is columnar and compressed, and it lives in the shared folder, so
    losing an executor does not lose it; each call writes a fresh folder.
    The shuffle files behind it are not needed any more and go at once, so that
    they do not take disk beside those of later steps.  ``rows_to_python`` bounds
    the rows that Python functions get at once; executor and worker both hold them.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "stages")
    settings = {SHUFFLE_CLEANUP: "true"}
    if rows_to_python:
        settings[ROWS_TO_PYTHON] = str(rows_to_python)
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.mode("errorifexists").parquet(path, compression=compression)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return spark.read.parquet(path)
