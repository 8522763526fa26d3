"""Session settings and shared work folders.

Jobs never pick a machine-local folder on their own: streaming checkpoints,
landed tables of end-to-end runs and lineage cuts all go below the shared folder
named by ``spark.checkpoint.dir``.  A session without one falls back to its
warehouse folder (``spark.sql.warehouse.dir``), the storage the cluster already
uses for tables.  Tests set ``spark.checkpoint.dir`` to a scratch folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SESSION_SETTINGS = {
    # Duplicate keys in a JSON object are legal input; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming deduplication state lives in RocksDB, off the JVM heap, with
    # changelog checkpoints so each micro-batch uploads only what changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every tickvault plan relies on."""
    for key, value in _SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
            )
        root = f"{warehouse.rstrip('/')}/_tickvault"
    return str(root).rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the session's checkpoint root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/lineage")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tickvault/{job}/{uuid.uuid4().hex}"


@contextmanager
def _freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query in this block when the query ends."""
    previous = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, previous)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the checkpoint root and read back.

    What follows restarts from the files if executors are lost, and Spark knows their size.  The
    shuffles behind ``df`` are not needed again, so a job of many steps holds those of one at a time.
    """
    return _written(df, run_folder(df.sparkSession, job))


@contextmanager
def stored_meanwhile(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` as :func:`stored` returns it, with its files deleted when the block ends.

    What the block derives from the table has to be stored or collected inside the block.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    try:
        yield _written(df, folder)
    finally:
        own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(own, True)


def _written(df: DataFrame, folder: str) -> DataFrame:
    with _freeing_shuffles(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a captured table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
