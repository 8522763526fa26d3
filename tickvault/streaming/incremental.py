"""Incremental tables maintained from a stream, one part per micro-batch.

Each micro-batch is reduced with batch code (``foreachBatch``) and written as
one part under ``batch_id=<n>/attempt=<uuid>``.  Spark marks a finished write
with ``_SUCCESS``; a batch replayed after a failure first looks for a finished
attempt of its id and, finding one, writes nothing.  Readers take exactly one
finished attempt per batch id, so an interrupted attempt is never seen and a
part is never counted twice.  Nothing is overwritten or deleted.

Readers merge the parts (sums, minimums, latest values), which is exact for
aggregates that combine associatively.  :func:`merge_parts` folds all parts
up to a batch id into one snapshot (``merged_through=<n>``); readers then take
the newest snapshot plus the parts after it, so reading stays bounded however
long the stream runs.  Old parts are left for the owner's retention policy.  The only streaming state is what the
caller's stream keeps (for example record deduplication bounded by a
watermark).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvault.streaming.runner import starting_with_state_partitions


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def finished_parts(spark: SparkSession, parts_path: str) -> dict[int, str]:
    """Batch id -> folder of its one finished attempt (metadata listing only)."""
    fs, jvm = _filesystem(spark, parts_path)
    pattern = jvm.org.apache.hadoop.fs.Path(f"{parts_path}/batch_id=*/attempt=*/_SUCCESS")
    statuses = fs.globStatus(pattern) or []
    found: dict[int, str] = {}
    for status in statuses:
        attempt = status.getPath().getParent()
        batch = int(attempt.getParent().getName().split("=", 1)[1])
        current = found.get(batch)
        if current is None or attempt.toString() < current:
            found[batch] = attempt.toString()
    return found


def start_incremental(
    stream: DataFrame,
    reduce_batch: Callable[[DataFrame], DataFrame],
    parts_path: str,
    checkpoint: str,
    trigger: Mapping | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Reduce every micro-batch with ``reduce_batch`` and store it as one part.

    ``state_partitions`` sets the state partitions of the stream's own stateful
    steps for a new checkpoint (default: the runner's default).
    """

    def write_part(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fs, jvm = _filesystem(spark, parts_path)
        done = jvm.org.apache.hadoop.fs.Path(f"{parts_path}/batch_id={batch_id}/attempt=*/_SUCCESS")
        if fs.globStatus(done):
            return
        target = f"{parts_path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        reduce_batch(batch).write.mode("errorifexists").parquet(target)

    with starting_with_state_partitions(stream.sparkSession, state_partitions):
        return (
            stream.writeStream.foreachBatch(write_part)
            .option("checkpointLocation", checkpoint)
            .trigger(**dict(trigger or {"processingTime": "2 seconds"}))
            .start()
        )


def finished_snapshots(spark: SparkSession, parts_path: str) -> dict[int, str]:
    """Batch id a snapshot covers -> folder of its one finished attempt."""
    fs, jvm = _filesystem(spark, parts_path)
    pattern = jvm.org.apache.hadoop.fs.Path(f"{parts_path}/merged_through=*/attempt=*/_SUCCESS")
    found: dict[int, str] = {}
    for status in fs.globStatus(pattern) or []:
        attempt = status.getPath().getParent()
        through = int(attempt.getParent().getName().split("=", 1)[1])
        current = found.get(through)
        if current is None or attempt.toString() < current:
            found[through] = attempt.toString()
    return found


def read_parts(spark: SparkSession, parts_path: str, schema: str) -> DataFrame:
    """The newest snapshot and every finished part after it, with their ``batch_id``.

    Snapshot rows carry the batch id the snapshot covers.
    """
    snapshots = finished_snapshots(spark, parts_path)
    through = max(snapshots) if snapshots else -1
    folders = [snapshots[through]] if snapshots else []
    folders += [folder for batch, folder in sorted(finished_parts(spark, parts_path).items()) if batch > through]
    if not folders:
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"(?:batch_id|merged_through)=(\d+)", 1)
    return spark.read.schema(schema).parquet(*folders).withColumn("batch_id", batch.cast("bigint"))


def merge_parts(
    spark: SparkSession,
    parts_path: str,
    schema: str,
    combine: Callable[[DataFrame], DataFrame],
) -> int | None:
    """Fold everything readable now into one snapshot; returns the batch id it covers.

    ``combine`` must map rows of the part schema to rows of the same schema
    (the same merge the readers apply).  Runs beside the stream: parts finished
    later are read after the snapshot.
    """
    parts = read_parts(spark, parts_path, schema)
    through = parts.agg(F.max("batch_id")).first()[0]
    if through is None:
        return None
    target = f"{parts_path}/merged_through={through}/attempt={uuid.uuid4().hex}"
    combine(parts.where(F.col("batch_id") <= through).drop("batch_id")).write.mode(
        "errorifexists"
    ).parquet(target)
    return int(through)


def latest_by(parts: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` values (a merge of upserts)."""
    value_cols = [c for c in parts.columns if c not in keys and c != "batch_id"]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in value_cols]))
    merged = parts.groupBy(*keys).agg(best.alias("_best"))
    return merged.select(*keys, *[F.col(f"_best._v_{c}").alias(c) for c in value_cols])
