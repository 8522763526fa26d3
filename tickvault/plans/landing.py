"""Landing the raw trade topic into the two Bronze tables.

``land_batch``   one bounded run over a captured topic, one processing clock.
``land_stream``  two streaming queries (good rows, dead-letter rows) over the
                 topic, each with its own checkpoint, appending every 2 seconds
                 or draining what is available.

Both produce the same rows apart from ``ingest_time`` / ``ingest_date``:
one row per broker record (topic, partition, offset), routed by the corrupt
flag, with the 16 Bronze columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators.bronze import bronze_rows, split_routes
from tickvault.operators.dedup import distinct_record_stream, distinct_records
from tickvault.schemas import BRONZE_COLUMNS, BRONZE_SOURCE
from tickvault.session import prepare, run_folder, table_path
from tickvault.sinks.bronze import (
    bronze_checkpoint,
    bronze_dlq_path,
    bronze_trades_path,
    read_bronze,
    start_bronze_stream,
    write_bronze,
)
from tickvault.sources.topic import from_start_offsets, read_topic, stream_topic
from tickvault.streaming.runner import (
    DRAIN_TRIGGER,
    LIVE_TRIGGER,
    run_fanout,
    starting_with_state_partitions,
    stop_when_idle,
)

RAW_TABLE = "raw_messages"


def read_landed(spark: SparkSession, output_root: str) -> DataFrame:
    """Both Bronze tables under ``output_root`` with a ``route`` column."""
    good = read_bronze(spark, bronze_trades_path(output_root))
    dlq = read_bronze(spark, bronze_dlq_path(output_root))
    return good.select(F.lit("good").alias("route"), *BRONZE_COLUMNS).unionByName(
        dlq.select(F.lit("dlq").alias("route"), *BRONZE_COLUMNS)
    )


def land_batch(
    records: DataFrame,
    output_root: str,
    source_name: str = BRONZE_SOURCE,
    clock: Column | None = None,
) -> None:
    """Land a bounded set of broker records into ``<output_root>/bronze/{trades,trades_dlq}``.

    Repeated capture rows are merged first.  Every row carries the same
    processing clock.  The parsed rows are kept on executor disk while both
    tables are written, so each message is parsed once (measured faster than
    parsing again for the second table); lost blocks are recomputed.
    """
    prepare(records.sparkSession)
    if clock is None:
        clock = F.lit(records.sparkSession.range(1).select(F.current_timestamp()).first()[0])
    rows = bronze_rows(distinct_records(records), source_name, clock)
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        good, dlq = split_routes(rows)
        write_bronze(good, bronze_trades_path(output_root))
        write_bronze(dlq, bronze_dlq_path(output_root))
    finally:
        rows.unpersist()


def land_stream(
    records: DataFrame,
    output_root: str,
    checkpoint_root: str,
    source_name: str = BRONZE_SOURCE,
    trigger: Mapping | None = None,
    dedup_horizon: str | None = None,
    may_repeat: bool = True,
    state_partitions: int | None = None,
):
    """Start the good and dead-letter landing queries over one record stream.

    Each query has its own checkpoint under ``checkpoint_root`` and its own
    processing clock; a restart on the same checkpoints skips committed records.
    Captured topics can hold a record more than once; each lands once, however
    late a repeat comes, unless ``dedup_horizon`` bounds the memory for it.  A
    Kafka topic has each offset once: pass ``may_repeat=False`` to land it
    without a shuffle.  ``state_partitions`` sets the deduplication state partitions of a new
    checkpoint (default: :func:`default_state_partitions`).  Returns the two
    started queries.
    """
    prepare(records.sparkSession)
    good, dlq = split_routes(bronze_rows(records, source_name))
    if may_repeat:
        record_id = ("kafka_topic", "kafka_partition", "kafka_offset")
        good, dlq = (distinct_record_stream(rows, record_id, dedup_horizon) for rows in (good, dlq))
    trigger = dict(trigger or LIVE_TRIGGER)
    with starting_with_state_partitions(records.sparkSession, state_partitions):
        return [
            start_bronze_stream(
                good,
                bronze_trades_path(output_root),
                bronze_checkpoint(checkpoint_root, "trades"),
                trigger,
            ),
            start_bronze_stream(
                dlq,
                bronze_dlq_path(output_root),
                bronze_checkpoint(checkpoint_root, "trades_dlq"),
                trigger,
            ),
        ]


def drain_landing(
    spark: SparkSession,
    topic_path: str,
    output_root: str,
    checkpoint_root: str,
    source_name: str = BRONZE_SOURCE,
) -> None:
    """Land everything currently in a captured topic with the streaming job, then stop."""
    queries = land_stream(
        stream_topic(spark, topic_path), output_root, checkpoint_root, source_name, DRAIN_TRIGGER
    )
    run_fanout(spark, queries, drain=True)


# -- jobs over a folder of captured tables -------------------------------------------------


def bronze_batch_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the whole captured raw topic in one batch run; return both tables with ``route``."""
    prepare(spark)
    root = run_folder(spark, "bronze_batch_landing")
    land_batch(read_topic(spark, table_path(tables_dir, RAW_TABLE)), root)
    return read_landed(spark, root)


def bronze_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the captured raw topic read as a stream; drain it and return both tables."""
    prepare(spark)
    run = run_folder(spark, "bronze_landing")
    drain_landing(spark, table_path(tables_dir, RAW_TABLE), f"{run}/data", f"{run}/checkpoints")
    return read_landed(spark, f"{run}/data")


def stream_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good and dead-letter queries side by side over one stream, each with its own checkpoint.

    Drains both, then returns the union of the two tables.
    """
    prepare(spark)
    run = run_folder(spark, "stream_fanout")
    queries = land_stream(
        stream_topic(spark, table_path(tables_dir, RAW_TABLE)),
        f"{run}/data",
        f"{run}/checkpoints",
        trigger=DRAIN_TRIGGER,
    )
    run_fanout(spark, queries, drain=True)
    return read_landed(spark, f"{run}/data")


def bronze_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The good Bronze table written by the streaming landing, read back through its commit log."""
    prepare(spark)
    run = run_folder(spark, "bronze_sink")
    drain_landing(spark, table_path(tables_dir, RAW_TABLE), f"{run}/data", f"{run}/checkpoints")
    return read_bronze(spark, bronze_trades_path(f"{run}/data"))


def bronze_dlq_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dead-letter Bronze table written by the streaming landing, read back."""
    prepare(spark)
    run = run_folder(spark, "bronze_dlq_sink")
    drain_landing(spark, table_path(tables_dir, RAW_TABLE), f"{run}/data", f"{run}/checkpoints")
    return read_bronze(spark, bronze_dlq_path(f"{run}/data"))


def microbatch_append(spark: SparkSession, tables_dir: str, interval: str = "2 seconds") -> DataFrame:
    """Land the topic with a micro-batch at every ``interval``, stop once all of it has landed.

    Each micro-batch only adds files to the two tables.
    """
    prepare(spark)
    run = run_folder(spark, "microbatch_append")
    records = stream_topic(spark, table_path(tables_dir, RAW_TABLE))
    queries = land_stream(records, f"{run}/data", f"{run}/checkpoints", trigger={"processingTime": interval})
    stop_when_idle(queries)
    return read_landed(spark, f"{run}/data")


def backfill(
    spark: SparkSession,
    topic_path: str,
    output_root: str,
    checkpoint_root: str,
    start_offsets: Mapping[int, int] | str = "earliest",
    source_name: str = BRONZE_SOURCE,
) -> None:
    """Re-land a topic from chosen start offsets into its own output root and checkpoint.

    The live tables and checkpoint are never touched: callers pass a root and a
    checkpoint of the backfill's own.
    """
    records = from_start_offsets(stream_topic(spark, topic_path), start_offsets)
    queries = land_stream(records, output_root, checkpoint_root, source_name, DRAIN_TRIGGER)
    run_fanout(spark, queries, drain=True)


def bronze_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the raw topic from the earliest offsets into a separate root."""
    prepare(spark)
    run = run_folder(spark, "bronze_backfill")
    backfill(spark, table_path(tables_dir, RAW_TABLE), f"{run}/data", f"{run}/checkpoints")
    return read_landed(spark, f"{run}/data")
