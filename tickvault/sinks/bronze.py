"""Bronze tables: two append-only Parquet datasets partitioned by ingest date.

Streaming writes use the file sink, whose commit log (``_spark_metadata``)
makes each micro-batch visible atomically and exactly once; read the tables
back with :func:`read_bronze` (Spark honours the log, so files of failed
batches stay invisible).  Batch writes append through Spark's commit protocol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickvault.schemas import BRONZE_COLUMNS

#: Bronze table schema, used to read tables back without inference.
BRONZE_SCHEMA = (
    "ingest_time timestamp, source string, kafka_topic string, kafka_partition int, "
    "kafka_offset bigint, kafka_timestamp timestamp, kafka_key string, raw_json string, "
    "event_time timestamp, symbol string, event_type string, price string, size string, "
    "side string, _corrupt_record string, ingest_date date"
)


def bronze_trades_path(root: str) -> str:
    """Good Bronze rows."""
    return f"{root.rstrip('/')}/bronze/trades"


def bronze_dlq_path(root: str) -> str:
    """Dead-letter Bronze rows."""
    return f"{root.rstrip('/')}/bronze/trades_dlq"


def bronze_checkpoint(checkpoint_root: str, table: str) -> str:
    """Checkpoint of the query writing ``table`` (``trades`` or ``trades_dlq``)."""
    return f"{checkpoint_root.rstrip('/')}/bronze/{table}"


def write_bronze(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write Bronze rows in one batch, partitioned by ``ingest_date``."""
    (
        rows.select(*BRONZE_COLUMNS)
        .write.mode(mode)
        .partitionBy("ingest_date")
        .parquet(path)
    )


def start_bronze_stream(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append Bronze rows from a stream, partitioned by ``ingest_date``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default is a
    micro-batch every 2 seconds.
    """
    writer = (
        rows.select(*BRONZE_COLUMNS)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("ingest_date")
        .outputMode("append")
        .trigger(**(trigger or {"processingTime": "2 seconds"}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """A Bronze table as committed, columns in table order."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(path).select(*BRONZE_COLUMNS)
