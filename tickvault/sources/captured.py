"""Readers for the other captured tables: frames, product lists and the send log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.schemas import FEED_FRAME, PRODUCT_LIST_ENTRY, SEND_LOG
from tickvault.sources.topic import stream_glob


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Captured WebSocket frames, one row per received message."""
    return spark.read.schema(FEED_FRAME).parquet(path)


def stream_frames(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Captured frames as a stream; frames arrive as new files land."""
    reader = spark.readStream.schema(FEED_FRAME)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_glob(spark, path))


def read_product_lists(spark: SparkSession, path: str) -> DataFrame:
    """Configured product lists, one row per entry."""
    return spark.read.schema(PRODUCT_LIST_ENTRY).parquet(path)


def read_send_log(spark: SparkSession, path: str) -> DataFrame:
    """The producers' send log, one row per send."""
    return spark.read.schema(SEND_LOG).parquet(path)
