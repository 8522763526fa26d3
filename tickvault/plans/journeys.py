"""Jobs that take messages through several stores: feed to Silver, and Bronze back to the topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.text import utf8_bytes
from tickvault.operators.offsets import assign_offsets
from tickvault.plans.feed import FRAMES_TABLE, PRODUCTS_TABLE, ingest_frames, publish_files
from tickvault.plans.landing import RAW_TABLE, land_batch, read_landed
from tickvault.plans.streams import landed_trades
from tickvault.schemas import DLQ_TOPIC, FEED_SOURCE, RAW_TOPIC
from tickvault.session import prepare, run_folder, stored, table_path
from tickvault.sinks.bronze import bronze_trades_path, read_bronze
from tickvault.sinks.topic import write_topic_files
from tickvault.sources.captured import read_frames, read_product_lists
from tickvault.sources.products import resolve_products
from tickvault.sources.topic import read_topic


def feed_to_silver(
    spark: SparkSession, tables_dir: str, list_name: str = "default", source_name: str = FEED_SOURCE
) -> DataFrame:
    """Publish the trades of captured frames, land the topic and write one Silver row per exchange trade.

    The arrival time of a frame is its ingest time, as in a live run.  Copies of a trade merge however
    far apart they arrived; the row shows the one of the first frame.  Trades without an id end in
    Bronze.
    """
    prepare(spark)
    run = run_folder(spark, "feed_to_silver")
    products = resolve_products(read_product_lists(spark, table_path(tables_dir, PRODUCTS_TABLE)), list_name)
    frames = read_frames(spark, table_path(tables_dir, FRAMES_TABLE))
    messages = stored(ingest_frames(frames, products, source_name, F.col("received_at"))[0], "feed_messages")
    published = publish_files(spark, messages, RAW_TOPIC, f"{run}/{RAW_TOPIC}")
    publish_files(spark, messages, DLQ_TOPIC, f"{run}/{DLQ_TOPIC}")
    land_batch(read_topic(spark, f"{run}/{RAW_TOPIC}"), f"{run}/data")

    trades = landed_trades(read_bronze(spark, bronze_trades_path(f"{run}/data")).drop("price", "size", "side", "source", "event_time"))
    origin = published.select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"), "frame_id", "trade_index"
    )
    first = F.min(F.struct("frame_id", "trade_index", "event_time", "price", "size", "side")).alias("first")
    silver = (
        trades.join(origin, ["kafka_partition", "kafka_offset"])
        .groupBy("product_id", "trade_id")
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select("product_id", "trade_id", "first.*", "copies")
    )
    silver.write.parquet(f"{run}/silver/trades")
    return spark.read.schema(silver.schema).parquet(f"{run}/silver/trades")


def replayed_messages(
    landed: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None, topic: str = RAW_TOPIC
) -> DataFrame:
    """Landed messages as records of ``topic``, in their original order within each partition.

    ``start`` (inclusive) and ``end`` (exclusive) bound the broker time.  Offsets count from 0 without
    gaps; ``source_offset`` is the original one.
    """
    if start is not None:
        landed = landed.where(F.col("kafka_timestamp") >= F.lit(start))
    if end is not None:
        landed = landed.where(F.col("kafka_timestamp") < F.lit(end))
    messages = landed.select(
        F.lit(topic).alias("topic"),
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_timestamp").alias("timestamp"),
        utf8_bytes(F.col("kafka_key")).alias("key"),
        utf8_bytes(F.col("raw_json")).alias("value"),
        F.col("kafka_offset").alias("source_offset"),
        F.lit(0).alias("timestampType"),
    )
    return assign_offsets(landed.sparkSession, messages, ("source_offset",))


def bronze_replay(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    topic: str = RAW_TOPIC,
) -> DataFrame:
    """Land the raw topic, then publish the messages of both Bronze tables again."""
    prepare(spark)
    run = run_folder(spark, "bronze_replay")
    land_batch(read_topic(spark, table_path(tables_dir, RAW_TABLE)), f"{run}/data")
    records = replayed_messages(read_landed(spark, f"{run}/data"), start, end, topic)
    write_topic_files(records, f"{run}/{topic}")
    return records.select("topic", "partition", "offset", "timestamp", "key", "value", "source_offset")
