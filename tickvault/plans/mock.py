"""The mock feed: generated trades validated, published and landed.

Over a folder of captured tables the jobs generate as many trades as the
captured raw topic holds records, so their work grows with the capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators.messages import json_bytes, message_key, trade_struct
from tickvault.operators.quality import trade_reason
from tickvault.plans.landing import land_batch, read_landed
from tickvault.schemas import DLQ_TOPIC, RAW_TOPIC, RAW_TOPIC_PARTITIONS, TRADE_FIELDS
from tickvault.session import prepare, run_folder, stored, table_path
from tickvault.sinks.topic import to_topic_records, write_topic_files
from tickvault.sources.captured import read_product_lists
from tickvault.sources.products import resolve_products
from tickvault.sources.synthetic import synthetic_trades as generate
from tickvault.sources.topic import read_topic

PRODUCTS_TABLE = "product_lists"
RAW_TABLE = "raw_messages"


def mock_messages(trades: DataFrame) -> DataFrame:
    """Validate generated trades and encode them as messages keyed by product.

    A trade that fails validation would go to the dead-letter topic; generated
    trades always pass.
    """
    reason = trade_reason({name: F.col(name) for name in TRADE_FIELDS}, as_text=False)
    return trades.withColumn("reason", reason).select(
        "row_index",
        F.when(F.col("reason").isNull(), F.lit(RAW_TOPIC)).otherwise(F.lit(DLQ_TOPIC)).alias("topic"),
        "product_id",
        "trade_id",
        "price",
        "size",
        "side",
        message_key(F.col("product_id")).alias("message_key"),
        json_bytes(trade_struct()).alias("message_value"),
    )


def _generated(
    spark: SparkSession, tables_dir: str, n: int | None, seed: int, list_name: str, clock: Column | None
) -> DataFrame:
    prepare(spark)
    products = resolve_products(read_product_lists(spark, table_path(tables_dir, PRODUCTS_TABLE)), list_name)
    if n is None:
        n = read_topic(spark, table_path(tables_dir, RAW_TABLE)).count()
    return generate(spark, products, n, seed, clock)


def synthetic_trades(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    seed: int = 42,
    list_name: str = "default",
    clock: Column | None = None,
) -> DataFrame:
    """Generated canonical mock trades for the products of a list."""
    return _generated(spark, tables_dir, n, seed, list_name, clock)


def publish_mock_trades(spark: SparkSession, trades: DataFrame, out_root: str, clock: Column) -> DataFrame:
    """Send generated trades to the file topic ``<out_root>/trades.raw``, keyed by product; return the messages.

    The messages are stored first, so the topic and the result carry the same ingest times.
    """
    messages = stored(mock_messages(trades), "mock_messages")
    outgoing = messages.where(F.col("topic") == RAW_TOPIC).select(
        "row_index",
        "topic",
        F.col("message_key").alias("key"),
        F.col("message_value").alias("value"),
    )
    records = to_topic_records(spark, outgoing, RAW_TOPIC_PARTITIONS, ("row_index",), clock)
    write_topic_files(records, f"{out_root}/{RAW_TOPIC}")
    return messages


def mock_trade_feed(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    seed: int = 42,
    list_name: str = "default",
    clock: Column | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """Generated trades, validated and published to the trade topic below ``out_root``, keyed by product.

    Without ``out_root`` the topic gets a folder of its own below the checkpoint root.
    """
    clock = F.current_timestamp() if clock is None else clock
    trades = _generated(spark, tables_dir, n, seed, list_name, clock)
    return publish_mock_trades(spark, trades, out_root or run_folder(spark, "mock_trade_feed"), clock)


def synthetic_to_bronze(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    seed: int = 42,
    list_name: str = "default",
    clock: Column | None = None,
) -> DataFrame:
    """Generate, publish to a file topic and land that topic into Bronze, end to end."""
    run = run_folder(spark, "synthetic_to_bronze")
    mock_trade_feed(spark, tables_dir, n, seed, list_name, clock, run)
    land_batch(read_topic(spark, f"{run}/{RAW_TOPIC}"), f"{run}/data")
    return read_landed(spark, f"{run}/data")
