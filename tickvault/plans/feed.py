"""Feed ingest: captured exchange frames to the trade and dead-letter topics.

``ingest_frames`` is the whole stage as one DataFrame transform (no shuffle:
the product list is a small broadcast table).  It returns the outgoing
messages and, separately, the frames that could not be decoded.  The job
functions below expose each step over a folder of captured tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.numbers import safe_double
from tickvault.functions.times import default_time_text, iso_utc_text
from tickvault.operators import feed as FD
from tickvault.operators.messages import message_key, reject_value, trade_value
from tickvault.operators.quality import reject_envelope, validate_trades
from tickvault.schemas import (
    DLQ_TOPIC,
    DLQ_TOPIC_PARTITIONS,
    FEED_SOURCE,
    RAW_TOPIC,
    RAW_TOPIC_PARTITIONS,
    TRADE_FIELDS,
)
from tickvault.session import prepare, run_folder, table_path
from tickvault.sinks.topic import to_topic_records, write_topic_files
from tickvault.sources.captured import read_frames, read_product_lists
from tickvault.sources.products import resolve_products

FRAMES_TABLE = "feed_frames"
PRODUCTS_TABLE = "product_lists"

#: Columns of an outgoing feed message, in order.
MESSAGE_COLUMNS = (
    "frame_id",
    "trade_index",
    "topic",
    "reason",
    "product_id",
    "trade_id",
    "price",
    "size",
    "side",
    "ts_event",
    "message_key",
    "message_value",
)


def ingest_frames(
    frames: DataFrame,
    products: DataFrame,
    source_name: str = FEED_SOURCE,
    clock: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Frames to outgoing messages, plus the undecodable frames.

    Messages: one row per trade element of each kept ``market_trades`` frame,
    with the validation ``reason`` (null when valid), the destination
    ``topic``, ``message_key`` and the encoded ``message_value`` (the trade,
    or its reject envelope).
    """
    clock = F.current_timestamp() if clock is None else clock
    decoded = FD.frame_decode(frames)
    undecodable = decoded.where(~F.col("decoded")).select(*frames.columns)
    kept = FD.product_filter(FD.frame_type_filter(decoded), products)
    trades = FD.trade_normalize(FD.trade_explode(kept), source_name, clock)
    checked = reject_envelope(validate_trades(trades), clock)
    valid = F.col("reason").isNull()
    messages = checked.select(
        "frame_id",
        "trade_index",
        F.when(valid, F.lit(RAW_TOPIC)).otherwise(F.lit(DLQ_TOPIC)).alias("topic"),
        "reason",
        *[c for c in MESSAGE_COLUMNS[4:10]],
        message_key(F.col("product_id")).alias("message_key"),
        F.when(valid, trade_value())
        .otherwise(
            reject_value(
                F.col("reason"),
                F.col("original"),
                F.col("reject_schema_version"),
                F.col("reject_ts_ingest"),
            )
        )
        .alias("message_value"),
        "original",
        "reject_schema_version",
        "reject_ts_ingest",
    )
    return messages, undecodable


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_frames(spark, table_path(tables_dir, FRAMES_TABLE))


def _products(spark: SparkSession, tables_dir: str, list_name: str) -> DataFrame:
    return resolve_products(read_product_lists(spark, table_path(tables_dir, PRODUCTS_TABLE)), list_name)


def _exploded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.trade_explode(FD.frame_type_filter(FD.frame_decode(_frames(spark, tables_dir))))


def _normalized(spark: SparkSession, tables_dir: str, source_name: str = FEED_SOURCE) -> DataFrame:
    return FD.trade_normalize(_exploded(spark, tables_dir), source_name)


def _messages(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    messages, _ = ingest_frames(_frames(spark, tables_dir), _products(spark, tables_dir, list_name))
    return messages


# -- jobs over a folder of captured tables -------------------------------------------------


def frame_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured frames, one row per received message, unchanged."""
    return _frames(spark, tables_dir).select("frame_id", "session_id", "received_at", "payload")


def frame_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each frame decodes, with its type and product."""
    return FD.frame_decode(_frames(spark, tables_dir)).select(
        "frame_id", "decoded", "frame_type", "product_id"
    )


def frame_type_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market-trade frames with their number of trades."""
    kept = FD.frame_type_filter(FD.frame_decode(_frames(spark, tables_dir)))
    return kept.select("frame_id", "product_id", "n_trades")


def product_list_resolve(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """The accepted symbols of the default product list."""
    return _products(spark, tables_dir, list_name).select("product_id", "first_position")


def product_filter(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """Market-trade frames for listed products, plus frames without a product."""
    kept = FD.frame_type_filter(FD.frame_decode(_frames(spark, tables_dir)))
    return FD.product_filter(kept, _products(spark, tables_dir, list_name)).select(
        "frame_id", "product_id", "n_trades"
    )


def trade_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trade element of each market-trade frame."""
    return _exploded(spark, tables_dir).select(
        "frame_id", "trade_index", "product_id", "trade_id", "price", "size", "side", "time"
    )


def trade_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical ten-field trade of each exploded element."""
    return _normalized(spark, tables_dir).select("frame_id", "trade_index", *TRADE_FIELDS)


def safe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and size text of each element as doubles."""
    exploded = _exploded(spark, tables_dir)
    return exploded.select(
        "frame_id",
        "trade_index",
        safe_double(F.col("price")).alias("price"),
        safe_double(F.col("size")).alias("size"),
    )


def side_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased side of each element."""
    exploded = _exploded(spark, tables_dir)
    return exploded.select("frame_id", "trade_index", FD.side_normalize(F.col("side")).alias("side"))


def event_time_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each element's time text, or the ingest clock when it has none."""
    exploded = _exploded(spark, tables_dir)
    return exploded.select(
        "frame_id",
        "trade_index",
        default_time_text(F.col("time"), F.current_timestamp()).alias("ts_event"),
    )


def iso_time_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival time of each frame as ISO-8601 UTC text."""
    return _frames(spark, tables_dir).select(
        "frame_id", iso_utc_text(F.col("received_at")).alias("received_text")
    )


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each normalised trade encoded as compact UTF-8 JSON."""
    return _normalized(spark, tables_dir).select("frame_id", "trade_index", trade_value().alias("value"))


def message_key_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each normalised trade's message key."""
    return _normalized(spark, tables_dir).select(
        "frame_id", "trade_index", message_key(F.col("product_id")).alias("key")
    )


def feed_ingest(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """The frame ingest of one product list: every outgoing message, sent to its file topic."""
    run = run_folder(spark, "feed_ingest")
    return publish_all(spark, _messages(spark, tables_dir, list_name), run).select(*MESSAGE_COLUMNS)


def undecodable_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The side output of the frame ingest: frames that could not be decoded."""
    _, undecodable = ingest_frames(
        _frames(spark, tables_dir), _products(spark, tables_dir, "default")
    )
    return undecodable


def reject_envelope_view(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """Rejected feed trades wrapped with version, reason, record and reject time."""
    messages = _messages(spark, tables_dir, list_name)
    return messages.where(F.col("reason").isNotNull()).select(
        "frame_id",
        "trade_index",
        F.col("reject_schema_version").alias("schema_version"),
        "reason",
        "original",
        F.col("reject_ts_ingest").alias("ts_ingest"),
    )


def publish_files(
    spark: SparkSession, messages: DataFrame, topic: str, topic_path: str | None = None
) -> DataFrame:
    """Messages bound for ``topic`` as topic records with partitions and offsets.

    When ``topic_path`` is given the records are also appended there as a file
    topic.  Returns the records with ``frame_id`` and ``trade_index`` for lineage.
    """
    partitions = RAW_TOPIC_PARTITIONS if topic == RAW_TOPIC else DLQ_TOPIC_PARTITIONS
    outgoing = messages.where(F.col("topic") == topic).select(
        "frame_id",
        "trade_index",
        "topic",
        F.col("message_key").alias("key"),
        F.col("message_value").alias("value"),
    )
    records = to_topic_records(spark, outgoing, partitions, ("frame_id", "trade_index"))
    if topic_path is not None:
        write_topic_files(records, topic_path)
    return records.select("frame_id", "trade_index", "topic", "partition", "offset", "key", "value")


def publish_all(spark: SparkSession, messages: DataFrame, out_root: str) -> DataFrame:
    """Send valid trades and rejects to the file topics ``<out_root>/<topic>``; return what was sent.

    The messages are stored first, so both topics and the result carry the same ingest times.
    """
    messages.write.parquet(f"{out_root}/messages")
    sent = spark.read.schema(messages.schema).parquet(f"{out_root}/messages")
    for topic in (RAW_TOPIC, DLQ_TOPIC):
        publish_files(spark, sent, topic, f"{out_root}/{topic}")
    return sent


def trade_topic_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feed trades published to a file topic ``trades.raw``."""
    run = run_folder(spark, "trade_topic_sink")
    return publish_files(spark, _messages(spark, tables_dir), RAW_TOPIC, f"{run}/{RAW_TOPIC}")


def reject_topic_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed trades published to a file topic ``trades.raw.dlq``."""
    run = run_folder(spark, "reject_topic_sink")
    return publish_files(spark, _messages(spark, tables_dir), DLQ_TOPIC, f"{run}/{DLQ_TOPIC}")
