"""Record shapes used across the package.

All fields are nullable: ingestion must never fail on a missing value.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

#: Version stamped on every canonical trade and reject.
SCHEMA_VERSION = "1.0.0"

#: Topic names of the trade feed and its dead-letter queue.
RAW_TOPIC = "trades.raw"
DLQ_TOPIC = "trades.raw.dlq"

#: Partition counts of the two topics.
RAW_TOPIC_PARTITIONS = 3
DLQ_TOPIC_PARTITIONS = 1

#: Default source names: the Bronze job's constant and the feed normaliser's.
BRONZE_SOURCE = "coinbase-ws"
FEED_SOURCE = "coinbase"

#: Broker record as delivered by a Kafka source (and as captured to files).
TOPIC_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

#: Captured WebSocket frame.
FEED_FRAME = StructType(
    [
        StructField("frame_id", LongType()),
        StructField("session_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

#: Configured product list entry.
PRODUCT_LIST_ENTRY = StructType(
    [
        StructField("list_name", StringType()),
        StructField("position", IntegerType()),
        StructField("entry", StringType()),
    ]
)

#: One producer send as logged by the feed client.
SEND_LOG = StructType(
    [
        StructField("send_id", LongType()),
        StructField("producer_id", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("topic", StringType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("outcome", StringType()),
        StructField("error", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("acked_at", TimestampType()),
    ]
)

#: Canonical ten-field trade, in key order of the encoded message.
TRADE_FIELDS = (
    "schema_version",
    "source",
    "type",
    "product_id",
    "trade_id",
    "price",
    "size",
    "side",
    "ts_event",
    "ts_ingest",
)

TRADE = StructType(
    [
        StructField("schema_version", StringType()),
        StructField("source", StringType()),
        StructField("type", StringType()),
        StructField("product_id", StringType()),
        StructField("trade_id", StringType()),
        StructField("price", DoubleType()),
        StructField("size", DoubleType()),
        StructField("side", StringType()),
        StructField("ts_event", StringType()),
        StructField("ts_ingest", StringType()),
    ]
)

#: Text fields lifted from a raw trade or ticker payload (``sequence`` is numeric).
PAYLOAD_TEXT_FIELDS = (
    "type",
    "product_id",
    "time",
    "ts_event",
    "price",
    "size",
    "side",
    "trade_id",
    "best_bid",
    "best_ask",
    "volume_24h",
)

#: The 16 Bronze columns, in table order, shared by the good and dead-letter tables.
BRONZE_COLUMNS = (
    "ingest_time",
    "ingest_date",
    "source",
    "kafka_topic",
    "kafka_partition",
    "kafka_offset",
    "kafka_timestamp",
    "kafka_key",
    "raw_json",
    "event_time",
    "symbol",
    "event_type",
    "price",
    "size",
    "side",
    "_corrupt_record",
)

#: Record key of a landed message.
RECORD_KEY = ("kafka_topic", "kafka_partition", "kafka_offset")
