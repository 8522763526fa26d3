"""Row-level views of the Bronze stage over a captured raw topic.

Each job reads ``raw_messages`` from a folder of captured tables and returns one
row per input row (repeats kept), showing one step of the Bronze projection.
They are the same expressions the landing jobs use, exposed for inspection and
for checking each step on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import bronze as B
from tickvault.schemas import BRONZE_COLUMNS, BRONZE_SOURCE, PAYLOAD_TEXT_FIELDS
from tickvault.session import prepare, table_path
from tickvault.sources.topic import read_topic

RAW_TABLE = "raw_messages"


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    rows = B.envelope_project(read_topic(spark, table_path(tables_dir, RAW_TABLE)))
    return B.payload_parse(rows)


def envelope_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage columns with key and value as UTF-8 text."""
    return B.envelope_project(read_topic(spark, table_path(tables_dir, RAW_TABLE)))


def ingest_stamp(spark: SparkSession, tables_dir: str, source_name: str = BRONZE_SOURCE) -> DataFrame:
    """Processing time, its UTC date and the source name on every record."""
    rows = B.envelope_project(read_topic(spark, table_path(tables_dir, RAW_TABLE)))
    return B.ingest_stamp(rows, source_name).select(
        "kafka_partition", "kafka_offset", "ingest_time", "ingest_date", "source"
    )


def payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corrupt flag and every payload field of each message."""
    parsed = _parsed(spark, tables_dir)
    return parsed.select(
        "kafka_partition",
        "kafka_offset",
        "is_corrupt",
        *[F.col(f"p_{name}").alias(name) for name in PAYLOAD_TEXT_FIELDS],
        F.col("p_sequence").alias("sequence"),
    )


def event_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event-time text of each message and its UTC timestamp."""
    parsed = _parsed(spark, tables_dir)
    promoted = B.field_promote(parsed)
    return promoted.select(
        "kafka_partition",
        "kafka_offset",
        B.event_time_text(parsed).alias("time_text"),
        "event_time",
    )


def field_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol, type, price, size, side and event time lifted from each payload."""
    promoted = B.field_promote(_parsed(spark, tables_dir))
    return promoted.select(
        "kafka_partition", "kafka_offset", "event_time", "symbol", "event_type", "price", "size", "side"
    )


def corrupt_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each message is not exactly one JSON object."""
    return _parsed(spark, tables_dir).select("kafka_partition", "kafka_offset", "is_corrupt")


def corrupt_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw text of corrupt messages, null for the others."""
    return B.corrupt_capture(_parsed(spark, tables_dir)).select(
        "kafka_partition", "kafka_offset", "_corrupt_record"
    )


def corrupt_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route of each message; the two routes are disjoint and cover the input."""
    routed = B.fence(
        B.route_column(_parsed(spark, tables_dir)).select("kafka_partition", "kafka_offset", "route")
    )
    good, dlq = routed.where(F.col("route") == "good"), routed.where(F.col("route") == "dlq")
    return good.unionByName(dlq)


def bronze_contract(spark: SparkSession, tables_dir: str, source_name: str = BRONZE_SOURCE) -> DataFrame:
    """Every message projected to the 16 Bronze columns."""
    prepare(spark)
    rows = B.bronze_rows(read_topic(spark, table_path(tables_dir, RAW_TABLE)), source_name)
    return rows.select(*BRONZE_COLUMNS)
