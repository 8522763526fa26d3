"""Delivery audits over the captured topics and the producers' send log.

The trade topic and its dead-letter topic are read together.  Every report is
an aggregation or join planned by Spark; where a grouping key has only a few
values (a topic partition) the work is pre-aggregated on finer keys first so
no task receives a whole partition's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.times import millis_between
from tickvault.functions.jsonobj import is_single_object, parse_wrapped
from tickvault.functions.text import utf8_bytes, utf8_text
from tickvault.operators.bronze import fence
from tickvault.operators.dedup import distinct_records, repeated_rows
from tickvault.operators.gaps import missing_runs
from tickvault.operators.joins import checked_join
from tickvault.session import prepare, table_path
from tickvault.sources.captured import read_send_log
from tickvault.sources.topic import read_topic

RAW_TABLE = "raw_messages"
REJECT_TABLE = "reject_messages"
SEND_LOG_TABLE = "send_log"

#: Offsets per block when looking for gaps; bounds the rows one task orders.
GAP_BLOCK = 1 << 20


def captured_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw and dead-letter topics as one table of broker records (repeats kept)."""
    prepare(spark)
    raw = read_topic(spark, table_path(tables_dir, RAW_TABLE))
    dlq = read_topic(spark, table_path(tables_dir, REJECT_TABLE))
    return raw.unionByName(dlq)


def with_corrupt_flag(records: DataFrame) -> DataFrame:
    """Add ``is_corrupt``: the value is not exactly one JSON object."""
    text = utf8_text(F.col("value"))
    return fence(records.withColumn("is_corrupt", ~is_single_object(text, parse_wrapped(text))))


# -- offsets ---------------------------------------------------------------------------------


def delivery_audit_of(records: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets, offset range, missing offsets, repeated rows."""
    per_offset = records.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("rows"))
    return per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing_offsets"),
        (F.sum("rows") - F.count(F.lit(1))).alias("repeated_rows"),
    )


def offset_gaps_of(records: DataFrame, block: int = GAP_BLOCK) -> DataFrame:
    """Maximal runs of missing offsets inside each partition's observed range."""
    return missing_runs(records, ["topic", "partition"], "offset", block)


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition of both topics: messages, offset range, missing offsets, repeats."""
    return delivery_audit_of(captured_topics(spark, tables_dir))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run of missing offsets in every partition of both topics."""
    return offset_gaps_of(captured_topics(spark, tables_dir))


# -- repeated captures and retries -------------------------------------------------------------


def capture_duplicates_of(records: DataFrame) -> DataFrame:
    """Records held by more than one captured row, and whether the copies differ."""
    repeated = repeated_rows(records)
    content = F.struct("key", "value", "timestamp", "timestampType")
    return repeated.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        (~F.min(content).eqNullSafe(F.max(content))).alias("conflicting"),
    )


def retry_duplicates_of(records: DataFrame) -> DataFrame:
    """Identical messages (topic, key, value) landed at two or more offsets.

    Groups are first found by a 64-bit hash of key and value, which shuffles only
    small columns; only the messages of hash groups with repeats are parsed
    (corrupt values are ignored; a group shares one value, so it is corrupt as
    a whole or not at all) and grouped on their exact bytes.
    """
    hashed = distinct_records(records).withColumn(
        "_h", F.xxhash64(F.coalesce(F.col("key"), F.lit(b"\x00null")), "value")
    )
    candidates = (
        hashed.groupBy("topic", "_h").count().where(F.col("count") > 1).select("topic", "_h")
    )
    suspects = with_corrupt_flag(checked_join(hashed, candidates, ["topic", "_h"], "left_semi"))
    at = F.struct("partition", "offset")
    groups = suspects.where(~F.col("is_corrupt")).groupBy("topic", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(at).alias("_first"),
        F.array_sort(F.collect_list(at)).alias("_all"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "topic",
        F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("first_offset"),
        "copies",
        F.transform("_all", lambda x: x["offset"]).alias("offsets"),
    )


def capture_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records captured more than once, and any copies that conflict."""
    return capture_duplicates_of(captured_topics(spark, tables_dir))


def retry_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical messages that landed at more than one offset (producer retries)."""
    return retry_duplicates_of(captured_topics(spark, tables_dir))


def partition_skew_of(records: DataFrame) -> DataFrame:
    """Per topic partition: record count, null keys, distinct keys and the most frequent key.

    Counts are first taken per (topic, partition, key) with map-side
    combining, so a hot key never sends its rows to one task.
    """
    per_key = distinct_records(records).groupBy("topic", "partition", "key").agg(
        F.count(F.lit(1)).alias("n")
    )
    keyed = F.col("key").isNotNull()
    top = F.min(F.when(keyed, F.struct((-F.col("n")).alias("neg"), F.col("key").alias("key"))))
    summary = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("messages"),
        F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).alias("null_key_messages"),
        F.count(F.when(keyed, F.lit(1))).alias("distinct_keys"),
        top.alias("_top"),
    )
    return summary.select(
        "topic",
        "partition",
        F.col("messages").cast("bigint").alias("messages"),
        F.col("null_key_messages").cast("bigint").alias("null_key_messages"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        utf8_text(F.col("_top.key")).alias("top_key"),
        (-F.col("_top.neg")).cast("bigint").alias("top_key_messages"),
        ((-F.col("_top.neg")) / F.col("messages")).alias("top_key_share"),
    )


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How concentrated each topic partition is on its most frequent key."""
    return partition_skew_of(captured_topics(spark, tables_dir))


# -- send log --------------------------------------------------------------------------------


def _send_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_send_log(spark, table_path(tables_dir, SEND_LOG_TABLE))


def _captured_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(captured_topics(spark, tables_dir))


def _digest(data):
    """SHA-256 of bytes (null stays null): 32 bytes shuffled instead of the message body."""
    return F.sha2(data, 256)


def roundtrip_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered sends whose record is missing from the captured topic or differs from what was sent.

    Both sides are joined on (topic, partition, offset) and compare SHA-256
    digests of the message bytes, so message bodies are not shuffled.
    """
    sends = (
        _send_log(spark, tables_dir)
        .where(F.col("outcome") == "delivered")
        .select(
            "send_id",
            "topic",
            "partition",
            "offset",
            utf8_bytes(F.col("key")).alias("_sent_key"),
            _digest(utf8_bytes(F.col("value"))).alias("_sent_value"),
        )
    )
    captured = _captured_once(spark, tables_dir).select(
        "topic",
        "partition",
        "offset",
        F.lit(True).alias("_found"),
        F.col("key").alias("_key"),
        _digest(F.col("value")).alias("_value"),
    )
    joined = sends.join(captured, ["topic", "partition", "offset"], "left")
    same = F.col("_value").eqNullSafe(F.col("_sent_value")) & F.col("_key").eqNullSafe(F.col("_sent_key"))
    status = F.when(F.col("_found").isNull(), F.lit("missing")).when(~same, F.lit("mismatch"))
    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("send_id", "topic", "partition", "offset", "status")
    )


def failed_but_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sends reported as failed whose exact message landed anyway, with the landed copy count.

    Failed sends are few; they are broadcast when their counted size allows,
    so the captured topics are scanned without a shuffle.
    """
    failed = (
        _send_log(spark, tables_dir)
        .where(F.col("outcome") == "failed")
        .select(
            "send_id",
            "topic",
            utf8_bytes(F.col("key")).alias("_key"),
            utf8_bytes(F.col("value")).alias("_value"),
        )
        .withColumn("_h", F.xxhash64("_value"))
    )
    captured = _captured_once(spark, tables_dir).withColumn("_h", F.xxhash64("value"))
    matched = checked_join(captured, failed, ["topic", "_h"], "inner").where(
        (F.col("value") == F.col("_value")) & F.col("key").eqNullSafe(F.col("_key"))
    )
    return matched.groupBy("send_id", "topic").agg(F.count(F.lit(1)).alias("landed_copies"))


def send_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer sends by topic, outcome and error, with time span and acknowledgements."""
    return _send_log(spark, tables_dir).groupBy("topic", "outcome", "error").agg(
        F.count(F.lit(1)).alias("sends"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
        F.count("acked_at").alias("acked"),
    )


def delivery_latency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Acknowledgement latency per topic and producer: exact count, approximate p50 and p99.

    ``percentile_approx`` keeps a mergeable sketch per group, so a busy
    producer is combined map-side; ``accuracy`` 10000 bounds the rank error
    at 0.01 %.
    """
    delivered = _send_log(spark, tables_dir).where(
        (F.col("outcome") == "delivered") & F.col("acked_at").isNotNull()
    )
    latency = millis_between(F.col("acked_at"), F.col("sent_at"))
    q = F.percentile_approx(latency, [0.5, 0.99], accuracy)
    return (
        delivered.groupBy("topic", "producer_id")
        .agg(F.count(F.lit(1)).alias("sends"), q.alias("_q"))
        .select("topic", "producer_id", "sends", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
    )


__all__ = [
    "capture_duplicate_report",
    "delivery_audit",
    "delivery_latency_quantiles",
    "failed_but_landed",
    "offset_gap_report",
    "partition_skew_report",
    "retry_duplicate_report",
    "roundtrip_reconcile",
    "send_outcome_summary",
]


def send_to_land_latency(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per topic partition: delivered sends found in the capture and how long they took to land.

    A send is matched to the captured record at its reported (topic, partition,
    offset) holding the same key and value.  ``land_ms`` is the record's broker
    timestamp minus the send time; ``ack_ms`` the acknowledgement time minus
    the broker timestamp.  Counts are exact, quantiles approximate (rank error
    at most 1 / ``accuracy``).
    """
    sends = (
        _send_log(spark, tables_dir)
        .where(F.col("outcome") == "delivered")
        .select(
            "topic",
            "partition",
            "offset",
            "sent_at",
            "acked_at",
            utf8_bytes(F.col("key")).alias("_sent_key"),
            _digest(utf8_bytes(F.col("value"))).alias("_sent_value"),
        )
    )
    captured = _captured_once(spark, tables_dir).select(
        "topic", "partition", "offset", "timestamp", "key", _digest(F.col("value")).alias("_value")
    )
    matched = sends.join(captured, ["topic", "partition", "offset"]).where(
        F.col("_value").eqNullSafe(F.col("_sent_value")) & F.col("key").eqNullSafe(F.col("_sent_key"))
    )
    land = millis_between(F.col("timestamp"), F.col("sent_at"))
    ack = millis_between(F.col("acked_at"), F.col("timestamp"))
    q_land = F.percentile_approx(land, [0.5, 0.99], accuracy)
    q_ack = F.percentile_approx(ack, [0.5, 0.99], accuracy)
    return (
        matched.groupBy("topic", "partition")
        .agg(F.count(F.lit(1)).alias("landed_sends"), q_land.alias("_land"), q_ack.alias("_ack"))
        .select(
            "topic",
            "partition",
            "landed_sends",
            F.col("_land")[0].alias("land_p50_ms"),
            F.col("_land")[1].alias("land_p99_ms"),
            F.col("_ack")[0].alias("ack_p50_ms"),
            F.col("_ack")[1].alias("ack_p99_ms"),
        )
    )
