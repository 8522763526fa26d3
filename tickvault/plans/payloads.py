"""Jobs on whole JSON payloads, whatever fields they have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.jsonobj import is_json_object, is_single_object, parse_wrapped, path, text_field, text_fields, variant_field
from tickvault.functions.text import utf8_text
from tickvault.functions.times import utc_date
from tickvault.operators.bronze import fence
from tickvault.operators.messages import message_key
from tickvault.operators.quality import trade_reason
from tickvault.schemas import PAYLOAD_TEXT_FIELDS, RAW_TOPIC, RAW_TOPIC_PARTITIONS, TRADE_FIELDS
from tickvault.session import prepare, run_folder, stored, table_path
from tickvault.sinks.topic import to_topic_records, write_topic_files
from tickvault.sources.topic import read_topic

_RECORD = ("topic", "partition", "offset")
_BLANKS = " \t\r\n"


def _objects(records: DataFrame) -> DataFrame:
    """``records`` with the message parsed as ``wrapped``, null unless it is exactly one JSON object."""
    text = utf8_text(F.col("value"))
    parsed = records.withColumn("wrapped", parse_wrapped(text))
    return parsed.withColumn("wrapped", F.when(is_single_object(text, F.col("wrapped")), F.col("wrapped")))


def json_type(value: Column) -> Column:
    """The JSON type of a variant: string, number, boolean, null, object or array."""
    shape = F.schema_of_variant(value)
    return (
        F.when(shape.startswith("OBJECT"), "object")
        .when(shape.startswith("ARRAY"), "array")
        .when(shape == "STRING", "string")
        .when(shape == "BOOLEAN", "boolean")
        .when(shape == "VOID", "null")
        .otherwise("number")
    )


# -- field profile -----------------------------------------------------------------------------


def payload_fields(records: DataFrame) -> DataFrame:
    """Messages per arrival date, event type, top-level field and JSON type of its value.

    Repeated captures of a record count once.  Each message is reduced to the list of its fields and
    their types first; few such lists occur, so they are counted before they are taken apart.
    """
    objects = _objects(records).where("wrapped IS NOT NULL")
    fields = F.map_entries(F.try_variant_get("wrapped", path(), "map<string,variant>"))
    shape = F.transform(fields, lambda f: F.struct(f["key"].alias("field"), json_type(f["value"]).alias("json_type")))
    shapes = objects.select(
        *_RECORD,
        utc_date(F.col("timestamp")).alias("arrival_date"),
        text_field(F.col("wrapped"), "type").alias("event_type"),
        F.array_sort(shape).alias("shape"),
    ).dropDuplicates(list(_RECORD))
    counted = shapes.groupBy("arrival_date", "event_type", "shape").agg(F.count(F.lit(1)).alias("n"))
    return (
        counted.select("arrival_date", "event_type", F.inline("shape"), "n")
        .groupBy("arrival_date", "event_type", "field", "json_type")
        .agg(F.sum("n").alias("messages"))
        .withColumn("in_schema", F.col("field").isin(*PAYLOAD_TEXT_FIELDS, "sequence"))
    )


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields and value types the messages of the raw topic carry per day."""
    prepare(spark)
    return payload_fields(read_topic(spark, table_path(tables_dir, "raw_messages")))


# -- repair of rejected trades -----------------------------------------------------------------


def repaired_trades(rejects: DataFrame) -> DataFrame:
    """Rejected trades with their side and event time repaired, and what is then wrong with them.

    The side loses surrounding blanks and is lower-cased; a missing or empty event time becomes the
    time of ingest.  All other fields stay as they are, unknown ones included.  ``outcome`` is
    ``republished`` for trades that are valid now, ``rejected`` for others and ``unreadable`` where
    the message holds no trade.  Repeated captures of a record give one row.
    """
    original = variant_field(F.col("wrapped"), "original")
    read = _objects(rejects.dropDuplicates(list(_RECORD))).select(
        *_RECORD,
        F.coalesce(is_json_object(original), F.lit(False)).alias("readable"),
        F.try_variant_get(original, "$", "map<string,variant>").alias("fields"),
        text_fields(F.col("wrapped"), TRADE_FIELDS, "original").alias("old"),
    )
    has_side = F.schema_of_variant(F.col("fields")["side"]) == "STRING"
    new_side = F.when(has_side, F.lower(F.btrim(F.col("old.side"), F.lit(_BLANKS)))).otherwise(F.col("old.side"))
    no_time = F.coalesce(F.col("old.ts_event"), F.lit("")) == ""
    changed = fence(
        read.withColumns(
            {
                "side": new_side,
                "ts_event": F.when(no_time, F.col("old.ts_ingest")).otherwise(F.col("old.ts_event")),
                "new_side": F.when(has_side, new_side.cast("variant")),
                "new_time": F.when(no_time, F.col("fields")["ts_ingest"]),
            }
        )
    )
    trade = {name: F.col(f"old.{name}") for name in TRADE_FIELDS} | {"side": F.col("side"), "ts_event": F.col("ts_event")}
    judged = changed.withColumn("reason", F.when(F.col("readable"), trade_reason(trade, as_text=True)))
    outcome = F.when(~F.col("readable"), "unreadable").when(F.col("reason").isNull(), "republished").otherwise("rejected")
    repaired = F.map_concat(
        F.map_filter("fields", lambda name, _: ~name.isin("side", "ts_event")),
        F.map_from_entries(
            F.array(
                F.struct(F.lit("side"), F.coalesce("new_side", F.col("fields")["side"])),
                F.struct(F.lit("ts_event"), F.coalesce("new_time", F.col("fields")["ts_event"])),
            )
        ),
    )
    sent = F.col("outcome") == "republished"
    return judged.withColumn("outcome", outcome).select(
        *_RECORD,
        "outcome",
        "reason",
        "side",
        "ts_event",
        F.when(sent, message_key(F.col("old.product_id"))).alias("message_key"),
        F.when(sent, F.to_json(repaired, {"ignoreNullFields": "false"}).cast("binary")).alias("message_value"),
    )


def reject_redrive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair dead-lettered trades, publish the valid ones to the trade topic and keep the others apart."""
    prepare(spark)
    run = run_folder(spark, "reject_redrive")
    repaired = stored(repaired_trades(read_topic(spark, table_path(tables_dir, "reject_messages"))), "repaired_trades")
    sent = repaired.where("outcome = 'republished'").select(
        F.lit(RAW_TOPIC).alias("topic"),
        F.col("message_key").alias("key"),
        F.col("message_value").alias("value"),
        F.col("partition").alias("from_partition"),
        F.col("offset").alias("from_offset"),
    )
    records = to_topic_records(spark, sent, RAW_TOPIC_PARTITIONS, ("from_partition", "from_offset"))
    write_topic_files(records, f"{run}/{RAW_TOPIC}")
    repaired.where("outcome <> 'republished'").write.partitionBy("outcome").parquet(f"{run}/kept")
    return repaired
