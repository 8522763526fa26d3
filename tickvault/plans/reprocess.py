"""Bringing Bronze tables that an older landing wrote up to today's rules.

The tables keep the text of every message, so the topic is not needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.operators import bronze as B
from tickvault.operators.dedup import POSITION, distinct_records
from tickvault.schemas import BRONZE_COLUMNS
from tickvault.session import prepare, stored
from tickvault.sinks.bronze import BRONZE_SCHEMA, bronze_dlq_path, bronze_trades_path

#: Columns that stay as they landed; all others are derived from the text again.
KEPT_COLUMNS = (
    "ingest_time",
    "ingest_date",
    "source",
    "kafka_topic",
    "kafka_partition",
    "kafka_offset",
    "kafka_timestamp",
    "kafka_key",
    "raw_json",
)
TABLES = {"good": bronze_trades_path, "dlq": bronze_dlq_path}


def _landed_before(spark: SparkSession, root: str) -> DataFrame:
    """Both old tables; of repeated records the first to land comes first by position."""
    place = F.struct("ingest_time", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    good, dlq = (
        spark.read.schema(BRONZE_SCHEMA).parquet(path(root)).select(F.lit(route).alias("old_route"), *KEPT_COLUMNS, place.alias(POSITION))
        for route, path in TABLES.items()
    )
    return good.unionByName(dlq)


def reprocess(spark: SparkSession, old_root: str, new_root: str) -> None:
    """Write both Bronze tables below ``old_root`` anew below ``new_root``, each record in its right table.

    Every record is kept once, however often and in whichever table it was.  The new tables also have a
    column ``old_route``, the table that the record was in.
    """
    prepare(spark)
    record_id = ("kafka_topic", "kafka_partition", "kafka_offset")
    kept = distinct_records(_landed_before(spark, old_root), record_id)
    rows = stored(B.route_column(B.corrupt_capture(B.field_promote(B.payload_parse(kept)))).select("route", "old_route", *BRONZE_COLUMNS), "reprocessed")
    for route, path in TABLES.items():
        rows.where(F.col("route") == route).drop("route").write.partitionBy("ingest_date").parquet(path(new_root))


def read_reprocessed(spark: SparkSession, root: str) -> DataFrame:
    """Both tables that :func:`reprocess` wrote, with each record's table before (``old_route``) and now (``route``)."""
    good, dlq = (
        spark.read.schema(f"old_route string, {BRONZE_SCHEMA}").parquet(path(root)).select("old_route", F.lit(route).alias("route"), *BRONZE_COLUMNS)
        for route, path in TABLES.items()
    )
    return good.unionByName(dlq)
