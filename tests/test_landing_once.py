"""Each record lands once and on the right route, whatever the session was set up with."""

from __future__ import annotations

import math
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from tickvault.functions.numbers import safe_double
from tickvault.plans.landing import land_stream, read_landed
from tickvault.schemas import TOPIC_RECORD
from tickvault.sources.products import resolve_products
from tickvault.sources.topic import batch_options, kafka_options, stream_topic
from tickvault.streaming.runner import DRAIN_TRIGGER, run_fanout


def _record(offset: int, value: str) -> tuple:
    return (b"BTC-USD", value.encode(), "trades.raw", 0, offset, datetime(2025, 3, 1, 12), 0)


def _land(spark, root: str) -> list:
    queries = land_stream(stream_topic(spark, f"{root}/topic"), f"{root}/out", f"{root}/state", trigger=DRAIN_TRIGGER)
    run_fanout(spark, queries, drain=True)
    rows = read_landed(spark, f"{root}/out").select("route", "kafka_offset").collect()
    return sorted((row.route, row.kafka_offset) for row in rows)


def test_a_repeat_across_a_restart_lands_once(spark):
    # Made-up messages; the second names a key twice, which JSON allows.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = [_record(0, '{"type":"trade"}'), _record(1, '{"type":"a","type":"trade"}'), _record(2, "broken")]
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    spark.createDataFrame(first, TOPIC_RECORD).coalesce(1).write.parquet(f"{root}/topic")
    landed = [("dlq", 2), ("good", 0), ("good", 1)]
    assert _land(spark, root) == landed
    again = [*first, _record(3, '{"type":"ticker"}')]
    spark.createDataFrame(again, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(f"{root}/topic")
    assert _land(spark, root) == [*landed, ("good", 3)]


def test_signed_nan_is_a_number_text(spark):
    texts = ["nan", "+nan", "-NAN", " NaN ", "-inf", "nano", None]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    got = [row.x for row in rows.select(safe_double(F.col("text")).alias("x")).collect()]
    assert all(math.isnan(x) for x in got[:4])
    assert got[4:] == [-math.inf, None, None]


def test_a_product_list_may_be_long(spark):
    entries = spark.range(100_001).select(
        F.lit("long").alias("list_name"), F.col("id").cast("int").alias("position"), F.concat(F.lit("P"), "id").alias("entry")
    )
    assert resolve_products(entries, "long").count() == 100_001


def test_a_bounded_read_of_a_topic_starts_at_its_beginning():
    options = batch_options(kafka_options("broker:9092", "trades.raw", max_offsets_per_trigger=10))
    assert options["startingOffsets"] == "earliest"
    assert "maxOffsetsPerTrigger" not in options
