"""Running queries side by side: return when either ends, or wait for both."""

from __future__ import annotations

import datetime as dt

from tickvault.session import run_folder
from tickvault.sources.topic import stream_topic
from tickvault.streaming.runner import run_fanout


def test_fanout_returns_when_either_query_ends(spark, sf0001):
    run = run_folder(spark, "fanout_any_test")
    records = stream_topic(spark, f"{sf0001}/raw_messages.parquet")
    finite = (
        records.writeStream.format("parquet")
        .option("path", f"{run}/a")
        .option("checkpointLocation", f"{run}/ca")
        .trigger(availableNow=True)
        .start()
    )
    endless = (
        records.writeStream.format("parquet")
        .option("path", f"{run}/b")
        .option("checkpointLocation", f"{run}/cb")
        .trigger(processingTime="1 second")
        .start()
    )
    run_fanout(spark, [finite, endless], drain=False)
    assert not finite.isActive and not endless.isActive
    total = spark.read.parquet(f"{sf0001}/raw_messages.parquet").count()
    assert spark.read.parquet(f"{run}/a").count() == total


def test_fanout_drain_waits_for_both(spark, sf0001):
    run = run_folder(spark, "fanout_all_test")
    records = stream_topic(spark, f"{sf0001}/raw_messages.parquet")
    queries = [
        records.writeStream.format("parquet")
        .option("path", f"{run}/{name}")
        .option("checkpointLocation", f"{run}/c{name}")
        .trigger(availableNow=True)
        .start()
        for name in ("a", "b")
    ]
    run_fanout(spark, queries, drain=True)
    total = spark.read.parquet(f"{sf0001}/raw_messages.parquet").count()
    assert spark.read.parquet(f"{run}/a").count() == spark.read.parquet(f"{run}/b").count() == total


def test_state_partitions_are_set_only_while_starting(spark):
    from tickvault.streaming.runner import default_state_partitions, starting_with_state_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    expected = min(int(before), spark.sparkContext.defaultParallelism)
    assert default_state_partitions(spark) == expected
    with starting_with_state_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_a_late_quote_never_replaces_a_newer_one(spark):
    """The tickers are made up for the test; the table is read after each of three starts."""
    from tickvault.plans.streams import QUOTE_TABLE, run_latest_quotes
    from tickvault.schemas import TOPIC_RECORD
    from tickvault.streaming.current import read_current

    run = run_folder(spark, "quotes_test")
    arrivals = [("10:05", "100", "BTC-USD"), ("10:01", "90", "BTC-USD"), ("10:09", "110", "ETH-USD")]
    seen = []
    for offset, (minute, price, product) in enumerate(arrivals):
        value = f'{{"type":"ticker","product_id":"{product}","price":"{price}","time":"2025-03-01T{minute}:00Z"}}'
        at = dt.datetime(2025, 3, 1, 11, offset)
        record = (None, value.encode(), "trades.raw", 0, offset, at, 0)
        spark.createDataFrame([record], TOPIC_RECORD).write.mode("append").parquet(f"{run}/topic")
        run_latest_quotes(spark, f"{run}/topic", f"{run}/quotes", f"{run}/c", {"availableNow": True}).awaitTermination()
        seen.append({row.product_id: row.price for row in read_current(spark, f"{run}/quotes", QUOTE_TABLE).collect()})
    assert seen == [{"BTC-USD": "100"}, {"BTC-USD": "100"}, {"BTC-USD": "100", "ETH-USD": "110"}]
