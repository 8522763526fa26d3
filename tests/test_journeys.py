"""Messages on their way through several stores, and landings that are stopped and started."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict
from pathlib import Path

import pytest

from tests import brute
from tickvault.plans import feed, journeys, landing
from tickvault.schemas import TOPIC_RECORD
from tickvault.sources.topic import stream_topic
from tickvault.streaming.runner import DRAIN_TRIGGER, run_fanout, stop_when_idle


def _same(a, b) -> bool:
    return a == b or (a != a and b != b)


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_silver_rows_of_the_feed(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    received = {row["frame_id"]: row["received_at"] for row in brute.table_rows(tables_dir, "feed_frames")}
    copies = defaultdict(list)
    for row in feed.feed_ingest(spark, tables_dir).collect():
        if row.topic == "trades.raw" and row.trade_id:
            copies[row.product_id, row.trade_id].append(row)
    got = journeys.feed_to_silver(spark, tables_dir).collect()
    assert len(got) == len(copies) > 0
    times = {}
    for frame in brute.table_rows(tables_dir, "feed_frames"):
        for index, trade in enumerate(brute.decode_frame(frame["payload"])[3] or []):
            times[frame["frame_id"], index] = trade and brute.as_text(trade.get("time"))
    for row in got:
        own = copies[row.product_id, row.trade_id]
        first = min(own, key=lambda m: (m.frame_id, m.trade_index))
        assert (row.frame_id, row.trade_index, row.side, row.copies) == (first.frame_id, first.trade_index, first.side, len(own))
        assert _same(row.price, first.price) and _same(row.size, first.size)
        text = times.get((first.frame_id, first.trade_index))
        expected = brute.event_time(text) if text else received[first.frame_id]
        assert row.event_time == (expected and expected.replace(tzinfo=None))


def test_replayed_messages_keep_their_order(spark, odd):
    records = {}
    for row in brute.table_rows(odd, "raw_messages"):
        records[row["partition"], row["offset"]] = row
    got = journeys.bronze_replay(spark, odd).collect()
    assert len(got) == len(records)
    partitions = defaultdict(list)
    for row in got:
        source = records[row.partition, row.source_offset]
        for column in ("key", "value"):
            assert brute.decode(getattr(row, column)) == brute.decode(source[column])
        assert row.timestamp == source["timestamp"].replace(tzinfo=None)
        partitions[row.partition].append((row.offset, row.source_offset))
    for own in partitions.values():
        own.sort()
        assert [offset for offset, _ in own] == list(range(len(own)))
        assert [source for _, source in own] == sorted(source for _, source in own)


def test_replay_of_a_span_of_time(spark, sf0001):
    start, end = dt.datetime(2025, 3, 5), dt.datetime(2025, 3, 6)
    wanted = {
        (row["partition"], row["offset"])
        for row in brute.table_rows(sf0001, "raw_messages")
        if start <= row["timestamp"].replace(tzinfo=None) < end
    }
    got = journeys.bronze_replay(spark, sf0001, start, end, "trades.again").collect()
    assert {(row.partition, row.source_offset) for row in got} == wanted
    assert {row.topic for row in got} == {"trades.again"}


def _add(spark, root: str, offsets: range) -> None:
    """Made-up messages, every fifth broken."""
    rows = [
        (None, b"broken" if n % 5 == 0 else b'{"type":"trade"}', "trades.raw", 0, n, dt.datetime(2025, 3, 1), 0) for n in offsets
    ]
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(f"{root}/topic")


def _landed(spark, root: str) -> list[int]:
    return sorted(row.kafka_offset for row in landing.read_landed(spark, f"{root}/out").select("kafka_offset").collect())


def test_rows_are_appended_while_the_landing_runs(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _add(spark, root, range(20))
    timer = {"processingTime": "1 second"}
    queries = landing.land_stream(stream_topic(spark, f"{root}/topic"), f"{root}/out", f"{root}/state", trigger=timer)
    try:
        for query in queries:
            query.processAllAvailable()
        assert _landed(spark, root) == list(range(20))
        before = {file: file.stat().st_mtime_ns for file in Path(root, "out").rglob("part-*.parquet")}
        _add(spark, root, range(20, 30))
    finally:
        stop_when_idle(queries)
    assert _landed(spark, root) == list(range(30))
    assert before and all(file.stat().st_mtime_ns == written for file, written in before.items())
    assert not any(query.isActive for query in queries)


def test_a_stop_between_writing_and_committing_lands_each_record_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def drain() -> None:
        records = stream_topic(spark, f"{root}/topic")
        run_fanout(spark, landing.land_stream(records, f"{root}/out", f"{root}/state", trigger=DRAIN_TRIGGER), drain=True)

    for start in (0, 20):
        _add(spark, root, range(start, start + 20))
        drain()
    # Without its commit, the last batch of each query looks as if the job had been killed right after writing.
    for table in ("trades", "trades_dlq"):
        commits = Path(root, "state", "bronze", table, "commits")
        last = max(int(file.name) for file in commits.iterdir() if file.name.isdigit())
        for name in (f"{last}", f".{last}.crc"):
            (commits / name).unlink(missing_ok=True)
    _add(spark, root, range(40, 50))
    drain()
    assert _landed(spark, root) == list(range(50))
