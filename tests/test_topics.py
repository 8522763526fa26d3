"""Topic publishing, offsets, generated trades, compaction and backfill."""

from __future__ import annotations

import json
from operator import attrgetter
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tickvault.operators.offsets import assign_offsets
from tickvault.plans import compaction, feed, landing, mock, streams
from tickvault.schemas import TRADE_FIELDS
from tickvault.session import run_folder
from tickvault.sinks.bronze import bronze_trades_path, read_bronze
from tickvault.sources.captured import read_product_lists
from tickvault.sources.products import resolve_products
from tickvault.sources.synthetic import synthetic_trades
from tickvault.sources.topic import read_topic


def _check_partition_offsets(rows):
    by_partition = defaultdict(list)
    partitions_of_key = defaultdict(set)
    for r in rows:
        by_partition[r.partition].append(r.offset)
        if r.key is not None:
            partitions_of_key[r.key].add(r.partition)
    for offsets in by_partition.values():
        assert sorted(offsets) == list(range(len(offsets)))
    assert all(len(p) == 1 for p in partitions_of_key.values())


def test_trade_topic_offsets_are_gap_free_and_keys_stay_together(spark, sf001):
    rows = feed.trade_topic_sink(spark, sf001).collect()
    assert rows and all(r.topic == "trades.raw" and 0 <= r.partition <= 2 for r in rows)
    _check_partition_offsets(rows)
    valid = feed.feed_ingest(spark, sf001).where(F.col("topic") == "trades.raw").count()
    assert len(rows) == valid


def test_reject_topic_single_partition(spark, odd):
    rows = feed.reject_topic_sink(spark, odd).collect()
    assert {r.partition for r in rows} <= {0}
    _check_partition_offsets(rows)


def test_assign_offsets_over_many_tasks(spark):
    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") % 3).cast("int").alias("partition"),
        F.col("id").alias("n"),
        F.lit(None).cast("binary").alias("key"),
    )
    rows = assign_offsets(spark, df, ["n"]).collect()
    _check_partition_offsets(rows)
    for r in rows:  # offsets follow the ordering column inside each partition
        assert r.offset == r.n // 3


def test_synthetic_trades_reproducible_and_in_range(spark, sf001):
    products = resolve_products(read_product_lists(spark, f"{sf001}/product_lists.parquet"), "extended")
    clock = F.lit("2025-03-01 00:00:00").cast("timestamp")
    a = synthetic_trades(spark, products, 3000, seed=7, clock=clock, partitions=2).collect()
    b = synthetic_trades(spark, products, 3000, seed=7, clock=clock, partitions=11).collect()
    c = synthetic_trades(spark, products, 3000, seed=8, clock=clock, partitions=2).collect()
    key = attrgetter("row_index")
    assert sorted(a, key=key) == sorted(b, key=key)
    assert sorted(a, key=key) != sorted(c, key=key)
    listed = {r.product_id for r in products.collect()}
    counts = Counter(r.product_id for r in a)
    assert set(counts) <= listed and len(counts) > len(listed) // 2
    for r in a:
        low, high = (20000, 80000) if r.product_id.startswith("BTC") else (900, 6000)
        assert low <= r.price <= high and round(r.price, 2) == r.price
        assert 0.0004 <= r.size <= 0.6 and round(r.size, 6) == r.size
        assert r.side in ("buy", "sell") and 10_000_000 <= r.trade_id <= 99_999_999
        assert r.ts_event == r.ts_ingest == "2025-03-01T00:00:00+00:00"


def test_mock_feed_round_trips_through_bronze(spark, sf0001):
    feed_rows = mock.mock_trade_feed(spark, sf0001, n=500, seed=3).collect()
    assert all(r.topic == "trades.raw" for r in feed_rows)
    for r in feed_rows[:50]:
        body = json.loads(r.message_value)
        assert list(body) == list(TRADE_FIELDS) and body["trade_id"] == r.trade_id
    landed = mock.synthetic_to_bronze(spark, sf0001, n=500, seed=3).collect()
    assert len(landed) == 500 and all(r.route == "good" and r._corrupt_record is None for r in landed)
    assert all(r.event_time is not None and r.event_type == "trade" for r in landed)
    want = Counter((r.product_id, r.price, r.size, r.side) for r in feed_rows)
    got = Counter((r.symbol, float(r.price), float(r.size), r.side) for r in landed)
    assert got == want


def test_mock_feed_publishes_every_message_it_returns(spark, sf0001):
    run = run_folder(spark, "mock_feed_test")
    returned = mock.mock_trade_feed(spark, sf0001, n=300, seed=5, out_root=run).collect()
    sent = read_topic(spark, f"{run}/trades.raw").collect()
    assert Counter((bytes(r.message_key), bytes(r.message_value)) for r in returned) == Counter(
        (bytes(r.key), bytes(r.value)) for r in sent
    )
    for partition in {r.partition for r in sent}:
        offsets = sorted(r.offset for r in sent if r.partition == partition)
        assert offsets == list(range(len(offsets)))


def test_compaction_keeps_rows_and_reduces_files(spark, sf001):
    root = run_folder(spark, "compaction_test")
    landing.land_batch(read_topic(spark, f"{sf001}/raw_messages.parquet").repartition(40), root)
    table = bronze_trades_path(root)
    before = read_bronze(spark, table)
    files_before = len(before.inputFiles())
    rows_before = before.collect()
    compaction.compact_table(spark, table, f"{root}/compacted")
    after = read_bronze(spark, f"{root}/compacted")
    assert sorted(map(tuple, after.collect()), key=repr) == sorted(map(tuple, rows_before), key=repr)
    assert len(after.inputFiles()) < files_before


def test_backfill_from_offsets_uses_its_own_root(spark, sf0001):
    run = run_folder(spark, "backfill_test")
    landing.backfill(spark, f"{sf0001}/raw_messages.parquet", f"{run}/data", f"{run}/ckpt", {0: 100, 2: 50})
    rows = landing.read_landed(spark, f"{run}/data").collect()
    records = read_topic(spark, f"{sf0001}/raw_messages.parquet")
    want = records.where(
        ((F.col("partition") == 0) & (F.col("offset") >= 100))
        | ((F.col("partition") == 2) & (F.col("offset") >= 50))
        | (F.col("partition") == 1)
    ).select("partition", "offset").distinct().count()
    assert len(rows) == want
    landing.backfill(spark, f"{sf0001}/raw_messages.parquet", f"{run}/none", f"{run}/ckpt2", "latest")
    assert landing.read_landed(spark, f"{run}/none").count() == 0


def test_capped_stream_keeps_the_cap_and_the_order_of_offsets(spark, sf001):
    run = run_folder(spark, "segments_test")
    cap, batches = 700, []

    def note(batch, batch_id):
        batches.append((batch.rdd.getNumPartitions(), [(r.partition, r.offset) for r in batch.select("partition", "offset").collect()]))

    stream = streams.capped_stream(spark, f"{sf001}/raw_messages.parquet", f"{run}/topic", cap)
    query = stream.writeStream.foreachBatch(note).option("checkpointLocation", f"{run}/ckpt").trigger(availableNow=True).start()
    query.awaitTermination()
    assert max(len(rows) for _, rows in batches) <= cap
    assert all(tasks > 1 for tasks, rows in batches if len(rows) > cap // 2)
    newest = {}
    for _, rows in batches:
        for partition in {p for p, _ in rows}:
            offsets = [o for p, o in rows if p == partition]
            assert min(offsets) >= newest.get(partition, 0)
            newest[partition] = max(offsets)
    captured = spark.read.parquet(f"{sf001}/raw_messages.parquet").select("partition", "offset").collect()
    assert sorted(row for _, rows in batches for row in rows) == sorted(map(tuple, captured))


def test_capped_stream_lays_out_few_files_under_a_small_cap(spark, sf001):
    run = run_folder(spark, "segment_files_test")
    topic = f"{sf001}/raw_messages.parquet"
    streams.capped_stream(spark, topic, f"{run}/topic", 400)
    files = spark.read.parquet(f"{run}/topic").inputFiles()
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(files) <= 2 * spark.read.parquet(topic).count() / 400 + ranges


def test_readers_of_the_view_see_rows_landed_during_compaction(spark, sf0001):
    root = run_folder(spark, "compaction_view_test")
    records = read_topic(spark, f"{sf0001}/raw_messages.parquet")
    table = bronze_trades_path(root)
    landing.land_batch(records.where("partition = 0"), root, clock=F.lit("2025-03-01 12:00:00").cast("timestamp"))
    landing.land_batch(records.where("partition = 1"), root)
    listed = read_bronze(spark, table)
    plan = compaction.compact_table(spark, table, f"{root}/compacted", listed=listed)
    assert len(plan) == 2
    landing.land_batch(records.where("partition = 2"), root)  # lands before the switch
    spark.sql(f"CREATE OR REPLACE VIEW landed_trades AS SELECT * FROM parquet.`{table}`")
    compaction.point_view(spark, "landed_trades", table, f"{root}/compacted", list(plan), listed.inputFiles())
    begun = spark.table("landed_trades")
    want = sorted(map(tuple, read_bronze(spark, table).collect()), key=repr)
    assert sorted(map(tuple, begun.collect()), key=repr) == want
    compaction.compact_behind_view(spark, "landed_trades", table, f"{root}/again")
    assert sorted(map(tuple, begun.collect()), key=repr) == want
    assert sorted(map(tuple, spark.table("landed_trades").collect()), key=repr) == want
    assert any("/again/" in file for file in spark.table("landed_trades").inputFiles())


def test_compaction_copies_only_closed_dates(spark, sf001):
    import datetime as dt

    root = run_folder(spark, "compaction_closed_test")
    records = read_topic(spark, f"{sf001}/raw_messages.parquet")
    landing.land_batch(records, root, clock=F.lit("2025-03-01 12:00:00").cast("timestamp"))
    landing.land_batch(records.where(F.col("partition") == 0), root,
                       clock=F.lit("2025-03-02 12:00:00").cast("timestamp"))
    table = bronze_trades_path(root)
    plan = compaction.compact_table(spark, table, f"{root}/compacted", before=dt.date(2025, 3, 2))
    assert list(plan) == ["2025-03-01"]
    closed = read_bronze(spark, table).where(F.col("ingest_date") < F.lit("2025-03-02").cast("date"))
    assert read_bronze(spark, f"{root}/compacted").count() == closed.count() > 0
    assert read_bronze(spark, table).count() > closed.count()


def test_feed_messages_land_in_bronze_with_their_values(spark, sf001):
    run = run_folder(spark, "feed_to_bronze_test")
    messages = feed.feed_ingest(spark, sf001)
    valid = {(r.frame_id, r.trade_index): r for r in messages.where(F.col("topic") == "trades.raw").collect()}
    records = feed.publish_files(spark, messages, "trades.raw", f"{run}/topic")
    by_position = {(r.partition, r.offset): (r.frame_id, r.trade_index) for r in records.collect()}
    landing.land_batch(read_topic(spark, f"{run}/topic"), f"{run}/data")
    landed = landing.read_landed(spark, f"{run}/data").collect()
    assert len(landed) == len(valid)
    for row in landed:
        sent = valid[by_position[(row.kafka_partition, row.kafka_offset)]]
        assert row.route == "good" and row.symbol == sent.product_id and row.side == sent.side
        assert float(row.price) == sent.price and float(row.size) == sent.size
        assert row.event_time is not None
        assert row.kafka_key == sent.product_id


def test_landing_does_not_depend_on_input_partitioning(spark, sf0001):
    records = read_topic(spark, f"{sf0001}/raw_messages.parquet")
    clock = F.lit("2025-03-01 00:00:00").cast("timestamp")
    runs = []
    for parts in (1, 7):
        root = run_folder(spark, "partitioning_test")
        landing.land_batch(records.repartition(parts), root, clock=clock)
        runs.append(landing.read_landed(spark, root))
    assert runs[0].exceptAll(runs[1]).count() == 0 and runs[1].exceptAll(runs[0]).count() == 0
