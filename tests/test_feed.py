"""Feed stage: frame decoding, explode, normalisation, validation and encoding."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import brute
from tickvault.functions.numbers import exact_total, safe_double
from tickvault.operators.quality import trade_reason
from tickvault.plans import feed, reports
from tickvault.schemas import TRADE_FIELDS


def _expected_feed(tables_dir: str, products: set[str]) -> dict:
    """(frame_id, trade_index) -> (topic, reason, product_id, trade_id, price, size, side, time)."""
    out = {}
    for frame in brute.table_rows(tables_dir, "feed_frames"):
        decoded, frame_type, product, trades = brute.decode_frame(frame["payload"])
        if not decoded or frame_type != "market_trades":
            continue
        if product not in products and product not in (None, ""):
            continue
        for index, element in enumerate(trades or []):
            element = element or {}
            side = brute.as_text(element.get("side"))
            record = {
                "source": "coinbase",
                "type": "trade",
                "product_id": product,
                "price": brute.safe_float(brute.as_text(element.get("price"))),
                "size": brute.safe_float(brute.as_text(element.get("size"))),
                "side": side.lower() if side else None,
                "ts_event": brute.as_text(element.get("time")) or "clock",
                "ts_ingest": "clock",
            }
            reason = brute.trade_reason(record, numbers_as_text=False)
            out[(frame["frame_id"], index)] = (
                "trades.raw" if reason is None else "trades.raw.dlq",
                reason,
                product,
                brute.as_text(element.get("trade_id")),
                record["price"],
                record["size"],
                record["side"],
                brute.as_text(element.get("time")),
            )
    return out


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_feed_ingest_matches_brute_force(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    products = {r.product_id for r in feed.product_list_resolve(spark, tables_dir).collect()}
    expected = _expected_feed(tables_dir, products)
    got = feed.feed_ingest(spark, tables_dir).collect()
    assert len(got) == len(expected)
    for row in got:
        topic, reason, product, trade_id, price, size, side, time = expected[(row.frame_id, row.trade_index)]
        assert (row.topic, row.reason, row.product_id, row.trade_id, row.side) == (
            topic, reason, product, trade_id, side
        )
        assert brute.same_number(row.price, price) and brute.same_number(row.size, size)
        if time:
            assert row.ts_event == time
        body = json.loads(row.message_value)
        if reason is None:
            assert list(body) == list(TRADE_FIELDS)
            assert body["trade_id"] == trade_id and body["side"] == side
        else:
            assert list(body) == ["schema_version", "reason", "original", "ts_ingest"]
            assert body["reason"] == reason and list(body["original"]) == list(TRADE_FIELDS)
        key = None if product in (None, "") else product.encode()
        assert row.message_key == key


def test_published_messages_are_read_back_and_land(spark, sf001):
    from tickvault.operators.bronze import bronze_rows
    from tickvault.session import run_folder
    from tickvault.sources.captured import read_product_lists
    from tickvault.sources.products import resolve_products
    from tickvault.sources.topic import read_topic

    run = run_folder(spark, "publish_test")
    products = resolve_products(read_product_lists(spark, f"{sf001}/product_lists.parquet"))
    messages, _ = feed.ingest_frames(spark.read.parquet(f"{sf001}/feed_frames.parquet"), products)
    sent = feed.publish_all(spark, messages, run)
    for topic in ("trades.raw", "trades.raw.dlq"):
        records = read_topic(spark, f"{run}/{topic}").drop("_pos")
        want = sorted(bytes(r.message_value) for r in sent.where(F.col("topic") == topic).collect())
        assert want and sorted(bytes(r.value) for r in records.collect()) == want
        assert {r.route for r in bronze_rows(records, "coinbase").select("route").collect()} == {"good"}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_frame_decode_matches_brute_force(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    got = {r.frame_id: r for r in feed.frame_decode(spark, tables_dir).collect()}
    frames = brute.table_rows(tables_dir, "feed_frames")
    assert len(got) == len(frames)
    for frame in frames:
        decoded, frame_type, product, _ = brute.decode_frame(frame["payload"])
        row = got[frame["frame_id"]]
        assert (row.decoded, row.frame_type, row.product_id) == (decoded, frame_type, product), frame["payload"]


def test_product_list_errors(spark, odd):
    from tickvault.sources.captured import read_product_lists
    from tickvault.sources.products import ProductListError, resolve_products

    lists = read_product_lists(spark, f"{odd}/product_lists.parquet")
    for name in ("blank", "no-such-list"):
        with pytest.raises(ProductListError):
            resolve_products(lists, name)
    extended = {r.product_id for r in resolve_products(lists, "extended").collect()}
    assert "SOL-USD" in extended and "" not in extended
    assert all(p == p.strip() for p in extended)


# Made-up unnormalised records: a change to a valid record and the reason it gives.
VALID = {
    "source": "mock", "type": "trade", "product_id": "BTC-USD", "price": "1.5", "size": "2",
    "side": "buy", "ts_event": "2025-03-01T00:00:00Z", "ts_ingest": "2025-03-01T00:00:00Z",
}
CASES = [
    ({}, None),
    ({"source": None}, "missing_field:source"),
    ({"source": None, "price": None}, "missing_field:source"),
    ({"type": "ticker", "size": None}, "missing_field:size"),
    ({"type": "ticker", "side": "hold"}, "bad_type"),
    ({"side": "BUY"}, "bad_side"),
    ({"side": " buy"}, "bad_side"),
    ({"side": "hold", "price": "abc"}, "bad_side"),
    ({"price": "abc"}, "bad_numeric"),
    ({"price": "1_000"}, "bad_numeric"),
    ({"price": "1.5d"}, "bad_numeric"),
    ({"price": "0"}, None),
    ({"price": "-1"}, None),
    ({"price": "1e3"}, None),
    ({"price": "nan"}, None),
    ({"price": " inf "}, None),
    ({"ts_ingest": ""}, "missing_field:ts_ingest"),
    ({"side": "   "}, "bad_side"),
]


def test_validator_rules_on_text_records(spark):
    names = list(VALID)
    rows = [tuple({**VALID, **change}[n] for n in names) for change, _ in CASES]
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    got = df.select(trade_reason({n: F.col(n) for n in names}, as_text=True).alias("r")).collect()
    for (change, want), row in zip(CASES, got):
        assert row.r == want, change


def test_safe_double_edge_cases(spark):
    texts = ["1.5", " 2 ", "1e3", ".5", "5.", "-0", "NaN", "-Infinity", "inf",
             "", "abc", "1_000", "1.5d", "0x1p3", "true", None, "1e", "+.e1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(safe_double(F.col("t")).alias("d")).collect()]
    for text, value in zip(texts, got):
        assert brute.same_number(value, brute.safe_float(text)), text


@pytest.mark.parametrize(
    ("texts", "total"),
    [
        (["0.1", "0.2", " 1e-8 ", "nan", "inf", "x", None], "0.30000001"),
        (["0.000000004", "0.000000004"], "0.00000001"),
        (["1e22", "0.5"], "10000000000000000000000.50000000"),
        (["9e19", "9e19"], "180000000000000000000.00000000"),
        (["9e29", "9e29"], None),
        (["1e40", "2"], "2.00000000"),
        (["nan", None], None),
    ],
)
def test_exact_total(spark, texts, total):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert df.select(exact_total(F.col("t"))).first()[0] == (total and Decimal(total))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_reject_revalidation_matches_brute_force(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    got = {(r.partition, r.offset): r for r in reports.reject_revalidate(spark, tables_dir).collect()}
    seen = set()
    for row in brute.table_rows(tables_dir, "reject_messages"):
        obj = brute.json_object(brute.decode(row["value"]))
        key = (row["partition"], row["offset"])
        if obj is None or not isinstance(obj.get("original"), dict):
            assert key not in got
            continue
        seen.add(key)
        original = {k: brute.as_text(v) for k, v in obj["original"].items()}
        want = brute.trade_reason(original, numbers_as_text=True)
        stored = obj.get("reason") if isinstance(obj.get("reason"), str) else None
        assert (got[key].recomputed_reason, got[key].stored_reason) == (want, stored), row["value"]
        assert got[key].agrees == (want == stored)
    assert len(got) == len(seen)


def test_feed_stream_equals_batch_and_restart_publishes_nothing(spark, sf001):
    from tickvault.plans import streams
    from tickvault.session import run_folder
    from tickvault.sources.captured import read_product_lists
    from tickvault.sources.products import resolve_products
    from tickvault.streaming.runner import DRAIN_TRIGGER, await_all

    run = run_folder(spark, "feed_stream_test")
    products = resolve_products(read_product_lists(spark, f"{sf001}/product_lists.parquet"))
    clock = F.lit("2025-03-01 00:00:00").cast("timestamp")
    frames = f"{sf001}/feed_frames.parquet"
    for _ in range(2):
        await_all(streams.run_feed_ingest(spark, frames, products, run, f"{run}/ckpt", clock, DRAIN_TRIGGER))
    streamed = streams.published_messages(spark, f"{run}/topics")
    batch, _ = feed.ingest_frames(spark.read.parquet(frames), products, clock=clock)
    batch = batch.select(*feed.MESSAGE_COLUMNS)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_published_feed_lands_in_bronze(spark, sf0001):
    """Both topics are read back as any topic is: each message lands once, with its own value."""
    from tickvault.plans import streams
    from tickvault.plans.landing import land_batch, read_landed
    from tickvault.session import run_folder
    from tickvault.sources.captured import read_product_lists
    from tickvault.sources.products import resolve_products
    from tickvault.sources.topic import read_topic
    from tickvault.streaming.runner import DRAIN_TRIGGER, await_all

    run = run_folder(spark, "feed_landing_test")
    products = resolve_products(read_product_lists(spark, f"{sf0001}/product_lists.parquet"))
    clock = F.lit("2025-03-01 00:00:00").cast("timestamp")
    frames = f"{sf0001}/feed_frames.parquet"
    await_all(streams.run_feed_ingest(spark, frames, products, run, f"{run}/ckpt", clock, DRAIN_TRIGGER))
    sent = read_topic(spark, f"{run}/topics")
    rows = sent.collect()
    assert {row.topic for row in rows} == {"trades.raw", "trades.raw.dlq"}
    assert len({(row.topic, row.partition, row.offset) for row in rows}) == len(rows)
    homes = {}
    for row in rows:
        assert row.key is None or homes.setdefault((row.topic, bytes(row.key)), row.partition) == row.partition
    land_batch(sent, f"{run}/data")
    landed = read_landed(spark, f"{run}/data").collect()
    want = sorted((row.topic, row.partition, row.offset, bytes(row.value).decode()) for row in rows)
    assert sorted((r.kafka_topic, r.kafka_partition, r.kafka_offset, r.raw_json) for r in landed) == want


def test_feed_stream_publishes_frames_of_any_id_once(spark, sf0001):
    """Large frame ids fit, and a micro-batch that was cut off while it was published is completed."""
    from tickvault.plans import streams
    from tickvault.session import run_folder
    from tickvault.sources.captured import read_product_lists
    from tickvault.sources.products import resolve_products
    from tickvault.streaming.runner import DRAIN_TRIGGER, await_all

    run = run_folder(spark, "feed_large_ids_test")
    frame = '{"type":"market_trades","product_id":"BTC-USD","trades":[{"trade_id":"%d","price":"1","size":"1","side":"BUY"},{}]}'
    ids = [1, 2**43, 2**43 + 1, 2**63 - 1]
    rows = [(one, 1, frame % n) for n, one in enumerate(ids)]  # made-up frames
    frames = spark.createDataFrame(rows, "frame_id long, session_id long, payload string")
    frames.withColumn("received_at", F.lit("2025-03-01").cast("timestamp")).write.parquet(f"{run}/frames")
    products = resolve_products(read_product_lists(spark, f"{sf0001}/product_lists.parquet"))
    clock = F.lit("2025-03-01 00:00:00").cast("timestamp")
    ingest = [spark, f"{run}/frames", products]
    await_all(streams.run_feed_ingest(*ingest, f"{run}/whole", f"{run}/ckpt", clock, DRAIN_TRIGGER))
    whole = spark.read.parquet(f"{run}/whole/topics")
    sent = sorted(whole.collect(), key=lambda row: (row.topic, row.offset))
    assert [(row.frame_id, row.trade_index) for row in sent if row.topic == "trades.raw"] == [(one, 0) for one in ids]
    assert len(sent) == 8 and len({(row.topic, row.partition, row.offset) for row in sent}) == 8

    whole.where(F.col("frame_id") < 2**43 + 1).write.parquet(f"{run}/cut/topics")
    await_all(streams.run_feed_ingest(*ingest, f"{run}/cut", f"{run}/ckpt_cut", clock, DRAIN_TRIGGER))
    assert sorted(spark.read.parquet(f"{run}/cut/topics").select(whole.columns).collect(), key=repr) == sorted(sent, key=repr)
