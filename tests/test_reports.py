"""Reports and streaming tables checked against brute-force Python over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests import brute
from tickvault.plans import reports, streams

UTC = dt.timezone.utc


def _naive(ts):
    return None if ts is None else ts.astimezone(UTC).replace(tzinfo=None)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_symbol_summary_matches_brute_force(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    groups = defaultdict(list)
    for rec in brute.landed_records(tables_dir):
        groups[(rec["route"], rec["symbol"])].append(rec)
    got = {(r.route, r.symbol): r for r in reports.bronze_symbol_summary(spark, tables_dir).collect()}
    assert set(got) == set(groups)
    for key, recs in groups.items():
        row = got[key]
        times = [r["event_time"] for r in recs if r["event_time"] is not None]
        sizes = [Decimal(r["size"].strip()) for r in recs
                 if brute.safe_float(r["size"]) is not None and abs(brute.safe_float(r["size"])) != float("inf")
                 and brute.safe_float(r["size"]) == brute.safe_float(r["size"])]
        assert row.messages == len(recs)
        assert row.with_event_time == len(times)
        assert row.first_event_time == (_naive(min(times)) if times else None)
        assert row.last_event_time == (_naive(max(times)) if times else None)
        want = round(sum(sizes), 8) if sizes else None
        assert row.total_size == want, key


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_symbol_topk(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    counts = Counter(
        r["symbol"] for r in brute.landed_records(tables_dir)
        if r["route"] == "good" and r["event_type"] == "trade" and r["symbol"] is not None
    )
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    got = [(r.rank, r.symbol, r.messages) for r in reports.symbol_topk(spark, tables_dir).orderBy("rank").collect()]
    assert got == [(i + 1, s, n) for i, (s, n) in enumerate(ranked)]


def _rank_ok(values, q, v, slack=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= (q + slack) * n and at_or_below >= (q - slack) * n


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_ingest_lag_quantiles_within_rank_error(spark, request, scale):
    sf001 = request.getfixturevalue(scale)
    lags = defaultdict(list)
    for r in brute.landed_records(sf001):
        if r["route"] == "good" and r["event_time"] is not None and r["symbol"] is not None:
            lags[r["symbol"]].append(
                ((r["kafka_timestamp"] - r["event_time"]) // dt.timedelta(microseconds=1)) / 1000.0
            )
    got = reports.ingest_lag_quantiles(spark, sf001).collect()
    assert {r.symbol for r in got} == set(lags)
    for row in got:
        values = lags[row.symbol]
        assert row.n == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, q, v), (row.symbol, q)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_distinct_trades_estimate(spark, request, scale):
    sf001 = request.getfixturevalue(scale)
    ids = defaultdict(list)
    for r in brute.landed_records(sf001):
        f = r["fields"]
        pid, tid = brute.as_text(f.get("product_id")), brute.as_text(f.get("trade_id"))
        if r["route"] == "good" and brute.as_text(f.get("type")) == "trade" and pid and tid:
            ids[(pid, r["kafka_timestamp"].astimezone(UTC).date())].append(tid)
    got = reports.distinct_trades_approx(spark, sf001).collect()
    assert len(got) == len(ids)
    within = 0
    for row in got:
        values = ids[(row.product_id, row.arrival_date)]
        exact = len(set(values))
        assert row.records == len(values) and row.approx_trade_ids <= row.records
        within += abs(row.approx_trade_ids - exact) <= 0.04 * exact
    assert within >= 0.95 * len(got)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_silver_dedup_matches_brute_force(spark, request, scale):
    sf001 = request.getfixturevalue(scale)
    groups = defaultdict(list)
    for r in brute.landed_records(sf001):
        f = r["fields"]
        pid, tid = brute.as_text(f.get("product_id")), brute.as_text(f.get("trade_id"))
        if r["route"] != "good" or brute.as_text(f.get("type")) != "trade" or not pid or not tid:
            continue
        key = (pid, ("mock", r["partition"], r["offset"]) if f.get("source") == "mock" else tid)
        groups[key].append(r)
    got = streams.silver_trade_dedup(spark, sf001).collect()
    assert len(got) == len(groups)
    by_position = {(row.kafka_partition, row.kafka_offset): row for row in got}
    for recs in groups.values():
        kept = min(recs, key=lambda r: (r["kafka_timestamp"], r["partition"], r["offset"]))
        row = by_position[(kept["partition"], kept["offset"])]
        assert row.copies == len(recs)
        assert row.event_time == _naive(kept["event_time"])


def test_candles_follow_their_trades(spark, sf001):
    silver = streams.silver_trade_dedup(spark, sf001)
    candles = streams.candles_of(silver).collect()
    assert candles
    for c in candles[:200]:
        assert c.low <= c.open <= c.high and c.low <= c.close <= c.high
        assert c.low <= c.vwap * (1 + 1e-9) and c.vwap <= c.high * (1 + 1e-9)
        assert c.window_end - c.window_start == dt.timedelta(minutes=1)
        assert c.window_start.second == 0 and c.window_start.microsecond == 0


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_latest_ticker_quote_matches_brute_force(spark, request, scale):
    sf001 = request.getfixturevalue(scale)
    best = {}
    for r in brute.landed_records(sf001):
        f = r["fields"]
        pid = brute.as_text(f.get("product_id"))
        if r["route"] != "good" or brute.as_text(f.get("type")) != "ticker" or not pid:
            continue
        et = r["event_time"]
        rank = (et is not None, et or r["kafka_timestamp"], r["kafka_timestamp"], r["partition"], r["offset"])
        if pid not in best or rank > best[pid][0]:
            best[pid] = (rank, r)
    got = {row.product_id: row for row in streams.latest_ticker_quote(spark, sf001).collect()}
    assert set(got) == set(best)
    for pid, (_, r) in best.items():
        assert (got[pid].kafka_partition, got[pid].kafka_offset) == (r["partition"], r["offset"])


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_arrival_volume_matches_brute_force(spark, request, scale):
    odd = request.getfixturevalue(scale)
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for r in brute.landed_records(odd):
        ts = r["kafka_timestamp"].astimezone(UTC).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        e = expected[(ts, r["partition"])]
        e[0] += 1
        e[1] += r["route"] == "dlq"
        e[2] += r["key"] is None
        e[3] += len(r["value"] or b"")
    got = {(row.window_start, row.partition): [row.messages, row.corrupt, row.null_keys, row.value_bytes]
           for row in streams.arrival_volume_hourly(spark, odd).collect()}
    assert got == dict(expected)


def test_silver_restart_adds_nothing(spark, sf0001):
    from tickvault.session import run_folder
    from tickvault.streaming.incremental import finished_parts
    from tickvault.streaming.runner import DRAIN_TRIGGER, await_all

    run = run_folder(spark, "silver_restart_test")
    topic = f"{sf0001}/raw_messages.parquet"
    await_all([streams.run_silver(spark, topic, f"{run}/parts", f"{run}/ckpt", DRAIN_TRIGGER)])
    first = finished_parts(spark, f"{run}/parts")
    await_all([streams.run_silver(spark, topic, f"{run}/parts", f"{run}/ckpt", DRAIN_TRIGGER)])
    assert finished_parts(spark, f"{run}/parts") == first
    view = streams.silver_view(spark.read.parquet(*first.values()))
    assert view.count() == view.select("kafka_partition", "kafka_offset").distinct().count()


def test_send_to_land_latency(spark, sf001):
    from tickvault.plans import audits

    captured = {}
    for name in ("raw_messages", "reject_messages"):
        for row in brute.table_rows(sf001, name):
            captured[(row["topic"], row["partition"], row["offset"])] = row
    lags = defaultdict(list)
    for send in brute.table_rows(sf001, "send_log"):
        if send["outcome"] != "delivered":
            continue
        rec = captured.get((send["topic"], send["partition"], send["offset"]))
        key = None if send["key"] is None else send["key"].encode()
        if rec and rec["value"] == send["value"].encode() and rec["key"] == key:
            lags[(send["topic"], send["partition"])].append(
                ((rec["timestamp"] - send["sent_at"]) // dt.timedelta(microseconds=1)) / 1000.0
            )
    got = audits.send_to_land_latency(spark, sf001).collect()
    assert {(r.topic, r.partition) for r in got} == set(lags)
    for row in got:
        values = lags[(row.topic, row.partition)]
        assert row.landed_sends == len(values)
        assert _rank_ok(values, 0.5, row.land_p50_ms) and _rank_ok(values, 0.99, row.land_p99_ms)


def test_candle_stream_emits_closed_minutes_once(spark, sf001):
    from tickvault.session import run_folder
    from tickvault.streaming.runner import DRAIN_TRIGGER, await_all

    run = run_folder(spark, "candle_stream_test")
    topic = f"{sf001}/raw_messages.parquet"
    query = streams.run_candles(spark, topic, f"{run}/candles", f"{run}/ckpt", DRAIN_TRIGGER)
    await_all([query])
    emitted = spark.read.parquet(f"{run}/candles").collect()
    batch = {(c.product_id, c.window_start): c for c in streams.trade_candles_1m(spark, sf001).collect()}
    keys = [(c.product_id, c.window_start) for c in emitted]
    assert len(keys) == len(set(keys))
    assert len(emitted) > len(batch) // 2
    for c in emitted:
        b = batch[(c.product_id, c.window_start)]
        assert (c.trades, c.high, c.low) == (b.trades, b.high, b.low)
        assert abs(c.volume - b.volume) <= 1e-9 * max(1.0, b.volume)


def test_merged_snapshot_keeps_the_view(spark, sf0001):
    from tickvault.session import run_folder
    from tickvault.streaming.incremental import finished_snapshots, merge_parts, read_parts
    from tickvault.streaming.runner import DRAIN_TRIGGER, await_all

    run = run_folder(spark, "silver_merge_test")
    topic = f"{sf0001}/raw_messages.parquet"
    await_all([streams.run_silver(spark, topic, f"{run}/parts", f"{run}/ckpt", DRAIN_TRIGGER)])
    schema = streams.SILVER_PART
    before = streams.silver_view(read_parts(spark, f"{run}/parts", schema)).collect()
    through = merge_parts(spark, f"{run}/parts", schema, streams.silver_merge)
    assert through is not None and through in finished_snapshots(spark, f"{run}/parts")
    after = streams.silver_view(read_parts(spark, f"{run}/parts", schema)).collect()
    assert sorted(map(tuple, after), key=repr) == sorted(map(tuple, before), key=repr)


def _captured_records(tables_dir):
    records = {}
    for name in ("raw_messages", "reject_messages"):
        for row in brute.table_rows(tables_dir, name):
            records.setdefault((row["topic"], row["partition"], row["offset"]), row)
    return records


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_retry_duplicates_match_brute_force(spark, request, scale):
    from tickvault.plans import audits

    tables_dir = request.getfixturevalue(scale)
    groups = defaultdict(list)
    for (topic, partition, offset), row in _captured_records(tables_dir).items():
        if brute.json_object(brute.decode(row["value"])) is None:
            continue
        groups[(topic, row["key"], row["value"])].append((partition, offset))
    expected = set()
    for (topic, _, _), places in groups.items():
        if len(places) >= 2:
            places.sort()
            expected.add((topic, places[0][0], places[0][1], len(places), tuple(o for _, o in places)))
    got = {
        (r.topic, r.partition, r.first_offset, r.copies, tuple(r.offsets))
        for r in audits.retry_duplicate_report(spark, tables_dir).collect()
    }
    assert got == expected


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_reject_reason_summary_matches_brute_force(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    groups = defaultdict(list)
    for (topic, _, _), row in _captured_records(tables_dir).items():
        if topic != "trades.raw.dlq":
            continue
        obj = brute.json_object(brute.decode(row["value"])) or {}
        reason = obj.get("reason") if isinstance(obj.get("reason"), str) else None
        original = obj.get("original") if isinstance(obj.get("original"), dict) else {}
        product = original.get("product_id") if isinstance(original.get("product_id"), str) else None
        groups[(reason, product)].append(row["timestamp"])
    got = {(r.reason, r.product_id): r for r in reports.reject_reason_summary(spark, tables_dir).collect()}
    assert set(got) == set(groups)
    for key, times in groups.items():
        row = got[key]
        assert (row.rejects, row.first_seen, row.last_seen) == (len(times), _naive(min(times)), _naive(max(times)))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_late_arrival_report_matches_brute_force(spark, request, scale):
    odd = request.getfixturevalue(scale)
    days = defaultdict(lambda: [0, 0, 0, 0, None])
    for r in brute.landed_records(odd):
        if r["route"] != "good":
            continue
        arrival = r["kafka_timestamp"].astimezone(UTC).date()
        d = days[arrival]
        d[0] += 1
        et = r["event_time"]
        if et is None:
            continue
        lag = ((r["kafka_timestamp"] - et) // dt.timedelta(microseconds=1)) / 1e6
        d[1] += 1
        d[2] += lag > 3600
        d[3] += et.date() != arrival
        d[4] = lag if d[4] is None else max(d[4], lag)
    got = {r.arrival_date: r for r in reports.late_arrival_report(spark, odd).collect()}
    assert set(got) == set(days)
    for day, (messages, timed, late, other, max_lag) in days.items():
        row = got[day]
        assert (row.messages, row.timed, row.late, row.other_day) == (messages, timed, late, other)
        assert (row.max_lag_seconds is None) == (max_lag is None)
        if max_lag is not None:
            assert abs(row.max_lag_seconds - max_lag) < 1e-6


def test_delivery_latency_quantiles_within_rank_error(spark, sf001):
    from tickvault.plans import audits

    latencies = defaultdict(list)
    for send in brute.table_rows(sf001, "send_log"):
        if send["outcome"] == "delivered" and send["acked_at"] is not None:
            latencies[(send["topic"], send["producer_id"])].append(
                ((send["acked_at"] - send["sent_at"]) // dt.timedelta(microseconds=1)) / 1000.0
            )
    got = audits.delivery_latency_quantiles(spark, sf001).collect()
    assert {(r.topic, r.producer_id) for r in got} == set(latencies)
    for row in got:
        values = latencies[(row.topic, row.producer_id)]
        assert row.sends == len(values)
        assert _rank_ok(values, 0.5, row.p50) and _rank_ok(values, 0.99, row.p99)


def test_quote_spread_hourly_matches_brute_force(spark, sf001):
    groups = defaultdict(lambda: [0, []])
    for r in brute.landed_records(sf001):
        f = r["fields"]
        pid = brute.as_text(f.get("product_id"))
        if r["route"] != "good" or brute.as_text(f.get("type")) != "ticker" or not pid:
            continue
        hour = r["kafka_timestamp"].astimezone(UTC).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        g = groups[(pid, hour)]
        g[0] += 1
        bid = brute.safe_float(brute.as_text(f.get("best_bid")))
        ask = brute.safe_float(brute.as_text(f.get("best_ask")))
        if bid is not None and ask is not None:
            mid = (bid + ask) / 2
            if abs(bid) != float("inf") and abs(ask) != float("inf") and bid == bid and ask == ask and mid > 0:
                g[1].append((ask - bid) / mid)
    got = {(r.product_id, r.hour_start): r for r in reports.quote_spread_hourly(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, (quotes, spreads) in groups.items():
        row = got[key]
        assert (row.quotes, row.priced_quotes) == (quotes, len(spreads))
        if spreads:
            assert abs(row.mean_spread - sum(spreads) / len(spreads)) < 1e-12
            assert abs(row.max_spread - max(spreads)) < 1e-12
        else:
            assert row.mean_spread is None and row.max_spread is None


def test_candle_gaps_are_the_empty_minutes(spark, sf001):
    candles = streams.trade_candles_1m(spark, sf001).collect()
    minutes = defaultdict(set)
    for c in candles:
        minutes[c.product_id].add(c.window_start)
    gaps = streams.candle_gaps(spark, sf001).collect()
    empty = defaultdict(set)
    for g in gaps:
        assert g.minutes == (g.gap_end - g.gap_start) // dt.timedelta(minutes=1) + 1
        t = g.gap_start
        while t <= g.gap_end:
            empty[g.product_id].add(t)
            t += dt.timedelta(minutes=1)
    for product, present in minutes.items():
        first, last = min(present), max(present)
        span = (last - first) // dt.timedelta(minutes=1) + 1
        assert not (empty[product] & present)
        assert len(empty[product]) + len(present) == span


def test_trade_id_gaps_match_brute_force(spark, odd):
    import re as _re

    ids = defaultdict(set)
    for frame in brute.table_rows(odd, "feed_frames"):
        decoded, frame_type, product, trades = brute.decode_frame(frame["payload"])
        if not decoded or frame_type != "market_trades" or not product:
            continue
        for element in trades or []:
            text = brute.as_text((element or {}).get("trade_id"))
            if text is not None and _re.fullmatch(r"[+-]?[0-9]+", text) and abs(int(text)) < 2**63:
                ids[product].add(int(text))
    expected = set()
    for product, seen in ids.items():
        ordered = sorted(seen)
        for a, b in zip(ordered, ordered[1:]):
            if b - a > 1:
                expected.add((product, a + 1, b - 1, b - a - 1))
    got = {
        (r.product_id, r.first_missing_id, r.last_missing_id, r.missing_ids)
        for r in reports.trade_id_gap_report(spark, odd).collect()
    }
    assert got == expected
