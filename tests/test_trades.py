"""Trade jobs against plain Python over the captured tables and on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest

from tests import brute
from tickvault.operators.asof import last_known
from tickvault.operators.medians import exact_medians
from tickvault.plans import streams, trades

DAY = dt.timedelta(days=1)


def _naive(ts):
    return None if ts is None else ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _silver(tables_dir: str) -> list[dict]:
    """The earliest copy of each exchange trade."""
    groups = defaultdict(list)
    for r in brute.landed_records(tables_dir):
        f = r["fields"]
        pid, tid = brute.as_text(f.get("product_id")), brute.as_text(f.get("trade_id"))
        if r["route"] == "good" and brute.as_text(f.get("type")) == "trade" and pid and tid:
            mock = f.get("source") == "mock"
            groups[pid, mock, (r["partition"], r["offset"]) if mock else tid].append(r)
    out = []
    for (pid, mock, _), copies in groups.items():
        r = min(copies, key=lambda r: (r["kafka_timestamp"], r["partition"], r["offset"]))
        numbers = {name: brute.safe_float(brute.as_text(r["fields"].get(name))) for name in ("price", "size")}
        out.append(
            {"id": (r["partition"], r["offset"]), "product": pid, "mock": mock, **numbers,
             "time": _naive(r["event_time"]), "arrived": _naive(r["kafka_timestamp"])}
        )
    return out


def _positive(x) -> bool:
    return x is not None and math.isfinite(x) and x > 0


def _tradeable(rows: list[dict]) -> list[dict]:
    return [t for t in rows if t["time"] and _positive(t["price"]) and _positive(t["size"])]


def _quotes(tables_dir: str) -> dict[str, list[tuple]]:
    """Sound quotes per product in the order in which they count."""
    quotes = defaultdict(list)
    for r in brute.landed_records(tables_dir):
        f = r["fields"]
        bid, ask = (brute.safe_float(brute.as_text(f.get(name))) for name in ("best_bid", "best_ask"))
        pid = brute.as_text(f.get("product_id"))
        if f.get("type") == "ticker" and pid and r["event_time"] and _positive(bid) and _positive(ask):
            quotes[pid].append((_naive(r["event_time"]), _naive(r["kafka_timestamp"]), r["partition"], r["offset"], bid, ask))
    return {pid: sorted(own) for pid, own in quotes.items()}


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_each_trade_has_the_quote_in_force(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    quotes = _quotes(tables_dir)
    expected = {t["id"]: t for t in _silver(tables_dir) if t["time"]}
    got = trades.trade_quote_asof(spark, tables_dir).collect()
    assert len(got) == len(expected)
    matched = 0
    for row in got:
        trade = expected[row.kafka_partition, row.kafka_offset]
        before = [q for q in quotes.get(trade["product"], []) if q[0] <= trade["time"]]
        if not before:
            assert row.quote_time is row.best_bid is row.best_ask is row.quote_age_seconds is row.price_to_mid is None
            continue
        time, *_, bid, ask = before[-1]
        assert (row.quote_time, row.best_bid, row.best_ask) == (time, bid, ask)
        assert row.quote_age_seconds == pytest.approx((trade["time"] - time).total_seconds())
        if trade["price"] is None or not math.isfinite(trade["price"]):
            assert row.price_to_mid is None
        else:
            assert row.price_to_mid == pytest.approx(trade["price"] / ((bid + ask) / 2))
        matched += 1
    assert matched > 20


def test_last_known_with_ties_and_empty_blocks(spark):
    chance = random.Random(1)
    start = dt.datetime(2025, 3, 1)
    moment = lambda: start + dt.timedelta(seconds=chance.randrange(0, 4000, 10))
    left = [(n, chance.choice("ab"), moment()) for n in range(200)] + [(900, "a", None), (901, None, start), (902, "c", start)]
    right = [(chance.choice("ab"), moment(), n) for n in range(60)] + [("a", None, 99)]
    facts = spark.createDataFrame(right, "g string, t timestamp, n int").selectExpr("g", "t", "struct(t, n) AS fact")
    for seconds in (7, 600, 10**6):
        found = last_known(spark.createDataFrame(left, "id int, g string, t timestamp"), facts, "g", "t", "fact", seconds)
        rows = {row.id: row.fact and row.fact.n for row in found.collect()}
        assert len(rows) == len(left)
        for one, group, time in left:
            known = [(t, n) for g, t, n in right if time and t and g == group and t <= time]
            assert rows[one] == (max(known)[1] if known else None)


def test_medians_equal_sorted_values(spark):
    chance = random.Random(2)
    values = {"odd": [chance.gauss(0, 1e4) for _ in range(4001)], "even": [chance.uniform(1, 2) for _ in range(3000)]}
    values |= {"same": [5.5] * 700 + [1.0], "two": [1.0, 2.0], "one": [-3.25], "tiny": [5e-324, 1e-323, 1.5e-323]}
    values |= {"huge": [-1.7e308, 1.7e308, 1.6e308], None: [0.1, 0.2, 0.3, 0.4]}
    rows = [(group, value) for group, own in values.items() for value in own]
    rows += [(group, value) for group in ("odd", "none") for value in (None, float("nan"), float("inf"), -float("inf"))]
    found = exact_medians(spark.createDataFrame(rows, "g string, price double"), ["g"], "price").collect()
    assert {row.g: row["median"] for row in found} == {group: statistics.median(own) for group, own in values.items()}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_far_off_prices_are_set_apart(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    expected = {t["id"]: t for t in _silver(tables_dir) if not t["mock"]}
    prices = defaultdict(list)
    for t in expected.values():
        t["day"] = (t["time"] or t["arrived"]).date()
        if _positive(t["price"]):
            prices[t["product"], t["day"]].append(t["price"])
    got = trades.price_outlier_quarantine(spark, tables_dir).collect()
    assert len(got) == len(expected)
    for row in got:
        t = expected[row.kafka_partition, row.kafka_offset]
        own = prices.get((t["product"], t["day"]))
        assert (row.product_id, row.trade_date) == (t["product"], t["day"])
        assert row.day_median == (statistics.median(own) if own else None)
        far = _positive(t["price"]) and abs(t["price"] - row.day_median) > 0.2 * row.day_median
        assert row.verdict == ("outlier" if far else "ok" if _positive(t["price"]) else "invalid")
    assert {row.verdict for row in got} == {"ok", "outlier", "invalid"}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_daily_statistics(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    days = defaultdict(list)
    for t in _tradeable(_silver(tables_dir)):
        days[t["product"], t["time"].date()].append(t)
    got = trades.daily_product_stats(spark, tables_dir).collect()
    assert len(got) == len(days)
    for row in got:
        own = days[row.product_id, row.trade_date]
        volume = sum(t["size"] for t in own)
        assert row.trades == len(own)
        assert row.volume == pytest.approx(volume)
        assert row.vwap == pytest.approx(sum(t["price"] * t["size"] for t in own) / volume)
        assert (row.first_trade_time, row.last_trade_time) == (min(t["time"] for t in own), max(t["time"] for t in own))


def test_dashboard_rows(spark, odd):
    silver = {t["id"]: t for t in _silver(odd)}
    sound = [row for row in trades.price_outlier_quarantine(spark, odd).collect() if row.verdict == "ok"]
    now = max(_naive(row["timestamp"]) for row in brute.table_rows(odd, "raw_messages"))
    products = defaultdict(list)
    for t in _tradeable([silver[row.kafka_partition, row.kafka_offset] for row in sound]):
        if t["time"] <= now:
            products[t["product"]].append(t)
    got = trades.market_dashboard(spark, odd).collect()
    assert len(got) == len(products)
    quotes = {row.product_id: row for row in streams.latest_ticker_quote(spark, odd).collect()}
    for row in got:
        own = sorted(products[row.product_id], key=lambda t: (t["time"], t["id"]))
        last_day = [t for t in own if t["time"] > now - DAY]
        earlier = [t["price"] for t in own if t["time"] <= now - DAY]
        assert (row.last_price, row.last_trade_time) == (own[-1]["price"], own[-1]["time"])
        assert row.previous_price == (earlier[-1] if earlier else None)
        assert row.change == (pytest.approx(row.last_price / earlier[-1] - 1) if earlier else None)
        assert row.high == max((t["price"] for t in last_day), default=None)
        assert row.low == min((t["price"] for t in last_day), default=None)
        assert (row.volume, row.trades) == (pytest.approx(sum(t["size"] for t in last_day)), len(last_day))
        quote = quotes.get(row.product_id)
        assert row.best_bid == (brute.safe_float(quote.best_bid) if quote else None)


def test_candles_by_value(spark, sf0001):
    minutes = defaultdict(list)
    for t in _tradeable(_silver(sf0001)):
        if t["arrived"] - t["time"] <= dt.timedelta(minutes=10):
            minutes[t["product"], t["time"].replace(second=0, microsecond=0)].append(t)
    got = streams.trade_candles_1m(spark, sf0001).collect()
    assert len(got) == len(minutes)
    for row in got:
        own = sorted(minutes[row.product_id, row.window_start], key=lambda t: (t["time"], t["id"]))
        prices = [t["price"] for t in own]
        assert (row.open, row.high, row.low, row.close) == (prices[0], max(prices), min(prices), prices[-1])
        assert row.volume == pytest.approx(sum(t["size"] for t in own))
        assert row.vwap == pytest.approx(sum(t["price"] * t["size"] for t in own) / row.volume)
        assert row.trades == len(own)
