"""Coverage of reported volume, correlations and reprocessed tables against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import pytest

from tests import brute
from tests.test_trades import DAY, _naive, _positive, _silver
from tickvault.operators.trailing import trailing_totals
from tickvault.plans import markets, trades
from tickvault.plans.reprocess import read_reprocessed, reprocess
from tickvault.session import run_folder
from tickvault.sinks.bronze import BRONZE_SCHEMA, bronze_dlq_path, bronze_trades_path


def test_trailing_totals_at_the_edges_of_the_span(spark):
    rng = random.Random(5)
    start = dt.datetime(1969, 12, 31, 20)
    moment = lambda: start + dt.timedelta(seconds=rng.randrange(0, 40_000, 50))  # many ties, on both sides of 1970
    facts = [(rng.choice("ab"), moment(), rng.choice([None, 1.0, 2.5])) for _ in range(800)] + [("a", None, 5.0)]
    points = [(n, rng.choice("abc"), moment()) for n in range(200)]
    got = trailing_totals(
        spark.createDataFrame(points, "id int, g string, t timestamp"),
        spark.createDataFrame(facts, "g string, t timestamp, v double"),
        "g", "t", "v", span_seconds=7200, blocks=4,
    ).collect()
    assert len(got) == len(points)
    span = dt.timedelta(seconds=7200)
    for row in got:
        own = [v for g, t, v in facts if g == row.g and t and v is not None and row.t - span < t <= row.t]
        assert (row.total, row.facts) == (sum(own), len(own))


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_coverage_matches_brute_force(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    volumes = defaultdict(list)
    for t in _silver(tables_dir):
        if not t["mock"] and t["time"] and _positive(t["size"]):
            volumes[t["product"]].append((t["time"], t["size"]))
    expected = {}
    for r in brute.landed_records(tables_dir):
        f = r["fields"]
        pid, reported = brute.as_text(f.get("product_id")), brute.safe_float(brute.as_text(f.get("volume_24h")))
        if brute.as_text(f.get("type")) == "ticker" and pid and r["event_time"] and _positive(reported):
            now = _naive(r["event_time"])
            own = [size for time, size in volumes[pid] if now - DAY < time <= now]
            expected[r["partition"], r["offset"]] = (pid, reported, sum(own), len(own))
    got = markets.market_coverage(spark, tables_dir).collect()
    assert len(got) == len(expected) > 0
    for row in got:
        pid, reported, landed, count = expected[row.kafka_partition, row.kafka_offset]
        assert (row.product_id, row.reported_volume, row.trades) == (pid, reported, count)
        assert math.isclose(row.landed_volume, landed, rel_tol=1e-9)
        assert math.isclose(row.coverage, landed / reported, rel_tol=1e-9)


def _pearson(a, b):
    if max(a) - min(a) < 1e-12 or max(b) - min(b) < 1e-12:
        return None
    ma, mb = math.fsum(a) / len(a), math.fsum(b) / len(b)
    both = math.fsum((x - ma) * (y - mb) for x, y in zip(a, b))
    return both / math.sqrt(math.fsum((x - ma) ** 2 for x in a) * math.fsum((y - mb) ** 2 for y in b))


def test_correlations_match_brute_force(spark, sf001):
    prices = defaultdict(dict)
    for t in trades.judged_trades(spark, sf001).where("verdict = 'ok' AND event_time IS NOT NULL").collect():
        hour = t.event_time.replace(minute=0, second=0, microsecond=0)
        at = (t.event_time, t.kafka_partition, t.kafka_offset, t.price)
        prices[t.product_id][hour] = max(at, prices[t.product_id].get(hour, at))
    expected = {}
    for a, b in itertools.combinations(sorted(prices), 2):
        common = sorted(prices[a].keys() & prices[b].keys())
        moves = [[math.log(prices[p][h][3] / prices[p][g][3]) for g, h in zip(common, common[1:])] for p in (a, b)]
        if len(moves[0]) >= 10:
            expected[a, b] = (len(moves[0]), _pearson(*moves))
    got = {(r.product_a, r.product_b): (r.returns, r.correlation) for r in markets.return_correlation(spark, sf001).collect()}
    assert got.keys() == expected.keys() and got
    for pair, (count, correlation) in expected.items():
        assert got[pair][0] == count and got[pair][1] == pytest.approx(correlation, abs=1e-9)


def test_a_product_that_never_moves_has_no_correlation(spark):
    """The prices are made up for the test."""
    hours = [dt.datetime(2025, 3, 1, h) for h in range(12)]
    rows = [("still", h, 7.0) for h in hours] + [("up", h, 1.0 + n * n) for n, h in enumerate(hours)]
    rows += [("double", h, 2.0 + 2 * n * n) for n, h in enumerate(hours)] + [("new", hours[-1], 3.0)]
    prices = spark.createDataFrame(rows, "product_id string, hour timestamp, price double")
    got = {(r.product_a, r.product_b): (r.returns, r.correlation) for r in markets.correlations(prices).collect()}
    assert got == {("still", "up"): (11, None), ("double", "still"): (11, None), ("double", "up"): (11, pytest.approx(1.0))}
    assert markets.correlations(prices, 12).count() == 0


def test_reprocessing_files_each_record_once_in_its_right_table(spark):
    """The landed rows are made up for the test: wrongly filed, repeated and with stale columns."""
    run = run_folder(spark, "reprocess_test")
    at = dt.datetime(2025, 3, 1, 12)

    def row(offset, text, landed=at):
        stale = (None, "OLD", "old", "0", "0", "old", "old")
        return (landed, "s", "trades.raw", 0, offset, at, None, text, *stale, landed.date())

    trade = '{"type":"trade","product_id":"BTC-USD","price":1}'
    good = [row(0, trade), row(1, "{broken"), row(2, trade), row(2, trade, at + DAY)]
    spark.createDataFrame(good, BRONZE_SCHEMA).write.partitionBy("ingest_date").parquet(bronze_trades_path(f"{run}/a"))
    dead = [row(3, None), row(4, trade), row(0, trade, at + DAY)]
    spark.createDataFrame(dead, BRONZE_SCHEMA).write.partitionBy("ingest_date").parquet(bronze_dlq_path(f"{run}/a"))
    reprocess(spark, f"{run}/a", f"{run}/b")
    first = read_reprocessed(spark, f"{run}/b").collect()
    assert sorted((r.kafka_offset, r.old_route, r.route, r.symbol, r._corrupt_record, r.ingest_time) for r in first) == [
        (0, "good", "good", "BTC-USD", None, at),
        (1, "good", "dlq", None, "{broken", at),
        (2, "good", "good", "BTC-USD", None, at),
        (3, "dlq", "dlq", None, None, at),
        (4, "dlq", "good", "BTC-USD", None, at),
    ]
    reprocess(spark, f"{run}/b", f"{run}/c")
    again = read_reprocessed(spark, f"{run}/c").collect()
    assert all(r.old_route == r.route for r in again)
    assert sorted((r[1:] for r in map(tuple, again)), key=repr) == sorted((r[1:] for r in map(tuple, first)), key=repr)
