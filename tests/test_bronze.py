"""Bronze stage: corrupt flag, payload fields, event time and both landing jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import brute
from tickvault.functions.times import iso_utc_text, parse_event_time, utc_date
from tickvault.operators import bronze as B
from tickvault.plans import bronze_views, landing
from tickvault.schemas import BRONZE_COLUMNS, TOPIC_RECORD
from tickvault.session import prepare

UTC = dt.timezone.utc


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_payload_parse_matches_strict_json(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    got = {
        (r.kafka_partition, r.kafka_offset): r
        for r in bronze_views.payload_parse(spark, tables_dir).collect()
    }
    for row in brute.table_rows(tables_dir, "raw_messages"):
        obj = brute.json_object(brute.decode(row["value"]))
        g = got[(row["partition"], row["offset"])]
        assert g.is_corrupt == (obj is None), row["value"]
        if obj is None:
            assert g.type is None and g.price is None
            continue
        for name in ("type", "product_id", "time", "ts_event", "side", "best_bid"):
            expected = obj.get(name)
            if isinstance(expected, (str, type(None))):
                assert getattr(g, name) == expected, (name, row["value"])
        for name in ("price", "size"):
            expected = obj.get(name)
            if isinstance(expected, (int, float)) and not isinstance(expected, bool):
                assert brute.same_number(getattr(g, name), expected)
            elif isinstance(expected, (str, type(None))):
                assert getattr(g, name) == expected


# Made-up message values covering every corrupt and non-corrupt kind.
EDGE_VALUES = [
    (None, True),
    (b"", True),
    (b"   ", True),
    (b'{"type":"trade"', True),
    (b'{"type": trade}', True),
    (b"null", True),
    (b"42", True),
    (b"[]", True),
    (b'[{"a":1}]', True),
    (b'"text"', True),
    (b"{'type':'trade'}", True),
    (b'{"a":1} trailing', True),
    (b'{"a":1}{"b":2}', True),
    (b'{"a":1}] x}', True),
    (b'{"a":1},{"b":2}', True),
    (b'{"price":NaN}', True),
    (b"{}", False),
    (b'  {"TYPE":"trade"}\n', False),
    (b'{"type":"a","type":"trade"}', False),
    (b'{"note":"bad \xff byte"}', False),
    (b'{"note":"] inside a string"}', False),
]


def _records(spark, values):
    rows = [(None, v, "trades.raw", 0, i, dt.datetime(2025, 3, 1, tzinfo=UTC), 0) for i, (v, _) in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_corrupt_flag_edge_cases(spark, ansi):
    prepare(spark)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = B.bronze_rows(_records(spark, EDGE_VALUES)).orderBy("kafka_offset").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    for row, (value, corrupt) in zip(rows, EDGE_VALUES):
        assert (row.route == "dlq") == corrupt, value
        if corrupt:
            assert row._corrupt_record == row.raw_json
            assert row.symbol is None and row.event_time is None
        else:
            assert row._corrupt_record is None
    dup = rows[18]
    assert dup.event_type == "trade"


# Made-up time texts and the UTC instants they denote.
TIMES = [
    ("2024-03-05T10:11:12Z", dt.datetime(2024, 3, 5, 10, 11, 12, tzinfo=UTC)),
    ("2024-03-05T12:11:12+02:00", dt.datetime(2024, 3, 5, 10, 11, 12, tzinfo=UTC)),
    ("2024-03-05T10:11:12.1Z", dt.datetime(2024, 3, 5, 10, 11, 12, 100000, tzinfo=UTC)),
    ("2024-03-05T10:11:12.123456+00:00", dt.datetime(2024, 3, 5, 10, 11, 12, 123456, tzinfo=UTC)),
    ("2024-03-05T10:11:12.123456789Z", dt.datetime(2024, 3, 5, 10, 11, 12, 123456, tzinfo=UTC)),
    ("2024-03-05T10:11:12-05:30", dt.datetime(2024, 3, 5, 15, 41, 12, tzinfo=UTC)),
    ("2024-03-05T10:11:12", None),
    ("2024-03-05", None),
    ("2024-02-30T10:11:12Z", None),
    ("not-a-time", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_event_time_parse_independent_of_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
        got = df.select(F.unix_micros(parse_event_time(F.col("t"))).alias("us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for (text, expected), row in zip(TIMES, got):
        want = None if expected is None else int(expected.timestamp() * 1_000_000)
        assert row.us == want, text


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_iso_text_and_utc_date(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        micros = [0, 1, 999_999, 1_741_000_000_123_456, 1_741_046_399_000_000]
        df = spark.createDataFrame([(m,) for m in micros], "m long").select(
            F.timestamp_micros("m").alias("ts"), "m"
        )
        rows = df.select(
            "m",
            iso_utc_text(F.col("ts")).alias("text"),
            utc_date(F.col("ts")).alias("day"),
            F.unix_micros(parse_event_time(iso_utc_text(F.col("ts")))).alias("back"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for row in rows:
        when = dt.datetime.fromtimestamp(row.m / 1_000_000, UTC)
        assert row.text == when.isoformat()
        assert row.day == when.date()
        assert row.back == row.m


def test_batch_and_stream_landing_agree(spark, sf0001):
    batch = landing.bronze_batch_landing(spark, sf0001)
    stream = landing.bronze_landing(spark, sf0001)
    lineage = ["route", *[c for c in BRONZE_COLUMNS if c not in ("ingest_time", "ingest_date")]]
    assert batch.select(lineage).exceptAll(stream.select(lineage)).count() == 0
    assert stream.select(lineage).exceptAll(batch.select(lineage)).count() == 0
    records = spark.read.parquet(f"{sf0001}/raw_messages.parquet").select("topic", "partition", "offset").distinct()
    assert batch.count() == records.count()
    assert batch.select("kafka_topic", "kafka_partition", "kafka_offset").distinct().count() == batch.count()


def test_dead_letter_rows_keep_raw_text(spark, sf0001):
    dlq = landing.bronze_dlq_sink(spark, sf0001).collect()
    assert dlq
    for row in dlq:
        assert row._corrupt_record == row.raw_json
        assert row.symbol is None and row.price is None and row.event_time is None


def test_split_parses_each_message_once(spark, sf0001):
    plan = bronze_views.corrupt_split(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson(concat([") == 2  # one per output branch
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_envelope_text_matches_utf8_replacement(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    got = {}
    for r in bronze_views.envelope_project(spark, tables_dir).collect():
        got.setdefault((r.kafka_partition, r.kafka_offset), set()).add((r.kafka_key, r.raw_json))
    for row in brute.table_rows(tables_dir, "raw_messages"):
        want = (brute.decode(row["key"]), brute.decode(row["value"]))
        assert want in got[(row["partition"], row["offset"])], row["value"]


# Made-up byte strings with invalid UTF-8 sequences of several kinds.
BAD_BYTES = [b"a\xffb", b"\xe3\x83", b"\xc3", b"\xed\xa0\x80x", b"\xf0\x9f\x98", b"\x80\x80", b"ok \xc3\x9f"]


def test_utf8_replacement_of_invalid_sequences(spark):
    from tickvault.functions.text import utf8_text

    df = spark.createDataFrame([(bytearray(b),) for b in BAD_BYTES], "b binary")
    got = [r.t for r in df.select(utf8_text(F.col("b")).alias("t")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in BAD_BYTES]


@pytest.mark.parametrize("topic, table", [("trades.raw", "raw_messages"), ("trades.raw.dlq", "reject_messages")])
def test_topic_batch_scan_reads_either_topic_as_text(spark, odd, topic, table):
    from tickvault.plans import streams

    got = sorted(
        ((r.partition, r.offset, r.key_text, r.value_text) for r in streams.topic_batch_scan(spark, odd, topic).collect()),
        key=repr,
    )
    want = sorted(
        ((r["partition"], r["offset"], brute.decode(r["key"]), brute.decode(r["value"])) for r in brute.table_rows(odd, table)),
        key=repr,
    )
    assert got == want


def test_ingest_stamp_uses_one_clock_and_its_utc_date(spark, sf0001):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = bronze_views.ingest_stamp(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len({r.ingest_time for r in rows}) == 1
    stamp = rows[0]
    assert stamp.source == "coinbase-ws"
    utc_now = dt.datetime.now(UTC).date()
    assert stamp.ingest_date in (utc_now, utc_now - dt.timedelta(days=1))
