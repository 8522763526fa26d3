"""Jobs on whole payloads against plain Python, on captured tables and on made-up messages."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from tests import brute
from tickvault.plans import payloads
from tickvault.schemas import PAYLOAD_TEXT_FIELDS, TOPIC_RECORD
from tickvault.session import prepare

KINDS = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def _records(spark, values: list[str | None]):
    """Made-up records, each captured twice."""
    prepare(spark)
    when = dt.datetime(2025, 3, 1, 12)
    rows = [
        (None, None if value is None else bytearray(value, "utf-8"), "t", 0, n, when, 0) for n, value in enumerate(values)
    ]
    return spark.createDataFrame(rows * 2, TOPIC_RECORD)


def test_every_field_and_type_is_counted(spark):
    """Made-up messages with odd keys, all six types, a repeated key and broken text."""
    values = [
        '{"type":"trade","price":1.5,"a b":null,"é\\"x":[1],"n":{"inner":1},"ok":true}',
        '{"type":"trade","Price":"1","price":2,"price":"3"}',
        '{"type":null,"sequence":12345678901234567890123}',
        '{"type":5,"":""}',
        "{}", "[]", "null", "", None, '{"type":"trade"} x',
    ]
    found = payloads.payload_fields(_records(spark, values)).collect()
    got = {(row.event_type, row.field, row.json_type): (row.messages, row.in_schema) for row in found}
    assert got == {
        ("trade", "type", "string"): (2, True), ("trade", "price", "number"): (1, True), ("trade", "a b", "null"): (1, False),
        ("trade", 'é"x', "array"): (1, False), ("trade", "n", "object"): (1, False), ("trade", "ok", "boolean"): (1, False),
        ("trade", "Price", "string"): (1, False), ("trade", "price", "string"): (1, True),
        (None, "type", "null"): (1, True), (None, "sequence", "number"): (1, True),
        ("5", "type", "number"): (1, True), ("5", "", "string"): (1, False),
    }


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_profile_of_captured_messages(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    expected = Counter()
    for r in brute.landed_records(tables_dir):
        for field, value in r["fields"].items() if r["route"] == "good" else ():
            expected[r["kafka_timestamp"].date(), r["event_type"], field, KINDS[type(value)]] += 1
    found = payloads.payload_field_profile(spark, tables_dir).collect()
    assert {(r.arrival_date, r.event_type, r.field, r.json_type): r.messages for r in found} == dict(expected)
    assert all(row.in_schema == (row.field in (*PAYLOAD_TEXT_FIELDS, "sequence")) for row in found)


def _repaired(value: bytes | None) -> tuple:
    """Outcome, reason, side, ts_event and the repaired trade of one dead-letter message."""
    reject = brute.json_object(brute.decode(value))
    trade = (reject or {}).get("original")
    if not isinstance(trade, dict):
        return "unreadable", None, None, None, None
    trade = dict(trade)
    if isinstance(trade.get("side"), str):
        trade["side"] = trade["side"].strip(" \t\r\n").lower()
    if trade.get("ts_event") in (None, ""):
        trade["ts_event"] = trade.get("ts_ingest")
    reason = brute.trade_reason(trade, numbers_as_text=True)
    outcome = "rejected" if reason else "republished"
    return outcome, reason, brute.as_text(trade.get("side")), brute.as_text(trade.get("ts_event")), None if reason else trade


def _check_repairs(found: list, values: dict) -> set:
    assert len(found) == len(values)
    for row in found:
        *expected, trade = _repaired(values[row.offset])
        assert [row.outcome, row.reason, row.side, row.ts_event] == expected
        if trade is None:
            assert row.message_key is row.message_value is None
        else:
            assert json.loads(row.message_value.decode()) == trade
            assert row.message_key.decode() == trade["product_id"]
    return {row.outcome for row in found}


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_captured_rejects_are_repaired(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    values = {row["offset"]: row["value"] for row in brute.table_rows(tables_dir, "reject_messages")}
    assert {"republished", "rejected"} <= _check_repairs(payloads.reject_redrive(spark, tables_dir).collect(), values)


def test_unknown_fields_survive_the_repair(spark):
    """Made-up rejects: odd sides, missing times, fields that no schema knows, and broken messages."""
    trade = {"source": "x", "type": "trade", "product_id": "é-USD", "price": 1.25, "size": "2", "side": " SELL\t",
             "ts_event": "", "ts_ingest": "2025-03-01T00:00:00+00:00", "extra": {"a": [1, None, True]}, "Side": "Hold"}
    absent = {name: value for name, value in trade.items() if name != "ts_event"}
    others = [trade | {"side": "hold"}, trade | {"side": None}, trade | {"side": 5}, absent, trade | {"ts_ingest": None}]
    messages = [json.dumps({"reason": "r", "original": one}, ensure_ascii=False) for one in (trade, *others)]
    messages += ['{"original":[]}', '{"original":null}', "{}", "[1]", "", None, messages[0] + "x"]
    values = {n: None if text is None else text.encode() for n, text in enumerate(messages)}
    found = payloads.repaired_trades(_records(spark, messages)).collect()
    assert _check_repairs(found, values) == {"republished", "rejected", "unreadable"}
