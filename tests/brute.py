"""Plain-Python statements of the rules, used as brute-force references in tests.

They read the captured tables with pyarrow and apply each rule row by row,
sharing no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_SPECIAL = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)
_WS = " \t\n\r\x0b\x0c"


def table_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _reject_constant(token):
    raise ValueError(token)


def json_object(text):
    """The dict when text is exactly one JSON object, else None."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def decode(data):
    return None if data is None else data.decode("utf-8", "replace")


def as_text(value):
    """A JSON value as text: strings unchanged, numbers and booleans as their text."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, str):
        return value
    return json.dumps(value)


def safe_float(text):
    if text is None:
        return None
    stripped = text.strip(_WS)
    if _DECIMAL.fullmatch(stripped) or _SPECIAL.fullmatch(stripped):
        return float(stripped)
    return None


def same_number(a, b) -> bool:
    if a is None or b is None:
        return a is b
    fa, fb = float(a), float(b)
    if math.isnan(fa) and math.isnan(fb):
        return True
    return fa == fb


REQUIRED = ("source", "type", "product_id", "price", "size", "side", "ts_event", "ts_ingest")


def trade_reason(record: dict, numbers_as_text: bool) -> str | None:
    for name in REQUIRED:
        value = record.get(name)
        if value is None or value == "":
            return f"missing_field:{name}"
    if record.get("type") != "trade":
        return "bad_type"
    if record.get("side") not in ("buy", "sell"):
        return "bad_side"
    if numbers_as_text:
        if safe_float(as_text(record["price"])) is None or safe_float(as_text(record["size"])) is None:
            return "bad_numeric"
    return None


def decode_frame(payload):
    """(decoded, frame_type, product_id, trades) of one frame payload."""
    obj = json_object(payload)
    if obj is None:
        return False, None, None, None
    trades = obj.get("trades")
    if trades is not None:
        if not isinstance(trades, list) or any(
            e is not None and not isinstance(e, dict) for e in trades
        ):
            return False, None, None, None
    frame_type = obj.get("type") if isinstance(obj.get("type"), str) else None
    product = obj.get("product_id") if isinstance(obj.get("product_id"), str) else None
    return True, frame_type, product, trades


_ISO = re.compile(
    r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})"
)


def event_time(text):
    """UTC datetime of ISO text with a zone; fraction cut to microseconds; else None."""
    if text is None:
        return None
    m = _ISO.fullmatch(text)
    if not m:
        return None
    base, fraction, zone = m.groups()
    fraction = (fraction or "").ljust(6, "0")[:6]
    zone = "+00:00" if zone == "Z" else zone
    try:
        parsed = dt.datetime.fromisoformat(f"{base}.{fraction}{zone}")
    except ValueError:
        return None
    return parsed.astimezone(dt.timezone.utc)


def landed_records(tables_dir: str) -> list[dict]:
    """One dict per raw record (repeats merged) with route and promoted fields."""
    seen = {}
    for row in table_rows(tables_dir, "raw_messages"):
        seen.setdefault((row["topic"], row["partition"], row["offset"]), row)
    out = []
    for row in seen.values():
        obj = json_object(decode(row["value"]))
        fields = obj or {}
        time_text = as_text(fields.get("time"))
        if time_text is None:
            time_text = as_text(fields.get("ts_event"))
        out.append(
            {
                "route": "dlq" if obj is None else "good",
                "symbol": as_text(fields.get("product_id")),
                "event_type": as_text(fields.get("type")),
                "size": as_text(fields.get("size")),
                "event_time": event_time(time_text) if obj is not None else None,
                "kafka_timestamp": row["timestamp"],
                "partition": row["partition"],
                "offset": row["offset"],
                "fields": fields,
                "key": row["key"],
                "value": row["value"],
            }
        )
    return out
