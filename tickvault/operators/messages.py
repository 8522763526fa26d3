"""Encoding records as broker messages: key bytes and compact JSON values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickvault.functions.text import key_bytes
from tickvault.schemas import TRADE_FIELDS

#: Keep null fields in the encoded JSON (Spark's default drops them).
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_bytes(record: Column) -> Column:
    """A struct as one compact JSON object in UTF-8, null fields written as null.

    Keys keep struct order, non-ASCII text is written as UTF-8, not escaped.
    """
    return F.to_json(record, _JSON_OPTIONS).cast("binary")


def trade_struct(fields: Sequence[str] = TRADE_FIELDS) -> Column:
    """The canonical trade columns as a struct in message key order."""
    return F.struct(*[F.col(name) for name in fields])


def trade_value() -> Column:
    """Encoded canonical trade."""
    return json_bytes(trade_struct())


def reject_value(reason: Column, original: Column, schema_version: Column, ts_ingest: Column) -> Column:
    """Encoded reject: version, reason, the original record and the reject time."""
    return json_bytes(
        F.struct(
            schema_version.alias("schema_version"),
            reason.alias("reason"),
            original.alias("original"),
            ts_ingest.alias("ts_ingest"),
        )
    )


def message_key(product_id: Column) -> Column:
    """Key of an outgoing message: the product as UTF-8, none when missing or empty."""
    return key_bytes(product_id)
