"""Trade validation: one ordered list of rules, first failure wins.

Rules, in order:

1. ``missing_field:<name>`` for the first of source, type, product_id, price,
   size, side, ts_event, ts_ingest that is null or the empty string
2. ``bad_type``    unless type is exactly ``trade``
3. ``bad_side``    unless side is exactly ``buy`` or ``sell``
4. ``bad_numeric`` unless price and size both read as numbers

The rules work on typed records (feed trades, where price and size are
doubles) and on text records (originals pulled out of dead-letter JSON).
Every verdict is a plain column expression, so validation never shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.numbers import safe_double
from tickvault.functions.times import iso_utc_text
from tickvault.schemas import SCHEMA_VERSION, TRADE_FIELDS

#: Fields that must be present, in the order they are checked.
REQUIRED_FIELDS = ("source", "type", "product_id", "price", "size", "side", "ts_event", "ts_ingest")
#: Accepted sides and type.
VALID_SIDES = ("buy", "sell")
TRADE_TYPE = "trade"


def required_reason(fields: Mapping[str, Column]) -> Column:
    """``missing_field:<name>`` for the first required field that is null or empty."""
    checks = [
        F.when(
            fields[name].isNull() | (fields[name].cast("string") == ""),
            F.lit(f"missing_field:{name}"),
        )
        for name in REQUIRED_FIELDS
    ]
    return F.coalesce(*checks)


def type_reason(trade_type: Column) -> Column:
    """``bad_type`` unless the type is exactly ``trade``."""
    return F.when(~F.coalesce(trade_type == TRADE_TYPE, F.lit(False)), F.lit("bad_type"))


def side_reason(side: Column) -> Column:
    """``bad_side`` unless the side is exactly ``buy`` or ``sell``."""
    return F.when(~F.coalesce(side.isin(*VALID_SIDES), F.lit(False)), F.lit("bad_side"))


def numeric_reason(price: Column, size: Column, as_text: bool) -> Column:
    """``bad_numeric`` unless both price and size read as numbers (no range check)."""
    if as_text:
        price, size = safe_double(price), safe_double(size)
    return F.when(price.isNull() | size.isNull(), F.lit("bad_numeric"))


def trade_reason(fields: Mapping[str, Column], as_text: bool) -> Column:
    """The first failing rule's reason, or null for a valid trade."""
    return F.coalesce(
        required_reason(fields),
        type_reason(fields["type"]),
        side_reason(fields["side"]),
        numeric_reason(fields["price"], fields["size"], as_text),
    )


def route(reason: Column) -> Column:
    """``valid`` when there is no reason, else ``rejected``; never null."""
    return F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("rejected"))


def validate_trades(trades: DataFrame) -> DataFrame:
    """Add ``reason`` to typed canonical trades (null when valid)."""
    fields = {name: F.col(name) for name in TRADE_FIELDS}
    return trades.withColumn("reason", trade_reason(fields, as_text=False))


def reject_envelope(trades: DataFrame, clock: Column | None = None) -> DataFrame:
    """Wrap rejected trades: version, reason, the full normalised record, reject time."""
    clock = F.current_timestamp() if clock is None else clock
    return trades.withColumns(
        {
            "reject_schema_version": F.lit(SCHEMA_VERSION),
            "original": F.struct(*[F.col(name) for name in TRADE_FIELDS]),
            "reject_ts_ingest": iso_utc_text(clock),
        }
    )
