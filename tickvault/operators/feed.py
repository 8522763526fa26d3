"""Feed stage: captured WebSocket frames to canonical trades.

frame_decode -> frame_type_filter -> product_filter -> trade_explode -> trade_normalize

Frames are parsed once into a variant; the ``trades`` array is kept as
``array<variant>`` so explode and field access need no second parse.  Bad
frames never fail the job: they are flagged ``decoded = false`` and returned
as their own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.jsonobj import is_json_object, is_single_object, parse_wrapped, path
from tickvault.functions.numbers import safe_double
from tickvault.functions.times import default_time_text, iso_utc_text
from tickvault.operators.bronze import fence
from tickvault.schemas import FEED_SOURCE, SCHEMA_VERSION

#: Frame types that carry no trades and are dropped first.
CONTROL_FRAME_TYPES = ("subscriptions", "heartbeat", "status")
#: The only frame type that carries trades.
TRADE_FRAME_TYPE = "market_trades"
#: Keys read from each element of ``trades``.
TRADE_ELEMENT_FIELDS = ("trade_id", "price", "size", "side", "time")


#: Top-level frame keys, read in one pass as variants.
_FRAME_KEYS = "struct<type:variant,product_id:variant,trades:variant>"


def _string_value(value: Column) -> Column:
    """The text of a variant holding a JSON string; null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def frame_decode(frames: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``decoded``, ``frame_type``, ``product_id`` and ``trades`` to each frame.

    ``decoded`` is true when the payload is exactly one JSON object and its
    ``trades``, if present and not null, is an array of objects or nulls.
    ``frame_type`` and ``product_id`` are the string values of those keys (null
    when absent, not a string, or not decoded).  ``trades`` is the array of
    elements as variants (null when absent, null or not decoded).  The result
    is fenced, so filters on these columns do not parse the payload again.
    """
    text = F.col(payload_col)
    staged = frames.withColumn("_wrapped", parse_wrapped(text))
    staged = staged.withColumn("_top", F.try_variant_get(F.col("_wrapped"), path(), _FRAME_KEYS))
    trades = F.col("_top.trades")
    staged = staged.withColumn("_elements", F.try_variant_get(trades, "$", "array<variant>"))
    elements = F.col("_elements")
    element_ok = F.forall(elements, lambda e: e.isNull() | F.is_variant_null(e) | is_json_object(e))
    well_formed = trades.isNull() | F.is_variant_null(trades) | (elements.isNotNull() & element_ok)
    staged = staged.withColumn(
        "decoded",
        is_single_object(text, F.col("_wrapped")) & F.coalesce(well_formed, F.lit(False)),
    )
    ok = F.col("decoded")
    decoded = staged.withColumns(
        {
            "frame_type": F.when(ok, _string_value(F.col("_top.type"))),
            "product_id": F.when(ok, _string_value(F.col("_top.product_id"))),
            "trades": F.when(ok, elements),
        }
    ).drop("_wrapped", "_top", "_elements")
    return fence(decoded)


def n_trades(trades: Column) -> Column:
    """Number of elements of ``trades``; 0 when null or empty."""
    return F.when(trades.isNull(), F.lit(0)).otherwise(F.size(trades))


def frame_type_filter(decoded: DataFrame) -> DataFrame:
    """Keep decoded ``market_trades`` frames; control and other frames are dropped."""
    frame_type = F.col("frame_type")
    return decoded.where(
        F.col("decoded")
        & ~F.coalesce(frame_type.isin(*CONTROL_FRAME_TYPES), F.lit(False))
        & F.coalesce(frame_type == TRADE_FRAME_TYPE, F.lit(False))
    ).withColumn("n_trades", n_trades(F.col("trades")))


def product_filter(trade_frames: DataFrame, products: DataFrame) -> DataFrame:
    """Keep frames for listed products, plus frames without a product.

    ``products`` holds the accepted ``product_id`` values (see
    :func:`tickvault.sources.products.resolve_products`).  Spark broadcasts that list
    while it is small, so the frames are not shuffled.  Matching is exact: no trimming or
    case change of the frame's product.
    """
    listed = products.select("product_id").withColumn("_listed", F.lit(True))
    joined = trade_frames.join(listed, "product_id", "left")
    product = F.col("product_id")
    keep = F.col("_listed").isNotNull() | product.isNull() | (product == "")
    return joined.where(keep).drop("_listed")


def trade_explode(trade_frames: DataFrame) -> DataFrame:
    """One row per element of ``trades`` with its 0-based ``trade_index``.

    Element fields ``trade_id``, ``price``, ``size``, ``side`` and ``time`` are
    text: strings unchanged, numbers as their text, absent or null keys null.
    A null element gives a row with all five null.
    """
    exploded = trade_frames.select(
        *[c for c in trade_frames.columns if c != "trades"],
        F.posexplode("trades").alias("trade_index", "_element"),
    )
    element = F.col("_element")
    return exploded.withColumns(
        {name: F.try_variant_get(element, f"$.{name}", "string") for name in TRADE_ELEMENT_FIELDS}
    ).drop("_element")


def side_normalize(side: Column) -> Column:
    """Lower-cased side without trimming; null or empty becomes null."""
    return F.lower(F.nullif(side, F.lit("")))


def trade_normalize(
    exploded: DataFrame, source_name: str = FEED_SOURCE, clock: Column | None = None
) -> DataFrame:
    """The canonical ten-field trade for each exploded element.

    ``price`` and ``size`` are safe doubles, ``side`` is normalised,
    ``ts_event`` is the element's time text or the clock, ``ts_ingest`` the
    clock as ISO text.
    """
    clock = F.current_timestamp() if clock is None else clock
    return exploded.withColumns(
        {
            "schema_version": F.lit(SCHEMA_VERSION),
            "source": F.lit(source_name),
            "type": F.lit("trade"),
            "price": safe_double(F.col("price")),
            "size": safe_double(F.col("size")),
            "side": side_normalize(F.col("side")),
            "ts_event": default_time_text(F.col("time"), clock),
            "ts_ingest": iso_utc_text(clock),
        }
    )
