"""Reports over landed trades, dead-lettered rejects and captured frames.

Reports on landed trades use the rows the batch landing writes (one per broker
record, routed and projected to Bronze) without writing them again.
Aggregations group on symbols or dates; Spark combines partial aggregates
map-side, so the hot symbol never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.functions.jsonobj import (
    is_json_object,
    is_single_object,
    parse_wrapped,
    string_field,
    text_fields,
    variant_field,
    whole_number,
)
from tickvault.functions.numbers import exact_total, is_finite, safe_double
from tickvault.functions.text import utf8_text
from tickvault.functions.times import hour_start, millis_between, utc_date
from tickvault.operators import bronze as B
from tickvault.operators import feed as FD
from tickvault.operators.dedup import distinct_records
from tickvault.operators.gaps import missing_runs
from tickvault.operators.quality import (
    REQUIRED_FIELDS,
    numeric_reason,
    required_reason,
    route,
    side_reason,
    trade_reason,
    type_reason,
)
from tickvault.schemas import BRONZE_SOURCE, TRADE_FIELDS
from tickvault.session import prepare, table_path
from tickvault.sources.captured import read_frames
from tickvault.sources.topic import read_topic

RAW_TABLE = "raw_messages"
REJECT_TABLE = "reject_messages"
FRAMES_TABLE = "feed_frames"


def landed_rows(spark: SparkSession, tables_dir: str, source_name: str = BRONZE_SOURCE) -> DataFrame:
    """The rows the batch landing writes: one per record, ``route`` plus 16 Bronze columns."""
    prepare(spark)
    records = distinct_records(read_topic(spark, table_path(tables_dir, RAW_TABLE)))
    return B.bronze_rows(records, source_name)


def _good(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_rows(spark, tables_dir).where(F.col("route") == "good")


# -- landed trades ---------------------------------------------------------------------------


def symbol_summary_of(rows: DataFrame) -> DataFrame:
    """Per route and symbol: messages, timed messages, event-time span and exact total size."""
    return rows.groupBy("route", "symbol").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("event_time").alias("with_event_time"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        exact_total(F.col("size")).alias("total_size"),
    )


def bronze_symbol_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each route and symbol: how many landed, over what event-time span, with what total size."""
    return symbol_summary_of(landed_rows(spark, tables_dir))


def symbol_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the most landed trade messages, ranked 1..k.

    Counting is a map-side-combined aggregation; the top ``k`` is taken with a
    bounded per-task heap (no global sort of all symbols).
    """
    counts = (
        _good(spark, tables_dir)
        .where((F.col("event_type") == "trade") & F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    top = counts.orderBy(F.col("messages").desc(), F.col("symbol").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("symbol").asc())).cast("int"),
    )
    return ranked.select("rank", "symbol", "messages")


def late_arrival_report(spark: SparkSession, tables_dir: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Per arrival day: landed messages, timed ones, late ones, ones from another day, largest lag."""
    good = _good(spark, tables_dir)
    lag_s = millis_between(F.col("kafka_timestamp"), F.col("event_time")) / F.lit(1000.0)
    arrival = utc_date(F.col("kafka_timestamp"))
    return (
        good.withColumns({"arrival_date": arrival, "_lag": lag_s})
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("event_time").alias("timed"),
            F.count(F.when(F.col("_lag") > threshold_seconds, F.lit(1))).alias("late"),
            F.count(F.when(utc_date(F.col("event_time")) != F.col("arrival_date"), F.lit(1))).alias("other_day"),
            F.max("_lag").alias("max_lag_seconds"),
        )
    )


def ingest_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: exact count and approximate p50 / p90 / p99 of broker arrival minus event time (ms)."""
    good = _good(spark, tables_dir).where(
        F.col("event_time").isNotNull() & F.col("symbol").isNotNull()
    )
    lag = millis_between(F.col("kafka_timestamp"), F.col("event_time"))
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        good.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("symbol", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw record with its parsed payload fields (``p_*``)."""
    prepare(spark)
    records = distinct_records(read_topic(spark, table_path(tables_dir, RAW_TABLE)))
    return B.payload_parse(B.envelope_project(records))


def distinct_trades_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per product and arrival day: exact record count and estimated distinct trade ids.

    HyperLogLog++ with relative standard error ``rsd`` (1 % by default); the
    estimate is capped at the exact record count.
    """
    trades = _payloads(spark, tables_dir).where(
        ~F.col("is_corrupt")
        & (F.col("p_type") == "trade")
        & (F.col("p_product_id") != "")
        & (F.col("p_trade_id") != "")
    )
    return (
        trades.groupBy(F.col("p_product_id").alias("product_id"), utc_date(F.col("kafka_timestamp")).alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct("p_trade_id", rsd).alias("_approx"),
        )
        .select(
            "product_id",
            "arrival_date",
            "records",
            F.least(F.col("_approx"), F.col("records")).alias("approx_trade_ids"),
        )
    )


# -- dead-lettered rejects -------------------------------------------------------------------


def _rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dead-letter record with its parsed value."""
    prepare(spark)
    records = distinct_records(read_topic(spark, table_path(tables_dir, REJECT_TABLE)))
    text = utf8_text(F.col("value"))
    parsed = records.withColumn("_w", parse_wrapped(text))
    return B.fence(parsed.withColumn("_object", is_single_object(text, F.col("_w"))))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-lettered trades by reason and product, with the broker-time span of each group."""
    rejects = _rejects(spark, tables_dir)
    ok = F.col("_object")
    return (
        rejects.select(
            F.when(ok, string_field(F.col("_w"), "reason")).alias("reason"),
            F.when(ok, string_field(F.col("_w"), "original", "product_id")).alias("product_id"),
            "timestamp",
        )
        .groupBy("reason", "product_id")
        .agg(
            F.count(F.lit(1)).alias("rejects"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def reject_originals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter records holding an object under ``original``, with its fields as text."""
    rejects = _rejects(spark, tables_dir)
    w = F.col("_w")
    with_original = rejects.where(F.col("_object") & is_json_object(variant_field(w, "original")))
    names = ("trade_id", "schema_version", *REQUIRED_FIELDS)
    with_fields = with_original.withColumn("_o", text_fields(w, names, "original"))
    return with_fields.withColumns(
        {**{f"o_{k}": F.col("_o")[k] for k in names}, "stored_reason": string_field(w, "reason")}
    ).drop("_w", "_o")


def _original_fields() -> dict:
    return {name: F.col(f"o_{name}") for name in REQUIRED_FIELDS}


def _reason_view(spark: SparkSession, tables_dir: str, reason) -> DataFrame:
    originals = reject_originals(spark, tables_dir)
    return originals.select("topic", "partition", "offset", reason.alias("reason"))


def validate_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First missing required field of each dead-lettered original."""
    return _reason_view(spark, tables_dir, required_reason(_original_fields()))


def validate_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bad_type`` for dead-lettered originals whose type is not exactly ``trade``."""
    return _reason_view(spark, tables_dir, type_reason(F.col("o_type")))


def validate_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bad_side`` for dead-lettered originals whose side is not exactly buy or sell."""
    return _reason_view(spark, tables_dir, side_reason(F.col("o_side")))


def validate_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bad_numeric`` for dead-lettered originals whose price or size is not a number."""
    return _reason_view(spark, tables_dir, numeric_reason(F.col("o_price"), F.col("o_size"), as_text=True))


def reject_revalidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-run the validator on each dead-lettered original and compare with the stored reason."""
    originals = reject_originals(spark, tables_dir)
    recomputed = trade_reason(_original_fields(), as_text=True)
    return originals.select(
        "topic",
        "partition",
        "offset",
        "stored_reason",
        recomputed.alias("recomputed_reason"),
    ).withColumn("agrees", F.col("stored_reason").eqNullSafe(F.col("recomputed_reason")))


# -- captured frames -------------------------------------------------------------------------


def _decoded_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return FD.frame_decode(read_frames(spark, table_path(tables_dir, FRAMES_TABLE)))


def frame_type_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured frames by kind (undecodable ones together) with the trades they carry."""
    decoded = _decoded_frames(spark, tables_dir)
    return decoded.groupBy("decoded", "frame_type").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum(FD.n_trades(F.col("trades"))).cast("bigint").alias("trade_elements"),
    )


def feed_session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per connection: frames, time span, undecodable frames, trade frames and trades."""
    decoded = _decoded_frames(spark, tables_dir)
    kept = (
        F.col("decoded")
        & ~F.coalesce(F.col("frame_type").isin(*FD.CONTROL_FRAME_TYPES), F.lit(False))
        & F.coalesce(F.col("frame_type") == FD.TRADE_FRAME_TYPE, F.lit(False))
    )
    return decoded.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count(F.when(~F.col("decoded"), F.lit(1))).alias("undecodable"),
        F.count(F.when(kept, F.lit(1))).alias("trade_frames"),
        F.coalesce(F.sum(F.when(kept, FD.n_trades(F.col("trades")))), F.lit(0)).cast("bigint").alias("trade_elements"),
    )


def replayed_trade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange trades delivered in more than one frame, and whether the copies agree."""
    exploded = FD.trade_explode(FD.frame_type_filter(_decoded_frames(spark, tables_dir)))
    usable = exploded.where((F.col("product_id") != "") & (F.col("trade_id") != ""))
    content = F.struct("price", "size", "side", "time")
    groups = usable.groupBy("product_id", "trade_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("frame_id").alias("frames"),
        F.min("frame_id").alias("first_frame_id"),
        F.min(content).eqNullSafe(F.max(content)).alias("identical"),
    )
    return groups.where(F.col("occurrences") >= 2)


def trade_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per trade record: dead-lettered originals and normalised feed trades.

    ``record_id`` is ``topic/partition/offset`` for originals and
    ``frame_id/trade_index`` for feed trades.
    """
    originals = reject_originals(spark, tables_dir).select(
        F.concat_ws("/", "topic", "partition", "offset").alias("record_id"),
        trade_reason(_original_fields(), as_text=True).alias("reason"),
    )
    exploded = FD.trade_explode(FD.frame_type_filter(_decoded_frames(spark, tables_dir)))
    trades = FD.trade_normalize(exploded)
    feed = trades.select(
        F.concat_ws("/", "frame_id", "trade_index").alias("record_id"),
        trade_reason({name: F.col(name) for name in TRADE_FIELDS}, as_text=False).alias("reason"),
    )
    return originals.unionByName(feed).withColumn("route", route(F.col("reason")))


def quote_spread_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and UTC hour of arrival: ticker quotes and their bid-ask spread relative to the mid price.

    Uses one row per ticker record (not corrupt, non-empty product).  A quote
    counts towards the spread figures when best bid and best ask read as finite
    numbers with a positive mid price; ``mean_spread`` and ``max_spread`` are
    (ask - bid) / mid over those quotes, null when there are none.
    """
    tickers = _payloads(spark, tables_dir).where(
        ~F.col("is_corrupt") & (F.col("p_type") == "ticker") & (F.col("p_product_id") != "")
    )
    bid, ask = safe_double(F.col("p_best_bid")), safe_double(F.col("p_best_ask"))
    mid = (bid + ask) / F.lit(2.0)
    usable = is_finite(bid) & is_finite(ask) & (mid > 0)
    spread = F.when(usable, (ask - bid) / mid)
    return (
        tickers.groupBy(
            F.col("p_product_id").alias("product_id"),
            hour_start(F.col("kafka_timestamp")).alias("hour_start"),
        )
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.count(spread).alias("priced_quotes"),
            F.avg(spread).alias("mean_spread"),
            F.max(spread).alias("max_spread"),
        )
    )


def trade_id_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, each run of exchange trade ids missing between the trades seen in the frames.

    Uses the trades of market-trade frames whose product is non-empty and whose
    trade id is a whole number; a run between two seen ids points at trades the
    feed never delivered, for example across a reconnect.
    """
    exploded = FD.trade_explode(FD.frame_type_filter(_decoded_frames(spark, tables_dir)))
    ids = exploded.where(F.col("product_id") != "").select(
        "product_id", whole_number(F.col("trade_id")).alias("trade_number")
    ).where(F.col("trade_number").isNotNull())
    runs = missing_runs(ids, ["product_id"], "trade_number")
    return runs.select(
        "product_id",
        F.col("gap_start").alias("first_missing_id"),
        F.col("gap_end").alias("last_missing_id"),
        F.col("gap_size").alias("missing_ids"),
    )
