"""Jobs over all exchange trades of a captured topic: prices, quotes and daily statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.numbers import is_finite, safe_double
from tickvault.functions.times import utc_date
from tickvault.operators.asof import last_known
from tickvault.operators.medians import exact_medians
from tickvault.plans.streams import RAW_TABLE, latest_quotes, ticker_fields, tradeable, trade_fields
from tickvault.session import prepare, run_folder, stored, table_path
from tickvault.sources.topic import read_topic

#: Share of the day's median by which a price may differ from it.
PRICE_LIMIT = 0.2
_TRADE = ("kafka_timestamp", "kafka_partition", "kafka_offset", "event_time", "price", "size")


def exchange_trades(records: DataFrame) -> DataFrame:
    """One row per exchange trade, the earliest of its copies however late the others arrive.

    Messages are parsed and narrowed before anything is shuffled.
    """
    kept = F.min(F.struct(*_TRADE)).alias("kept")
    return trade_fields(records).groupBy("product_id", "trade_key", "mock").agg(kept).select("product_id", "mock", "kept.*")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_topic(spark, table_path(tables_dir, RAW_TABLE))


# -- trades and quotes -------------------------------------------------------------------------


def with_quote(trades: DataFrame, records: DataFrame) -> DataFrame:
    """Each trade with the ticker quote in force at its event time, however old that is."""
    quotes = ticker_fields(records).select(
        "product_id",
        F.col("rank.event_time").alias("event_time"),
        F.struct("rank.*", safe_double(F.col("best_bid")).alias("bid"), safe_double(F.col("best_ask")).alias("ask")).alias("quote"),
    )
    sound = [is_finite(F.col(c)) & (F.col(c) > 0) for c in ("quote.bid", "quote.ask")]
    return last_known(trades, quotes.where(sound[0] & sound[1]), "product_id", "event_time", "quote")


def trade_quote_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each trade's price is from the middle of the quote in force when it happened."""
    records = _records(spark, tables_dir)
    trades = exchange_trades(records).where("event_time IS NOT NULL").drop("mock", "kafka_timestamp", "size")
    age = F.unix_micros("event_time") - F.unix_micros("quote.event_time")
    middle = (F.col("quote.bid") + F.col("quote.ask")) / 2
    return with_quote(trades, records).select(
        "kafka_partition",
        "kafka_offset",
        "product_id",
        "event_time",
        "price",
        F.col("quote.event_time").alias("quote_time"),
        F.col("quote.bid").alias("best_bid"),
        F.col("quote.ask").alias("best_ask"),
        (age / F.lit(1_000_000)).alias("quote_age_seconds"),
        F.when(is_finite(F.col("price")), F.col("price") / middle).alias("price_to_mid"),
    )


# -- prices ------------------------------------------------------------------------------------


def judged_prices(trades: DataFrame, limit: float = PRICE_LIMIT) -> DataFrame:
    """Trades with ``trade_date``, ``day_median`` and a ``verdict`` on their price.

    ``invalid`` prices are missing, not finite, 0 or negative; an ``outlier`` differs from the median
    of its product and UTC day by more than ``limit`` times that median; all others are ``ok``.
    """
    day = utc_date(F.coalesce("event_time", "kafka_timestamp"))
    dated = trades.withColumn("trade_date", day)
    valid = F.coalesce(is_finite(F.col("price")) & (F.col("price") > 0), F.lit(False))
    medians = exact_medians(dated.where(valid), ["product_id", "trade_date"], "price", "day_median")
    far = F.abs(F.col("price") - F.col("day_median")) > F.lit(limit) * F.col("day_median")
    verdict = F.when(~valid, "invalid").when(far, "outlier").otherwise("ok")
    return dated.join(medians, ["product_id", "trade_date"], "left").withColumn("verdict", verdict)


def judged_trades(spark: SparkSession, tables_dir: str, limit: float = PRICE_LIMIT) -> DataFrame:
    """All exchange trades but mock ones, whose prices are random, with a verdict on their price."""
    trades = stored(exchange_trades(_records(spark, tables_dir)).where("NOT mock").drop("mock"), "trades")
    return judged_prices(trades, limit)


def price_outlier_quarantine(spark: SparkSession, tables_dir: str, limit: float = PRICE_LIMIT) -> DataFrame:
    """Judge every trade's price and write those with an impossible or far-off one to a quarantine table."""
    judged = judged_trades(spark, tables_dir, limit).select(
        "kafka_partition", "kafka_offset", "product_id", "trade_date", "price", "day_median", "verdict"
    )
    judged = stored(judged, "judged_prices")
    quarantine = f"{run_folder(spark, 'price_quarantine')}/trades"
    judged.where("verdict <> 'ok'").write.partitionBy("verdict").parquet(quarantine)
    return judged


# -- summaries ---------------------------------------------------------------------------------


def daily_product_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades, volume, volume-weighted price and first and last trade time per product and UTC day."""
    trades = tradeable(exchange_trades(_records(spark, tables_dir)))
    return trades.groupBy("product_id", utc_date(F.col("event_time")).alias("trade_date")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("size").alias("volume"),
        (F.sum(F.col("price") * F.col("size")) / F.sum("size")).alias("vwap"),
        F.min("event_time").alias("first_trade_time"),
        F.max("event_time").alias("last_trade_time"),
    )


def market_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product the last price, its change since a day ago, the last day's range and volume, and the quote.

    The time of the newest message counts as now.
    """
    records = _records(spark, tables_dir)
    now = F.lit(records.agg(F.max("timestamp")).first()[0]).cast("timestamp")
    trades = tradeable(judged_trades(spark, tables_dir).where("verdict = 'ok'")).where(F.col("event_time") <= now)
    recent = F.col("event_time") > now - F.expr("INTERVAL 24 HOURS")
    at = F.struct("event_time", "kafka_partition", "kafka_offset", "price")
    products = trades.groupBy("product_id").agg(
        F.max(at).alias("last"),
        F.max(F.when(~recent, at)).alias("previous"),
        F.max(F.when(recent, F.col("price"))).alias("high"),
        F.min(F.when(recent, F.col("price"))).alias("low"),
        F.coalesce(F.sum(F.when(recent, F.col("size"))), F.lit(0.0)).alias("volume"),
        F.count(F.when(recent, F.lit(1))).alias("trades"),
    )
    quotes = latest_quotes(ticker_fields(records)).select("product_id", "best_bid", "best_ask")
    return products.join(quotes, "product_id", "left").select(
        "product_id",
        F.col("last.price").alias("last_price"),
        F.col("last.event_time").alias("last_trade_time"),
        F.col("previous.price").alias("previous_price"),
        (F.col("last.price") / F.col("previous.price") - 1).alias("change"),
        "high",
        "low",
        "volume",
        "trades",
        safe_double(F.col("best_bid")).alias("best_bid"),
        safe_double(F.col("best_ask")).alias("best_ask"),
    )
