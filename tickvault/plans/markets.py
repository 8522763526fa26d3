"""Jobs that compare products with each other and with what the exchange reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.functions.numbers import is_finite, safe_double
from tickvault.functions.times import hour_start, parse_event_time
from tickvault.operators import bronze as B
from tickvault.operators.dedup import distinct_records
from tickvault.operators.trailing import trailing_totals
from tickvault.plans.streams import RAW_TABLE
from tickvault.plans.trades import exchange_trades, judged_trades
from tickvault.session import prepare, stored, table_path
from tickvault.sources.topic import read_topic

#: Returns that differ by less are equal: they stem from rounding in the logarithm.
EQUAL_RETURNS = 1e-12


def hourly_prices(trades: DataFrame) -> DataFrame:
    """The price of each product's latest trade in every UTC hour in which it traded."""
    at = F.struct("event_time", "kafka_partition", "kafka_offset", "price")
    hours = trades.where(F.col("event_time").isNotNull()).groupBy("product_id", hour_start(F.col("event_time")).alias("hour"))
    return hours.agg(F.max(at).alias("last")).select("product_id", "hour", F.col("last.price").alias("price"))


def correlations(prices: DataFrame, least_returns: int = 10) -> DataFrame:
    """Pearson correlation of the returns of every two products over the hours in which both have a price.

    A return is the logarithm of the price divided by that in the common hour before.  Pairs with
    fewer than ``least_returns`` are left out.  The work grows with the number of pairs, which are the
    result, and hours, not with the number of trades.
    """
    a = prices.select(F.col("product_id").alias("product_a"), "hour", F.col("price").alias("price_a"))
    b = prices.select(F.col("product_id").alias("product_b"), "hour", F.col("price").alias("price_b"))
    in_order = Window.partitionBy("product_a", "product_b").orderBy("hour")
    returns = (
        a.join(b, "hour")
        .where(F.col("product_a") < F.col("product_b"))
        .select(
            "product_a",
            "product_b",
            F.log(F.col("price_a") / F.lag("price_a").over(in_order)).alias("a"),
            F.log(F.col("price_b") / F.lag("price_b").over(in_order)).alias("b"),
        )
        .where(F.col("a").isNotNull())
    )
    moved = [F.max(side) - F.min(side) > EQUAL_RETURNS for side in ("a", "b")]
    # corr() itself fails on a constant side, as a division by zero
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    pairs = returns.groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("returns"), F.when(moved[0] & moved[1], pearson).alias("correlation")
    )
    return pairs.where(F.col("returns") >= least_returns)


def return_correlation(spark: SparkSession, tables_dir: str, least_returns: int = 10) -> DataFrame:
    """How closely the hourly price changes of every two products move together."""
    prices = hourly_prices(judged_trades(spark, tables_dir).where("verdict = 'ok'"))
    return correlations(stored(prices, "hourly_prices"), least_returns)


def reported_volumes(records: DataFrame) -> DataFrame:
    """Ticker messages with a time and a usable 24-hour volume, one row per broker record."""
    parsed = B.payload_parse(B.envelope_project(distinct_records(records)))
    tickers = parsed.where(~F.col("is_corrupt") & (F.col("p_type") == "ticker") & (F.col("p_product_id") != "")).select(
        "kafka_partition",
        "kafka_offset",
        F.col("p_product_id").alias("product_id"),
        parse_event_time(B.event_time_text(parsed)).alias("event_time"),
        safe_double(F.col("p_volume_24h")).alias("reported_volume"),
    )
    return tickers.where(F.col("event_time").isNotNull() & is_finite(F.col("reported_volume")) & (F.col("reported_volume") > 0))


def market_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of the exchange's reported 24-hour volume that landed, at each ticker message."""
    prepare(spark)
    records = read_topic(spark, table_path(tables_dir, RAW_TABLE))
    sized = is_finite(F.col("size")) & (F.col("size") > 0)
    trades = exchange_trades(records).where(~F.col("mock") & sized)
    covered = trailing_totals(reported_volumes(records), trades, "product_id", "event_time", "size")
    return covered.select(
        "kafka_partition",
        "kafka_offset",
        "product_id",
        "event_time",
        "reported_volume",
        F.col("total").alias("landed_volume"),
        F.col("facts").alias("trades"),
        (F.col("total") / F.col("reported_volume")).alias("coverage"),
    )
