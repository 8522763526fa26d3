"""Reproducible mock trades, generated in parallel.

Every random draw is a hash of (seed, row index, draw name), so a row's values
depend only on its index: the same parameters give the same rows however the
work is split across tasks, and rows can be generated by any number of
executors without coordination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.functions.times import iso_utc_text
from tickvault.schemas import SCHEMA_VERSION

#: Draw ranges of the mock feed.
BTC_PRICE_RANGE = (20_000.0, 80_000.0)
OTHER_PRICE_RANGE = (900.0, 6_000.0)
SIZE_RANGE = (0.0004, 0.6)
TRADE_ID_RANGE = (10_000_000, 99_999_999)
MOCK_SOURCE = "mock"

_MANTISSA = 1 << 53


def uniform(seed: int, index: Column, draw: str) -> Column:
    """A uniform double in [0, 1) from (seed, index, draw)."""
    bits = F.xxhash64(F.lit(int(seed)), index, F.lit(draw))
    return F.pmod(bits, F.lit(_MANTISSA)).cast("double") / F.lit(float(_MANTISSA))


def _between(u: Column, low: float, high: float) -> Column:
    return F.lit(low) + u * F.lit(high - low)


def synthetic_trades(
    spark: SparkSession,
    products: DataFrame,
    n: int,
    seed: int = 42,
    clock: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` mock trades for the products of a resolved list.

    ``products`` has ``product_id`` and ``first_position`` (see
    :func:`tickvault.sources.products.resolve_products`); it is a small table of
    checked size and is broadcast.  The product of each row is uniform over the
    list ordered by position.
    """
    clock = F.current_timestamp() if clock is None else clock
    ranked = products.select(
        "product_id",
        (F.row_number().over(Window.orderBy("first_position", "product_id")) - 1).alias("_pick"),
    )
    n_products = F.lit(products.count())
    rows = spark.range(0, int(n), numPartitions=partitions).withColumnRenamed("id", "row_index")
    idx = F.col("row_index")
    drawn = rows.withColumn(
        "_pick", F.floor(uniform(seed, idx, "product") * n_products).cast("int")
    ).join(F.broadcast(ranked), "_pick")
    is_btc = F.col("product_id").startswith("BTC")
    price = F.when(is_btc, _between(uniform(seed, idx, "price"), *BTC_PRICE_RANGE)).otherwise(
        _between(uniform(seed, idx, "price"), *OTHER_PRICE_RANGE)
    )
    low_id, high_id = TRADE_ID_RANGE
    iso_clock = iso_utc_text(clock)
    return drawn.select(
        "row_index",
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.lit(MOCK_SOURCE).alias("source"),
        F.lit("trade").alias("type"),
        "product_id",
        (F.lit(low_id) + F.floor(uniform(seed, idx, "trade_id") * F.lit(high_id - low_id + 1)))
        .cast("bigint")
        .alias("trade_id"),
        F.round(price, 2).alias("price"),
        F.round(_between(uniform(seed, idx, "size"), *SIZE_RANGE), 6).alias("size"),
        F.when(uniform(seed, idx, "side") < 0.5, F.lit("buy")).otherwise(F.lit("sell")).alias("side"),
        iso_clock.alias("ts_event"),
        iso_clock.alias("ts_ingest"),
    )
