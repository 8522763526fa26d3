"""Streaming jobs over the raw topic and the frame feed.

Every job here reads its input with a streaming source and drains it with an
``availableNow`` trigger when called over a folder of captured tables; the
same functions take a ``trigger`` for continuous runs.  Outputs are written
through checkpointed sinks, so a restart on the same checkpoint neither loses
nor repeats a micro-batch.

The latest quotes and the hourly volume are small tables that a stream keeps
current (:mod:`tickvault.streaming.current`).  Silver is stored as one idempotent
part per micro-batch, merged when read (:mod:`tickvault.streaming.incremental`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.jsonobj import is_single_object, parse_wrapped
from tickvault.functions.numbers import is_finite, safe_double
from tickvault.functions.text import utf8_text
from tickvault.functions.times import hour_start, parse_event_time
from tickvault.operators import bronze as B
from tickvault.operators.dedup import distinct_record_stream
from tickvault.operators.gaps import missing_runs
from tickvault.operators.offsets import assign_offsets, key_partition
from tickvault.plans.feed import FRAMES_TABLE, MESSAGE_COLUMNS, PRODUCTS_TABLE, ingest_frames
from tickvault.schemas import DLQ_TOPIC_PARTITIONS, RAW_TOPIC, RAW_TOPIC_PARTITIONS, TOPIC_RECORD
from tickvault.session import prepare, run_folder, stored, table_path
from tickvault.sinks.topic import write_topic_segments
from tickvault.sources.captured import read_product_lists, stream_frames
from tickvault.sources.products import resolve_products
from tickvault.sources.topic import as_text, path_exists, read_topic, stream_topic
from tickvault.streaming.current import read_current, start_current
from tickvault.streaming.incremental import latest_by, read_parts, start_incremental
from tickvault.streaming.runner import DRAIN_TRIGGER, LIVE_TRIGGER, await_all, starting_with_state_partitions

RAW_TABLE = "raw_messages"


def _drain_to_files(stream: DataFrame, path: str, checkpoint: str, partition_by: tuple = ()) -> None:
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**DRAIN_TRIGGER)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    await_all([writer.start()])


# -- scans -------------------------------------------------------------------------------------


def _scan_records(spark: SparkSession, tables_dir: str, name: str, **options) -> DataFrame:
    prepare(spark)
    run = run_folder(spark, name)
    stream = stream_topic(spark, table_path(tables_dir, RAW_TABLE), **options)
    _drain_to_files(stream, f"{run}/records", f"{run}/checkpoint")
    return spark.read.schema(TOPIC_RECORD).parquet(f"{run}/records")


def topic_stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic subscribed as an unbounded table, drained; records unchanged."""
    return _scan_records(spark, tables_dir, "topic_stream_scan")


#: Fewer records than this are not worth a task, nor a file of their own.
_RECORDS_PER_TASK = 2500


def capped_stream(spark: SparkSession, topic_path: str, segments_path: str, cap: int) -> DataFrame:
    """A captured topic as a stream of at most ``cap`` records per micro-batch, in offset order.

    The topic is first laid out below ``segments_path`` in small segments.  Each micro-batch takes the
    next few of them: one for each core under a large cap, two under a small one, since every file
    costs time in each step of the stream.  On Kafka, ``maxOffsetsPerTrigger`` does the same (see
    :func:`tickvault.sources.topic.kafka_options`).
    """
    if cap < 1:
        raise ValueError("cap must be at least 1")
    segments = min(cap, spark.sparkContext.defaultParallelism, max(2, cap // _RECORDS_PER_TASK))
    write_topic_segments(read_topic(spark, topic_path), segments_path, cap // segments)
    return stream_topic(spark, segments_path, max_files_per_trigger=segments)


def rate_limited_scan(spark: SparkSession, tables_dir: str, cap: int | None = 5000) -> DataFrame:
    """The raw topic read as a stream taking at most ``cap`` records per micro-batch, drained.

    ``cap=None`` reads without a cap.
    """
    if cap is None:
        return _scan_records(spark, tables_dir, "rate_limited_scan")
    prepare(spark)
    run = run_folder(spark, "rate_limited_scan")
    stream = capped_stream(spark, table_path(tables_dir, RAW_TABLE), f"{run}/segments", cap)
    _drain_to_files(stream, f"{run}/records", f"{run}/checkpoint")
    return spark.read.schema(TOPIC_RECORD).parquet(f"{run}/records")


def loss_tolerant_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic read as a stream that continues past missing files and expired offsets."""
    return _scan_records(spark, tables_dir, "loss_tolerant_scan", ignore_missing_files=True)


def topic_batch_scan(spark: SparkSession, tables_dir: str, topic: str = "trades.raw") -> DataFrame:
    """The raw or dead-letter topic from its beginning, key and value as text."""
    prepare(spark)
    table = {"trades.raw": RAW_TABLE, "trades.raw.dlq": "reject_messages"}[topic]
    return as_text(read_topic(spark, table_path(tables_dir, table)))


# -- frame feed --------------------------------------------------------------------------------


#: Offsets set aside for each micro-batch in a topic partition: as many as a numbered task can hold rows.
_OFFSETS_PER_BATCH = 1 << 33


def frame_topic_records(messages: DataFrame, sent_at: Column, batch_id: int = 0) -> DataFrame:
    """Outgoing messages of one micro-batch as topic records; ``frame_id`` and the other columns stay.

    Offsets count the messages of a topic partition in arrival order, from a start of the micro-batch's
    own.  They are the same whenever it is run again, and have gaps between micro-batches, as those of a
    compacted topic do.
    """
    raw = F.col("topic") == RAW_TOPIC
    partitions = F.when(raw, F.lit(RAW_TOPIC_PARTITIONS)).otherwise(F.lit(DLQ_TOPIC_PARTITIONS))
    place = [F.col("frame_id"), F.col("trade_index")]
    records = messages.select(
        F.col("message_key").alias("key"),
        F.col("message_value").alias("value"),
        key_partition(F.col("message_key"), place, partitions).alias("partition"),
        sent_at.cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *[c for c in MESSAGE_COLUMNS if not c.startswith("message_")],
    ).withColumn("_log", F.struct("topic", "partition"))
    numbered = assign_offsets(messages.sparkSession, records, ["frame_id", "trade_index", "value"], "_log")
    return numbered.withColumn("offset", F.col("offset") + F.lit(batch_id * _OFFSETS_PER_BATCH)).drop("_log")


def _publisher(topics_path: str, clock: Column) -> Callable[[DataFrame, int], None]:
    """Appends each micro-batch of messages to the file topic, once.

    Only the first micro-batch after a start can have been published before, in whole or in part.
    Its records keep their offsets, so those that are there already are left out.
    """
    started = False

    def publish(batch: DataFrame, batch_id: int) -> None:
        nonlocal started
        records = frame_topic_records(batch, clock, batch_id)
        if not started and path_exists(batch.sparkSession, topics_path):
            sent = read_topic(batch.sparkSession, topics_path).where(F.col("offset") >= batch_id * _OFFSETS_PER_BATCH)
            records = records.join(sent.select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_anti")
        records.write.mode("append").parquet(topics_path)
        started = True

    return publish


def run_feed_ingest(
    spark: SparkSession,
    frames_path: str,
    products: DataFrame,
    out_root: str,
    checkpoint_root: str,
    clock: Column,
    trigger: Mapping | None = None,
):
    """Start the frame ingest over a frame stream: a query that publishes and one for undecodable frames.

    Records of the trade and dead-letter topics are appended to the file topic
    ``<out_root>/topics``, undecodable frames to ``<out_root>/undecodable``.  Each query has its
    own checkpoint, so a restart publishes nothing twice.  The product list is a static table
    joined to the stream.
    """
    frames = stream_frames(spark, frames_path)
    messages, undecodable = ingest_frames(frames, products, clock=clock)
    published = messages.select(*MESSAGE_COLUMNS).writeStream.foreachBatch(_publisher(f"{out_root}/topics", clock))
    set_apart = undecodable.writeStream.format("parquet").option("path", f"{out_root}/undecodable").outputMode("append")
    return [
        writer.option("checkpointLocation", f"{checkpoint_root}/{name}").trigger(**dict(trigger or LIVE_TRIGGER)).start()
        for writer, name in ((published, "topics"), (set_apart, "undecodable"))
    ]


def published_messages(spark: SparkSession, topics_path: str) -> DataFrame:
    """The messages that the frame ingest has published to the file topic at ``topics_path``."""
    sent = spark.read.parquet(topics_path)
    return sent.withColumnsRenamed({"key": "message_key", "value": "message_value"}).select(*MESSAGE_COLUMNS)


def feed_ingest_stream(
    spark: SparkSession,
    tables_dir: str,
    list_name: str = "default",
    clock: Column | None = None,
) -> DataFrame:
    """The frame ingest run over frames arriving as a stream, drained; returns what it published."""
    prepare(spark)
    run = run_folder(spark, "feed_ingest_stream")
    clock = F.current_timestamp() if clock is None else clock
    started = spark.range(1).select(clock.cast("timestamp").alias("t")).first()["t"]
    products = resolve_products(read_product_lists(spark, table_path(tables_dir, PRODUCTS_TABLE)), list_name)
    queries = run_feed_ingest(
        spark, table_path(tables_dir, FRAMES_TABLE), products, run, f"{run}/checkpoints", F.lit(started), DRAIN_TRIGGER
    )
    await_all(queries)
    return published_messages(spark, f"{run}/topics")


# -- Silver trades -----------------------------------------------------------------------------

SILVER_PART = (
    "product_id string, trade_key string, kept struct<kafka_timestamp:timestamp,"
    "kafka_partition:int,kafka_offset:bigint,trade_id:string,event_time:timestamp,"
    "price:double,size:double,side:string>, copies bigint"
)


def trade_records(records: DataFrame, horizon: str | None = None) -> DataFrame:
    """Trade messages of a record stream, one per record, with parsed fields.

    Keeps records that are not corrupt, have type ``trade`` and non-empty
    product and trade ids.  A repeated capture counts once however late it comes, unless
    ``horizon`` bounds the memory for it.
    """
    return trade_fields(distinct_record_stream(records, horizon=horizon))


def trade_fields(records: DataFrame) -> DataFrame:
    """Trade messages of a record table or stream with parsed fields (no deduplication).

    ``trade_key`` identifies an exchange trade; ``mock`` records, whose ids are not unique, are
    keyed by their own position.
    """
    return landed_trades(B.envelope_project(records))


def landed_trades(rows: DataFrame) -> DataFrame:
    """:func:`trade_fields` of rows that have the lineage columns and ``raw_json`` of the Bronze tables."""
    parsed = B.payload_parse(rows, extra_fields=("source",))
    trades = parsed.where(
        ~F.col("is_corrupt")
        & (F.col("p_type") == "trade")
        & (F.col("p_product_id") != "")
        & (F.col("p_trade_id") != "")
    )
    mock = F.coalesce(F.col("p_source") == "mock", F.lit(False))
    return trades.select(
        F.col("p_product_id").alias("product_id"),
        F.col("p_trade_id").alias("trade_id"),
        F.when(mock, F.concat_ws("/", F.lit("mock"), "kafka_partition", "kafka_offset"))
        .otherwise(F.col("p_trade_id"))
        .alias("trade_key"),
        mock.alias("mock"),
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        parse_event_time(B.event_time_text(parsed)).alias("event_time"),
        safe_double(F.col("p_price")).alias("price"),
        safe_double(F.col("p_size")).alias("size"),
        F.col("p_side").alias("side"),
    )


def _kept_struct() -> Column:
    return F.struct(
        "kafka_timestamp", "kafka_partition", "kafka_offset", "trade_id", "event_time", "price", "size", "side"
    )


def silver_part(batch: DataFrame) -> DataFrame:
    """One micro-batch of trade records reduced per exchange trade."""
    return batch.groupBy("product_id", "trade_key").agg(
        F.min(_kept_struct()).alias("kept"), F.count(F.lit(1)).alias("copies")
    )


def silver_merge(parts: DataFrame) -> DataFrame:
    """Silver parts folded per exchange trade (same schema as one part)."""
    return parts.groupBy("product_id", "trade_key").agg(
        F.min("kept").alias("kept"), F.sum("copies").cast("bigint").alias("copies")
    )


def silver_view(parts: DataFrame) -> DataFrame:
    """Silver trades: per exchange trade the earliest-arriving record and the number of copies."""
    merged = silver_merge(parts)
    return merged.select(
        "product_id",
        F.col("kept.trade_id").alias("trade_id"),
        F.col("kept.kafka_partition").alias("kafka_partition"),
        F.col("kept.kafka_offset").alias("kafka_offset"),
        F.col("kept.kafka_timestamp").alias("kafka_timestamp"),
        F.col("kept.event_time").alias("event_time"),
        F.col("kept.price").alias("price"),
        F.col("kept.size").alias("size"),
        F.col("kept.side").alias("side"),
        F.col("copies").cast("bigint").alias("copies"),
    )


def run_silver(
    spark: SparkSession,
    topic_path: str,
    parts_path: str,
    checkpoint: str,
    trigger: Mapping | None = None,
    horizon: str | None = None,
):
    """Start the Silver query: trade records of the topic stream reduced per micro-batch."""
    trades = trade_records(stream_topic(spark, topic_path), horizon)
    return start_incremental(trades, silver_part, parts_path, checkpoint, trigger)


def silver_trade_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw topic into Silver, one row per exchange trade; drained."""
    prepare(spark)
    run = run_folder(spark, "silver_trade_dedup")
    query = run_silver(spark, table_path(tables_dir, RAW_TABLE), f"{run}/parts", f"{run}/checkpoint", DRAIN_TRIGGER)
    await_all([query])
    return silver_view(read_parts(spark, f"{run}/parts", SILVER_PART))


def tradeable(trades: DataFrame) -> DataFrame:
    """Trades with an event time and with price and size finite and above 0."""
    numbers = [is_finite(F.col(c)) & (F.col(c) > 0) for c in ("price", "size")]
    return trades.where(F.col("event_time").isNotNull() & numbers[0] & numbers[1])


def in_time(trades: DataFrame, lateness_minutes: int) -> DataFrame:
    """The trades that count in candles: those that arrived within the lateness limit."""
    lag = F.unix_micros("kafka_timestamp") - F.unix_micros("event_time")
    return tradeable(trades).where(lag <= F.lit(lateness_minutes * 60_000_000))


def minute_candles(trades: DataFrame) -> DataFrame:
    """One-minute OHLCV candles with VWAP per product, over a table or a stream."""
    at = F.struct("event_time", "kafka_partition", "kafka_offset", "price")
    return (
        trades.groupBy("product_id", F.window("event_time", "1 minute"))
        .agg(
            F.min(at).alias("_open"),
            F.max(at).alias("_close"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.sum("size").alias("volume"),
            F.sum(F.col("price") * F.col("size")).alias("_notional"),
            F.count(F.lit(1)).alias("trades"),
        )
        .select(
            "product_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.col("_open.price").alias("open"),
            "high",
            "low",
            F.col("_close.price").alias("close"),
            "volume",
            (F.col("_notional") / F.col("volume")).alias("vwap"),
            "trades",
        )
    )


def candles_of(trades: DataFrame, lateness_minutes: int = 10) -> DataFrame:
    """Candles of all Silver trades that arrived within ``lateness_minutes`` of their event time."""
    return minute_candles(in_time(trades, lateness_minutes))


def candle_stream(records: DataFrame, lateness_minutes: int = 10) -> DataFrame:
    """One-minute candles over a stream of broker records, each emitted once.

    Copies of an exchange trade (repeated captures and replays alike) are
    dropped within the lateness horizon, the first copy seen being kept, and
    each minute is emitted in append mode when the event-time
    watermark (largest event time seen minus ``lateness_minutes``) passes its
    end.  A minute that is still open when a drained stream stops is not
    emitted; :func:`candles_of` over the Silver set gives every minute.
    """
    trades = in_time(trade_fields(records), lateness_minutes).withWatermark("event_time", f"{lateness_minutes} minutes")
    return minute_candles(trades.dropDuplicatesWithinWatermark(["product_id", "trade_key"]))


def run_candles(
    spark: SparkSession,
    topic_path: str,
    output: str,
    checkpoint: str,
    trigger: Mapping | None = None,
    lateness_minutes: int = 10,
):
    """Start the candle query: topic stream to an append-only candle table."""
    candles = candle_stream(stream_topic(spark, topic_path), lateness_minutes)
    with starting_with_state_partitions(spark):
        return (
            candles.writeStream.format("parquet")
            .option("path", output)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(**dict(trigger or {"processingTime": "2 seconds"}))
            .start()
        )


def candle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, each run of minutes without a trade inside its span of one-minute candles.

    ``gap_start`` and ``gap_end`` are the first and last empty minute, ``minutes``
    the run's length.
    """
    candles = trade_candles_1m(spark, tables_dir).select(
        "product_id", (F.unix_micros("window_start") / F.lit(60_000_000)).cast("bigint").alias("minute")
    )
    runs = missing_runs(candles, ["product_id"], "minute")
    return runs.select(
        "product_id",
        F.timestamp_micros(F.col("gap_start") * F.lit(60_000_000)).alias("gap_start"),
        F.timestamp_micros(F.col("gap_end") * F.lit(60_000_000)).alias("gap_end"),
        F.col("gap_size").alias("minutes"),
    )


def trade_candles_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute candles per product from the Silver trades of the raw topic, appended to a table.

    The input has ended, so each candle is written once and the last minutes are there.
    """
    return stored(candles_of(silver_trade_dedup(spark, tables_dir)), "candles")


# -- latest ticker quote -----------------------------------------------------------------------

QUOTE_TABLE = (
    "product_id string, rank struct<event_time:timestamp,kafka_timestamp:timestamp,"
    "kafka_partition:int,kafka_offset:bigint>, price string, best_bid string, "
    "best_ask string, sequence bigint"
)


def ticker_fields(records: DataFrame) -> DataFrame:
    """Ticker messages of a record table or stream with the quote fields (no deduplication)."""
    parsed = B.payload_parse(B.envelope_project(records))
    tickers = parsed.where(
        ~F.col("is_corrupt") & (F.col("p_type") == "ticker") & (F.col("p_product_id") != "")
    )
    return tickers.select(
        F.col("p_product_id").alias("product_id"),
        F.struct(
            parse_event_time(B.event_time_text(parsed)).alias("event_time"),
            "kafka_timestamp",
            "kafka_partition",
            "kafka_offset",
        ).alias("rank"),
        F.col("p_price").alias("price"),
        F.col("p_best_bid").alias("best_bid"),
        F.col("p_best_ask").alias("best_ask"),
        F.col("p_sequence").alias("sequence"),
    )


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Per product the quote with the greatest (event time, broker time, partition, offset)."""
    return latest_by(quotes, ["product_id"], ["rank"])


def run_latest_quotes(
    spark: SparkSession, topic_path: str, table: str, checkpoint: str, trigger: Mapping | None = None
):
    """Start the quote query: each micro-batch of the topic is merged into the table of latest quotes.

    A late or repeated quote never replaces a newer one, so records need no deduplication.
    """
    return start_current(latest_quotes(ticker_fields(stream_topic(spark, topic_path))), table, checkpoint, trigger)


def latest_ticker_quote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserted table of the latest ticker quote per product, from the raw topic stream."""
    prepare(spark)
    run = run_folder(spark, "latest_ticker_quote")
    topic_path = table_path(tables_dir, RAW_TABLE)
    await_all([run_latest_quotes(spark, topic_path, f"{run}/quotes", f"{run}/checkpoint", DRAIN_TRIGGER)])
    table = read_current(spark, f"{run}/quotes", QUOTE_TABLE)
    return table.select(
        "product_id",
        F.col("rank.event_time").alias("event_time"),
        "price",
        "best_bid",
        "best_ask",
        "sequence",
        F.col("rank.kafka_partition").alias("kafka_partition"),
        F.col("rank.kafka_offset").alias("kafka_offset"),
    )


# -- hourly arrival volume ---------------------------------------------------------------------

VOLUME_TABLE = (
    "window_start timestamp, partition int, messages bigint, corrupt bigint, "
    "null_keys bigint, value_bytes bigint"
)


def hourly_volume(records: DataFrame) -> DataFrame:
    """Records of a table or stream counted per broker hour and partition."""
    text = utf8_text(F.col("value"))
    flagged = records.withColumn("is_corrupt", ~is_single_object(text, parse_wrapped(text)))
    return flagged.groupBy(hour_start(F.col("timestamp")).alias("window_start"), "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("is_corrupt"), F.lit(1))).alias("corrupt"),
        F.count(F.when(F.col("key").isNull(), F.lit(1))).alias("null_keys"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
    )


def arrival_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, corrupt messages, null keys and bytes per broker hour and partition, as a stream."""
    prepare(spark)
    run = run_folder(spark, "arrival_volume_hourly")
    records = distinct_record_stream(stream_topic(spark, table_path(tables_dir, RAW_TABLE)))
    await_all([start_current(hourly_volume(records), f"{run}/volume", f"{run}/checkpoint", DRAIN_TRIGGER)])
    return read_current(spark, f"{run}/volume", VOLUME_TABLE)
