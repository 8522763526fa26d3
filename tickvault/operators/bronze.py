"""Bronze stage: broker records to the 16-column Bronze record.

Every function is ``DataFrame -> DataFrame`` over broker records (the Kafka
source schema) and works unchanged on batch and streaming input.  Nothing here
shuffles: the stage is one narrow, codegen-friendly projection per row.

A message is *corrupt* when its value is not exactly one JSON object (null,
empty and blank values included).  Corrupt rows go to the dead-letter table
with their raw text in ``_corrupt_record``; everything else, tickers and ``{}``
included, is a good row whose payload fields may be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.functions.jsonobj import is_single_object, parse_wrapped, text_fields, whole_number
from tickvault.functions.text import utf8_text
from tickvault.functions.times import parse_event_time, utc_date
from tickvault.schemas import BRONZE_COLUMNS, BRONZE_SOURCE, PAYLOAD_TEXT_FIELDS

#: Parsed-payload columns carried between steps (prefixed to avoid clashes).
_P = "p_"


def fence(df: DataFrame) -> DataFrame:
    """Evaluate the columns once before later filters.

    The optimizer pushes a filter below the projection that defines its
    columns, which would parse each message again for the filter.  Columns
    produced by a generator cannot be pushed through, so the parse stays
    single.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def envelope_project(records: DataFrame) -> DataFrame:
    """Broker metadata renamed to lineage columns; key and value decoded as UTF-8 text."""
    return records.select(
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp").alias("kafka_timestamp"),
        utf8_text(F.col("key")).alias("kafka_key"),
        utf8_text(F.col("value")).alias("raw_json"),
    )


def ingest_stamp(
    df: DataFrame, source_name: str = BRONZE_SOURCE, clock: Column | None = None
) -> DataFrame:
    """Add ``ingest_time`` (the clock, one value per micro-batch), its UTC date and ``source``."""
    clock = F.current_timestamp() if clock is None else clock
    return (
        df.withColumn("ingest_time", clock.cast("timestamp"))
        .withColumn("ingest_date", utc_date(F.col("ingest_time")))
        .withColumn("source", F.lit(source_name))
    )


def payload_parse(
    df: DataFrame, text_col: str = "raw_json", extra_fields: tuple[str, ...] = ()
) -> DataFrame:
    """Parse the message text once and add the corrupt flag and payload fields.

    Adds ``is_corrupt`` (never null) and ``p_<field>`` for the text fields of the
    trade-and-ticker payload plus ``p_sequence`` (64-bit integer or null).  On
    corrupt rows every payload field is null.  ``extra_fields`` adds more
    top-level keys as ``p_<name>`` text.  The result is fenced (see
    :func:`fence`), so later filters on these columns do not parse again.
    """
    text = F.col(text_col)
    staged = df.withColumn("_wrapped", parse_wrapped(text))
    staged = staged.withColumn("is_corrupt", ~is_single_object(text, F.col("_wrapped")))
    good = ~F.col("is_corrupt")
    names = (*PAYLOAD_TEXT_FIELDS, *extra_fields, "sequence")
    staged = staged.withColumn("_fields", F.when(good, text_fields(F.col("_wrapped"), names)))
    fields = {f"{_P}{name}": F.col("_fields")[name] for name in names if name != "sequence"}
    fields[f"{_P}sequence"] = whole_number(F.col("_fields")["sequence"])
    return fence(staged.withColumns(fields).drop("_wrapped", "_fields"))


def event_time_text(df: DataFrame) -> Column:
    """The payload's ``time`` when present, else its ``ts_event``."""
    return F.coalesce(F.col(f"{_P}time"), F.col(f"{_P}ts_event"))


def field_promote(parsed: DataFrame) -> DataFrame:
    """Lift symbol, type, price, size, side and parsed event time out of the payload."""
    return parsed.withColumns(
        {
            "event_time": parse_event_time(event_time_text(parsed)),
            "symbol": F.col(f"{_P}product_id"),
            "event_type": F.col(f"{_P}type"),
            "price": F.col(f"{_P}price"),
            "size": F.col(f"{_P}size"),
            "side": F.col(f"{_P}side"),
        }
    )


def corrupt_capture(df: DataFrame) -> DataFrame:
    """``_corrupt_record``: the raw text on corrupt rows, null elsewhere."""
    return df.withColumn(
        "_corrupt_record", F.when(F.col("is_corrupt"), F.col("raw_json"))
    )


def route_column(df: DataFrame) -> DataFrame:
    """``route``: ``dlq`` for corrupt rows, ``good`` otherwise; never null."""
    return df.withColumn("route", F.when(F.col("is_corrupt"), F.lit("dlq")).otherwise("good"))


def bronze_rows(
    records: DataFrame,
    source_name: str = BRONZE_SOURCE,
    clock: Column | None = None,
) -> DataFrame:
    """Broker records to ``route`` plus the 16 Bronze columns, in order.

    The parse is fenced, so ``route`` filters do not repeat it.
    """
    rows = envelope_project(records)
    rows = ingest_stamp(rows, source_name, clock)
    rows = field_promote(payload_parse(rows))
    rows = route_column(corrupt_capture(rows))
    return rows.select("route", *BRONZE_COLUMNS)


def bronze_contract(rows: DataFrame) -> DataFrame:
    """The 16 Bronze columns, in table order."""
    return rows.select(*BRONZE_COLUMNS)


def split_routes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Disjoint good and dead-letter sets that together cover ``rows``."""
    return rows.where(F.col("route") == "good"), rows.where(F.col("route") == "dlq")
