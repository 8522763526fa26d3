"""Removing repeated capture rows of one broker record.

Captures of a topic can overlap, so the same record (topic, partition, offset)
may appear as several identical rows.  Finding the repeated records moves only
their small keys; message bodies stay where they are as long as the set of
repeated records is small enough in bytes to be sent to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators.joins import checked_join

RECORD_ID = ("topic", "partition", "offset")

#: Column holding (file, row index) of a captured row, when the reader adds it.
POSITION = "_pos"


def _repeated_keys(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    return records.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)


def distinct_records(records: DataFrame, keys: Sequence[str] = RECORD_ID) -> DataFrame:
    """One row per key of a bounded table whose repeats under a key are identical.

    When ``records`` carries :data:`POSITION` (file and row of each captured
    row, see :func:`tickvault.sources.topic.read_topic`), the first copy by
    position stays and the others are filtered out.  Rows without positions
    are shuffled whole.
    """
    keys = list(keys)
    if POSITION not in records.columns:
        return records.dropDuplicates(keys)
    places = records.select(*keys, POSITION)
    first = places.join(_repeated_keys(records, keys), keys, "left_semi").groupBy(*keys).agg(F.min(POSITION).alias("_first"))
    marked = checked_join(records, first, keys, "left")
    return marked.where(F.col("_first").isNull() | (F.col(POSITION) == F.col("_first"))).drop("_first", POSITION)


def repeated_rows(records: DataFrame, keys: Sequence[str] = RECORD_ID) -> DataFrame:
    """The rows of ``records`` whose key is held by more than one row."""
    return checked_join(records, _repeated_keys(records, list(keys)), list(keys), "left_semi")


def distinct_record_stream(
    records: DataFrame,
    keys: Sequence[str] = RECORD_ID,
    horizon: str | None = None,
) -> DataFrame:
    """One row per key of a stream, whenever a repeat arrives.

    The state holds every key seen.  With a ``horizon`` it forgets a key after
    that much processing time, so it stays bounded but a later repeat passes.
    That watermark follows the processing clock rather than broker timestamps:
    a record is never dropped as late, whatever its timestamp and however far
    one partition lags another.
    """
    if horizon is None:
        return records.dropDuplicates(list(keys))
    return (
        records.withColumn("_seen_at", F.current_timestamp())
        .withWatermark("_seen_at", horizon)
        .dropDuplicatesWithinWatermark(list(keys))
        .drop("_seen_at")
    )
