"""Starting, draining and fanning out streaming queries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for a new streaming query: the session's shuffle partitions, at most one per core.

    The number is fixed in the checkpoint when the query first starts; more
    partitions than cores only adds per-partition state-store overhead.
    """
    return max(1, min(int(spark.conf.get(_SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism))


@contextmanager
def starting_with_state_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Start streaming queries inside this block with ``partitions`` state partitions.

    A query copies the session settings when it starts, so the session's own
    value is restored on leaving the block without affecting started queries.
    """
    previous = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, str(partitions or default_state_partitions(spark)))
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, previous)


#: Trigger of the landing queries: a micro-batch every 2 seconds.
LIVE_TRIGGER = {"processingTime": "2 seconds"}
#: Trigger that processes everything available, in bounded batches, then stops.
DRAIN_TRIGGER = {"availableNow": True}


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait until every query has stopped; on a failure stop the others and raise it."""
    try:
        for query in queries:
            query.awaitTermination()
            error = query.exception()
            if error is not None:
                raise error
    except BaseException:
        for query in queries:
            if query.isActive:
                query.stop()
        raise


def await_any(spark: SparkSession, queries: Sequence[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Return as soon as one of ``queries`` ends; stop the others.

    Only these queries are watched: other queries of the session that ended
    earlier do not count.
    """
    try:
        while all(query.isActive for query in queries):
            queries[0].awaitTermination(poll_seconds)
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    for query in queries:
        error = query.exception()
        if error is not None:
            raise error


def stop_when_idle(queries: Sequence[StreamingQuery]) -> None:
    """Stop running queries once each has committed all input that is there; raise the error of one that failed."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def run_fanout(
    spark: SparkSession, queries: Sequence[StreamingQuery], drain: bool
) -> None:
    """Run queries side by side: in a drain run wait for all, live return when any ends."""
    if drain:
        await_all(queries)
    else:
        await_any(spark, queries)
