"""Memory of the Python workers, which live on from one step to the next.

A worker keeps the memory of the largest batch it had and whatever its tasks left in its modules,
while the next step needs room for shuffles and joins in the same executor.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import SparkSession

#: The most rows and bytes that a Python worker gets at once.
_BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 2000,
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
}
_held: dict[Hashable, Any] = {}


def in_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers a few megabytes at a time, unless the session has its own limits."""
    for key, most in _BATCH_LIMITS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(most))


def held(key: Hashable, make: Callable[[], Any]) -> Any:
    """``make()``, kept for later tasks of this worker until :func:`release` or another key."""
    if key not in _held:
        release()
        _held[key] = make()
    return _held[key]


def release() -> None:
    """Free what earlier steps left in this worker."""
    _held.clear()
