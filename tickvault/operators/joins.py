"""Joins with a side whose size is known before the join is planned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tickvault.session import stored


def checked_join(big: DataFrame, small: DataFrame, on: Sequence[str] | Column, how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small``, which is computed first and written below the checkpoint root.

    Spark then knows the bytes of ``small``: it broadcasts it within
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides beyond that.
    """
    return big.join(stored(small, "join_side"), on, how)
