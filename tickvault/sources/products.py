"""Configured product lists resolved into the set of accepted symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.text import strip_space


class ProductListError(ValueError):
    """The named list is missing or has no usable entry."""


def resolve_products(product_lists: DataFrame, list_name: str = "default") -> DataFrame:
    """Symbols of one list: entries trimmed of white space, blanks dropped, case kept.

    One row per distinct symbol with ``first_position``, the smallest position
    it appears at.  Raises :class:`ProductListError` when the list does not
    exist or has no usable entry.
    """
    resolved = (
        product_lists.where(F.col("list_name") == list_name)
        .select(strip_space(F.col("entry")).alias("product_id"), "position")
        .where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
        .groupBy("product_id")
        .agg(F.min("position").alias("first_position"))
    )
    if resolved.isEmpty():
        raise ProductListError(f"product list {list_name!r} is missing or has no usable entry")
    return resolved
