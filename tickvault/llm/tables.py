"""Tables that several jobs read or write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.session import stored, stored_meanwhile, table_path

__all__ = ["read_table", "stored", "stored_meanwhile"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))
