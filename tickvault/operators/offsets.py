"""Topic partitions and gap-free offsets for messages written to files.

A broker assigns each message of a partition the next offset.  When topic
records are written to files instead, we assign them ourselves without
funnelling a partition through one task:

1. range-partition the messages by (topic partition, ordering columns) and
   sort within each task, then cut lineage with a reliable checkpoint so the
   layout is fixed even if executors are lost;
2. count rows per (task, topic partition) - a table of at most
   tasks x topic partitions rows;
3. a running sum over that small table gives each task's first offset per
   topic partition; each row adds its position inside the task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.session import ensure_rdd_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def key_partition(key: Column, fallback: Sequence[Column], partitions: int | Column) -> Column:
    """Topic partition of a message: a hash of its key, so one key stays in one partition.

    Messages without a key are spread by a hash of ``fallback`` columns.
    """
    count = partitions if isinstance(partitions, Column) else F.lit(partitions)
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key), count)).otherwise(
        F.pmod(F.xxhash64(*fallback), count)
    ).cast("int")


def assign_offsets(
    spark: SparkSession,
    messages: DataFrame,
    order_by: Sequence[str],
    partition_col: str = "partition",
    offset_col: str = "offset",
) -> DataFrame:
    """Add ``offset_col``: 0, 1, 2, ... within each ``partition_col`` in ``order_by`` order."""
    ensure_rdd_checkpoint_dir(spark)
    order = [partition_col, *order_by]
    laid_out = (
        messages.repartitionByRange(*[F.col(c) for c in order])
        .sortWithinPartitions(*order)
        .checkpoint(eager=True)
    )
    positioned = laid_out.withColumns(
        {
            "_task": F.spark_partition_id(),
            "_row": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
        }
    )
    per_task = positioned.groupBy("_task", partition_col).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first_row")
    )
    earlier = Window.partitionBy(partition_col).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bases = per_task.withColumn("_base", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    return (
        positioned.join(F.broadcast(bases.select("_task", partition_col, "_base", "_first_row")),
                        ["_task", partition_col])
        .withColumn(offset_col, (F.col("_base") + F.col("_row") - F.col("_first_row")).cast("bigint"))
        .drop("_task", "_row", "_base", "_first_row")
    )
