"""As-of join: each left row with the latest right row at or before its time.

Both sides are cut into blocks of time and sorted together inside each block.  What was last known
before a block is carried in from a table with one row per group and block, so no task ever holds a
whole group, however large it is.  The block length bounds the rows that one task sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known(
    left: DataFrame, right: DataFrame, group: str, time: str, known: str, block_seconds: int = 600
) -> DataFrame:
    """``left`` with the struct ``known`` of the latest ``right`` row of its group, null if there is none.

    Both tables have ``group`` and ``time``.  ``known`` must begin with the time; of several right
    rows with the same time the greatest struct counts.  A right row at the very time of a left row is
    at or before it.  Rows of ``left`` without a time match nothing.
    """
    block = F.floor(F.unix_micros(time) / F.lit(block_seconds * 1_000_000)).alias("_block")
    facts = right.where(F.col(time).isNotNull()).groupBy(group, time).agg(F.max(known).alias(known))
    rows = left.select(group, time, block, F.struct(*left.columns).alias("_row"))
    both = rows.unionByName(facts.select(group, time, block, known), allowMissingColumns=True)

    in_block = Window.partitionBy(group, "_block").orderBy(time, F.col("_row").isNotNull())
    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        both.groupBy(group, "_block")
        .agg(F.max(known).alias("_last"))
        .select(group, "_block", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
        .where(F.col("_carried").isNotNull())
    )
    return (
        both.withColumn(known, F.last(known, ignorenulls=True).over(so_far))
        .where(F.col("_row").isNotNull())
        .join(carried, [group, "_block"], "left")
        .select("_row.*", F.when(F.col(time).isNotNull(), F.coalesce(known, "_carried")).alias(known))
    )
