"""Runs of missing integers inside each group's observed range.

Used for missing offsets of a topic partition and for minutes without trades of
a product.  Values are cut into blocks of ``block`` integers: gaps inside a
block come from ordering that block's values (at most ``block`` rows per window
partition), gaps between blocks from each block's smallest and largest value,
a table ``block`` times smaller than the input.  No window partition ever
holds a whole group, however large one group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values per block; bounds the rows one task orders.
BLOCK = 1 << 20


def missing_runs(
    values: DataFrame, groups: Sequence[str], value: str, block: int = BLOCK
) -> DataFrame:
    """``groups`` plus ``gap_start``, ``gap_end`` and ``gap_size`` for every run of missing values."""
    groups = list(groups)
    present = values.select(*groups, value).distinct().withColumn(
        "_block", F.floor(F.col(value) / F.lit(block))
    )
    in_block = Window.partitionBy(*groups, "_block").orderBy(value)
    inner = (
        present.withColumn("_next", F.lead(value).over(in_block))
        .where(F.col("_next") - F.col(value) > 1)
        .select(*groups, (F.col(value) + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"))
    )
    blocks = present.groupBy(*groups, "_block").agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    across = Window.partitionBy(*groups).orderBy("_block")
    between = (
        blocks.withColumn("_next_lo", F.lead("_lo").over(across))
        .where(F.col("_next_lo") - F.col("_hi") > 1)
        .select(*groups, (F.col("_hi") + 1).alias("gap_start"), (F.col("_next_lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(between).withColumn("gap_size", F.col("gap_end") - F.col("gap_start") + 1)
