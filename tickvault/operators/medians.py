"""Exact medians of large groups by repeated counting.

A group's values are never collected or sorted.  They are counted in parts of their range; the part
that holds the middle value becomes the next range, until it holds a single value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.session import stored

#: Parts that a range is cut into; a round keeps one of them.
PARTS = 1024
_JOB = "medians"


def exact_medians(values: DataFrame, groups: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """``groups`` and the exact median of the finite doubles in ``value``.

    For an even count it is the mean of the two middle values.  Null, NaN and infinite values do not
    count, and groups without others have no row.  Group columns may be null.
    """
    groups = list(groups)
    finite = values.where(F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
    # Equal values are counted together first, so a round reads each different value once.
    counted = finite.groupBy(*groups, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counted = stored(counted.withColumn("_group", F.xxhash64(*groups)), _JOB)
    ranges = (
        counted.groupBy(*groups, "_group")
        .agg(F.min("_value").alias("_low"), F.max("_value").alias("_high"), F.sum("_n").alias("_all"))
        .withColumn("_rank", F.explode(F.array_distinct(F.expr("array((_all + 1) div 2, _all div 2 + 1)"))))
        .withColumn("_before", F.lit(0).cast("bigint"))
        .drop("_all")
    )
    same_group = [F.col(f"r.{g}").eqNullSafe(F.col(f"v.{g}")) for g in groups]
    keys = [*groups, "_group", "_rank"]
    up_to = Window.partitionBy(*keys).orderBy("_part")
    found = []
    while True:
        ranges = stored(ranges, _JOB)
        found.append(ranges.where("_low = _high").select(*groups, "_low"))
        still_open = ranges.where("_low < _high")
        if still_open.isEmpty():
            break
        inside = still_open.alias("r").join(
            counted.alias("v"), [F.expr("r._group = v._group AND v._value BETWEEN r._low AND r._high"), *same_group]
        )
        # Halves first: the difference of two large doubles may be infinite.  That of tiny ones may be 0.
        share = F.expr("try_divide(_value / 2 - _low / 2, _high / 2 - _low / 2)")
        part = F.floor(F.coalesce(share, (F.col("_value") > F.col("_low")).cast("double")) * PARTS)
        ranges = (
            inside.select(*[f"r.{c}" for c in (*keys, "_low", "_high", "_before")], "v._value", "v._n")
            .withColumn("_part", part)
            .groupBy(*keys, "_before", "_part")
            .agg(F.min("_value").alias("_low"), F.max("_value").alias("_high"), F.sum("_n").alias("_n"))
            .withColumn("_through", F.col("_before") + F.sum("_n").over(up_to))
            .where("_through >= _rank AND _through - _n < _rank")
            .select(*keys, "_low", "_high", (F.col("_through") - F.col("_n")).alias("_before"))
        )
    middle = found[0]
    for more in found[1:]:
        middle = middle.unionByName(more)
    return middle.groupBy(*groups).agg((F.min("_low") / 2 + F.max("_low") / 2).alias(name))
