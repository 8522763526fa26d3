"""Totals over the time before each point, such as the volume of the last 24 hours.

Time is cut into blocks.  Whole blocks inside a point's span count by their totals; only the blocks at its
two ends are sorted by time.  So no task holds more than one block of one group, and values are only
ever added, never subtracted, which keeps small totals exact beside large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trailing_totals(
    points: DataFrame, facts: DataFrame, group: str, time: str, value: str, span_seconds: int = 86_400, blocks: int = 24
) -> DataFrame:
    """``points`` with ``total`` and ``facts``: the sum and number of the facts of the span before each.

    A fact counts if its group is the same and its time is later than the point's minus the span and not later
    than the point's.  Both tables have ``group`` and ``time``; rows of ``points`` are distinct and have
    both, facts without a time or ``value`` count nowhere.  Without facts both results are 0.
    """
    block = span_seconds * 1_000_000 // blocks
    span = block * blocks
    at = F.unix_micros(time)
    ends = F.array(
        F.struct(F.lit(False).alias("_opens"), at.alias("_at")), F.struct(F.lit(True).alias("_opens"), (at - span).alias("_at"))
    )
    probes = points.select(group, F.struct(*points.columns).alias("_point"), F.inline(ends))
    counted = facts.where(F.col(time).isNotNull()).select(group, at.alias("_at"), F.col(value).alias("_value"))
    rows = probes.unionByName(counted, allowMissingColumns=True).withColumn("_block", F.col("_at") - F.pmod("_at", F.lit(block)))

    def totals(window):
        return F.struct(F.coalesce(F.sum("_value").over(window), F.lit(0.0)).alias("total"), F.count("_value").over(window).alias("facts"))

    in_block = Window.partitionBy(group, "_block")
    until = in_block.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = in_block.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.withColumn("_until", totals(until))
        .withColumn("_after", totals(after))
        .where(F.col("_point").isNotNull())
        .select(group, "_block", "_point", "_opens", F.when(F.col("_opens"), F.col("_after")).otherwise(F.col("_until")).alias("_part"))
    )
    between = Window.partitionBy(group).orderBy("_block").rangeBetween(block - span, -block)
    whole = (
        rows.groupBy(group, "_block")
        .agg(F.sum("_value").alias("_sum"), F.count("_value").alias("_n"))
        .select(
            group,
            "_block",
            F.lit(False).alias("_opens"),
            F.coalesce(F.sum("_sum").over(between), F.lit(0.0)).alias("_sum"),
            F.coalesce(F.sum("_n").over(between), F.lit(0)).alias("_n"),
        )
    )
    return (
        parts.join(whole, [group, "_block", "_opens"], "left")
        .groupBy("_point")
        .agg(
            F.sum(F.col("_part.total") + F.coalesce("_sum", F.lit(0.0))).alias("total"),
            F.sum(F.col("_part.facts") + F.coalesce("_n", F.lit(0))).alias("facts"),
        )
        .select("_point.*", "total", "facts")
    )
