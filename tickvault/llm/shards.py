"""Deal documents into shards of nearly equal bytes by a histogram sort.

Documents are put in the order of a hash, so each shard is a random mix.  Instead of sorting first,
the shard boundaries are found by counting: how many bytes lie below each of a set of probe keys?
The probes around each boundary are refined until the boundary meets the tolerance.  The counts
cover every row and only they reach the driver.  Then the documents are exchanged once.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.tables import read_table, stored

SHARDS = 40
ROW_BYTES = 16
_JOB = "shards"
_KEY_DIGITS = 16
_FIRST_DIGITS = 3
_MORE_DIGITS = 2


def _order(by: list[str]) -> Column:
    return F.lpad(F.lower(F.hex(F.xxhash64(*by))), _KEY_DIGITS, "0")


def boundaries(keys: DataFrame, shards: int, tolerance: float) -> list[str]:
    """The first key of each shard but the first.

    ``keys`` has ``order`` (hexadecimal digits) and ``size``.  A boundary is off by at most
    ``tolerance`` of a shard's bytes, or by one key where that is more.
    """
    found: dict[str, int] = {}
    digits, wanted = _FIRST_DIGITS, keys
    while True:
        probe = F.substring("order", 1, digits)
        sums = wanted.groupBy(probe.alias("probe")).agg(F.sum("size").alias("size")).collect()
        found.update((row["probe"], row["size"]) for row in sums)
        total = sum(found.values())
        ends, below = [], 0
        bins = sorted(found)
        for one in bins:
            below += found[one]
            ends.append(below)
        goals = [total * shard / shards for shard in range(1, shards)]
        hits = {bins[place] for goal in goals if (place := bisect_left(ends, goal)) < len(bins)}
        coarse = [one for one in hits if found[one] > tolerance * total / shards and len(one) == digits]
        if not coarse or digits >= _KEY_DIGITS:
            break
        wanted = keys.where(F.substring("order", 1, digits).isin(coarse))
        for one in coarse:
            del found[one]
        digits += _MORE_DIGITS
    starts = []
    for goal in goals:
        place = min(bisect_left(ends, goal), len(bins) - 1)
        nearer_below = place >= 0 and goal - (ends[place] - found[bins[place]]) < ends[place] - goal
        after = place if nearer_below else place + 1
        starts.append(bins[after] if 0 <= after < len(bins) else "g")
    return starts


def sharded(
    df: DataFrame, size: Column, by: list[str], shards: int = SHARDS, tolerance: float = 0.001
) -> DataFrame:
    """The columns of ``df`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    ``size`` is a row's weight in bytes; ``by`` names the columns that decide on its place.
    Shards differ by about one row or ``tolerance`` of their bytes.  Rows that are equal in all
    of ``by`` lie side by side.  Nulls are values like any other; an empty table stays empty.
    Columns of ``df`` named ``shard`` or ``slot`` are replaced.
    """
    keys = stored(df.select(_order(by).alias("order"), size.cast("long").alias("size")), _JOB)
    starts = F.array(*map(F.lit, boundaries(keys, shards, tolerance)))

    def shard_of(order: Column) -> Column:
        return F.size(F.filter(starts, lambda start: start <= order))

    part = F.substring("order", 1, _FIRST_DIGITS).alias("part")
    counts = keys.groupBy(shard_of(F.col("order")).alias("shard"), part).count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row for each of 4096 parts and each shard.
    offsets = F.broadcast(counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))

    own = [name for name in df.columns if name not in ("shard", "slot")]
    rows = df.select(F.struct(*own).alias("row"), _order(by).alias("order"))
    rows = rows.select("row", "order", shard_of(F.col("order")).alias("shard"), part)
    nth = F.row_number().over(Window.partitionBy("shard", "part").orderBy("order"))
    return rows.withColumn("nth", nth).join(offsets, ["shard", "part"]).select(
        "row.*", F.col("shard").cast("int"), (F.col("offset") + F.col("nth") - 1).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` in 40 shards of nearly equal bytes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    return sharded(docs, size, by=["doc_id", "text"]).select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
