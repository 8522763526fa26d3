"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.tables import stored


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every linked node.

    ``links`` has integer columns ``a`` and ``b``; loops and repeats are allowed.  Each pass
    first hangs a node's larger neighbours on its smallest neighbour, then its smaller ones,
    until every node hangs on the smallest of its component.  The number of passes grows
    with the logarithm of the longest chain.  A component's own smallest node has no row.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), job
    )
    state = _digest(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        outer = _hang(both, "to > node")
        edges = stored(_hang(outer, "to < node"), job)
        before, state = state, _digest(edges)
        if state == before:
            return edges.select("node", F.col("to").alias("component"))


def _hang(edges: DataFrame, which: str) -> DataFrame:
    """Each node's neighbours that satisfy ``which``, hung on its smallest neighbour.

    The node itself hangs there too when its smallest neighbour lies below it.
    """
    lowest = edges.groupBy("node").agg(F.min("to").alias("low")).withColumn("low", F.least("node", "low"))
    moved = edges.where(which).join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
    return moved.unionByName(lowest.select("node", F.col("low").alias("to"))).where("node <> to").distinct()


def _digest(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "to")).alias("x")).first()
    return row["n"], row["x"]
