"""Nearest neighbours by inner product with a hierarchical k-means tree.

The tree splits a bounded sample into clusters, those into smaller ones and so on; every vector is
then filed under the leaf that it reaches.  A query walks the tree best bin first: a priority
queue holds all nodes seen so far by the inner product of query and centre, so the walk turns back
to another branch as soon as that looks better.  How many leaves a query visits is calibrated:
for a few sampled vectors the true neighbours are found by brute force, and the number of leaves is
widened until it holds enough of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.tables import read_table, stored

#: The most vectors that the tree is fitted on, and the most that its calibration tries.
SAMPLE, TRIED = 20_000, 200
BRANCHES, LEAF_VECTORS = 8, 64
RECALL = 0.95
#: The most vectors of a leaf, and about the most of its queries, that one task compares at a time.
BLOCK = 4096
_JOB = "nearest"


@dataclass
class Tree:
    """``centres[n]`` are those of node ``n``'s children; ``children[n]`` are nodes, or ``~leaf``."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, vectors: np.ndarray) -> Tree:
        tree, random = cls(), np.random.default_rng(11)
        tree._split(vectors, random)
        return tree

    def _split(self, vectors: np.ndarray, random: np.random.Generator) -> int:
        """Add the node for these vectors; returns it, or ``~leaf`` if they need no split."""
        centres = np.unique(vectors[random.permutation(len(vectors))[: BRANCHES]], axis=0)
        if self.centres and (len(vectors) <= LEAF_VECTORS or len(centres) < 2):
            self.leaves += 1
            return ~(self.leaves - 1)
        for _ in range(8):
            own = _closest(vectors, centres)
            sums = np.zeros_like(centres)
            np.add.at(sums, own, vectors)
            counts = np.bincount(own, minlength=len(centres))
            centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
        own = _closest(vectors, centres)
        centres = centres[np.unique(own)]
        own = _closest(vectors, centres)
        node = len(self.centres)
        self.centres.append(centres)
        self.children.append([])
        if len(centres) == 1:
            self.leaves += 1
            self.children[node] = [~(self.leaves - 1)]
        else:
            self.children[node] = [self._split(vectors[own == child], random) for child in range(len(centres))]
        return node

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: at each node it goes to the closest centre."""
        found, waiting = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            own = _closest(vectors[rows], self.centres[node])
            for child, target in enumerate(self.children[node]):
                into = rows[own == child]
                if target < 0:
                    found[into] = ~target
                elif len(into):
                    waiting.append((target, into))
        return found

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            if node < 0:
                yield ~node
                continue
            for score, child in zip((self.centres[node] @ query).tolist(), self.children[node]):
                heappush(queue, (-score, child))


def _closest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(np.square(centres).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def _matrix(vectors: pa.Array | pa.ChunkedArray | pd.Series) -> np.ndarray:
    return np.array([np.asarray(one, np.float64) for one in vectors.to_pylist()]) if len(vectors) else np.empty((0, 1))


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products, summed in the order of the components.

    So equal vectors score exactly the same wherever they are compared, and ties stay ties.
    """
    scores = np.zeros((len(queries), len(vectors)))
    for mine, theirs in zip(queries.T, vectors.T):
        scores += mine[:, None] * theirs
    return scores


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored.  Returns
    ``query_id``, ``rank`` (from 1; ties go to the smaller vec_id), ``vec_id`` and ``score``.  A
    vector with the query's own id is no candidate.  With fewer than ``k`` candidates in the table
    all are returned.  Rows without an id, null or zero vectors, vectors with null or non-finite
    components, and those of another length than most take no part.  Repeated rows count once.
    """
    vectors, queries = (
        table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
            F.col("vec_id").isNotNull() & usable(F.col("embedding"))
        )
        for table in (vectors, queries)
    )
    spark = vectors.sparkSession
    usual = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (table.where(F.size("embedding") == usual["length"]) for table in (vectors, queries))

    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    sampled = _matrix(sample.column("embedding"))
    shared = spark.sparkContext.broadcast(Tree.fit(sampled))

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.file(_matrix(batch.column("embedding"))) if len(batch) else np.empty(0, np.int64)
            yield batch.append_column("leaf", pa.array(leaf, pa.int64()))

    filed_vectors = stored(vectors.mapInArrow(filed, "vec_id long, embedding array<double>, leaf long"), _JOB)
    sizes = dict(filed_vectors.groupBy("leaf").count().collect())
    tried = slice(0, min(TRIED, len(sampled)))
    visits = _calibrated(filed_vectors, sample.column("vec_id").to_numpy()[tried], sampled[tried], shared.value, k, recall)

    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    queries = stored(queries, _JOB)
    blocks = {leaf: math.ceil(size / BLOCK) for leaf, size in sizes.items()}
    shares = max(1, round(queries.count() * visits / max(1, shared.value.leaves) / BLOCK))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, leaves, parts = [], [], []
            for row, query in enumerate(_matrix(batch.column("embedding"))):
                held = 0
                for count, leaf in enumerate(shared.value.walk(query)):
                    if count >= visits and held > k:
                        break
                    held += sizes.get(leaf, 0)
                    for part in range(blocks.get(leaf, 0)):
                        rows.append(row)
                        leaves.append(leaf)
                        parts.append(part)
            out = batch.take(pa.array(rows, pa.int64()))
            yield out.append_column("leaf", pa.array(leaves, pa.int64())).append_column("part", pa.array(parts, pa.int64()))

    share = F.pmod(F.xxhash64("vec_id"), F.lit(shares)).alias("share")
    asked = queries.mapInArrow(sent, "vec_id long, embedding array<double>, leaf long, part long").select("*", share)
    counts = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair])
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.element_at(counts, F.col("leaf"))).alias("part")
    all_shares = F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))
    held = filed_vectors.select("*", part, F.explode(all_shares).alias("share"))

    def best(asking: pa.Table, holding: pa.Table) -> pa.Table:
        return _best(asking, holding, k)

    keys = ["leaf", "part", "share"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(best, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _best(asking: pa.Table, holding: pa.Table, k: int) -> pa.Table:
    """The best ``k`` of one block of vectors for each query that asks it."""
    names = ["query_id", "vec_id", "score"]
    if not len(asking) or not len(holding):
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    holding = holding.sort_by("vec_id")
    ids, vectors = holding.column("vec_id").to_numpy(), _matrix(holding.column("embedding"))
    repeated = np.r_[False, (ids[1:] == ids[:-1]) & (vectors[1:] == vectors[:-1]).all(axis=1)]
    ids, vectors = ids[~repeated], vectors[~repeated]
    query_ids, queries = asking.column("vec_id").to_numpy(), _matrix(asking.column("embedding"))
    rows, places, scores = [], [], []
    for start in range(0, len(queries), 256):
        block = products(queries[start : start + 256], vectors)
        block[query_ids[start : start + 256, None] == ids] = -np.inf
        top = np.argsort(-block, axis=1, kind="stable")[:, :k]
        score = np.take_along_axis(block, top, axis=1)
        row, column = np.nonzero(score > -np.inf)
        rows.append(row + start)
        places.append(top[row, column])
        scores.append(score[row, column])
    return pa.table([query_ids[np.concatenate(rows)], ids[np.concatenate(places)], np.concatenate(scores)], names=names)


def _calibrated(filed: DataFrame, ids: np.ndarray, tried: np.ndarray, tree: Tree, k: int, recall: float) -> int:
    """How many leaves a query must visit to find the given share of its true neighbours."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            scores = products(tried, _matrix(batch.column("embedding")))
            scores[ids[:, None] == batch.column("vec_id").to_numpy()] = -np.inf
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            rows = np.repeat(np.arange(len(tried)), top.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), batch.column("leaf").take(pa.array(top.ravel())),
                 pa.array(np.take_along_axis(scores, top, axis=1).ravel())],
                names=["query", "leaf", "score"],
            )

    found = filed.mapInArrow(scanned, "query long, leaf long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "leaf"))
    true = found.select("query", "leaf", rank.alias("rank")).where(F.col("rank") <= k).collect()
    reached = np.zeros(tree.leaves + 1)
    turns = [{leaf: turn for turn, leaf in enumerate(tree.walk(query), 1)} for query in tried]
    for row in true:
        reached[turns[row["query"]][row["leaf"]]] += 1
    return int(np.searchsorted(np.cumsum(reached), recall * len(true))) if true else tree.leaves


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for each one whose vec_id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
