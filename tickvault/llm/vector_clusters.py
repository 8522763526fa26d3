"""Cluster vectors around centroids, exactly, with distances filtered in rotated coordinates.

Vectors and centroids are whole numbers, so every sum and distance is exact and the clusters do not
depend on how Spark deals out the rows.  To save most of the exact distances, each vector is
stored with its leading coordinates along the principal components and the norm of what is left.
The projected distance plus the squared difference of the two norms never exceeds the true squared
distance.  Centroids are tried in the order of that bound, until it passes the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.tables import read_table, stored

#: A component of 1.0 counts as so many units; components of 131,072 and more are too large.
UNITS, TOO_LARGE = 1024, 131_072
#: Rotated coordinates that are stored for each vector.
LEADING = 12
_JOB = "vector_clusters"


def whole_vectors(vectors: DataFrame, components: int) -> DataFrame:
    """``vec_id`` and ``vector``: the embeddings of the given length in whole units, rounded down.

    Embeddings that are null, of another length or hold a null, non-finite or too large component
    are left out.
    """
    fits = f"size(embedding) = {components} AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < {TOO_LARGE})"
    units = f"transform(embedding, x -> cast(floor(double(x) * {UNITS}) AS int)) AS vector"
    return vectors.select("vec_id", "embedding").where(fits).selectExpr("vec_id", units)


def rotation(vectors: DataFrame, components: int) -> np.ndarray:
    """The principal components of all vectors, one per column, the longest first."""
    if len(vectors.take(2)) < 2:
        return np.eye(components)
    units = vectors.select(array_to_vector(F.col("vector").cast("array<double>")).alias("vector"))
    return PCA(k=components, inputCol="vector", outputCol="rotated").fit(units).pc.toArray()


def split_norms(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The leading rotated coordinates of each vector and, last, the norm of the others."""
    rotated = vectors @ axes
    rest = np.linalg.norm(rotated[:, LEADING:], axis=1)
    return np.column_stack([rotated[:, :LEADING], rest])


def nearest_centroids(
    vectors: np.ndarray, short: np.ndarray, centroids: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first among equals, and its squared distance."""
    short_centroids = split_norms(centroids, axes)
    bound = ((short[:, None, :] - short_centroids) ** 2).sum(axis=2)
    # Rotated coordinates are rounded; the bound gives way by more than that.
    bound -= 1e-9 * ((short**2).sum(axis=1)[:, None] + (short_centroids**2).sum(axis=1)) + 1e-6
    order = np.argsort(bound, axis=1, kind="stable")
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    chosen = np.zeros(len(vectors), np.int64)
    for rank in range(len(centroids)):
        at = np.flatnonzero(np.take_along_axis(bound, order[:, rank : rank + 1], 1)[:, 0] <= best)
        if not len(at):
            break
        tried = order[at, rank]
        distance = ((vectors[at] - centroids[tried]) ** 2).sum(axis=1)
        better = (distance < best[at]) | ((distance == best[at]) & (tried < chosen[at]))
        best[at[better]], chosen[at[better]] = distance[better], tried[better]
    return chosen, best


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _assigning(centroids: np.ndarray, axes: np.ndarray) -> Callable:
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors, short = _matrix(batch.column("vector"), np.int64), _matrix(batch.column("short"), np.float64)
                chosen, distance = nearest_centroids(vectors, short, centroids, axes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(chosen.astype(np.int32)), pa.array(distance)],
                    names=["vec_id", "cluster", "distance"],
                )

    return assigned


def _summing(centroids: np.ndarray, axes: np.ndarray) -> Callable:
    """Per task, cluster and component: the sum over the cluster's vectors, and their number."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if len(batch):
                vectors, short = _matrix(batch.column("vector"), np.int64), _matrix(batch.column("short"), np.float64)
                chosen, _ = nearest_centroids(vectors, short, centroids, axes)
                np.add.at(sums, chosen, vectors)
                counts += np.bincount(chosen, minlength=len(centroids))
        clusters, places = np.indices(sums.shape).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a) for a in (clusters.ravel(), places.ravel(), sums.ravel(), np.repeat(counts, sums.shape[1]))],
            names=["cluster", "place", "total", "members"],
        )

    return summed


def clustered(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, components: int = 64, seed: int = 3
) -> DataFrame:
    """Assign each vector to one of ``clusters`` centroids after ``rounds`` rounds of k-means.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.  The first centroids
    are the vectors with the smallest SHA-256 of ``seed:vec_id``.  A round moves each centroid to
    the mean of its vectors, rounded down; a centroid without vectors stays.  Ties go to the
    centroid with the smaller number.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, in units), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all; null where the sum exceeds a long)
    and ``centroid_sha256``, a digest of the final centroid.  Vectors that
    :func:`whole_vectors` leaves out have no row, repeated rows count each, and with fewer vectors
    than ``clusters`` there are as many centroids as vectors.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, components)
    chance = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id").cast("binary"), 256)
    first = whole.where("vec_id IS NOT NULL").orderBy(chance, "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, components)
    axes = rotation(whole, components)

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                short = pa.array(list(split_norms(_matrix(batch.column("vector"), np.float64), axes)))
                yield pa.RecordBatch.from_arrays([*batch.columns, short], names=["vec_id", "vector", "short"])

    kept = stored(whole.mapInArrow(shortened, "vec_id long, vector array<int>, short array<double>"), _JOB)
    for _ in range(rounds if len(first) else 0):
        sums = kept.mapInArrow(_summing(centroids, axes), "cluster int, place int, total long, members long")
        moved = centroids.copy()
        for row in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("n")).collect():
            if row["n"]:
                moved[row["cluster"], row["place"]] = row["total"] // row["n"]
        if (moved == centroids).all():
            break
        centroids = moved

    found = kept.where(F.lit(len(first) > 0)).mapInArrow(
        _assigning(centroids, axes), "vec_id long, cluster int, distance long"
    )
    found = stored(found, _JOB)
    inertias = {
        row["cluster"]: row["inertia"]
        for row in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    }
    about = [
        (number, _as_long(inertias.get(number)), _as_long(sum(inertias.values())), _digest(centroid))
        for number, centroid in enumerate(centroids.tolist())
    ]
    about = spark.createDataFrame(
        about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _digest(centroid: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()


def _as_long(total: int | None) -> int | None:
    return None if total is None or total > np.iinfo(np.int64).max else int(total)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``embeddings`` in eight clusters."""
    return clustered(read_table(spark, tables_dir, "embeddings"))
