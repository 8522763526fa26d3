"""Clusters of vectors against plain k-means in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from tickvault.llm.vector_clusters import clustered, nearest_centroids, split_norms

VECTORS = "vec_id long, embedding array<float>, cluster string, vector int"


def _rows(components: int) -> list[tuple]:
    chance = random.Random(8)
    centres = [[chance.uniform(-1, 1) for _ in range(components)] for _ in range(5)]
    rows = [
        (n, [float(np.float32(x + chance.gauss(0, 0.2))) for x in centres[n % 5]], "clash", 1) for n in range(300)
    ]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.5], [nan] * components, [inf] + [0.0] * (components - 1), [None] + [1.0] * (components - 1)]
    odd += [[1e30] * components]
    rows += [(1000 + n, vector, None, None) for n, vector in enumerate(odd)]
    return rows + [rows[7], rows[7]] + [(2000 + n, rows[9][1], "clash", 1) for n in range(50)]


def _expected(rows: list[tuple], clusters: int, rounds: int, components: int) -> list[tuple]:
    kept = []
    for vec_id, vector, *_ in rows:
        if vector and len(vector) == components and all(x is not None and abs(x) < 131072 for x in vector):
            kept.append((vec_id, tuple(math.floor(1024 * x) for x in vector)))
    order = sorted((hashlib.sha256(f"3:{vec_id}".encode()).hexdigest(), vector) for vec_id, vector in kept)
    centroids = [list(vector) for _, vector in order[:clusters]]

    def nearest(vector: tuple) -> tuple[int, int]:
        squares = [sum((a - b) ** 2 for a, b in zip(vector, centroid)) for centroid in centroids]
        return squares.index(min(squares)), min(squares)

    for _ in range(rounds):
        members: dict[int, list] = {}
        for _, vector in kept:
            members.setdefault(nearest(vector)[0], []).append(vector)
        for number, own in members.items():
            centroids[number] = [sum(column) // len(own) for column in zip(*own)]
    found = [(vec_id, *nearest(vector)) for vec_id, vector in kept]
    sums = [sum(d for _, c, d in found if c == number) for number in range(clusters)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((vec_id, c, d, sums[c], sum(sums), digests[c]) for vec_id, c, d in found)


def test_clusters_equal_plain_k_means(spark):
    for components, clusters, rounds in ((16, 8, 10), (3, 4, 3)):
        rows = _rows(components)
        found = clustered(spark.createDataFrame(rows, VECTORS), clusters, rounds, components)
        assert sorted(map(tuple, found.collect())) == _expected(rows, clusters, rounds, components)


def test_few_or_no_vectors(spark):
    assert clustered(spark.createDataFrame([], VECTORS)).count() == 0
    one = clustered(spark.createDataFrame([(4, [1.0, -0.5], None, None)], VECTORS), components=2).collect()
    assert [tuple(row)[:5] for row in one] == [(4, 0, 0, 0, 0)]


def test_skipped_centroids_are_never_nearer():
    chance = np.random.default_rng(2)
    vectors = chance.integers(-3000, 3000, (500, 40))
    centroids = np.concatenate([vectors[:20], vectors[:5]])
    axes = np.linalg.qr(chance.normal(size=(40, 40)))[0]
    chosen, distance = nearest_centroids(vectors, split_norms(vectors, axes), centroids, axes)
    squares = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (chosen == squares.argmin(axis=1)).all()
    assert (distance == squares.min(axis=1)).all()
