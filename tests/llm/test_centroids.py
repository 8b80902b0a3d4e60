"""Clustering of vectors on small made-up rows, against comparing every vector with every centroid."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailtiming.llm import centroids

TABLE = "vec_id long, embedding array<double>, cluster string"


def _clustered(vectors: np.ndarray, order: list[int], clusters: int, rounds: int) -> list[tuple]:
    points = vectors[order[:clusters]].copy()
    for done in range(rounds + 1):
        squares = ((vectors[:, None] - points[None])**2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        if done < rounds:
            for i in set(nearest.tolist()):
                points[i] = vectors[nearest == i].sum(axis=0) // (nearest == i).sum()
    least = squares.min(axis=1)
    return [(int(c), int(d), int(least[nearest == c].sum()), int(least.sum())) for c, d in zip(nearest, least)]


@pytest.mark.parametrize("clusters, rounds, size", [(7, 5, 8), (7, 0, 8), (1, 3, 8), (400, 2, 8), (5, 3, 300_000)])
def test_clusters_equal_full_comparison(spark, clusters, rounds, size):
    rng = np.random.default_rng(4)
    spread = rng.normal(size=(12, 6)) * size
    vectors = (spread[rng.integers(0, 12, 300)] + rng.normal(size=(300, 6))).round(2)
    vectors[10:14] = vectors[9]  # repeated rows and ties
    odd = [(None, [1.0] * 6), (900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]),
           (904, [float("nan")] * 6), (905, [float("-inf")] * 6)]
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(vectors)] + [(i, v, "extra") for i, v in odd]
    table = spark.createDataFrame(rows, TABLE).repartition(5)
    found = centroids.cluster_vectors(table, F.col("vec_id"), clusters=clusters, rounds=rounds, dimensions=6, scale=4)
    whole = np.floor(4 * np.vstack([vectors, np.ones((1, 6))])).astype(np.int64)
    expected = _clustered(whole, list(range(301)), clusters, rounds)
    got = {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia) for r in found.collect()}
    assert got == dict(zip([*range(300), None], expected))


def test_bounds_loosen_enough_and_by_less_than_the_move():
    rng = np.random.default_rng(8)
    for _ in range(50):
        old, radii = rng.normal(size=(6, 3)) * 5, rng.uniform(0, 4, 6)
        new = old + rng.normal(size=(6, 3)) * rng.uniform(0, 3)
        loosened = centroids.approaches(old, new, radii)
        directions = rng.normal(size=(400, 3))
        points = directions / np.linalg.norm(directions, axis=1, keepdims=True)
        for i in range(6):
            inside = old[i] + points * radii[i]
            nearer = np.linalg.norm(inside[:, None] - old, axis=2) - np.linalg.norm(inside[:, None] - new, axis=2)
            assert np.delete(nearer, i, axis=1).max() <= loosened[i] + 1e-9
            assert loosened[i] <= np.linalg.norm(new - old, axis=1).max() + 1e-9


def test_too_large_components_are_refused():
    far = np.full((1, 2), centroids.LARGEST_COMPONENT)
    with pytest.raises(ValueError):
        centroids._assign(far, centroids.Centroids(far, np.zeros(1)), np.array([-1]), np.zeros(1))


def test_no_vectors(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([], TABLE), F.col("vec_id")).count() == 0
