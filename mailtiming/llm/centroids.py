"""Cluster vectors around centroids, scanning again only vectors whose cluster may have changed.

Every vector keeps its cluster, its distance to that centroid and a lower bound on
the distance to every other one. When the centroids have moved, the bound is loosened
by the most that a centroid can have come nearer to any point of the cluster's sphere,
which planar geometry limits to less than its whole way (:func:`approaches`). A vector
that is still nearer to its own centroid than the bound stays; the others are
compared with all centroids.

All components are integers, so distances and means are exact and a run gives the same
clusters however the rows are spread. Each round is one pass over a stored table. Only
the centroids and one row of sums for every task go through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtiming.llm.storage import stored

#: Components after scaling must be smaller than this, so that squared distances fit in 64 bits.
LARGEST_COMPONENT = 2**27
#: What rounding can add to a distance of 1 when bounds are compared.
_SLACK = 1e-9

_STATE = "vector array<long>, cluster int, distance long, bound double, totals array<long>"


@dataclass
class Centroids:
    """The centroids of a round, and by how much the bounds of each cluster's vectors are loosened."""

    points: np.ndarray
    loosened: np.ndarray


def approaches(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to a vector of each cluster.

    Cluster i lies in a sphere around its old centroid. For a centroid that moved
    by d, with m halfway, a point x comes nearer by at most d * cos(angle at m
    between x and the move). The widest view of the sphere from m bounds that angle,
    so a centroid that moves past or away from a cluster loosens it by little or nothing.
    """
    moves = new - old
    lengths = np.linalg.norm(moves, axis=1)
    views = old[:, None, :] - (old + moves / 2)[None, :, :]
    far = np.linalg.norm(views, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip(np.einsum("ijk,jk->ij", views, moves) / (far * lengths), -1, 1))
        half_width = np.arcsin(np.clip(radii[:, None] / far, 0, 1))
        nearer = lengths * np.cos(np.clip(angle - half_width, 0, np.pi / 2))
    nearer = np.where(far <= radii[:, None], lengths, nearer)
    nearer[:, lengths == 0] = 0
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1, initial=0)


def _assign(vectors: np.ndarray, centroids: Centroids, cluster: np.ndarray,
            bound: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (ties to the first), squared distance to it, and bound for the others.

    ``cluster`` and ``bound`` are those of the round before; cluster -1 is none.
    """
    points = centroids.points
    largest = max(np.abs(vectors).max(initial=0), np.abs(points).max(initial=0))
    if largest >= LARGEST_COMPONENT:
        raise ValueError(f"vector components must be below {LARGEST_COMPONENT} after scaling, not {largest}")
    # Doubles hold every sum exactly up to 2**53, and multiply faster.
    kind = np.float64 if 4 * vectors.shape[1] * int(largest)**2 < 2**53 else np.int64
    vectors, points = vectors.astype(kind), points.astype(kind)
    own = ((vectors - points[cluster])**2).sum(axis=1)
    bound = bound - centroids.loosened[cluster]
    open_rows = np.flatnonzero((cluster < 0) | (np.sqrt(own.astype(np.float64)) * (1 + _SLACK) >= bound))
    seen = vectors[open_rows]
    squares = (seen**2).sum(axis=1)[:, None] - 2 * (seen @ points.T) + (points**2).sum(axis=1)
    nearest = squares.argmin(axis=1)
    cluster, own = cluster.copy(), own.copy()
    cluster[open_rows], own[open_rows] = nearest, squares[np.arange(len(seen)), nearest]
    squares = squares.astype(np.float64)
    squares[np.arange(len(seen)), nearest] = np.inf
    bound[open_rows] = np.sqrt(squares.min(axis=1)) * (1 - _SLACK)
    return cluster, own.astype(np.int64), bound


def _round(rows: DataFrame, key: str, centroids: Centroids) -> DataFrame:
    """Assign every row; each task adds one row of totals (``key`` NULL).

    The totals hold for each cluster the number of vectors, the summed and the greatest squared
    distance, and the sum of every component.
    """
    shared = rows.sparkSession.sparkContext.broadcast(centroids)
    size, width = centroids.points.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((size, 3 + width), np.int64)
        schema = None
        for batch in batches:
            schema = batch.schema
            if not batch.num_rows:
                continue
            vectors = batch.column(1).flatten().to_numpy().reshape(-1, width)
            cluster, distance, bound = _assign(vectors, shared.value, batch.column(2).to_numpy(), batch.column(4).to_numpy())
            order = np.argsort(cluster, kind="stable")
            held, starts = np.unique(cluster[order], return_index=True)
            totals[held, 0] += np.diff(starts, append=len(order))
            totals[held, 1] += np.add.reduceat(distance[order], starts)
            totals[held, 2] = np.maximum(totals[held, 2], np.maximum.reduceat(distance[order], starts))
            totals[held, 3:] += np.add.reduceat(vectors[order], starts, axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(bound),
                 pa.nulls(batch.num_rows, pa.list_(pa.int64()))],
                [key, "vector", "cluster", "distance", "bound", "totals"])
        if schema is not None:
            nothing = [pa.nulls(1, kind) for kind in (schema.types[0], pa.list_(pa.int64()), pa.int32(), pa.int64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([*nothing, pa.array([totals.ravel()], pa.list_(pa.int64()))],
                                             [key, "vector", "cluster", "distance", "bound", "totals"])

    kind = rows.schema[key].dataType.simpleString()
    return stored(rows.mapInArrow(assign, f"`{key}` {kind}, {_STATE}"), "clustered-vectors")


def _totals(assigned: DataFrame, size: int, width: int) -> np.ndarray:
    """The totals of all tasks, one row for each cluster."""
    rows = (assigned.where("totals IS NOT NULL").select(F.posexplode("totals").alias("place", "value"))
            .groupBy("place").agg(F.sum("value").alias("sum"), F.max("value").alias("max")).collect())
    out = np.zeros(size * (3 + width), np.int64)
    for row in rows:
        out[row["place"]] = row["max" if row["place"] % (3 + width) == 2 else "sum"]
    return out.reshape(size, 3 + width)


def whole_vectors(table: DataFrame, key: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """``key`` and ``vector`` as integers ``floor(scale * x)``, for vectors of ``dimensions`` finite components."""
    unfit = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (table.select(F.col(key), F.col(vector).cast("array<double>").alias("vector"))
            .where((F.size("vector") == dimensions) & ~F.exists("vector", unfit))
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale))))


def cluster_vectors(table: DataFrame, first: Column, *, clusters: int = 40, rounds: int = 5, dimensions: int = 64,
                    scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` moves of these.

    The vectors with the smallest values of ``first`` (ties: in order of their components)
    are the first centroids. A centroid then moves to the mean of its vectors, each component
    rounded down; one without vectors stays. Vectors that are NULL, of another length, or
    with a NULL or non-finite component take no part. A NULL key stays NULL, repeated rows
    all count, and with fewer vectors than ``clusters`` each is a centroid. Other columns are ignored.

    Returns the key, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (its sum over the cluster and over all), and ``centroid_sha256``, a digest of the
    centroid's components as decimal numbers joined by commas.
    """
    vectors = whole_vectors(table, key, vector, dimensions, scale)
    start = (vectors.withColumn("_first", first).orderBy(F.asc_nulls_last("_first"), "vector").limit(clusters)
             .select("vector").collect())
    points = np.array([row["vector"] for row in start], np.int64).reshape(-1, dimensions)
    if not len(points):
        points = np.zeros((1, dimensions), np.int64)
    centroids = Centroids(points, np.zeros(len(points)))
    state = vectors.select(key, "vector", F.lit(-1).alias("cluster"), F.lit(0).cast("long").alias("distance"),
                           F.lit(0.0).alias("bound"))
    for done in range(rounds + 1):
        state = _round(state, key, centroids)
        totals = _totals(state, *centroids.points.shape)
        state = state.where("totals IS NULL").drop("totals")
        if done < rounds:
            old, held = centroids.points, totals[:, 0] > 0
            new = old.copy()
            new[held] = totals[held, 3:] // totals[held, :1]
            radii = np.sqrt(totals[:, 2].astype(np.float64)) * (1 + _SLACK)
            centroids = Centroids(new, approaches(old.astype(np.float64), new.astype(np.float64), radii) * (1 + _SLACK))
    digests = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in centroids.points.tolist()]
    summary = table.sparkSession.createDataFrame(
        [(i, int(total), int(totals[:, 1].sum()), digest) for i, (total, digest) in enumerate(zip(totals[:, 1], digests))],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (state.join(F.broadcast(summary), "cluster")
            .select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
