"""Nearest neighbours by largest inner product, found by counting collisions.

Every vector's direction is projected on fixed axes and each projection is kept
as a byte. A query opens a window around its own value on every axis, and the
windows into which a vector falls are counted. The windows double in width
(virtual rehashing) until enough vectors fall into the required share of them.
The count tells the angle between both, and with the vector's length about how
large their inner product is. Those that promise most are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Axes on which vectors are projected, at least.
AXES = 128
#: Share of the windows into which the vectors to verify must fall before a query stops widening.
COLLISIONS = 0.5
#: Vectors verified in every block for each query, and for each neighbour asked for; the larger
#: number holds. They keep recall above 0.9 even for vectors without any cluster structure.
VERIFIED, VERIFIED_EACH = 2_000, 100
#: First half-width of a window, in standard deviations of the projected values.
FIRST_WIDTH = 2.0
#: Queries counted together, so that their counts stay in the processor's cache.
COUNTED_QUERIES = 16
#: Vectors and queries that meet in one task. Vectors are sent and indexed once for
#: every block of queries, queries once for every block of vectors.
BLOCK_VECTORS, BLOCK_QUERIES = 10_000, 20_000


def usable(vector: Column) -> Column:
    """Whether a vector has values, all of them finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _axes(size: int) -> np.ndarray:
    """Two or more groups of ``size`` fixed orthogonal axes, at least ``AXES`` in all."""
    draws = np.random.default_rng(11).normal(size=(max(2, -(-AXES // size)), size, size))
    return np.concatenate([np.linalg.qr(draw)[0] for draw in draws], axis=1)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every vector at length 1, and its length; the largest component is taken out first, as squares may overflow."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    lengths = np.sqrt((scaled ** 2).sum(axis=1, keepdims=True))
    return scaled / lengths, (largest * lengths)[:, 0]


class CollisionIndex:
    """The projected directions of one block of vectors, as bytes, and the vectors' lengths."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        directions, self.lengths = _directions(vectors)
        self.axes = _axes(vectors.shape[1])
        values = directions @ self.axes
        self.lowest = values.min(axis=0)
        self.step = np.maximum(values.max(axis=0) - self.lowest, 1e-9) / 255
        self.codes = self._codes(values).T.copy()
        self.width = FIRST_WIDTH * values.std(axis=0).mean() + 1e-3 / np.sqrt(vectors.shape[1])

    def _codes(self, values: np.ndarray) -> np.ndarray:
        return np.clip(np.rint((values - self.lowest) / self.step), 0, 255).astype(np.uint8)

    def collisions(self, own: np.ndarray, width: float) -> np.ndarray:
        """For every projected query and vector, the number of windows of this half-width that hold the vector."""
        low, high = self._codes(own - width).T[:, :, None], self._codes(own + width).T[:, :, None]
        shape = len(own), len(self.ids)
        count = np.zeros(shape, np.uint8 if len(self.codes) < 256 else np.uint16)
        above, inside = np.empty(shape, np.uint8), np.empty(shape, bool)
        for codes, first, span in zip(self.codes, low, high - low):
            np.subtract(codes, first, out=above)  # below the window this wraps around to large numbers
            np.less_equal(above, span, out=inside)
            np.add(count, inside.view(np.uint8), out=count)
        return count

    def _cosines(self, width: float) -> np.ndarray:
        """The cosine that each number of collisions suggests, as projected differences are about normal."""
        axes, size = len(self.codes), self.vectors.shape[1]
        deviations = np.array([NormalDist().inv_cdf(0.5 + (n + 0.5) / (axes + 1) / 2) for n in range(axes + 1)])
        return 1 - size * (width / deviations) ** 2 / 2

    def candidates(self, queries: np.ndarray, least: int) -> list[np.ndarray]:
        """Places of the vectors to verify for each query; at least ``least`` or all of them."""
        if least >= len(self.ids):
            return [np.arange(len(self.ids))] * len(queries)
        own = _directions(queries)[0] @ self.axes
        found, waiting, width = [np.empty(0, np.int64)] * len(own), np.arange(len(own)), self.width
        while len(waiting):
            count, cosines = self.collisions(own[waiting], width), self._cosines(width)
            enough = np.count_nonzero(count >= COLLISIONS * len(self.codes), axis=1) >= least
            for query, counted in zip(waiting[enough], count[enough]):
                promise = cosines.take(counted) * self.lengths
                found[query] = np.flatnonzero(promise >= np.partition(promise, -least)[-least])
            waiting, width = waiting[~enough], width * 2
        return found

    def search(self, own_ids: np.ndarray, queries: np.ndarray, neighbours: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of the nearest vectors other than its own, ties to the smaller id."""
        least = max(VERIFIED, VERIFIED_EACH * neighbours)
        for start in range(0, len(queries), COUNTED_QUERIES):
            part = slice(start, start + COUNTED_QUERIES)
            for own_id, query, found in zip(own_ids[part], queries[part], self.candidates(queries[part], least)):
                yield self._verify(found[self.ids[found] != own_id], query, neighbours)

    def _verify(self, found: np.ndarray, query: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
        rough = self.vectors.take(found, axis=0) @ query
        if len(found) > neighbours:
            # Rounding differs with a row's place in the product; what may be among the best is summed alike.
            least = np.partition(rough, -neighbours)[-neighbours] - 1e-9 * np.abs(rough).max()
            found = found[rough >= least]
        score = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort((self.ids[found], -score))[:neighbours]
        return self.ids[found][best], score[best]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    held = table.column("vector").combine_chunks()
    ids = table.column("id").to_numpy()
    return ids, held.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def nearest_neighbours(vectors: DataFrame, queries: Column, *, neighbours: int = 20, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The nearest vectors of every row that meets the condition ``queries``.

    Returns ``query_id, rank, <key>, score`` with ranks from 1. All other rows
    are candidates, or all of the same length if lengths differ. NULL vectors
    and those that are zero or hold NULL or non-finite values take no part.
    Both sides are cut into blocks, and every block of queries meets every
    block of vectors in a task of its own.
    """
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
        F.size(vector).alias("size"), queries.alias("asks"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = total // BLOCK_VECTORS + 1, asking // BLOCK_QUERIES + 1

    def place(own: int, others: int) -> tuple[Column, Column]:
        return F.pmod(F.xxhash64("id"), F.lit(own)), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))

    block, group = place(blocks, groups)
    indexed = rows.select("id", "vector", "size", block.alias("block"), group.alias("group"))
    group, block = place(groups, blocks)
    asked = rows.where("asks").select("id", "vector", "size", group.alias("group"), block.alias("block"))

    def search(data: pa.Table, asking: pa.Table) -> pa.Table:
        out = []
        if data.num_rows and asking.num_rows:
            index = CollisionIndex(*_matrix(data))
            own_ids, queries = _matrix(asking)
            for own, (ids, score) in zip(own_ids, index.search(own_ids, queries, neighbours)):
                out.append((np.full(len(ids), own), ids, score))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(columns, names=["query_id", "found", "score"])

    cell = ["size", "block", "group"]
    found = (indexed.groupBy(*cell).cogroup(asked.groupBy(*cell))
             .applyInArrow(search, "query_id long, found long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", F.col("found").alias(key), "score"))
