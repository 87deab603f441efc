"""k-means over integer vectors with a vector-approximation file.

Every dimension is cut into 16 cells of about equal counts, and a vector is also stored
as its cell numbers, four bits a dimension.  Against a centroid, each cell has a least and
a greatest squared difference; looked up and added over the dimensions they give an
interval for the distance.  A centroid whose interval begins beyond the end of another's
cannot be the nearest.  Most vectors are settled by their cells alone; exact distances are
computed for the rest, and only to the centroids whose intervals overlap.

Cells decide how much is compared exactly and never the result.  All sums are exact
integers, so the result does not depend on how Spark deals out the rows.  Each round is one
scan in place: vectors are not shuffled, and the driver gets one sum per centroid.

Defined results for odd rows: vectors of another length, or with a null or non-finite
component, are left out; components beyond ``LARGEST`` count as that; rows that repeat a
vec_id, or have none, are vectors of their own; with fewer vectors than centroids each
starts one; sums beyond 64 bits are null; no vectors give no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotsearch.session import ship_package
from dotsearch.sources.fs import checkpointed

CELLS = 16
#: Larger components would overflow a 64-bit distance.
LARGEST = 1 << 27
#: Vectors compared at once.
CHUNK = 2048

_LONG = (1 << 63) - 1


def integer_vectors(vectors: DataFrame, dims: int = 64, scale: int = 64) -> DataFrame:
    """(vec_id, vector): every component x of a complete, finite vector as floor(scale * x)."""
    complete = (F.size("embedding") == dims) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x):
        return F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * scale))).cast("int")

    return vectors.filter(complete).select("vec_id", F.transform("embedding", whole).alias("vector"))


def _cell_edges(points: DataFrame, dims: int) -> np.ndarray:
    """Per dimension the first value of each cell, and one beyond the last cell."""
    shares = [i / CELLS for i in range(1, CELLS)]
    x = [F.get("vector", F.lit(i)) for i in range(dims)]
    found = points.agg(F.array(*[F.min(c) for c in x]), F.array(*[F.percentile_approx(c, shares, 1000) for c in x]),
                       F.array(*[F.max(c) + 1 for c in x])).first()
    return np.array([[low, *inner, high] for low, inner, high in zip(*found)], np.int64)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dims)


def _approximated(points: DataFrame, edges: np.ndarray) -> DataFrame:
    """The points with ``cells``: two dimensions' cell numbers in a byte."""
    dims = len(edges)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), dims)
            cells = np.empty(vectors.shape, np.uint8)
            for d in range(dims):
                cells[:, d] = np.searchsorted(edges[d, 1:-1], vectors[:, d], "right")
            packed = cells[:, ::2] << 4 | cells[:, 1::2]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([p.tobytes() for p in packed], pa.binary()),
                                              batch.column(1)], names=["vec_id", "cells", "vector"])

    return points.mapInArrow(encode, "vec_id long, cells binary, vector array<int>")


class Nearest:
    """Finds the nearest centroid of vectors given with their cells."""

    def __init__(self, edges: np.ndarray, centroids: np.ndarray):
        self._centroids = centroids
        first, last = edges[:, :-1], edges[:, 1:] - 1
        c = centroids[:, :, None]
        least = np.maximum(np.maximum(first - c, c - last), 0) ** 2
        greatest = np.maximum(np.abs(c - first), np.abs(c - last)) ** 2
        self._least, self._greatest = (
            (t[:, ::2, :, None] + t[:, 1::2, None, :]).reshape(len(centroids), -1) for t in (least, greatest))

    def __call__(self, cells: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, int]:
        """Each vector's nearest centroid, the first of equals, and the number of exact distances computed."""
        at = cells + np.arange(cells.shape[1]) * 256
        least = np.stack([t[at].sum(axis=1) for t in self._least], axis=1)
        greatest = np.stack([t[at].sum(axis=1) for t in self._greatest], axis=1)
        possible = least <= greatest.min(axis=1, keepdims=True)
        nearest = possible.argmax(axis=1)
        unsettled = np.flatnonzero(possible.sum(axis=1) > 1)
        row, centroid = np.nonzero(possible[unsettled])
        exact = np.full((len(unsettled), len(self._centroids)), _LONG)
        exact[row, centroid] = ((vectors[unsettled[row]] - self._centroids[centroid]) ** 2).sum(axis=1)
        nearest[unsettled] = exact.argmin(axis=1)
        return nearest, len(row)


def _assigned(batches: Iterator[pa.RecordBatch], nearest: Nearest, dims: int):
    """(ids, vectors, clusters) of the rows, a chunk at a time."""
    for batch in batches:
        for at in range(0, len(batch), CHUNK):
            part = batch.slice(at, CHUNK)
            vectors = _matrix(part.column(2), dims).astype(np.int64)
            cells = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint8).reshape(len(part), -1)
            yield part.column(0), vectors, nearest(cells, vectors)[0]


def _moved(points: DataFrame, edges: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each cluster's mean; empty clusters stay."""
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dims + 1), np.int64)
        for _, vectors, clusters in _assigned(batches, Nearest(edges, centroids), dims):
            np.add.at(sums, clusters, np.pad(vectors, ((0, 0), (0, 1)), constant_values=1))
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(list(sums), pa.list_(pa.int64()))],
                                         names=["cluster", "sums"])

    parts = points.mapInArrow(add, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("at", "part"))
    sums = [[0] * (dims + 1) for _ in range(k)]
    for r in parts.groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect():
        sums[r.cluster][r.at] = int(r.total)
    return np.array([[s // row[-1] for s in row[:-1]] if row[-1] else old.tolist() for row, old in zip(sums, centroids)], np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64) -> DataFrame:
    """k-means of ``vectors`` (vec_id, embedding) on the integers floor(scale * x).

    The first centroids are the ``k`` vectors with the smallest SHA-256 of ``1:<vec_id>``.
    Columns: vec_id, cluster, distance (squared, to the final centroid), cluster_inertia and
    inertia (distances summed over the cluster and over all vectors), and centroid (its
    components).  ``dims`` must be even.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    points = integer_vectors(vectors, dims, scale).withColumn("vec_id", F.col("vec_id").cast("long"))
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(order, "vector").limit(k).collect()
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not first:
        return spark.createDataFrame([], schema)
    centroids = np.array([r.vector for r in first], np.int64)
    edges = _cell_edges(points, dims)
    stored = checkpointed(_approximated(points, edges))
    for _ in range(rounds):
        centroids = _moved(stored, edges, centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows, clusters in _assigned(batches, Nearest(edges, centroids), dims):
            distance = ((rows - centroids[clusters]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([ids, pa.array(clusters, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    final = checkpointed(stored.mapInArrow(measure, "vec_id long, cluster int, distance long"))
    sums = {r[0]: int(r[1]) for r in final.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}

    def long_or_null(n: int) -> int | None:
        return n if n <= _LONG else None

    clusters = spark.createDataFrame(
        [(c, long_or_null(s), long_or_null(sum(sums.values())), centroids[c].tolist()) for c, s in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return final.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
