"""Lloyd's k-means over a table of vectors.

Each round is one distributed pass: the k centroids (k x dim numbers, a size
fixed by the parameters) are broadcast, every task assigns its points with a
numpy distance matrix and sums them per cluster.  Spark's ``Summarizer`` adds up
the partitions' sums, so the driver sees k rows per round.  The same pass also
assigns every point with the previous round's centroids, so convergence
("no assignment changed") is detected without keeping per-point state.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotsearch.sources.fs import shared_work_root

log = logging.getLogger(__name__)


def _matrix(arr: pa.Array) -> np.ndarray:
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, 0))
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(n, -1)


def nearest(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Index of the nearest centroid by Euclidean distance; ties go to the lower index."""
    d = (x * x).sum(axis=1)[:, None] - 2.0 * (x @ c.T) + (c * c).sum(axis=1)[None, :]
    return np.argmin(d, axis=1)


def kmeans(points: DataFrame, initial: np.ndarray, max_rounds: int = 20,
           id_col: str = "id", vec_col: str = "values") -> tuple[DataFrame, np.ndarray, int]:
    """Run Lloyd's algorithm from ``initial`` centroids.

    Returns (assignments as (id, cluster), final centroids, rounds run).  Stops
    when no assignment changes or after ``max_rounds`` assignment rounds; the
    assignment returned is the one of the last round.  An empty cluster keeps
    its centroid.
    """
    spark = points.sparkSession
    sc = spark.sparkContext
    shared_work_root(spark)
    pts = points.select(id_col, F.col(vec_col).cast("array<double>").alias("_v")).checkpoint(eager=True)
    centroids = np.asarray(initial, dtype=np.float64)
    previous: np.ndarray | None = None
    k = centroids.shape[0]
    used = centroids
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        started = time.perf_counter()
        bc = sc.broadcast((centroids, previous))

        def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cur, prev = bc.value
            kk, dim = cur.shape
            sums = np.zeros((kk, dim))
            counts = np.zeros(kk, dtype=np.int64)
            changed = np.zeros(kk, dtype=np.int64)
            for b in batches:
                if b.num_rows == 0:
                    continue
                x = _matrix(b.column(1))
                a = nearest(x, cur)
                sums += (np.arange(kk)[:, None] == a).astype(np.float64) @ x
                counts += np.bincount(a, minlength=kk)
                moved = np.ones(len(a), dtype=bool) if prev is None else nearest(x, prev) != a
                changed += np.bincount(a[moved], minlength=kk)
            used_rows = np.flatnonzero(counts)
            offs = pa.array(np.arange(0, (len(used_rows) + 1) * dim, dim, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used_rows.astype(np.int32)), pa.array(counts[used_rows]),
                 pa.array(changed[used_rows]), pa.ListArray.from_arrays(offs, pa.array(sums[used_rows].reshape(-1)))],
                names=["cluster", "n", "changed", "s"],
            )

        rows = (
            pts.mapInArrow(partial_sums, "cluster INT, n LONG, changed LONG, s ARRAY<DOUBLE>")
            .groupBy("cluster")
            .agg(Summarizer.sum(array_to_vector("s")).alias("s"), F.sum("n").alias("n"), F.sum("changed").alias("changed"))
            .collect()
        )
        stats = {int(r["cluster"]): (int(r["n"]), int(r["changed"]), r["s"].toArray()) for r in rows}
        used = centroids
        changed = sum(v[1] for v in stats.values())
        log.info("k-means round %d: %d assignments changed (%.2f s)", rounds, changed,
                 time.perf_counter() - started)
        if previous is not None and changed == 0:
            break
        new = centroids.copy()
        for c, (n, _, total) in stats.items():
            new[c] = np.asarray(total) / n
        previous, centroids = centroids, new
        bc.unpersist()
    final = used
    bc_final = sc.broadcast(final)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = bc_final.value
        for b in batches:
            if b.num_rows == 0:
                continue
            a = nearest(_matrix(b.column(1)), c)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(a.astype(np.int32))], names=[id_col, "cluster"])

    id_type = pts.schema[id_col].dataType.simpleString()
    out = pts.mapInArrow(label, f"{id_col} {id_type}, cluster INT")
    assert final.shape[0] == k
    return out, final, rounds


def first_by_id(points: DataFrame, k: int, id_col: str = "id", vec_col: str = "values") -> np.ndarray:
    """The vectors of the k points with the smallest ids, in id order (k rows to the driver)."""
    rows = points.orderBy(id_col).limit(k).select(vec_col).collect()
    return np.asarray([r[0] for r in rows], dtype=np.float64)
