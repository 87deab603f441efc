"""Pairs of similar vectors through an inverted-file (IVF) partition of the index.

The index vectors are clustered into ``n_lists`` lists with Spark ML's
k-means (k-means|| seeding).  Every list keeps its centroid ``c`` and radius
``R`` (largest distance of a member to ``c``).  For a query ``q`` no member
of a list can score above ``q.c + |q| R`` (Cauchy-Schwarz), so lists whose
bound stays below the wanted score are never visited.  Scores are exact dot
products.

Lists are cut into sub-blocks of bounded size (a list holding a third of the
index is spread over many tasks), and each (query, list, sub-block) meets its
records in a cogrouped numpy task.  Centroids
and radii are small arrays bounded by ``n_lists``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotsearch.functions.vectors import is_zero_vector
from dotsearch.sources.fs import shared_work_root
from dotsearch.operators.kmeans import _matrix
from dotsearch.operators.search import QUERY_CHUNK

TIE_MARGIN = 2e-6


MAX_LISTS = 4096


def default_lists(n_records: int) -> int:
    """About sqrt(n) lists, capped so the broadcast centroids stay small (4096 x dim doubles)."""
    return max(1, min(MAX_LISTS, int(round(math.sqrt(n_records)))))


def build_lists(index: DataFrame, n_lists: int, seed: int = 17,
                max_iter: int = 5) -> tuple[DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """(records with ``_list``, centroids, radii, largest vector lengths) for an index of (id, values).

    Lists group vector directions: Spark ML k-means|| runs on the L2-normalised
    non-zero vectors.  All-zero vectors (which score 0 with everything) get a
    list of their own with centroid 0 and radius 0.  Radii are measured from
    each record's original vector to its list centroid, so the bound holds
    whatever the vector norms.
    """
    shared_work_root(index.sparkSession)
    nonzero = index.filter(~is_zero_vector("values"))
    n_nonzero = nonzero.count()
    k = max(1, min(n_lists, n_nonzero))
    dim = None
    if n_nonzero:
        feats = Normalizer(p=2.0, inputCol="raw", outputCol="features").transform(
            nonzero.select(array_to_vector("values").alias("raw"))
        )
        model = KMeans(k=k, seed=seed, maxIter=max_iter, initMode="k-means||").fit(feats)
        centers = np.asarray([np.asarray(c) for c in model.clusterCenters()], dtype=np.float64)
        dim = centers.shape[1]
    else:
        first = index.select("values").first()
        dim = len(first[0]) if first else 1
        centers = np.zeros((0, dim))
    # the last list holds the all-zero vectors
    centroids = np.vstack([centers, np.zeros((1, dim))])
    zero_list = len(centers)
    bc = index.sparkSession.sparkContext.broadcast(centers)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = bc.value
        for b in batches:
            if b.num_rows == 0:
                continue
            x = _matrix(b.column(1))
            norms = np.linalg.norm(x, axis=1)
            zero = norms == 0
            a = np.full(len(x), zero_list, dtype=np.int64)
            dist = np.zeros(len(x))
            if len(c) and (~zero).any():
                xn = x[~zero] / norms[~zero][:, None]
                d = (xn * xn).sum(axis=1)[:, None] - 2.0 * (xn @ c.T) + (c * c).sum(axis=1)[None, :]
                a[~zero] = np.argmin(d, axis=1)
                dist[~zero] = np.linalg.norm(x[~zero] - c[a[~zero]], axis=1)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(a.astype(np.int32)), pa.array(dist), pa.array(norms)],
                names=["id", "values", "_list", "_dist", "_norm"],
            )

    listed = index.select("id", "values").mapInArrow(
        assign, "id STRING, values ARRAY<FLOAT>, _list INT, _dist DOUBLE, _norm DOUBLE"
    ).checkpoint(eager=True)
    radius, longest = np.zeros(len(centroids)), np.zeros(len(centroids))
    for r in listed.groupBy("_list").agg(F.max("_dist").alias("r"), F.max("_norm").alias("n")).collect():
        # slack covers float rounding between the distance and the dot products
        radius[int(r["_list"])] = float(r["r"]) * (1 + 1e-9) + 1e-9
        longest[int(r["_list"])] = float(r["n"])
    return listed.drop("_dist", "_norm"), centroids, radius, longest


def _meet(records: DataFrame, probes: DataFrame, queries: DataFrame, sizes: DataFrame,
          block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Record rows and probing-query rows keyed by (_list, _sub, _qsub) groups.

    Both sides of every group are bounded by ``block_rows``: a list with many
    records is cut into record sub-blocks, and a list probed by many queries
    into query sub-blocks (its records are then sent to each query sub-block).
    """
    probe_counts = probes.groupBy("_list").agg(F.count(F.lit(1)).alias("_np"))
    cuts = sizes.join(probe_counts, "_list", "left").select(
        "_list",
        F.greatest(F.lit(1), F.ceil(F.col("_n") / block_rows)).cast("int").alias("_subs"),
        F.greatest(F.lit(1), F.ceil(F.coalesce(F.col("_np"), F.lit(0)) / block_rows)).cast("int").alias("_qsubs"),
    )
    rec = (
        records.join(cuts, "_list")
        .withColumn("_sub", F.pmod(F.xxhash64("id"), F.col("_subs")).cast("int"))
        .withColumn("_qsub", F.explode(F.sequence(F.lit(0), F.col("_qsubs") - 1)))
    )
    pq = (
        probes.join(cuts, "_list")
        .withColumn("_sub", F.explode(F.sequence(F.lit(0), F.col("_subs") - 1)))
        .withColumn("_qsub", F.pmod(F.xxhash64("query_id"), F.col("_qsubs")).cast("int"))
        .join(queries.select("query_id", "qvec"), "query_id")
    )
    return rec, pq


def _near_lists(q: np.ndarray, centers: np.ndarray, longest: np.ndarray, threshold: float) -> np.ndarray:
    """Which lists may hold a vector scoring ``threshold`` (above 0) with each query, by direction.

    Such a vector's direction is close to the query's.  The plane midway between the query's
    nearest centre and a list's centre separates the two, so a list whose plane is farther away
    than that holds none.
    """
    norms = np.linalg.norm(q, axis=1, keepdims=True)
    unit = q / np.maximum(norms, 1e-300)
    squares = (centers * centers).sum(axis=1)
    distances = 1.0 - 2.0 * (unit @ centers.T) + squares
    own = distances.argmin(axis=1)
    apart = np.sqrt(np.maximum(squares[own][:, None] + squares - 2.0 * (centers[own] @ centers.T), 1e-12))
    to_plane = (distances - distances.min(axis=1, keepdims=True)) / (2.0 * apart)
    cosine = threshold / np.maximum(norms * longest, 1e-300)
    return (cosine <= 1 + 1e-6) & (to_plane <= np.sqrt(np.maximum(2.0 - 2.0 * cosine, 0.0)) + 1e-5)


def _probe_threshold(queries: DataFrame, centroids: np.ndarray, radius: np.ndarray, longest: np.ndarray,
                     threshold: float) -> DataFrame:
    """(query_id, _list) for every list that may hold a vector scoring ``threshold`` with the query."""
    bc = queries.sparkSession.sparkContext.broadcast((centroids, radius, longest))
    q_type = queries.schema["query_id"].dataType.simpleString()

    def lists_for(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c, rad, lengths = bc.value
        for b in batches:
            if b.num_rows == 0:
                continue
            q = _matrix(b.column(1))
            bound = q @ c.T + np.linalg.norm(q, axis=1)[:, None] * rad[None, :]
            near = bound >= threshold - TIE_MARGIN
            if threshold > TIE_MARGIN and len(c) > 1:
                # the last list holds the all-zero vectors, which the bound rules out
                near[:, :-1] &= _near_lists(q, c[:-1], lengths[:-1], threshold - TIE_MARGIN)
            rows, lists = np.nonzero(near)
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(rows, type=pa.int64())), pa.array(lists.astype(np.int32))],
                names=["query_id", "_list"],
            )

    return queries.select("query_id", "qvec").mapInArrow(lists_for, f"query_id {q_type}, _list INT")


def ivf_pairs_above(records: DataFrame, threshold: float, *, n_lists: int | None = None,
                    block_rows: int = 20_000) -> DataFrame:
    """All pairs (id_a < id_b) with dot product >= ``threshold``, found through the lists.

    ``records``: (id BIGINT, values).  A pair scoring at least the threshold is
    always found, since the bound of the partner's list is at least the pair's
    score; lists whose bound stays below the threshold are never scored.
    """
    index = records.select(F.col("id").cast("string").alias("id"), "values")
    n = index.count()
    listed, centroids, radius, longest = build_lists(index, n_lists or default_lists(n))
    sizes = listed.groupBy("_list").agg(F.count(F.lit(1)).alias("_n"))
    qs = records.select(F.col("id").alias("query_id"), F.col("values").alias("qvec"))
    rec, probes = _meet(listed, _probe_threshold(qs, centroids, radius, longest, threshold), qs, sizes, block_rows)
    schema = "id_a BIGINT, id_b BIGINT, score DOUBLE"

    def close(rec_pdf: pd.DataFrame, q_pdf: pd.DataFrame) -> pd.DataFrame:
        cols = ("id_a", "id_b", "score")
        if rec_pdf.empty or q_pdf.empty:
            return pd.DataFrame({c: pd.Series([], dtype=object) for c in cols})
        x = np.stack(rec_pdf["values"].to_numpy()).astype(np.float64)
        q_all = np.stack(q_pdf["qvec"].to_numpy()).astype(np.float64)
        rid = rec_pdf["id"].to_numpy().astype(np.int64)
        qid_all = q_pdf["query_id"].to_numpy().astype(np.int64)
        found = []
        for start in range(0, len(qid_all), QUERY_CHUNK):
            qid = qid_all[start:start + QUERY_CHUNK]
            s = x @ q_all[start:start + QUERY_CHUNK].T
            r, c = np.nonzero((s >= threshold) & (qid[None, :] < rid[:, None]))
            found.append(pd.DataFrame({"id_a": qid[c], "id_b": rid[r], "score": s[r, c]}))
        return pd.concat(found, ignore_index=True)

    keys = ("_list", "_sub", "_qsub")
    return (
        rec.select(*keys, "id", "values")
        .groupBy(*keys)
        .cogroup(probes.select(*keys, "query_id", "qvec").groupBy(*keys))
        .applyInPandas(close, schema)
    )
