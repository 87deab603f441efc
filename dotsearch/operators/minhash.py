"""Approximate near-duplicate texts with MinHash and locality-sensitive banding.

Each text becomes the set of its word shingles, hashed to 64-bit integers by
Spark.  A signature of ``bands * rows`` min-hashes is computed per text (an
Arrow UDF: one vectorised numpy pass per batch).  Texts sharing all ``rows``
values of any band become candidate pairs through an equi-join on (band, band
hash); every candidate is then verified with its exact Jaccard similarity, so
no returned pair is below the threshold.  With 20 bands of 5 rows a pair of
similarity 0.8 is found with probability 1 - (1 - 0.8^5)^20 > 0.999.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotsearch.sources.fs import shared_work_root


def _coefficients(n: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a = rng.integers(1, np.iinfo(np.int64).max, size=n, dtype=np.int64).astype(np.uint64) | np.uint64(1)
    b = rng.integers(0, np.iinfo(np.int64).max, size=n, dtype=np.int64).astype(np.uint64)
    return a, b


def _signatures(hashes, n_hashes: int, seed: int, chunk_values: int = 200_000):
    """Min over each text's shingle hashes of n_hashes multiply-shift hash functions."""
    if isinstance(hashes, pa.ChunkedArray):
        hashes = hashes.combine_chunks()
    a, b = _coefficients(n_hashes, seed)
    n = len(hashes)
    offsets = hashes.offsets.to_numpy().astype(np.int64)
    base = offsets[0]
    flat = hashes.values.slice(base, offsets[-1] - base).to_numpy(zero_copy_only=False).astype(np.uint64)
    out = np.full((n, n_hashes), np.iinfo(np.int64).max, dtype=np.int64)
    row = 0
    while row < n:
        # rows [row, stop) whose values fit in one chunk (at least one row)
        stop = int(np.searchsorted(offsets, offsets[row] + chunk_values, side="right")) - 1
        stop = min(max(stop, row + 1), n)
        lo, hi = offsets[row] - base, offsets[stop] - base
        x = flat[lo:hi]
        if x.size:
            with np.errstate(over="ignore"):
                hv = ((x[:, None] * a[None, :] + b[None, :]) >> np.uint64(1)).astype(np.int64)
            lengths = np.diff(offsets[row:stop + 1])
            nonempty = lengths > 0
            starts = (offsets[row:stop] - offsets[row])[nonempty]
            block = out[row:stop]
            block[nonempty] = np.minimum.reduceat(hv, starts, axis=0)
            out[row:stop] = block
        row = stop
    offs = pa.array(np.arange(0, (n + 1) * n_hashes, n_hashes, dtype=np.int32))
    return pa.ListArray.from_arrays(offs, pa.array(out.reshape(-1)))


def band_keys(hashes: Column, bands: int, rows: int, seed: int = 7) -> Column:
    """One key per band of a text's signature; texts whose ``rows`` values of a band agree share its key."""
    weights = _coefficients(rows, seed + 1)[0]

    @F.arrow_udf("array<bigint>")
    def keys(h):
        values = _signatures(h, bands * rows, seed).values.to_numpy().astype(np.uint64).reshape(-1, rows)
        with np.errstate(over="ignore"):
            mixed = ((values ^ (values >> np.uint64(31))) * weights).sum(axis=1, dtype=np.uint64)
        offsets = np.arange(0, len(mixed) + 1, bands, dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(mixed.astype(np.int64)))

    return keys(hashes)


def similar_pairs(docs: DataFrame, threshold: float = 0.7, bands: int = 20, rows: int = 5,
                  id_col: str = "id", set_col: str = "shingles") -> DataFrame:
    """(id_a, id_b, similarity) for pairs with exact Jaccard >= ``threshold`` (found approximately).

    ``docs``: one row per document with an array of shingles (empty arrays take
    no part).  Documents with identical shingle sets are collapsed to one
    representative before banding, so a large group of copies costs one
    signature and its pairs are produced once by a join instead of once per
    band.
    """
    shared_work_root(docs.sparkSession)
    hashed = docs.select(
        F.col(id_col).alias("id"),
        F.array_sort(F.array_distinct(F.transform(F.col(set_col), lambda s: F.xxhash64(s)))).alias("h"),
    ).filter(F.size("h") > 0)
    members = hashed.checkpoint(eager=True)
    # identical sets group on the (sorted) set itself, so unequal sets never merge
    reps = members.groupBy("h").agg(F.min("id").alias("rep"))
    signed = reps.withColumn("keys", band_keys(F.col("h"), bands, rows)).checkpoint(eager=True)
    banded = signed.select("rep", F.posexplode("keys").alias("band", "key"))
    left = banded.alias("l")
    right = banded.alias("r")
    cand = (
        left.join(right, (F.col("l.band") == F.col("r.band")) & (F.col("l.key") == F.col("r.key")))
        .filter(F.col("l.rep") < F.col("r.rep"))
        .select(F.col("l.rep").alias("rep_a"), F.col("r.rep").alias("rep_b"))
        .distinct()
    )
    sets = signed.select("rep", "h")
    verified = (
        cand.join(sets.select(F.col("rep").alias("rep_a"), F.col("h").alias("ha")), "rep_a")
        .join(sets.select(F.col("rep").alias("rep_b"), F.col("h").alias("hb")), "rep_b")
        .select(
            "rep_a", "rep_b",
            (F.size(F.array_intersect("ha", "hb")) / F.size(F.array_union("ha", "hb"))).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )
    member_of = members.join(reps, "h").select("id", "rep")
    across = (
        verified.join(member_of.select(F.col("rep").alias("rep_a"), F.col("id").alias("x")), "rep_a")
        .join(member_of.select(F.col("rep").alias("rep_b"), F.col("id").alias("y")), "rep_b")
        .select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity")
    )
    within = (
        member_of.alias("a").join(member_of.alias("b"), "rep")
        .filter(F.col("a.id") < F.col("b.id"))
        .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(within)
