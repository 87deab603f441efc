"""Column expressions for embedding vectors.

The hashing encoder and the validity checks are built from Spark
higher-order functions so they run in the JVM next to the scan, with no
Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dotsearch.functions.text import let
from dotsearch.functions.text import tokens as text_tokens

# Reasons a stored vector is rejected, in the order they are checked.
NULL_VECTOR = "null_vector"
WRONG_DIM = "wrong_dim"
NULL_ELEMENT = "null_element"
NON_FINITE = "non_finite"

INDEX_DIM = 384
INDEX_METRIC = "dotproduct"
HASH_ENCODER_NAME = "hash-md5-384"
MODEL_ENCODER_NAME = "minilm-l6-v2-384"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_reason(vec: Column | str, dim: int = INDEX_DIM) -> Column:
    """Null for a valid vector, else the first reason that applies."""
    v = _col(vec)
    inf = float("inf")
    return (
        F.when(v.isNull(), F.lit(NULL_VECTOR))
        .when(F.size(v) != dim, F.lit(WRONG_DIM))
        .when(F.exists(v, lambda x: x.isNull()), F.lit(NULL_ELEMENT))
        .when(
            F.exists(v, lambda x: F.isnan(x) | (x == F.lit(inf)) | (x == F.lit(-inf))),
            F.lit(NON_FINITE),
        )
    )


def is_valid_vector(vec: Column | str, dim: int = INDEX_DIM) -> Column:
    """True when the vector is non-null, has ``dim`` elements, all non-null and finite."""
    return vector_reason(vec, dim).isNull()


def is_zero_vector(vec: Column | str) -> Column:
    return F.forall(_col(vec), lambda x: x == F.lit(0.0))


def dot(a: Column | str, b: Column | str) -> Column:
    """Inner product in double of two float arrays (null if either is null).

    Used for scoring given pairs.  Searching many pairs goes through the
    blocked matrix product in ``dotsearch.operators.search`` instead.
    """
    prods = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, p: acc + p)


def hash_codes(toks: Column | str, dim: int = INDEX_DIM) -> Column:
    """Signed bucket codes of a token array: (bucket + 1) * sign.

    bucket = first 8 hex digits of MD5(UTF-8 token) as an integer, mod ``dim``;
    sign = +1 when the 9th hex digit is below 8, else -1.
    """
    digests = F.transform(_col(toks), lambda w: F.md5(w))
    # each digest is bound once as the lambda variable h
    return F.transform(
        digests,
        lambda h: (
            (F.conv(F.substring(h, 1, 8), 16, 10).cast("long") % dim + 1).cast("int")
            * F.when(F.substring(h, 9, 1) < F.lit("8"), F.lit(1)).otherwise(F.lit(-1))
        ),
    )


def _scatter_normalize(codes, dim: int):
    """Per row: sum the signs of each bucket, divide by the L2 norm (numpy, whole batch)."""
    import numpy as np
    import pyarrow as pa

    if isinstance(codes, pa.ChunkedArray):
        codes = codes.combine_chunks()
    n = len(codes)
    offsets = codes.offsets.to_numpy()
    start, stop = offsets[0], offsets[-1]
    flat = codes.values.slice(start, stop - start).to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = np.diff(offsets)
    rows = np.repeat(np.arange(n), lengths)
    dense = np.zeros((n, dim), dtype=np.float64)
    if flat.size:
        np.add.at(dense, (rows, np.abs(flat) - 1), np.sign(flat))
    norms = np.sqrt((dense * dense).sum(axis=1, keepdims=True))
    dense = np.divide(dense, norms, out=np.zeros_like(dense), where=norms > 0).astype(np.float32)
    out_offsets = pa.array(np.arange(0, (n + 1) * dim, dim, dtype=np.int32))
    vec = pa.ListArray.from_arrays(out_offsets, pa.array(dense.reshape(-1)))
    if codes.null_count:
        vec = pa.ListArray.from_arrays(out_offsets, pa.array(dense.reshape(-1)), mask=codes.is_null())
    return vec


def hash_embed_tokens(toks: Column | str, dim: int = INDEX_DIM) -> Column:
    """Signed feature hashing of a token array into a unit-length float vector.

    Per-bucket sign sums divided by their L2 norm; a text without tokens gives
    the all-zero vector.  Tokenising and MD5 run as Spark expressions; the
    scatter-add into ``dim`` buckets has no Spark primitive (a lambda per
    bucket costs dim x tokens evaluations per row), so it runs as a vectorised
    Arrow UDF over whole batches: one numpy ``add.at`` per batch, no per-row
    Python.
    """

    @F.arrow_udf("array<float>")
    def densify(codes):
        return _scatter_normalize(codes, dim)

    return densify(hash_codes(toks, dim))


def hash_embed_tokens_sql(toks: Column | str, dim: int = INDEX_DIM) -> Column:
    """The same encoder written only with Spark higher-order functions.

    Kept as an executable specification for tests; it evaluates dim x tokens
    lambdas per row, far slower than ``hash_embed_tokens``.
    """
    def bucket_sums(codes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.lit(dim)),
            lambda b: F.aggregate(
                codes,
                F.lit(0),
                lambda acc, c: acc + F.when(F.abs(c) == b, F.signum(c).cast("int")).otherwise(F.lit(0)),
            ),
        )

    return let(let(hash_codes(toks, dim), bucket_sums), normalize_counts)


def normalize_counts(sums: Column) -> Column:
    """Divide by the L2 norm (computed once); an all-zero vector stays zero."""
    norm = F.sqrt(F.aggregate(sums, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x))
    return let(
        norm,
        lambda n: F.transform(sums, lambda x: F.when(n > 0, x / n).otherwise(F.lit(0.0))),
    ).cast("array<float>")


def hash_embed(text: Column | str, dim: int = INDEX_DIM) -> Column:
    """The hashing encoder applied to a text column (null text counts as empty)."""
    return hash_embed_tokens(text_tokens(text), dim)
