"""Index records: shaping, validation and quality counts.

An index record is ``(id STRING, values ARRAY<FLOAT>, meta_title STRING)``.
The index has a fixed dimension and encoder; records that break either are
rejected with a named reason before they can be scored (an unequal-length
vector would otherwise give a null score and a NaN would sort first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotsearch.functions.vectors import (
    INDEX_DIM,
    MODEL_ENCODER_NAME,
    is_zero_vector,
    vector_reason,
)
from dotsearch.operators.prepare import metadata_map

OTHER_MODEL = "other_model"
ZERO_VECTOR = "zero_vector"
OK = "ok"


def build_records(df: DataFrame, id_col: str = "post_id", vec_col: str = "vec",
                  title_col: str = "meta_title") -> DataFrame:
    """(id, values, metadata) with every other column dropped; no validation."""
    return df.select(
        F.col(id_col).cast("string").alias("id"),
        F.col(vec_col).cast("array<float>").alias("values"),
        metadata_map(F.col(title_col)).alias("metadata"),
    )


def check_vectors(df: DataFrame, vec_col: str = "vec", dim: int = INDEX_DIM,
                  id_col: str = "post_id") -> DataFrame:
    """(id, reason): reason is null for a valid vector, else the first failing check."""
    return df.select(F.col(id_col).cast("string").alias("id"), vector_reason(vec_col, dim).alias("reason"))


def with_rejection(df: DataFrame, vec_col: str = "vec", dim: int = INDEX_DIM,
                   model_col: str | None = "model", encoder: str = MODEL_ENCODER_NAME) -> DataFrame:
    """Adds ``reason``: the vector check, then ``other_model`` for a foreign encoder."""
    reason = vector_reason(vec_col, dim)
    if model_col:
        reason = F.coalesce(reason, F.when(F.col(model_col) != F.lit(encoder), F.lit(OTHER_MODEL)))
    return df.withColumn("reason", reason)


def accepted_records(post_vectors: DataFrame, dim: int = INDEX_DIM,
                     encoder: str = MODEL_ENCODER_NAME, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows an index of ``dim`` and ``encoder`` accepts, as (id, values, meta_title, *keep)."""
    ok = post_vectors.filter((F.col("model") == F.lit(encoder)) & vector_reason("vec", dim).isNull())
    return ok.select(
        F.col("post_id").cast("string").alias("id"),
        F.col("vec").cast("array<float>").alias("values"),
        F.col("meta_title"),
        *keep,
    )


def rejected_records(post_vectors: DataFrame, dim: int = INDEX_DIM,
                     encoder: str = MODEL_ENCODER_NAME) -> DataFrame:
    """(id, reason) for the rows an index refuses."""
    return (
        with_rejection(post_vectors, "vec", dim, "model", encoder)
        .filter(F.col("reason").isNotNull())
        .select(F.col("post_id").cast("string").alias("id"), "reason")
    )


def vector_quality_report(post_vectors: DataFrame, dim: int = INDEX_DIM,
                          encoder: str = MODEL_ENCODER_NAME) -> DataFrame:
    """(category, n): one category per row, counted with a single partial aggregation."""
    category = F.coalesce(
        vector_reason("vec", dim),
        F.when(F.col("model") != F.lit(encoder), F.lit(OTHER_MODEL)),
        F.when(is_zero_vector("vec"), F.lit(ZERO_VECTOR)),
        F.lit(OK),
    )
    return post_vectors.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("n"))
