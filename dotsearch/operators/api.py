"""The pipeline's operators as plain DataFrame functions.

Each function takes and returns DataFrames (or writes an index) and chains
with ``df.transform``; the jobs in ``dotsearch.plans`` are built from these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotsearch.functions.metadata import STATUS_OK, decode_title
from dotsearch.functions.vectors import INDEX_DIM, INDEX_METRIC, dot, vector_reason
from dotsearch.operators import upsert as up
from dotsearch.operators.search import format_matches, top_k_matches
from dotsearch.sources.index_store import IndexInfo, VectorIndex


def decode_metadata(df: DataFrame, col: str = "metadata", dialect: str = "python") -> DataFrame:
    """Adds ``metadata_status`` and ``metadata_title`` decoded from a text metadata column."""
    d = df.withColumn("_meta", decode_title(col, dialect))
    return d.withColumns({
        "metadata_status": F.col("_meta.status"),
        "metadata_title": F.col("_meta.title"),
    }).drop("_meta")


def extract_text(df: DataFrame, col: str = "metadata", key: str = "title", dialect: str = "python",
                 out: str = "text") -> tuple[DataFrame, DataFrame]:
    """(rows with the decoded ``key`` as ``out``, rows that have none with a ``reason``)."""
    d = df.withColumn("_meta", decode_title(col, dialect, key))
    ok = d.filter(F.col("_meta.status") == F.lit(STATUS_OK)).withColumn(out, F.col("_meta.title")).drop("_meta")
    bad = d.filter(F.col("_meta.status") != F.lit(STATUS_OK)).withColumn(
        "reason", F.concat_ws(": ", F.col("_meta.status"), F.col("_meta.error"))
    ).drop("_meta")
    return ok, bad


def check_vectors(df: DataFrame, vec_col: str = "values", dim: int = INDEX_DIM,
                  on_invalid: str = "reason") -> DataFrame:
    """Hold vectors to ``dim`` finite values.

    ``on_invalid="reason"`` adds a ``reason`` column (null when valid);
    ``"error"`` fails the job at the first invalid vector; ``"drop"`` keeps the
    valid rows only.
    """
    reason = vector_reason(vec_col, dim)
    if on_invalid == "reason":
        return df.withColumn("reason", reason)
    if on_invalid == "drop":
        return df.filter(reason.isNull())
    if on_invalid == "error":
        return df.withColumn(
            vec_col,
            F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit("invalid vector: "), reason)))
            .otherwise(F.col(vec_col)),
        )
    raise ValueError(f"unknown on_invalid {on_invalid!r}")


def replace_index(records: DataFrame, path: str, *, encoder: str, dim: int = INDEX_DIM,
                  metric: str = INDEX_METRIC, quarantine: DataFrame | None = None) -> IndexInfo:
    """Full refresh: (id, values, meta_title) records become the new current version at ``path``."""
    return VectorIndex(records.sparkSession, path).write_version(
        records, encoder=encoder, dim=dim, metric=metric, quarantine=quarantine
    )


def upsert_vectors(index: DataFrame, updates: DataFrame, key: str = "post_id", seq_col: str = "seq") -> DataFrame:
    """The index after keyed upserts and deletes (highest ``seq_col`` per key wins).

    ``updates``: (key, seq_col, op, vec, meta_title) with op 'upsert' or 'delete'.
    """
    msgs = updates.withColumnRenamed(key, "post_id").withColumnRenamed(seq_col, "seq")
    return up.apply_changes(index, up.latest_versions(up.applicable_messages(msgs)))


def search_top_k(index: DataFrame, queries: DataFrame, k: int | str = 5, include_metadata: bool = True,
                 **kw) -> DataFrame:
    """Exact best k per query by dot product, with the metadata title when asked."""
    carry = ("meta_title",) if include_metadata and "meta_title" in index.columns else ()
    return top_k_matches(index, queries, k, carry=carry, **kw)


def score_dot_product(pairs: DataFrame, a: str = "qvec", b: str = "values", out: str = "score") -> DataFrame:
    """Adds the inner product (in double) of two vector columns of each row."""
    return pairs.withColumn(out, dot(a, b))


def load_stats(df: DataFrame, batch_size: int = 100) -> DataFrame:
    """One row: records and the number of ``batch_size`` load batches (0 records, 0 batches)."""
    n = F.count(F.lit(1))
    return df.agg(
        n.alias("records"),
        F.when(n > 0, F.ceil(n / F.lit(batch_size))).otherwise(F.lit(0)).cast("long").alias("batches"),
    )


__all__ = [
    "check_vectors",
    "decode_metadata",
    "extract_text",
    "format_matches",
    "load_stats",
    "replace_index",
    "score_dot_product",
    "search_top_k",
    "upsert_vectors",
]
