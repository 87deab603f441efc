"""Keyed upsert and delete of index records from a change feed.

The feed may deliver a message twice and out of order.  For each key the
message with the highest version wins whenever it arrived, so applying the
feed is idempotent and order-free.  Messages that share key and version must
be identical; otherwise the job fails rather than pick one at random.

Both aggregations are partial (map-side) aggregations, so a key that receives
a large share of all messages is reduced on every map task before the shuffle.
The merge is an anti join plus a union: when the set of touched keys is small
at run time, adaptive execution turns the anti join into a broadcast join and
the index is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotsearch.functions.vectors import INDEX_DIM, vector_reason

UPSERT = "upsert"
DELETE = "delete"
BAD_OP = "bad_op"


def message_reason(op: str = "op", vec: str = "vec", dim: int = INDEX_DIM):
    """Why a message cannot be applied (null if it can): bad op, or a bad upsert vector."""
    o = F.col(op)
    return F.when(~F.coalesce(o.isin(UPSERT, DELETE), F.lit(False)), F.lit(BAD_OP)).when(
        o == F.lit(UPSERT), vector_reason(vec, dim)
    )


def applicable_messages(updates: DataFrame, dim: int = INDEX_DIM, upserts_only: bool = False) -> DataFrame:
    """Deletes and upserts with a valid vector (or only the latter)."""
    ok = message_reason("op", "vec", dim).isNull()
    if upserts_only:
        ok = ok & (F.col("op") == F.lit(UPSERT))
    return updates.filter(ok)


def latest_versions(messages: DataFrame, key: str = "post_id", seq: str = "seq",
                    payload: tuple[str, ...] = ("op", "vec", "meta_title")) -> DataFrame:
    """One row per key: the payload of its highest ``seq``.

    Fails when two different messages share key and seq.
    """
    fingerprint = F.xxhash64(*[F.col(c) for c in payload])
    per_version = messages.groupBy(key, seq).agg(
        F.min(fingerprint).alias("_h_lo"),
        F.max(fingerprint).alias("_h_hi"),
        F.any_value(F.struct(*payload)).alias("_p"),
    )
    checked = per_version.withColumn(
        "_p",
        F.when(
            F.col("_h_lo") != F.col("_h_hi"),
            F.raise_error(F.concat(F.lit("conflicting messages for key "), F.col(key).cast("string"),
                                   F.lit(" at version "), F.col(seq).cast("string"))),
        ).otherwise(F.col("_p")).cast(per_version.schema["_p"].dataType),
    )
    # the maximum of (seq, payload) is the payload of the highest seq
    latest = checked.groupBy(key).agg(F.max(F.struct(F.col(seq), F.col("_p"))).alias("_l"))
    return latest.select(key, F.col("_l." + seq).alias(seq), *[F.col("_l._p." + c).alias(c) for c in payload])


def apply_changes(base: DataFrame, latest: DataFrame) -> DataFrame:
    """Index after the winners: untouched base records plus winning upserts.

    ``base``: (id, values, meta_title).  ``latest``: (post_id, op, vec, meta_title),
    one row per key.  Deletes remove the id (absent ids are ignored).
    """
    winners = latest.select(
        F.col("post_id").cast("string").alias("id"), "op",
        F.col("vec").cast("array<float>").alias("values"), "meta_title",
    )
    kept = base.join(winners.select("id"), "id", "left_anti")
    ups = winners.filter(F.col("op") == F.lit(UPSERT)).select("id", "values", "meta_title")
    return kept.unionByName(ups)


def unique_messages(updates: DataFrame, key: str = "update_id") -> DataFrame:
    """Redelivered copies (same message id) counted once."""
    return updates.dropDuplicates([key])
