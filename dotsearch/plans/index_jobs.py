"""Jobs that build, validate and change the vector index."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dotsearch.functions.vectors import MODEL_ENCODER_NAME
from dotsearch.operators import records as rec
from dotsearch.operators import upsert as up
from dotsearch.operators.drift import element_drift
from dotsearch.sources import tables
from dotsearch.sources.fs import new_run_dir
from dotsearch.sources.index_store import VectorIndex


def _post_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, tables.POST_VECTORS)


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, tables.VECTOR_UPDATES)


def base_index(spark: SparkSession, folder: str) -> DataFrame:
    """The stored vectors an index of dimension 384 and the model encoder accepts."""
    return rec.accepted_records(_post_vectors(spark, folder))


def build_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stored vectors shaped as (id, values, metadata) records, unvalidated."""
    return rec.build_records(_post_vectors(spark, folder))


def check_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored vector: null when valid, else the reason it is refused."""
    return rec.check_vectors(_post_vectors(spark, folder))


def vector_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored vectors counted by validity category."""
    return rec.vector_quality_report(_post_vectors(spark, folder))


def replace_index(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh from the stored vectors: new version, validated, then current."""
    pv = _post_vectors(spark, folder)
    index = VectorIndex(spark, new_run_dir(spark, "replace_index"))
    index.write_version(rec.accepted_records(pv), encoder=MODEL_ENCODER_NAME,
                        quarantine=rec.rejected_records(pv))
    return index.read()


def upserted_index(spark: SparkSession, folder: str) -> DataFrame:
    latest = up.latest_versions(up.applicable_messages(_updates(spark, folder), upserts_only=True))
    return up.apply_changes(base_index(spark, folder), latest)


def upsert_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the valid upsert messages into the index as a new current version."""
    index = VectorIndex(spark, new_run_dir(spark, "upsert_vectors"))
    index.write_version(upserted_index(spark, folder), encoder=MODEL_ENCODER_NAME)
    return index.read()


def changed_index(spark: SparkSession, folder: str, before: dt.datetime | None = None) -> DataFrame:
    """The index after the whole change feed (or the part sent before ``before``)."""
    feed = _updates(spark, folder)
    if before is not None:
        feed = feed.filter(F.col("sent_at") < F.lit(before))
    latest = up.latest_versions(up.applicable_messages(feed))
    return up.apply_changes(base_index(spark, folder), latest)


def ignored_messages(updates: DataFrame) -> DataFrame:
    """(update_id, post_id, reason) for messages that cannot be applied, copies once."""
    bad = updates.withColumn("reason", up.message_reason()).filter(F.col("reason").isNotNull())
    return up.unique_messages(bad.select("update_id", "post_id", "reason"))


def incremental_upsert_from_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the whole change feed; the result becomes a new current version."""
    index = VectorIndex(spark, new_run_dir(spark, "incremental_upsert"))
    index.write_version(changed_index(spark, folder), encoder=MODEL_ENCODER_NAME,
                        quarantine=ignored_messages(_updates(spark, folder)))
    return index.read()


AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def index_as_of(spark: SparkSession, folder: str, instant: dt.datetime = AS_OF) -> DataFrame:
    """The index as it stood at ``instant``: only changes sent before it."""
    return changed_index(spark, folder, before=instant)


def index_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Records added, removed or changed by applying the change feed.

    Only posts with an applicable message can differ, so the index is joined with
    those alone and never with a copy of itself.
    """
    latest = up.latest_versions(up.applicable_messages(_updates(spark, folder)))
    winners = latest.select(F.col("post_id").cast("string").alias("id"), "op",
                            F.col("vec").cast("array<float>").alias("_nv"), F.col("meta_title").alias("_nt"))
    old = base_index(spark, folder).select("id", F.col("values").alias("_ov"), F.col("meta_title").alias("_ot"))
    upserted, stored = F.col("op") == up.UPSERT, F.col("_ov").isNotNull()
    change = (
        F.when(upserted & ~stored, F.lit("added"))
        .when(~upserted & stored, F.lit("removed"))
        .when(upserted & (~(F.col("_ov") == F.col("_nv")) | ~F.col("_ot").eqNullSafe(F.col("_nt"))), F.lit("changed"))
    )
    return winners.join(old, "id", "left").select("id", change.alias("change")).filter(F.col("change").isNotNull())


def quarantine_bad_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be applied, written to their own table and read back."""
    out = new_run_dir(spark, "quarantine_updates")
    ignored_messages(_updates(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def late_updates(spark: SparkSession, folder: str, max_lag_us: int = 3_600_000_000) -> DataFrame:
    """Messages queued more than an hour after they were sent (copies once)."""
    lag = F.unix_micros("queued_at") - F.unix_micros("sent_at")
    late = _updates(spark, folder).select("update_id", "post_id", "seq", lag.alias("lag_us"))
    return up.unique_messages(late.filter(F.col("lag_us") > max_lag_us))


def index_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector element, how far the change feed shifts the index's values as a whole."""
    return element_drift(base_index(spark, folder), changed_index(spark, folder))
