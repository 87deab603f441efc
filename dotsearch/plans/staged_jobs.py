"""Jobs over the staged prepared table: read back, decode metadata, rebuild the index."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dotsearch.functions.metadata import STATUS_OK, decode_title
from dotsearch.operators.embed import Encoder, HashingEncoder
from dotsearch.sources import staging, tables
from dotsearch.sources.fs import checkpointed, new_run_dir
from dotsearch.sources.index_store import IndexInfo, VectorIndex, batches_for

log = logging.getLogger(__name__)


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, tables.STAGED_POSTS)


def read_staged(spark: SparkSession, folder: str) -> DataFrame:
    """The staged table as the index build reads it: text ids, text columns refilled."""
    s = _staged(spark, folder).select("id", "post_id", "title", "subtitle", "metadata")
    return staging.refill_text(s)


def decoded(staged: DataFrame, dialect: str = "python") -> DataFrame:
    """Adds ``_meta`` = struct<status, title, error> decoded from the metadata cell."""
    return staged.withColumn("_meta", decode_title("metadata", dialect))


def decode_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged row: decode status and the metadata's title (Python-literal cells)."""
    d = decoded(_staged(spark, folder).select("id", "metadata"))
    return d.select("id", F.col("_meta.status").alias("status"), F.col("_meta.title").alias("title"))


def split_texts(staged: DataFrame, dialect: str = "python") -> tuple[DataFrame, DataFrame]:
    """(rows with a decodable title as (id, text), rejected rows as (id, reason)).

    The decoded cells are stored first.  Each is decoded once, and an encoder that reads the texts
    does not share its tasks, and their memory, with the decoder's Python workers.
    """
    d = checkpointed(decoded(staged.select("id", "metadata"), dialect).select("id", "_meta"))
    ok = d.filter(F.col("_meta.status") == F.lit(STATUS_OK)).select("id", F.col("_meta.title").alias("text"))
    bad = d.filter(F.col("_meta.status") != F.lit(STATUS_OK)).select(
        "id", F.concat_ws(": ", F.col("_meta.status"), F.col("_meta.error")).alias("reason")
    )
    return ok, bad


def extract_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text to embed per staged row: its decoded metadata title.

    Rows without a decodable title are written, with the reason, to a report
    table next to the run and counted in the log.
    """
    ok, bad = split_texts(_staged(spark, folder))
    report = f"{new_run_dir(spark, 'extract_text')}/undecodable"
    bad.write.parquet(report)
    log.info("%d staged rows without a decodable title, reported in %s",
             spark.read.parquet(report).count(), report)
    return ok


def load_stats(spark: SparkSession, folder: str, batch_size: int = 100) -> DataFrame:
    """Records loaded and the number of load batches of ``batch_size``."""
    n = F.count(F.lit(1))
    return _staged(spark, folder).agg(
        n.alias("records"),
        F.when(n > 0, F.ceil(n / F.lit(batch_size))).otherwise(F.lit(0)).cast("long").alias("batches"),
    )


def build_index(staged: DataFrame, index: VectorIndex, encoder: Encoder | None = None,
                dialect: str = "python") -> IndexInfo:
    """Rebuild ``index`` wholly from a staged table and make it current once validated.

    Metadata cells are decoded without evaluation; undecodable rows go to the
    version's quarantine table with their reason.  The encoder's vectors are
    checked against the index dimension before the version becomes current.
    """
    enc = encoder or HashingEncoder()
    ok, bad = split_texts(staged, dialect)
    records = ok.select("id", enc.column("text").alias("values"), F.col("text").alias("meta_title"))
    info = index.write_version(records, encoder=enc.name, dim=enc.dim, quarantine=bad)
    log.info("index build: %d records loaded in %d batches of 100", info.records, batches_for(info.records))
    return info


def build_index_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild of the index from the staged table, read back from its new version."""
    index = VectorIndex(spark, new_run_dir(spark, "full_refresh"))
    build_index(_staged(spark, folder), index)
    return index.read()


__all__ = [
    "build_index",
    "build_index_full_refresh",
    "decode_metadata",
    "extract_text",
    "load_stats",
    "read_staged",
    "split_texts",
]
