"""Bringing an article-keyed index up to date with a new download.

Only new and changed articles are embedded; records of unchanged articles are
carried over as they are and records of articles that have gone are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotsearch.functions.text import clean_missing
from dotsearch.operators.embed import Encoder
from dotsearch.sources.index_store import VectorIndex

ADDED, REPLACED, KEPT = "added", "replaced", "kept"


def refreshed_records(before: DataFrame, articles: DataFrame, encoder: Encoder) -> DataFrame:
    """(id, action, values, meta_title) of every post in ``articles``.

    ``before`` holds the index's records with the time they were written: id,
    values, meta_title, indexed_at.  A record is replaced when any listing of its
    post changed after that time.
    """
    posts = articles.groupBy(F.col("post_id").cast("string").alias("id")).agg(
        F.max(F.coalesce("updated_at", "published_at")).alias("last_change"),
        F.max(F.struct("line_no", "title", "subtitle")).alias("latest"))
    stored = before.select("id", "indexed_at", F.col("values").alias("stored_values"),
                           F.col("meta_title").alias("stored_title"))
    action = F.when(F.col("stored_values").isNull(), ADDED).when(
        F.col("last_change") > F.col("indexed_at"), REPLACED).otherwise(KEPT)
    decided = posts.join(stored, "id", "left").withColumn("action", action)
    kept = decided.filter(F.col("action") == KEPT).select(
        "id", "action", F.col("stored_values").alias("values"), F.col("stored_title").alias("meta_title"))
    title = F.concat(clean_missing("latest.title"), F.lit(" "), clean_missing("latest.subtitle"))
    changed = decided.filter(F.col("action") != KEPT).select("id", "action", title.alias("meta_title"))
    return kept.unionByName(changed.withColumn("values", encoder.column("meta_title")))


def refresh_index(index: VectorIndex, before: DataFrame, articles: DataFrame, encoder: Encoder) -> DataFrame:
    """Write the refreshed records as the index's new version; returns them with their action.

    The version becomes current only when it is complete and valid.  The records
    of articles that have gone are listed in the version's quarantine table.
    """
    records = refreshed_records(before, articles, encoder)
    present = articles.select(F.col("post_id").cast("string").alias("id"))
    gone = before.join(present, "id", "left_anti").select("id", F.lit("article removed").alias("reason"))
    index.write_version(records, encoder=encoder.name, dim=encoder.dim, quarantine=gone)
    return index.read().join(records.select("id", "action"), "id").select("id", "action", "values", "meta_title")
