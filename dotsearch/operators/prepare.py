"""Preparation of the article table: clean, compose, wrap metadata, number rows.

These are plain ``DataFrame -> DataFrame`` functions meant to be chained with
``df.transform``.  Only ``assign_row_ids`` shuffles (one range exchange).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dotsearch.functions.text import clean_missing, compose, fill_missing
from dotsearch.sources.fs import shared_work_root


def clean_text(df: DataFrame, cols: Sequence[str] = ("title", "subtitle"), missing: str = "",
               missing_tokens: bool = False) -> DataFrame:
    """Make ``cols`` plain strings with null replaced by ``missing``.

    With ``missing_tokens=True`` a value exactly equal to a missing token (NA,
    nan, null, ...) is treated as missing too, as the prepared table wants.
    Nothing else changes: no trimming, case folding or Unicode normalisation.
    """
    fn = clean_missing if missing_tokens else fill_missing
    return df.withColumns({c: fn(F.col(c), missing) for c in cols})


def compose_text(df: DataFrame, cols: Sequence[str] = ("title", "subtitle"), sep: str = " ",
                 out: str = "text") -> DataFrame:
    """Join the two text columns with ``sep``; null counts as empty, the separator always stays."""
    first, second = cols
    return df.withColumn(out, compose(F.col(first), F.col(second), sep))


def metadata_map(text: Column | str, key: str = "title") -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.create_map(F.lit(key), t)


def build_metadata(df: DataFrame, text_col: str = "text", key: str = "title",
                   out: str = "metadata") -> DataFrame:
    """Wrap the composed text in a one-entry map under ``key``."""
    return df.withColumn(out, metadata_map(text_col, key))


def assign_row_ids(df: DataFrame, order_by: str | Sequence[str], id_col: str = "id",
                   num_partitions: int | None = None) -> DataFrame:
    """Dense zero-based text ids in ``order_by`` order, overwriting ``id_col``.

    The order key must be unique.  Rows are range-partitioned and sorted on the
    key, each row records its partition and local position, and the result is
    checkpointed to the shared checkpoint folder so that the range boundaries
    (which Spark samples) cannot change if a stage is recomputed.  A second pass
    counts rows per partition (one row per partition), turns the counts into
    running offsets and adds them back with a broadcast join whose size is the
    number of partitions.  No step funnels the rows through one partition.
    """
    spark = df.sparkSession
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_work_root(spark)  # resolves the checkpoint folder; fails on a cluster without one
    body = df.drop(id_col) if id_col in df.columns else df
    ranged = (
        body.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid_part", F.spark_partition_id())
        .withColumn("_rid_pos", F.monotonically_increasing_id())
    )
    pinned = ranged.checkpoint(eager=True)
    counts = pinned.groupBy("_rid_part").agg(F.count(F.lit(1)).alias("_rid_n"))
    before = Window.orderBy("_rid_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_rid_part", F.coalesce(F.sum("_rid_n").over(before), F.lit(0)).alias("_rid_off")
    )
    local = F.col("_rid_pos") - F.shiftleft(F.col("_rid_part").cast("long"), 33)
    return (
        pinned.join(F.broadcast(offsets), "_rid_part")
        .withColumn(id_col, (F.col("_rid_off") + local).cast("string"))
        .drop("_rid_part", "_rid_pos", "_rid_off")
    )


def prepare_articles(articles: DataFrame, missing: str = "", order_by: str = "line_no") -> DataFrame:
    """The prepared table: cleaned text, composed metadata title, dense ids in file order.

    Null or missing-token titles and subtitles become ``missing`` (the empty
    string by default; ``"nan"`` reproduces a dataframe cast that turns missing
    values into that text).  Columns: id, line_no, post_id, title, subtitle,
    meta_title.
    """
    cleaned = articles.select(
        order_by,
        "post_id",
        clean_missing("title", missing).alias("title"),
        clean_missing("subtitle", missing).alias("subtitle"),
    ).withColumn("meta_title", F.concat(F.col("title"), F.lit(" "), F.col("subtitle")))
    with_ids = assign_row_ids(cleaned, order_by)
    return with_ids.select("id", order_by, "post_id", "title", "subtitle", "meta_title")


def latest_per_key(df: DataFrame, key: str, order_col: str, count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the largest ``order_col``.

    The maximum of a struct that starts with ``order_col`` picks that row (ties
    in ``order_col`` fall to the other fields, so the choice is deterministic).
    It is a partial (map-side) aggregation: a key holding a large share of the
    rows is reduced on each map task before the shuffle.
    """
    payload = [c for c in df.columns if c not in (key, order_col)]
    aggs = [F.max(F.struct(order_col, *payload)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs).select(key, "_latest.*", *([count_as] if count_as else []))
    return out
