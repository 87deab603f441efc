"""Reports over the search query log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dotsearch.functions.text import compose, normalize_query, tokens
from dotsearch.operators.spelling import close_words
from dotsearch.sources import tables
from dotsearch.sources.fs import checkpointed

HOUR_US = 3_600_000_000


def utc_hour(ts: str | Column) -> Column:
    """The UTC hour an instant falls in, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(HOUR_US)) * F.lit(HOUR_US))


def counted_norm(text: str = "query_text") -> Column:
    """The normalised text, or null when the text is null or normalises to empty."""
    n = normalize_query(text)
    return F.when(F.length(n) > 0, n)


def _queries(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, tables.SEARCH_QUERIES)


def query_volume_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Queries and distinct normalised texts per UTC hour."""
    q = _queries(spark, folder).select(utc_hour("asked_at").alias("hour_start"), counted_norm().alias("norm"))
    return q.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("n_queries"), F.count_distinct("norm").alias("n_texts")
    )


SESSION_GAP_US = 1_800_000_000


def search_sessions(spark: SparkSession, folder: str, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Each client's searches split where more than ``gap_us`` pass without one.

    Searches in one stretch of the gap's length always share a session, so each client's
    stretches are counted first and only those are put in order: a client with most of the
    log is a few rows per day by then.
    """
    at = F.unix_micros("asked_at")
    q = _queries(spark, folder).select("client", at.alias("at"), F.floor(at / gap_us).alias("stretch"), counted_norm().alias("norm"))
    stretches = q.groupBy("client", "stretch").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"))
    in_order = Window.partitionBy("client").orderBy("stretch")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap_us, F.lit(True))
    placed = stretches.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_order))
    sessions = placed.groupBy("client", "session").agg(
        F.min("first").alias("start"), F.max("last").alias("end"), F.sum("n").alias("n_queries"))
    texts = q.filter("norm IS NOT NULL").select("client", "stretch", "norm").distinct().join(
        placed.select("client", "stretch", "session"), ["client", "stretch"]).groupBy("client", "session").agg(
        F.count_distinct("norm").alias("n_texts"))
    return sessions.join(texts, ["client", "session"], "left").select(
        "client", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"),
        "n_queries", F.coalesce("n_texts", F.lit(0)).alias("n_texts"))


def query_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every searched word with the differently spelt article words close to it, and their number of posts."""
    searched = _queries(spark, folder).select(F.explode(tokens("query_text")).alias("query_word")).distinct()
    articles = tables.load(spark, folder, tables.ARTICLES).select(
        "post_id", F.explode(F.array_distinct(tokens(compose("title", "subtitle")))).alias("article_word"))
    posts = checkpointed(articles.groupBy("article_word").agg(F.count_distinct("post_id").alias("n_posts")))
    variants = close_words(searched, posts.select("article_word")).toDF("query_word", "article_word", "distance")
    return variants.join(posts, "article_word").select("query_word", "article_word", "distance", "n_posts")


def top_query_texts(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent normalised query texts with how many clients sent them."""
    q = _queries(spark, folder).select(counted_norm().alias("query_norm"), "client").filter(
        F.col("query_norm").isNotNull()
    )
    counts = q.groupBy("query_norm").agg(
        F.count(F.lit(1)).alias("n_queries"), F.count_distinct("client").alias("n_clients")
    )
    top = counts.orderBy(F.col("n_queries").desc(), F.col("query_norm").asc()).limit(n)
    w = Window.orderBy(F.col("n_queries").desc(), F.col("query_norm").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "query_norm", "n_queries", "n_clients")


def daily_text_sketches(queries: DataFrame, lg_k: int = 14) -> DataFrame:
    """Mergeable HyperLogLog sketches of distinct normalised texts per (client, UTC day)."""
    q = queries.select(
        "client",
        F.floor(F.unix_micros("asked_at") / F.lit(24 * HOUR_US)).alias("day"),
        counted_norm().alias("norm"),
    ).filter(F.col("norm").isNotNull())
    return q.groupBy("client", "day").agg(F.hll_sketch_agg("norm", lg_k).alias("sketch"))


def approx_distinct_query_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct normalised texts per client, merged from daily sketches."""
    daily = daily_text_sketches(_queries(spark, folder))
    return daily.groupBy("client").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_texts")
    )
