"""Streaming jobs: the change feed, the article download and the query log as streams.

Each job is a Structured Streaming query with a checkpoint (offsets and
operator state) that appends every micro-batch to a Parquet folder.  A batch
that is repeated after a stop appends the same rows again; readers keep one row
per key, so repeats change nothing and nothing has to be undone.  ``run_*`` functions
take a streaming DataFrame and a state folder, process what is available
(``availableNow``) and return; calling them again with the same state folder
resumes where the previous run stopped, so a stopped job neither loses nor
repeats input.  ``*_result`` functions read the current answer from the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dotsearch.functions.text import clean_missing
from dotsearch.functions.vectors import hash_embed, is_valid_vector
from dotsearch.operators import upsert as up
from dotsearch.operators.alerts import better_matches
from dotsearch.operators.search import ROUND_DECIMALS, top_k_matches
from dotsearch.plans.index_jobs import base_index
from dotsearch.plans.search_jobs import DEFAULT_K, valid_queries
from dotsearch.sources import tables
from dotsearch.sources.fs import checkpointed, exists, new_run_dir


def _append_to(path: str):
    """A ``foreachBatch`` function that adds each micro-batch to the Parquet folder ``path``."""
    return lambda df, batch_id: df.write.mode("append").parquet(path)


def _appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows appended so far; none when no micro-batch has run yet."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# -- change feed -------------------------------------------------------------

VERSION_SCHEMA = "post_id BIGINT, seq BIGINT, op STRING, vec ARRAY<FLOAT>, meta_title STRING"
QUARANTINE_SCHEMA = "update_id BIGINT, post_id BIGINT, reason STRING"


def _latest_version_per_id(logged: DataFrame) -> DataFrame:
    return logged.groupBy("post_id").agg(
        F.max_by(F.struct("seq", "op", "vec", "meta_title"), "seq").alias("v")
    ).select("post_id", "v.seq", "v.op", "v.vec", "v.meta_title")


def _one_row_per_message(logged: DataFrame) -> DataFrame:
    return logged.dropDuplicates(["update_id"])


def run_upsert_stream(updates: DataFrame, state_dir: str) -> None:
    """Consume change-feed messages into per-id latest versions and a quarantine.

    The latest version per post id is kept in the streaming state store
    (``max_by`` over seq), so a late message older than the applied version
    changes nothing and a redelivered copy is harmless.  Messages that cannot be
    applied go to the quarantine as they come, however late; readers keep one
    row per update_id, so redelivered copies count once and the stream holds no
    state for them.
    """
    reason = up.message_reason()
    fingerprint = F.xxhash64("op", "vec", "meta_title")
    latest = (
        updates.filter(reason.isNull())
        .groupBy("post_id")
        .agg(
            F.max_by(F.struct("seq", "op", "vec", "meta_title"), "seq").alias("v"),
            # largest and smallest fingerprint at the highest seq, kept in state
            F.max(F.struct(F.col("seq"), fingerprint.alias("h"))).alias("hi"),
            F.max(F.struct(F.col("seq"), F.bitwise_not(fingerprint).alias("h"))).alias("lo"),
        )
    )
    conflict = F.col("hi.h") != F.bitwise_not(F.col("lo.h"))
    checked = latest.select(
        "post_id",
        "v.seq",
        F.when(conflict, F.raise_error(F.concat(F.lit("conflicting messages for key "),
                                                F.col("post_id").cast("string"))))
        .otherwise(F.col("v.op")).alias("op"),
        "v.vec",
        "v.meta_title",
    )
    _run(checked.writeStream.outputMode("update").foreachBatch(_append_to(f"{state_dir}/versions")),
         f"{state_dir}/checkpoint-versions")
    bad = (
        updates.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("update_id", "post_id", "reason")
    )
    _run(bad.writeStream.outputMode("append").foreachBatch(_append_to(f"{state_dir}/quarantine")),
         f"{state_dir}/checkpoint-quarantine")


def upsert_stream_result(spark: SparkSession, state_dir: str, base: DataFrame) -> DataFrame:
    """The index: ``base`` with the latest version of every id applied."""
    latest = _latest_version_per_id(_appended(spark, f"{state_dir}/versions", VERSION_SCHEMA))
    return up.apply_changes(base, latest.drop("seq"))


def upsert_stream_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    return _one_row_per_message(_appended(spark, f"{state_dir}/quarantine", QUARANTINE_SCHEMA))


def stream_upsert_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The index kept current from the change feed read as a stream."""
    state = new_run_dir(spark, "stream_upsert")
    run_upsert_stream(tables.stream(spark, folder, tables.VECTOR_UPDATES), state)
    return upsert_stream_result(spark, state, base_index(spark, folder))


# -- article download --------------------------------------------------------

POST_SCHEMA = "post_id BIGINT, line_no BIGINT, id STRING, values ARRAY<FLOAT>, meta_title STRING"


def _latest_post(logged: DataFrame) -> DataFrame:
    return logged.groupBy("post_id").agg(
        F.max_by(F.struct("line_no", "id", "values", "meta_title"), "line_no").alias("v")
    ).select("post_id", "v.line_no", "v.id", "v.values", "v.meta_title")


def run_article_stream(articles: DataFrame, state_dir: str) -> None:
    """Keep each post's latest listing in state; embed posts whose latest listing changed."""
    latest = (
        articles.groupBy("post_id")
        .agg(F.max_by(F.struct("line_no", "title", "subtitle"), "line_no").alias("v"))
        .select("post_id", "v.line_no", "v.title", "v.subtitle")
    )

    append = _append_to(f"{state_dir}/posts")

    def embed_batch(df: DataFrame, batch_id: int) -> None:
        meta = F.concat(clean_missing("title"), F.lit(" "), clean_missing("subtitle"))
        out = df.select("post_id", "line_no", F.col("post_id").cast("string").alias("id"), meta.alias("meta_title"))
        append(out.select("post_id", "line_no", "id", hash_embed("meta_title").alias("values"), "meta_title"), batch_id)

    _run(latest.writeStream.outputMode("update").foreachBatch(embed_batch), f"{state_dir}/checkpoint")


def article_stream_result(spark: SparkSession, state_dir: str) -> DataFrame:
    latest = _latest_post(_appended(spark, f"{state_dir}/posts", POST_SCHEMA))
    return latest.select("id", "values", "meta_title")


def stream_ingest_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article-keyed index built from the download read as a stream."""
    state = new_run_dir(spark, "stream_articles")
    run_article_stream(tables.stream(spark, folder, tables.ARTICLES), state)
    return article_stream_result(spark, state)


# -- query log ---------------------------------------------------------------

MATCH_SCHEMA = "query_id BIGINT, rank INT, id STRING, score DOUBLE, meta_title STRING"


def run_search_stream(queries: DataFrame, index: DataFrame, state_dir: str, default_k: int = 5) -> None:
    """Answer each micro-batch of queries against ``index``; readers see each answer once."""
    append = _append_to(f"{state_dir}/matches")

    def answer(df: DataFrame, batch_id: int) -> None:
        batch = (
            df.filter(is_valid_vector("qvec"))
            .select("query_id", "qvec", F.coalesce("top_k", F.lit(default_k)).alias("_k"))
            .persist()
        )
        try:
            append(top_k_matches(index, batch, "_k", carry=("meta_title",)), batch_id)
        finally:
            batch.unpersist()

    _run(queries.writeStream.foreachBatch(answer), f"{state_dir}/checkpoint")


def search_stream_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return _appended(spark, f"{state_dir}/matches", MATCH_SCHEMA).dropDuplicates(["query_id", "rank"])


def stream_search_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged query answered once as it arrives, against the fixed index."""
    state = new_run_dir(spark, "stream_search")
    run_search_stream(tables.stream(spark, folder, tables.SEARCH_QUERIES), base_index(spark, folder), state)
    return search_stream_result(spark, state)


COUNT_SCHEMA = "hour_start TIMESTAMP, client STRING, n_queries BIGINT"


def _max_count(logged: DataFrame) -> DataFrame:
    return logged.groupBy("hour_start", "client").agg(F.max("n_queries").alias("n_queries"))


def run_hourly_count_stream(queries: DataFrame, state_dir: str) -> None:
    """Per (event-time hour window, client) counts kept in state; late rows update their own hour.

    Hour windows are aligned to UTC.  No watermark: a late row is never dropped.  The state holds one row per
    hour and client, which stays small however long the log grows.
    """
    counts = (
        queries.groupBy(F.window("asked_at", "1 hour").alias("w"), "client")
        .agg(F.count(F.lit(1)).alias("n_queries"))
        .select(F.col("w.start").alias("hour_start"), "client", "n_queries")
    )
    _run(counts.writeStream.outputMode("update").foreachBatch(_append_to(f"{state_dir}/counts")),
         f"{state_dir}/checkpoint")


def hourly_count_result(spark: SparkSession, state_dir: str) -> DataFrame:
    # counts are cumulative, so the latest update of a key is its largest value
    return _max_count(_appended(spark, f"{state_dir}/counts", COUNT_SCHEMA))


def stream_query_counts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Searches per event-time hour and client from the query log read as a stream."""
    state = new_run_dir(spark, "stream_counts")
    run_hourly_count_stream(tables.stream(spark, folder, tables.SEARCH_QUERIES), state)
    return hourly_count_result(spark, state)


# -- alerts ------------------------------------------------------------------

ALERT_SCHEMA = "query_id BIGINT, update_id BIGINT, post_id BIGINT, meta_title STRING, score DOUBLE"


def saved_searches(index: DataFrame, queries: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """(query_id, qvec, bar): the bar is the score of the search's k-th match, null with fewer matches."""
    last = top_k_matches(index, queries, k).filter(F.col("rank") == k)
    return queries.select("query_id", "qvec").join(
        last.select("query_id", F.round("score", ROUND_DECIMALS).alias("bar")), "query_id", "left")


def run_alert_stream(updates: DataFrame, saved: DataFrame, state_dir: str) -> None:
    """Report every upserted article vector that beats a saved search's bar, as it arrives."""
    append = _append_to(f"{state_dir}/alerts")
    upserts = updates.filter((F.col("op") == up.UPSERT) & is_valid_vector("vec")).select(
        "update_id", "post_id", "meta_title", "vec")
    _run(upserts.writeStream.foreachBatch(lambda df, batch_id: append(better_matches(df, saved), batch_id)),
         f"{state_dir}/checkpoint")


def alert_stream_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per saved search and message, however often the message was delivered."""
    return _appended(spark, f"{state_dir}/alerts", ALERT_SCHEMA).dropDuplicates(["query_id", "update_id"])


def stream_search_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """New and changed articles that answer a logged search better than its five matches in the index."""
    state = new_run_dir(spark, "stream_alerts")
    saved = checkpointed(saved_searches(base_index(spark, folder), valid_queries(spark, folder)))
    run_alert_stream(tables.stream(spark, folder, tables.VECTOR_UPDATES), saved, state)
    return alert_stream_result(spark, state)


__all__ = [
    "stream_ingest_articles",
    "stream_query_counts_by_hour",
    "stream_search_alerts",
    "stream_search_queries",
    "stream_upsert_vectors",
]
