"""Jobs with the neural sentence encoder whose files are stored as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dotsearch.operators.embed import OnnxSentenceEncoder, embed_queries
from dotsearch.operators.search import top_k_matches
from dotsearch.plans.search_jobs import DEFAULT_K, SMOKE_QUERY
from dotsearch.plans.staged_jobs import build_index
from dotsearch.sources import tables
from dotsearch.sources.fs import new_run_dir
from dotsearch.sources.index_store import VectorIndex

#: The smoke query's id among those of the query log, which are not negative.
SMOKE_ID = -1

#: Queries that search the index at once.  The Python workers keep the encoder loaded, so they get smaller blocks.
BLOCK_QUERIES = 10_000


def stored_encoder(spark: SparkSession, folder: str) -> OnnxSentenceEncoder:
    return OnnxSentenceEncoder.from_table(tables.load(spark, folder, tables.ENCODER_FILES))


def _model_index(spark: SparkSession, folder: str, encoder: OnnxSentenceEncoder) -> VectorIndex:
    index = VectorIndex(spark, new_run_dir(spark, "model_index"))
    build_index(tables.load(spark, folder, tables.STAGED_POSTS), index, encoder)
    return index


def embed_articles_model_encoder(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the staged metadata titles' neural vectors: id, values, meta_title."""
    return _model_index(spark, folder, stored_encoder(spark, folder)).read()


def search_model_encoder(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """The k staged articles whose neural vectors match the smoke query and every logged query best.

    Equal texts are encoded and searched once.
    """
    encoder = stored_encoder(spark, folder)
    index = _model_index(spark, folder, encoder)
    log = tables.load(spark, folder, tables.SEARCH_QUERIES).select("query_id", "query_text").filter("query_text IS NOT NULL")
    asked = log.unionByName(spark.range(1).select(F.lit(SMOKE_ID).cast("long").alias("query_id"), F.lit(SMOKE_QUERY).alias("query_text")))
    texts = asked.groupBy("query_text").agg(F.min("query_id").alias("text_id"))
    vectors = embed_queries(texts, encoder, index.current().encoder, out="qvec")
    found = top_k_matches(index.read(), vectors, k, query_id="text_id", carry=("meta_title",),
                          broadcast_limit_bytes=BLOCK_QUERIES * encoder.dim * 4, block_rows=BLOCK_QUERIES)
    return asked.join(texts, "query_text").join(found.withColumnRenamed("query_id", "text_id"), "text_id").select(
        "query_id", "query_text", "rank", "id", "score", "meta_title")
