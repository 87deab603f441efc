"""Search jobs: the query log against the stored index, the smoke query against
the prepared corpus, quality measures and similarity among indexed articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dotsearch.functions.text import preview, tokens
from dotsearch.functions.vectors import HASH_ENCODER_NAME, dot, hash_embed, is_valid_vector
from dotsearch.operators import similarity as sim
from dotsearch.operators.embed import HashingEncoder, embed_queries as embed_query_table
from dotsearch.operators.hybrid import hybrid_matches
from dotsearch.operators.ivf import ivf_pairs_above
from dotsearch.operators.passages import best_documents, passage_vectors
from dotsearch.operators.search import top_k_matches
from dotsearch.plans.articles import post_keyed_index, prepared_articles
from dotsearch.plans.index_jobs import base_index, changed_index
from dotsearch.sources import tables
from dotsearch.sources.fs import new_run_dir
from dotsearch.sources.index_store import VectorIndex

SMOKE_QUERY = "what is ethics in AI"
DEFAULT_K = 5


def valid_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Logged queries whose stored vector is a valid 384-element finite vector."""
    q = tables.load(spark, folder, tables.SEARCH_QUERIES)
    return q.filter(is_valid_vector("qvec"))


def search_top_k(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """The k best index records for every logged query, with their metadata title."""
    return top_k_matches(base_index(spark, folder), valid_queries(spark, folder), k, carry=("meta_title",))


def hybrid_search_top5(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """The k best index records for every logged query by vector and words together."""
    return hybrid_matches(base_index(spark, folder), valid_queries(spark, folder), k)


def replay_queries_after_update(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Per logged query, how its k best matches differ before and after the change feed."""
    queries = valid_queries(spark, folder)

    def answers(index: DataFrame, side: str) -> DataFrame:
        best = F.col("rank") == 1
        return top_k_matches(index, queries, k).groupBy("query_id").agg(
            F.collect_set("id").alias(f"ids_{side}"), F.max(F.when(best, F.col("id"))).alias(f"top_id_{side}"),
            F.max(F.when(best, F.col("score"))).alias(f"top_score_{side}"))

    both = queries.select("query_id").join(answers(base_index(spark, folder), "before"), "query_id", "left").join(
        answers(changed_index(spark, folder), "after"), "query_id", "left")
    common = F.coalesce(F.size(F.array_intersect("ids_before", "ids_after")), F.lit(0))
    return both.select("query_id", F.greatest(common, F.lit(0)).alias("n_common"), "top_id_before", "top_id_after",
                       "top_score_before", "top_score_after")


def batch_search_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged query with its own requested number of matches (default 5)."""
    q = valid_queries(spark, folder).withColumn("_k", F.coalesce(F.col("top_k"), F.lit(DEFAULT_K)))
    return top_k_matches(base_index(spark, folder), q, "_k", carry=("meta_title",))


def format_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Top-5 matches presented with a 50-character title preview."""
    m = search_top_k(spark, folder)
    return m.select("query_id", "rank", "id", "score", preview("meta_title").alias("preview"))


def score_dot_product(spark: SparkSession, folder: str) -> DataFrame:
    """Dot product of each judged (query, article) pair; null when either side is missing."""
    pairs = tables.load(spark, folder, tables.RELEVANCE_JUDGMENTS).select("query_id", "post_id").distinct()
    q = valid_queries(spark, folder).select("query_id", "qvec")
    idx = base_index(spark, folder).select(F.col("id").cast("long").alias("post_id"), "values")
    return (
        pairs.join(q, "query_id", "left")
        .join(idx, "post_id", "left")
        .select("query_id", "post_id", dot("qvec", "values").alias("score"))
    )


def consolidated_grades(judgments: DataFrame) -> DataFrame:
    return judgments.groupBy("query_id", "post_id").agg(
        F.count(F.lit(1)).alias("n_judgments"),
        F.count("grade").alias("n_graded"),
        F.avg("grade").alias("mean_grade"),
        F.min("grade").alias("min_grade"),
        F.max("grade").alias("max_grade"),
    )


def consolidate_judgments(spark: SparkSession, folder: str) -> DataFrame:
    """One summary per judged pair, flagging judges who disagree."""
    g = consolidated_grades(tables.load(spark, folder, tables.RELEVANCE_JUDGMENTS))
    return g.withColumn("disagree", F.col("min_grade") != F.col("max_grade"))


def search_quality_at_k(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Precision and recall at k of the search against pairs graded relevant (mean >= 2)."""
    g = consolidated_grades(tables.load(spark, folder, tables.RELEVANCE_JUDGMENTS))
    relevant = g.filter(F.col("mean_grade") >= 2).select("query_id", F.col("post_id").cast("string").alias("id"))
    n_rel = relevant.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_relevant"))
    got = search_top_k(spark, folder, k).select("query_id", "id")
    hits = got.join(relevant, ["query_id", "id"]).groupBy("query_id").agg(F.count(F.lit(1)).alias("hits"))
    asked = valid_queries(spark, folder).select("query_id")
    return (
        n_rel.join(asked, "query_id", "left_semi")
        .join(hits, "query_id", "left")
        .select(
            "query_id",
            "n_relevant",
            F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        )
        .withColumn("precision_at_5", F.col("hits") / F.lit(float(k)))
        .withColumn("recall_at_5", F.col("hits") / F.col("n_relevant"))
    )


def filtered_search_by_publication(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Search only among indexed articles of the publication with the most listings."""
    a = tables.load(spark, folder, tables.ARTICLES).select("publication_id", "post_id")
    top_pub = (
        a.filter(F.col("publication_id").isNotNull())
        .groupBy("publication_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("publication_id").asc())
        .limit(1)
        .select("publication_id")
    )
    posts = a.join(top_pub, "publication_id", "left_semi").select(F.col("post_id").cast("string").alias("id"))
    candidates = base_index(spark, folder).join(posts, "id", "left_semi")
    return top_k_matches(candidates, valid_queries(spark, folder), k).select("query_id", "rank", "id", "score")


def corpus_index(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared article corpus embedded with the hashing encoder, keyed by position id."""
    p = prepared_articles(spark, folder)
    return p.select("id", HashingEncoder().recorded("meta_title"), "meta_title")


def smoke_search(index: DataFrame, text: str = SMOKE_QUERY, k: int = DEFAULT_K) -> DataFrame:
    """The top k of one query text: rank, id, score and title preview."""
    spark = index.sparkSession
    q = spark.range(1).select(F.lit(0).alias("query_id"), hash_embed(F.lit(text)).alias("qvec"))
    m = top_k_matches(index, q, k, carry=("meta_title",))
    return m.select("rank", "id", "score", preview("meta_title").alias("preview"))


def search_flagship(spark: SparkSession, folder: str) -> DataFrame:
    """'what is ethics in AI' against the prepared corpus: top 5 with previews."""
    return smoke_search(corpus_index(spark, folder))


def embed_queries(spark: SparkSession, folder: str, index: VectorIndex | None = None) -> DataFrame:
    """Hashing-encoder vectors of every logged query text, for searching ``index``.

    Fails when the manifest of the index names another encoder.  Without an index
    the article-keyed one is built first.
    """
    stored = (index or post_keyed_index(spark, folder)).current()
    q = tables.load(spark, folder, tables.SEARCH_QUERIES).select("query_id", "query_text")
    return embed_query_table(q, HashingEncoder(), stored.encoder if stored else None).select("query_id", "values")


def batch_search_text_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Query texts embedded and searched against the hashed prepared corpus."""
    q = tables.load(spark, folder, tables.SEARCH_QUERIES).select("query_id", "query_text", "top_k")
    qv = embed_query_table(q, HashingEncoder(), HASH_ENCODER_NAME, out="qvec").withColumn(
        "_k", F.coalesce(F.col("top_k"), F.lit(DEFAULT_K))
    )
    # the vectors are stored, since a large log is searched in several scans of them
    path = new_run_dir(spark, "corpus_index")
    corpus_index(spark, folder).select("id", "values").write.parquet(path)
    return top_k_matches(spark.read.parquet(path), qv, "_k").select("query_id", "rank", "id", "score")


def write_passage_index(docs: DataFrame, index: VectorIndex) -> None:
    """Store every passage of (doc_id, text) under the id ``doc_id:passage``, with the encoder's name."""
    passages = passage_vectors(docs).select(
        F.concat_ws(":", "doc_id", "passage").alias("id"), "values", F.lit(None).alias("meta_title"))
    # a document that is listed twice has its passages twice, which changes no answer
    index.write_version(passages, encoder=HASH_ENCODER_NAME, check_unique_ids=False)


def search_passages(index: DataFrame, queries: DataFrame, encoder: str, k: int = DEFAULT_K) -> DataFrame:
    """The k best documents of a passage index made by ``encoder``, for (query_id, query_text)."""
    asked = embed_query_table(queries.filter(F.size(tokens("query_text")) > 0), HashingEncoder(), encoder, out="qvec")
    place = F.split("id", ":")
    return best_documents(index.select(place[0].cast("long").alias("doc_id"), place[1].cast("int").alias("passage"), "values"),
                          asked, k)


def search_long_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged query text's five best documents, each found by its best passage."""
    index = VectorIndex(spark, new_run_dir(spark, "passage_index"))
    write_passage_index(tables.load(spark, folder, tables.DOCUMENTS).filter("doc_id IS NOT NULL"), index)
    queries = tables.load(spark, folder, tables.SEARCH_QUERIES).select("query_id", "query_text")
    return search_passages(index.read(), queries, index.current().encoder)


def similar_posts_top5(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """For every indexed article the five most similar other indexed articles."""
    r = sim.top_k_similar(base_index(spark, folder), k)
    return r.select(F.col("id").alias("post_id"), "rank", F.col("similar_id").alias("similar_post_id"), "score")


NEAR_DUPLICATE_THRESHOLD = 0.98


def near_duplicate_pairs(spark: SparkSession, folder: str, threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Pairs of indexed articles whose vectors are nearly identical."""
    recs = base_index(spark, folder).select(F.col("id").cast("long").alias("id"), "values")
    pairs = ivf_pairs_above(recs, threshold)
    return pairs.select(F.col("id_a").alias("post_id_a"), F.col("id_b").alias("post_id_b"), "score")


def near_duplicate_clusters(spark: SparkSession, folder: str, threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Connected components of near-duplicate links, one row per linked article."""
    pairs = near_duplicate_pairs(spark, folder, threshold).select(
        F.col("post_id_a").alias("src"), F.col("post_id_b").alias("dst")
    )
    comp = sim.connected_components(pairs)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("post_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
