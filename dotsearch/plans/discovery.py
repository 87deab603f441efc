"""Jobs that help people browse the index: diverse answers, topics, companions, compact storage."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dotsearch.functions.text import tokens
from dotsearch.operators.compress import read_compressed, write_compressed
from dotsearch.operators.diverse import diverse_matches
from dotsearch.plans.analytics import kmeans_post_clusters
from dotsearch.plans.index_jobs import base_index
from dotsearch.plans.search_jobs import DEFAULT_K, search_top_k, valid_queries
from dotsearch.sources.fs import checkpointed, new_run_dir


def compress_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every index record's compressed vector, with the values read back from it."""
    path = new_run_dir(spark, "compressed_index")
    write_compressed(base_index(spark, folder), path)
    return read_compressed(spark, path)


def diverse_search_top5(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """k matches per logged query that do not repeat each other."""
    return diverse_matches(base_index(spark, folder), valid_queries(spark, folder), k)


def articles_answered_together(spark: SparkSession, folder: str, least: int = 2) -> DataFrame:
    """Sets of articles that at least ``least`` queries' answers hold together.

    An answer has five articles and so 26 sets of two or more; these are listed and counted.
    """
    places = [list(c) for size in range(2, DEFAULT_K + 1) for c in combinations(range(DEFAULT_K), size)]
    answers = search_top_k(spark, folder).groupBy("query_id").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    sets = F.array(*[F.array(*[F.get("ids", F.lit(i)) for i in places_of]) for places_of in places])
    whole = F.filter(sets, lambda s: F.forall(s, lambda i: i.isNotNull()))
    return answers.select(F.explode(whole).alias("ids")).groupBy("ids").agg(F.count("*").alias("n_queries")).filter(
        F.col("n_queries") >= least)


def cluster_words(records: DataFrame, n: int = 5) -> DataFrame:
    """(cluster, words): the words that set each cluster of ``records`` (cluster, words) apart.

    A word's weight is the log-likelihood ratio of its records inside and outside the cluster.
    """
    sizes = records.groupBy("cluster").agg(F.count("*").alias("inside"))
    total = F.sum("inside").over(Window.partitionBy())  # one row per cluster
    sizes = sizes.withColumn("total", total)
    held = records.select("cluster", F.explode(F.array_distinct("words")).alias("word")).groupBy("cluster", "word").agg(
        F.count("*").alias("a"))
    cells = held.join(held.groupBy("word").agg(F.sum("a").alias("holding")), "word").join(F.broadcast(sizes), "cluster")
    a, holding, inside, n_all = (F.col(c).cast("double") for c in ("a", "holding", "inside", "total"))

    def part(observed, row, column):
        return F.when(observed > 0, observed * F.ln(observed * n_all / (row * column))).otherwise(0.0)

    weight = 2 * (part(a, inside, holding) + part(inside - a, inside, n_all - holding)
                  + part(holding - a, n_all - inside, holding)
                  + part(n_all - inside - holding + a, n_all - inside, n_all - holding))
    apart = cells.filter(a * (n_all - inside) > (holding - a) * inside).withColumn("weight", F.round(weight, 6))
    order = Window.partitionBy("cluster").orderBy(F.desc("weight"), "word")
    best = apart.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= n)
    return best.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("words"))


def topic_cluster_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every indexed article's topic cluster and the words that set the cluster apart."""
    clusters = checkpointed(kmeans_post_clusters(spark, folder).select("post_id", "cluster"))
    titles = base_index(spark, folder).select(F.col("id").cast("long").alias("post_id"), tokens("meta_title").alias("words"))
    labels = cluster_words(clusters.join(titles, "post_id"))
    return clusters.join(F.broadcast(labels), "cluster", "left").select(
        "post_id", "cluster", F.coalesce("words", F.array().cast("array<string>")).alias("words"))
