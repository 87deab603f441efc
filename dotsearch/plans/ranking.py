"""How results should be ranked: weights of vector score, popularity and age, and whether words help.

The weights come from human relevance grades by a logistic regression; a ranker
multiplies them with the standardised features of a match.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dotsearch.functions.vectors import dot
from dotsearch.operators.bootstrap import means_with_intervals
from dotsearch.operators.hybrid import hybrid_scores
from dotsearch.operators.prepare import latest_per_key
from dotsearch.operators.search import ROUND_DECIMALS
from dotsearch.plans.index_jobs import base_index
from dotsearch.plans.search_jobs import consolidated_grades, valid_queries
from dotsearch.sources import tables
from dotsearch.sources.fs import checkpointed

FEATURES = ("vector_score", "log_claps", "age_days")
WEIGHTS_SCHEMA_DDL = "feature STRING, weight DOUBLE"
#: Factor of the sum of squared weights in what the fit minimises.
PENALTY = 0.005
RELEVANT_GRADE = 2
_DAY_US = 86_400_000_000


def graded_examples(spark: SparkSession, folder: str) -> DataFrame:
    """One row per graded pair of query and indexed article: its features and a 0/1 ``label``."""
    grades = consolidated_grades(tables.load(spark, folder, tables.RELEVANCE_JUDGMENTS)).filter("n_graded > 0")
    queries = valid_queries(spark, folder).select("query_id", "qvec", "asked_at")
    records = base_index(spark, folder).select(F.col("id").cast("long").alias("post_id"), "values")
    articles = tables.load(spark, folder, tables.ARTICLES).select("post_id", "line_no", "claps", "published_at")
    pairs = grades.join(queries, "query_id").join(records, "post_id").join(
        latest_per_key(articles, "post_id", "line_no"), "post_id")
    return pairs.select(
        dot("qvec", "values").alias("vector_score"),
        F.log1p(F.greatest(F.coalesce("claps", F.lit(0)), F.lit(0))).alias("log_claps"),
        ((F.unix_micros("asked_at") - F.unix_micros("published_at")) / _DAY_US).alias("age_days"),
        (F.col("mean_grade") >= RELEVANT_GRADE).cast("double").alias("label")).dropna()


def fit_weights(examples: DataFrame, features: tuple[str, ...] = FEATURES, penalty: float = PENALTY) -> DataFrame:
    """(feature, weight) of the logistic model over standardised features, with a row ``intercept``.

    Examples of one label only, or none, give no rows.
    """
    spark = examples.sparkSession
    stats = examples.agg(F.count_distinct("label").alias("labels"), *[
        f(c).alias(f"{name}_{c}") for c in features for name, f in (("mean", F.mean), ("deviation", F.stddev_pop))]).first()
    if stats["labels"] < 2:
        return spark.createDataFrame([], WEIGHTS_SCHEMA_DDL)
    standard = examples.select("label", *[
        ((F.col(c) - stats[f"mean_{c}"]) / stats[f"deviation_{c}"] if stats[f"deviation_{c}"] else F.lit(0.0)).alias(c)
        for c in features])
    data = VectorAssembler(inputCols=list(features), outputCol="features").transform(standard).select("label", "features")
    # Spark's penalty is half of regParam times the squared weights
    model = LogisticRegression(regParam=2 * penalty, standardization=False, tol=1e-10, maxIter=500).fit(data)
    weights = [*zip(features, map(float, model.coefficients)), ("intercept", float(model.intercept))]
    return spark.createDataFrame(weights, WEIGHTS_SCHEMA_DDL)


def learn_ranking_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of vector score, claps and age learned from the relevance judgments."""
    return fit_weights(checkpointed(graded_examples(spark, folder)))


def ranking_quality(graded: DataFrame, scores: tuple[str, ...]) -> DataFrame:
    """Per query_id and score column, how well the score orders the graded records, from 0 to 1.

    ``graded``: query_id, id, gain and the scores.  The quality is the discounted gain of the
    order by that score, rounded to 6 decimals with ties by id, over that of the best order.
    Queries without a gain above 0 give no row.
    """
    query = Window.partitionBy("query_id")

    def discounted(*order) -> Column:
        return F.col("gain") / F.log2(F.row_number().over(query.orderBy(*order)) + 1)

    parts = graded.select("query_id", discounted(F.desc("gain")).alias("best"), *[
        discounted(F.desc(F.round(s, ROUND_DECIMALS)), "id").alias(s) for s in scores])
    return parts.groupBy("query_id").agg(F.sum("best").alias("best"), *[F.sum(s).alias(s) for s in scores]).filter(
        "best > 0").select("query_id", *[(F.col(s) / F.col("best")).alias(s) for s in scores])


def compare_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of vector and hybrid search by human grades, and their difference, each with a 95 % interval."""
    grades = consolidated_grades(tables.load(spark, folder, tables.RELEVANCE_JUDGMENTS)).filter("n_graded > 0").select(
        "query_id", F.col("post_id").cast("string").alias("id"), F.col("mean_grade").alias("gain"))
    scored = hybrid_scores(base_index(spark, folder), valid_queries(spark, folder), grades)
    quality = checkpointed(ranking_quality(grades.join(scored, ["query_id", "id"]), ("vector", "hybrid")))
    measures = quality.withColumn("difference", F.col("hybrid") - F.col("vector"))
    return means_with_intervals(measures, "query_id", ("vector", "hybrid", "difference")).withColumnRenamed("n", "n_queries")
