"""Jobs over the article download: cleaning, composition, ids and reports.

Every job takes a Spark session and the folder that holds the article-search
tables, and returns a lazy DataFrame.  Jobs that must persist something (the
staged table) write below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dotsearch.functions.text import MISSING_TOKENS, clean_missing, compose, tokens
from dotsearch.functions.vectors import HASH_ENCODER_NAME, hash_embed
from dotsearch.operators.embed import HashingEncoder
from dotsearch.operators import prepare as prep
from dotsearch.operators.records import accepted_records
from dotsearch.sources import staging, tables
from dotsearch.sources.fs import new_run_dir
from dotsearch.sources.index_store import VectorIndex
from dotsearch.sources.tables import PREPARED_SCHEMA_DDL


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, tables.ARTICLES)


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Title and subtitle as plain strings, null filled with the empty string."""
    a = _articles(spark, folder).select("line_no", "title", "subtitle")
    return prep.clean_text(a, ("title", "subtitle"), missing="")


def compose_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text that is embedded: title, one space, subtitle."""
    a = _articles(spark, folder).select("line_no", "title", "subtitle")
    return prep.compose_text(a).select("line_no", "text")


def build_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """The composed text wrapped in a one-entry map under ``title``."""
    a = _articles(spark, folder).select("line_no", "title", "subtitle")
    return prep.build_metadata(prep.compose_text(a)).select("line_no", "metadata")


def assign_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense zero-based text ids in file (line_no) order."""
    a = _articles(spark, folder).select("line_no")
    return prep.assign_row_ids(a, "line_no").select("line_no", "id")


def prepared_articles(spark: SparkSession, folder: str, missing: str = "") -> DataFrame:
    return prep.prepare_articles(_articles(spark, folder), missing=missing)


def _prepare_and_stage(spark: SparkSession, folder: str, missing: str, job: str, fmt: str = "parquet") -> DataFrame:
    prepared = prepared_articles(spark, folder, missing)
    location = new_run_dir(spark, job)
    staging.write_staged(prepared, location, fmt)
    return staging.read_staged(spark, location, PREPARED_SCHEMA_DDL, text_cols=("title", "subtitle", "meta_title"))


def prepare_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared table (missing text becomes empty), written to staging and read back."""
    return _prepare_and_stage(spark, folder, "", "prepare_articles")


def prepare_articles_nan_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared table with missing text written as ``nan``, as older pipelines produced."""
    return _prepare_and_stage(spark, folder, "nan", "prepare_articles_nan")


def write_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the prepared table (Parquet) and return what a reader sees."""
    return _prepare_and_stage(spark, folder, "", "write_staged")


def staging_roundtrip_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the prepared table as CSV and read it back unchanged."""
    return _prepare_and_stage(spark, folder, "", "staging_csv", fmt="csv")


def latest_article_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's last listing (largest line_no) and how often it was listed."""
    a = _articles(spark, folder).select("post_id", "line_no", "title", "subtitle", "publication_id")
    return prep.latest_per_key(a, "post_id", "line_no", count_as="n_listings").select(
        "post_id", "line_no", "title", "subtitle", "publication_id", "n_listings"
    )


def exact_duplicate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Composed texts carried by two or more rows, with their sizes."""
    a = _articles(spark, folder).select("line_no", "post_id", compose("title", "subtitle").alias("text"))
    return (
        a.groupBy("text")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("post_id").alias("n_posts"),
            F.min("line_no").alias("first_line_no"),
        )
        .filter(F.col("n_rows") >= 2)
    )


QUALITY_METRICS = ("null", "missing_token", "blank", "multiline", "edge_space", "long")


def article_quality_report(spark: SparkSession, folder: str, long_chars: int = 1000) -> DataFrame:
    """Counts of problem values per text column: one scan, one partial aggregation."""
    a = _articles(spark, folder).select("title", "subtitle")
    aggs = []
    for c in ("title", "subtitle"):
        v = F.col(c)
        checks = {
            "null": v.isNull(),
            "missing_token": v.isin(*MISSING_TOKENS),
            "blank": (F.length(v) > 0) & v.rlike(r"\A[ \t\r\n]+\z"),
            "multiline": v.rlike(r"[\r\n]"),
            "edge_space": v.startswith(" ") | v.endswith(" "),
            "long": F.char_length(v) > long_chars,
        }
        for m in QUALITY_METRICS:
            aggs.append(F.count_if(F.coalesce(checks[m], F.lit(False))).alias(f"{c}|{m}"))
    wide = a.agg(*aggs)
    stack = ", ".join(
        f"'{c}', '{m}', `{c}|{m}`" for c in ("title", "subtitle") for m in QUALITY_METRICS
    )
    return wide.selectExpr(f"stack({2 * len(QUALITY_METRICS)}, {stack}) as (column_name, metric, n_rows)")


def tokenize_for_hashing(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens the hashing encoder sees for each article row."""
    a = _articles(spark, folder).select("line_no", compose("title", "subtitle").alias("text"))
    return a.select("line_no", tokens("text").alias("tokens")).withColumn(
        "n_tokens", F.size("tokens").cast("int")
    )


def embed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Hashing-encoder vector of every article's composed text."""
    a = _articles(spark, folder).select("line_no", compose("title", "subtitle").alias("text"))
    return a.select("line_no", hash_embed("text").alias("values"))


def post_keyed_records(articles: DataFrame) -> DataFrame:
    """Index records keyed by post: latest listing, missing tokens as empty, hashed."""
    latest = prep.latest_per_key(articles.select("post_id", "line_no", "title", "subtitle"), "post_id", "line_no")
    meta = F.concat(clean_missing("title"), F.lit(" "), clean_missing("subtitle"))
    return latest.select(F.col("post_id").cast("string").alias("id"), meta.alias("meta_title")).select(
        "id", HashingEncoder().recorded("meta_title"), "meta_title"
    )


def post_keyed_index(spark: SparkSession, folder: str) -> VectorIndex:
    """A new index whose current version holds one hashed record per article."""
    index = VectorIndex(spark, new_run_dir(spark, "post_keyed_index"))
    index.write_version(post_keyed_records(_articles(spark, folder)), encoder=HASH_ENCODER_NAME)
    return index


def build_post_keyed_index(spark: SparkSession, folder: str) -> DataFrame:
    """An article-keyed index written as a new version, read back from the store."""
    return post_keyed_index(spark, folder).read()


def stale_index_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Index records whose article is gone from the download."""
    pv = tables.load(spark, folder, tables.POST_VECTORS).select("post_id", "indexed_at")
    ids = _articles(spark, folder).select("post_id")
    return pv.join(ids, "post_id", "left_anti")


def reindex_changed_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Posts to embed again: not indexed, or changed after their record was written."""
    changes = (
        _articles(spark, folder)
        .groupBy("post_id")
        .agg(F.max(F.coalesce("updated_at", "published_at")).alias("last_change"))
    )
    pv = tables.load(spark, folder, tables.POST_VECTORS)
    indexed = accepted_records(pv, keep=("indexed_at",)).select(
        F.col("id").cast("long").alias("post_id"), "indexed_at"
    )
    joined = changes.join(indexed, "post_id", "left")
    reason = F.when(F.col("indexed_at").isNull(), F.lit("missing")).when(
        F.col("last_change") > F.col("indexed_at"), F.lit("stale")
    )
    return joined.select("post_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def post_refresh_state(spark: SparkSession, folder: str) -> DataFrame:
    """(post_id, publication_id, state): 'missing', 'stale' or 'fresh' for every post.

    A post's publication is the one of its latest listing; its last change is
    the latest updated_at (or published_at) over all its listings.
    """
    a = _articles(spark, folder)
    posts = a.groupBy("post_id").agg(
        F.max(F.coalesce("updated_at", "published_at")).alias("last_change"),
        F.max_by("publication_id", "line_no").alias("publication_id"),
    )
    pv = tables.load(spark, folder, tables.POST_VECTORS)
    indexed = accepted_records(pv, keep=("indexed_at",)).select(
        F.col("id").cast("long").alias("post_id"), "indexed_at"
    )
    state = (
        F.when(F.col("indexed_at").isNull(), F.lit("missing"))
        .when(F.col("last_change") > F.col("indexed_at"), F.lit("stale"))
        .otherwise(F.lit("fresh"))
    )
    return posts.join(indexed, "post_id", "left").select("post_id", "publication_id", state.alias("state"))


def index_freshness_by_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Per publication of the posts' latest listings: posts fresh, stale or missing in the index."""
    s = post_refresh_state(spark, folder)
    return s.groupBy("publication_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("state") == "fresh").alias("n_fresh"),
        F.count_if(F.col("state") == "stale").alias("n_stale"),
        F.count_if(F.col("state") == "missing").alias("n_missing"),
    )


def index_coverage_by_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Per publication: listings, distinct posts and posts present in the index."""
    a = _articles(spark, folder).select("publication_id", "post_id")
    pv = tables.load(spark, folder, tables.POST_VECTORS)
    indexed = accepted_records(pv).select(F.col("id").cast("long").alias("post_id")).withColumn(
        "_in", F.lit(1)
    )
    per_post = a.groupBy("publication_id", "post_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_post = per_post.join(indexed, "post_id", "left")
    stats = per_post.groupBy("publication_id").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_posts"),
        F.count("_in").alias("n_indexed"),
    )
    pubs = tables.load(spark, folder, tables.PUBLICATIONS).select("publication_id", "name")
    return stats.join(pubs, "publication_id", "left").select(
        "publication_id", "name", F.col("n_rows").cast("long"), "n_posts", "n_indexed"
    )


__all__ = [
    "article_quality_report",
    "assign_row_ids",
    "build_metadata",
    "build_post_keyed_index",
    "clean_text",
    "compose_text",
    "embed_text",
    "exact_duplicate_articles",
    "index_coverage_by_publication",
    "index_freshness_by_publication",
    "latest_article_per_post",
    "prepare_articles",
    "prepare_articles_nan_compat",
    "reindex_changed_articles",
    "stale_index_entries",
    "staging_roundtrip_csv",
    "tokenize_for_hashing",
    "write_staged",
]
