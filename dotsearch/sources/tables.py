"""Reading the article-search tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dotsearch.session import ship_package

ARTICLES = "articles"
PUBLICATIONS = "publications"
POST_VECTORS = "post_vectors"
VECTOR_UPDATES = "vector_updates"
SEARCH_QUERIES = "search_queries"
RELEVANCE_JUDGMENTS = "relevance_judgments"
STAGED_POSTS = "staged_posts"
ENCODER_FILES = "encoder_files"
DOCUMENTS = "documents"

ARTICLE_SCHEMA_DDL = (
    "line_no BIGINT, post_id BIGINT, url STRING, title STRING, subtitle STRING, "
    "image STRING, claps BIGINT, responses INT, reading_time INT, publication_id BIGINT, "
    "published_at TIMESTAMP, updated_at TIMESTAMP"
)

PREPARED_SCHEMA_DDL = (
    "id STRING, line_no BIGINT, post_id BIGINT, title STRING, subtitle STRING, meta_title STRING"
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, read lazily (filters and projections push into the scan).

    Also makes sure the session's Python workers can import this package, as
    several jobs run numpy code inside tasks.
    """
    ship_package(spark)
    return spark.read.parquet(table_path(folder, name))


def stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a file stream.

    The stream watches the table's file, or its folder of part files, and files
    named like the table, so new files dropped there arrive as new micro-batches.
    """
    ship_package(spark)
    pattern = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(pattern).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)
