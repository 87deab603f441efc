"""Reading the article download (a headed CSV file or folder of files).

The download is scanned directly where it lies (any path Spark can read); no
single-machine copy is made.  Quoted fields keep commas, doubled quotes and
line breaks; the missing tokens of ``MISSING_TOKENS`` read as null in every
text column; a record with more fields than the header fails the read instead
of being truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dotsearch.functions.text import null_missing_tokens
from dotsearch.sources.fs import checkpointed
from dotsearch.sources.staging import CSV_READ_OPTIONS
from dotsearch.sources.tables import ARTICLE_SCHEMA_DDL

REQUIRED_TEXT_COLUMNS = ("title", "subtitle")


def read_articles(spark: SparkSession, uri: str, schema: str | T.StructType = ARTICLE_SCHEMA_DDL,
                  mode: str = "FAILFAST") -> DataFrame:
    """The download as a typed table.

    ``enforceSchema=false`` makes Spark check the header against the schema, so
    a file without the title or subtitle column fails.  ``FAILFAST`` rejects
    records with extra fields.  A header-only file gives an empty table.
    """
    st = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    missing = [c for c in REQUIRED_TEXT_COLUMNS if c not in st.fieldNames()]
    if missing:
        raise ValueError(f"article schema lacks required columns {missing}")
    df = (
        spark.read.schema(st)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", mode)
        .option("encoding", "UTF-8")
        .csv(uri)
    )
    strings = [f.name for f in st.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: null_missing_tokens(F.col(c)) for c in strings})


def count_lines(spark: SparkSession, uri: str) -> DataFrame:
    """One row: the physical line count of the download, header included.

    LF, CR LF and a lone CR each end a line, as Hadoop's line reader splits
    them; the files are read in parallel splits.  The part files of a folder each
    repeat the header, which counts once.
    """
    files = spark.read.text(uri).select("_metadata.file_path").groupBy("file_path").agg(F.count("*").alias("n"))
    return files.agg(F.coalesce(F.sum("n") - F.count("*") + 1, F.lit(0)).cast("long").alias("lines"))


def read_plain_download(spark: SparkSession, uri: str) -> DataFrame:
    """A download of which only the title and subtitle columns are known, every field as text.

    ``id`` is the record's zero-based position: files by name, then records as
    they stand.  It replaces a column of that name; other columns pass through
    with missing tokens as null.  Positions are pinned by a checkpoint, since the
    scan may deal files to tasks differently when it is repeated.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(uri)
    lacking = [c for c in REQUIRED_TEXT_COLUMNS if c not in raw.columns]
    if lacking:
        raise ValueError(f"the download lacks required columns {lacking}")
    # that was one file's header; reading fails when another file's differs
    raw = spark.read.options(**CSV_READ_OPTIONS).option("enforceSchema", "false").schema(raw.schema).csv(uri)
    names = [c for c in raw.columns if c != "id"]
    # a quoted record may span lines, so a file is read by one task and keeps its order there
    placed = checkpointed(raw.select(
        *[null_missing_tokens(F.col(f"`{c}`")).alias(c) for c in names],
        F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_at")))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_file").agg(F.count("*").alias("_n"), F.min("_at").alias("_first")).select(
        "_file", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    numbered = placed.join(starts, "_file").withColumn("id", (F.col("_at") + F.col("_shift")).cast("string"))
    return numbered.select("id", *[F.col(f"`{c}`") for c in names])
