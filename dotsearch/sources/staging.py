"""The staging location between preparation and the index build.

A staging location holds numbered writes; each write goes to a new folder and
is committed by a marker file written after the data.  Readers take the newest
committed write, so writing the staged table replaces it for every reader in
one step, and an interrupted write is never seen.

Parquet is the default format.  CSV is offered for tools that need text files;
it is written so that every string survives a round trip: quotes doubled,
fields with commas, quotes, CR or LF quoted, and no whitespace trimming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dotsearch.sources import fs

COMMIT_MARKER = "_COMMITTED"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_staged(df: DataFrame, location: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the new staged table of ``location``; returns its folder."""
    spark = df.sparkSession
    target = fs.new_folder(location)
    if fmt == "parquet":
        df.write.mode("errorifexists").parquet(target)
    elif fmt == "csv":
        # nested values (the metadata map) are written as JSON text
        nested = (T.MapType, T.ArrayType, T.StructType)
        as_text = df.withColumns({f.name: F.to_json(f.name) for f in df.schema.fields
                                  if isinstance(f.dataType, nested)})
        as_text.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(target)
    else:
        raise ValueError(f"unknown staging format {fmt!r}")
    fs.write_text(spark, f"{target}/{COMMIT_MARKER}", fmt)
    return target


def current_staged(spark: SparkSession, location: str) -> str:
    """Folder of the newest committed staged write of ``location``."""
    names = fs.list_names(spark, location)
    done = [n for n in names if fs.exists(spark, f"{location.rstrip('/')}/{n}/{COMMIT_MARKER}")]
    if not done:
        raise FileNotFoundError(f"no committed staged table under {location}")
    return f"{location.rstrip('/')}/{done[-1]}"


def purge_staged(spark: SparkSession, location: str) -> list[str]:
    """Delete this program's earlier and unfinished writes of ``location``; the current one stays."""
    current = current_staged(spark, location)
    earlier = [f"{location.rstrip('/')}/{n}" for n in fs.list_names(spark, location)]
    return [path for path in earlier if path != current and fs.remove_own(spark, path)]


def read_staged(spark: SparkSession, location: str, schema: str,
                text_cols: tuple[str, ...] = ("title", "subtitle"), fmt: str | None = None) -> DataFrame:
    """The current staged table with ``schema``; ids stay text.

    A text column read back as null becomes the empty string (CSV cannot tell
    an empty field from a missing one).  Missing tokens are not applied here.
    """
    folder = current_staged(spark, location)
    fmt = fmt or fs.read_text(spark, f"{folder}/{COMMIT_MARKER}").strip()
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(folder)
    else:
        st = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        nested = (T.MapType, T.ArrayType, T.StructType)
        text_schema = T.StructType([
            T.StructField(f.name, T.StringType(), True) if isinstance(f.dataType, nested) else f
            for f in st.fields
        ])
        raw = spark.read.schema(text_schema).options(**CSV_READ_OPTIONS).csv(folder)
        df = raw.withColumns({f.name: F.from_json(f.name, f.dataType) for f in st.fields
                              if isinstance(f.dataType, nested)})
    return refill_text(df, text_cols)


def refill_text(df: DataFrame, text_cols: tuple[str, ...] = ("title", "subtitle")) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in text_cols if c in df.columns})
