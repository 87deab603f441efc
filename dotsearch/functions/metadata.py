"""Decoding of staged metadata cells written as Python dict literals.

Staged files written by older preparation runs hold the metadata dict as its
Python text form, for example ``{'title': 'a\\xa0b'}``.  Such cells are parsed,
never evaluated: only a dict display whose keys and values are plain string
literals is accepted.  Spark's JSON reader cannot decode Python escapes such as
``\\xa0`` or ``\\U0001f600``, so this is the one step that runs as an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUS_OK = "ok"
STATUS_NULL = "null"
STATUS_INVALID = "invalid"

DECODED_TYPE = T.StructType(
    [
        T.StructField("status", T.StringType(), False),
        T.StructField("title", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)


def _storable(text: str) -> bool:
    try:
        text.encode("utf-8")
    except UnicodeEncodeError:
        return False
    return True


def parse_literal_dict(cell: str | None, key: str = "title") -> tuple[str, str | None, str | None]:
    """(status, value of ``key``, error) for one cell; nothing is evaluated."""
    if cell is None:
        return STATUS_NULL, None, "null cell"
    try:
        node = ast.parse(cell.lstrip(" \t"), mode="eval").body
    except (SyntaxError, ValueError, MemoryError, RecursionError) as exc:
        return STATUS_INVALID, None, f"not a literal: {type(exc).__name__}"
    if not isinstance(node, ast.Dict):
        return STATUS_INVALID, None, "not a dict literal"
    decoded: dict[str, str] = {}
    for k, v in zip(node.keys, node.values):
        if not (isinstance(k, ast.Constant) and isinstance(k.value, str)):
            return STATUS_INVALID, None, "non-string key"
        if not (isinstance(v, ast.Constant) and isinstance(v.value, str)):
            return STATUS_INVALID, None, "non-string value"
        if not _storable(k.value + v.value):
            return STATUS_INVALID, None, "text with half a surrogate pair"
        decoded[k.value] = v.value
    if key not in decoded:
        return STATUS_INVALID, None, f"no {key} key"
    return STATUS_OK, decoded[key], None


def _decoder(key: str):
    @F.pandas_udf(DECODED_TYPE)
    def decode(cells: pd.Series) -> pd.DataFrame:
        parsed = [parse_literal_dict(None if pd.isna(c) else c, key) for c in cells]
        return pd.DataFrame(parsed, columns=["status", "title", "error"])

    return decode


def decode_literal_title(cell: Column | str, key: str = "title") -> Column:
    """struct<status, title, error> decoded from a Python-literal metadata cell."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return _decoder(key)(c)


def decode_json_title(cell: Column | str, key: str = "title") -> Column:
    """struct<status, title, error> for metadata cells written as JSON objects.

    Runs in the JVM with ``from_json``; a cell that is not an object of strings
    or lacks ``key`` is invalid.
    """
    c = F.col(cell) if isinstance(cell, str) else cell
    parsed = F.from_json(c, "map<string,string>")
    value = F.element_at(parsed, F.lit(key))
    status = (
        F.when(c.isNull(), F.lit(STATUS_NULL))
        .when(parsed.isNull() | ~F.map_contains_key(parsed, F.lit(key)), F.lit(STATUS_INVALID))
        .otherwise(F.lit(STATUS_OK))
    )
    error = (
        F.when(c.isNull(), F.lit("null cell"))
        .when(parsed.isNull(), F.lit("not a JSON object of strings"))
        .when(~F.map_contains_key(parsed, F.lit(key)), F.lit(f"no {key} key"))
    )
    return F.struct(
        status.alias("status"),
        F.when(status == F.lit(STATUS_OK), value).alias("title"),
        error.alias("error"),
    )


def decode_title(cell: Column | str, dialect: str = "python", key: str = "title") -> Column:
    """Decode a metadata cell written as a Python dict literal or as JSON."""
    if dialect == "python":
        return decode_literal_title(cell, key)
    if dialect == "json":
        return decode_json_title(cell, key)
    raise ValueError(f"unknown metadata dialect {dialect!r}")
