"""Column expressions for article and query text.

All functions return ``pyspark.sql.Column`` objects built from Spark's own
expressions, so they stay inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text values a dataframe CSV reader treats as missing by default (the
# pandas NA tokens).  Matched exactly: case-sensitive and without trimming.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Maximal runs of Unicode letters and digits: the word tokens of the hashing
# encoder and of text shingling.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Unicode White_Space (includes U+00A0 and the other space separators).
WHITE_SPACE_RUN = r"\p{IsWhite_Space}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark re-evaluates an outer expression each time a lambda body refers to
    it; binding it through a one-element array keeps it computed once per row.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def is_missing_token(c: Column | str) -> Column:
    """True when the value equals one of MISSING_TOKENS exactly."""
    return _col(c).isin(*MISSING_TOKENS)


def null_missing_tokens(c: Column | str) -> Column:
    """Read-side null handling: a missing token becomes null, the rest is kept."""
    c = _col(c)
    return F.when(~is_missing_token(c), c)


def fill_missing(c: Column | str, missing: str = "") -> Column:
    """Cast to string and replace null with ``missing``; nothing else changes."""
    return F.coalesce(_col(c).cast("string"), F.lit(missing))


def clean_missing(c: Column | str, missing: str = "") -> Column:
    """Null or a missing token becomes ``missing``; other text is kept byte for byte."""
    c = _col(c).cast("string")
    return F.when(c.isNull() | is_missing_token(c), F.lit(missing)).otherwise(c)


def compose(title: Column | str, subtitle: Column | str, sep: str = " ") -> Column:
    """title, separator, subtitle with null counting as empty; the separator always stays."""
    return F.concat(fill_missing(title), F.lit(sep), fill_missing(subtitle))


def tokens(text: Column | str) -> Column:
    """array<string> of lower-cased letter/digit runs, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(fill_missing(text)), F.lit(TOKEN_PATTERN), 0)


def normalize_query(text: Column | str) -> Column:
    """Lower-case, trim Unicode white space, and collapse inner runs to one space.

    Null stays null; a text made only of white space gives the empty string.
    """
    collapsed = F.regexp_replace(F.lower(_col(text)), WHITE_SPACE_RUN, " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def preview(text: Column | str, width: int = 50, suffix: str = "...") -> Column:
    """First ``width`` code points followed by ``suffix``, always appended."""
    return F.concat(F.coalesce(F.substring(_col(text), 1, width), F.lit("")), F.lit(suffix))


def shingles(toks: Column | str, size: int = 3) -> Column:
    """Runs of ``size`` consecutive tokens joined by one space.

    A text with fewer than ``size`` tokens (but at least one) gives one shingle of
    all its tokens; no tokens gives an empty array.
    """
    def build(t: Column) -> Column:
        n = F.size(t)
        runs = F.transform(
            F.sequence(F.lit(0), F.greatest(n - size, F.lit(0))),
            lambda i: F.array_join(F.slice(t, i + 1, size), " "),
        )
        return (
            F.when(n >= size, runs)
            .when(n > 0, F.array(F.array_join(t, " ")))
            .otherwise(F.array().cast("array<string>"))
        )

    return let(_col(toks), build)
