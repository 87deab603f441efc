"""Similarly spelt words without comparing every two.

Words within two edits of each other become equal once at most two letters are left out of
each.  So a word is listed under itself and under what is left of it after up to two
deletions, words meet where these are equal, and the edit distance confirms.

Long words have too many such rests.  They are cut into three pieces instead: two edits leave
one piece intact and move it by two places at most, so the words meet on that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words from this length on may differ in two letters, shorter ones in one.
TWO_EDITS_FROM = 6
#: Words above this length meet on intact pieces.
WHOLE_WORD = 20
PIECES = 3
MOVED = 2


def _shorter(word: Column) -> Column:
    """Every rest of a word with one letter left out."""
    every = F.transform(F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1))),
                        lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.when(F.length(word) > 0, every).otherwise(F.array().cast("array<string>"))


def _rests(word: Column, two_from: int) -> Column:
    """The word and its rests: after one deletion, and after two from length ``two_from`` on."""
    once = _shorter(word)
    twice = F.when(F.length(word) >= two_from, F.flatten(F.transform(once, _shorter))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(word), once, twice))


def _piece(word: Column, length: Column, number: Column, moved: Column) -> Column:
    """Piece ``number`` as a word of ``length`` letters has it, read ``moved`` places off, with length and number."""
    start = F.floor(length * number / PIECES).cast("int")
    end = F.floor(length * (number + 1) / PIECES).cast("int")
    return F.struct(length.alias("length"), number.alias("number"),
                    F.substring(word, start + moved + 1, end - start).alias("piece"))


def close_words(searched: DataFrame, words: DataFrame) -> DataFrame:
    """(word, variant, distance): different words of ``words`` within one edit of a word of ``searched``,
    or within two if that has ``TWO_EDITS_FROM`` letters or more.

    Both tables have one column of distinct words.  An edit inserts, deletes or replaces a code point.
    """
    left, right = searched.toDF("word"), words.toDF("variant")
    short = left.filter(F.length("word") <= WHOLE_WORD + MOVED).select(
        "word", F.explode(_rests(F.col("word"), TWO_EDITS_FROM)).alias("rest")).join(
        right.filter(F.length("variant") <= WHOLE_WORD).select(
            "variant", F.explode(_rests(F.col("variant"), TWO_EDITS_FROM - MOVED)).alias("rest")), "rest")

    number = F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))).alias("number")
    cut = right.filter(F.length("variant") > WHOLE_WORD).select("variant", number).select(
        "variant", _piece(F.col("variant"), F.length("variant"), F.col("number"), F.lit(0)).alias("key"))
    off = F.explode(F.sequence(F.lit(-MOVED), F.lit(MOVED)))
    near = left.filter(F.length("word") > WHOLE_WORD - MOVED).select("word", number).select(
        "*", off.alias("moved")).select("*", off.alias("longer")).filter(
        # a piece cannot begin before the word
        F.floor((F.length("word") + F.col("longer")) * F.col("number") / PIECES) + F.col("moved") >= 0).select(
        "word", _piece(F.col("word"), F.length("word") + F.col("longer"), F.col("number"), F.col("moved")).alias("key"))
    long = near.join(cut, "key")

    met = short.select("word", "variant").unionByName(long.select("word", "variant")).filter("word <> variant").distinct()
    allowed = F.when(F.length("word") >= TWO_EDITS_FROM, 2).otherwise(1)
    return met.withColumn("distance", F.levenshtein("word", "variant", MOVED)).filter(
        (F.col("distance") > 0) & (F.col("distance") <= allowed))
