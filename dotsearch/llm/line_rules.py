"""Quality rules: per-document counts and line frequency across a host's documents.

A document fails the base rules when it has too few words or repeats itself.
Beyond that, lines that more than a fixed number of one host's documents share
(menus, notices, licence lines) are site furniture, however many documents the host
has: they are removed everywhere but in the document with the smallest id, and a
document of which little is left is rejected.  Documents with equal text count once, so copying a good document does
not make its lines furniture.

Everything is DataFrame expressions.  Line counts are aggregated before the
shuffle, so a line found in a third of all documents is a third of the
scan, never one task's input.

Defined results for odd rows: a null text counts as empty and fails the base
rules; a null host is a host of its own; repeated rows get equal verdicts; extra
columns are ignored by ``judge_documents`` and kept by ``filter_documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW = 5

#: A line is furniture when more than this many distinct texts of its host hold it.
MAX_LINE_TEXTS = 10
#: A document needs this share of its characters outside furniture.
MIN_SHARE_LEFT = 0.5
#: It also needs this many words.
MIN_WORDS = 10
#: Percentage of words that may lie in repeated five-word windows.
MAX_REPEAT_PERCENT = 20


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computing the value once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, WHITE_SPACE))


def _covered(starts: Column) -> Column:
    """Words covered by windows at the given ascending start positions."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last")),
        lambda s, x: F.struct((s["total"] + F.least(F.lit(WINDOW), x - s["last"])).alias("total"), x.alias("last")),
        lambda s: s["total"],
    )


def _repeated_words(words: Column) -> Column:
    """Number of words lying in a window of five words that the text holds at least twice."""
    # a window's hash joins the hashes of 2 + 2 + 1 words: cheaper than hashing five at every place
    def after(a: Column, n: int) -> Column:
        return F.slice(a, F.lit(n + 1), F.size(a))

    def both(a: Column, b: Column) -> Column:
        return F.xxhash64(a, b)

    def windows(h: Column) -> Column:
        five = _let(F.zip_with(h, after(h, 1), both), lambda two: F.zip_with(
            F.zip_with(two, after(two, 2), both), after(h, WINDOW - 1), both))
        return F.slice(five, F.lit(1), F.greatest(F.size(h) - WINDOW + 1, F.lit(0)))

    def repeated_starts(ordered: Column) -> Column:
        def start(e: Column, j: Column) -> Column:
            twin = (F.get(ordered, j - 1)["h"] == e["h"]) | (F.get(ordered, j + 1)["h"] == e["h"])
            return F.when(twin, e["i"])
        return F.sort_array(F.filter(F.transform(ordered, start), lambda i: i.isNotNull()))

    def count(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(
            _let(ordered, lambda o: _covered(repeated_starts(o))))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(windows(h), count))


def _keyed(docs: DataFrame) -> DataFrame:
    """Id, host and text with hashes of the host, of the text, and of id and text together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.xxhash64("source").alias("host_key"), text.alias("text"),
                       F.xxhash64(text).alias("text_key"), F.xxhash64("doc_id", text).alias("row_key"))


def base_counts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its id, row key and the counts that the base rules use."""
    parts = _keyed(docs).select(
        "doc_id", "row_key", "text", _words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counted = parts.select(
        "doc_id", "row_key",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.octet_length("text") - F.octet_length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its place, its characters in words, and its normalised hash within the host."""
    line = _keyed(docs).select("doc_id", "host_key", "text_key", "row_key",
                               F.posexplode(F.split(F.lower("text"), "\n")).alias("place", "line"))
    return line.select("doc_id", "host_key", "text_key", "row_key", "place",
                       F.length(F.translate("line", SPACES, "")).alias("line_chars"),
                       F.xxhash64("host_key", F.btrim("line", F.lit(SPACES))).alias("line_key")).filter("line_chars > 0")


def shared_lines(docs: DataFrame, max_line_texts: int = MAX_LINE_TEXTS) -> DataFrame:
    """Lines above the limit: (line_key, first_doc), where the line stays in ``first_doc``."""
    counts = _lines(docs).groupBy("line_key").agg(
        F.count_distinct("text_key").alias("texts"), F.min("doc_id").alias("first_doc"))
    return counts.filter(F.col("texts") > max_line_texts).select("line_key", "first_doc")


def removed_lines(docs: DataFrame, **limits) -> DataFrame:
    """Per document that loses lines: (row_key, places, lost_chars)."""
    lost = _lines(docs).join(shared_lines(docs, **limits), "line_key").filter(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
    gathered = lost.groupBy("row_key").agg(F.collect_set(F.struct("place", "line_chars")).alias("lost"))
    return gathered.select("row_key", F.col("lost.place").alias("places"),
                           F.aggregate("lost", F.lit(0).cast("long"), lambda n, x: n + x["line_chars"]).alias("lost_chars"))


def judge_documents(docs: DataFrame, **limits) -> DataFrame:
    """The counts of every row with ``lost_chars``, ``base_failed`` and the verdict ``kept``."""
    return _verdicts(base_counts(docs), removed_lines(docs, **limits)).drop("row_key", "places")


def _verdicts(counts: DataFrame, removed: DataFrame) -> DataFrame:
    depleted = F.col("word_chars") - F.col("lost_chars") < MIN_SHARE_LEFT * F.col("word_chars")
    return (counts.join(removed, "row_key", "left").withColumn("lost_chars", F.coalesce("lost_chars", F.lit(0)))
            .withColumn("kept", ~F.col("base_failed") & ~depleted))


def filter_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents that pass, in the columns of ``docs``, without their furniture lines.

    ``n_chars``, where the table has it, follows the text.
    """
    verdicts = _verdicts(base_counts(docs), removed_lines(docs, **limits)).filter("kept")
    keep = verdicts.groupBy(F.col("row_key").alias("_kept_key")).agg(F.first("places").alias("_lost_places"))
    rows = docs.withColumn("_row_key", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    joined = rows.join(keep, F.col("_row_key") == F.col("_kept_key"))
    rest = _let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_lost_places"), lambda i: F.get(lines, i)), "\n"))
    cut = F.col("_lost_places").isNotNull()
    changes = {"text": F.when(cut, rest).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changes["n_chars"] = F.when(cut, F.length(rest)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return joined.withColumns(changes).select(*docs.columns)
