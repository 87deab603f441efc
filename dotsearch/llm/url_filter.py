"""Allowing or blocking pages by their URL.

Rules of host and path decide first; the longest that fits wins.  URLs without a
rule are judged by gradient-boosted trees on lexical features, which learn from a
bounded sample of the URLs that rules have labelled.  Everything runs as DataFrame
expressions and Spark ML.

Defined results for odd rows: a null URL or one without ``://`` has an empty host
and path, no rule, and the model's verdict; without labelled URLs of both kinds the
model allows all; repeated rows get equal verdicts; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled URLs that training uses at most.
TRAINING_URLS = 20_000
TREES = 10
DEPTH = 3
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "host_labels", "host_length", "suffix_blocked", "suffix_count"]

ALLOW, BLOCK = "allow", "block"
_ASCII_UPPER, _ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _parts(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(coalesce(url, ''), instr(coalesce(url, ''), '://') + 3)")).otherwise("")
    return pages.select("page_id", url.alias("url"), rest.alias("rest")).select(
        "page_id", "url",
        F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), _ASCII_UPPER, _ASCII_LOWER).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))


def _rule(rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null where none fits."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        host, slash, path = rule.partition("/")
        at = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        fits.append((at, rule, verdict))
    return tuple(F.coalesce(*[F.when(f[0], F.lit(f[i])) for f in fits], F.lit(None).cast("string")) for i in (1, 2))


def _features(urls: DataFrame) -> DataFrame:
    size = F.greatest(F.length("url"), F.lit(1))
    letters = F.array_distinct(F.split("url", ""))
    entropy = F.aggregate(letters, F.lit(0.0), lambda s, c: s + F.when(c == "", 0.0).otherwise(
        -((F.length("url") - F.length(F.replace("url", c, F.lit("")))) / size)
        * F.log((F.length("url") - F.length(F.replace("url", c, F.lit("")))) / size)))
    return urls.withColumns({
        "length": F.length("url").cast("double"), "depth": F.size(F.split("path", "/")).cast("double"),
        "digits": F.regexp_count("url", F.lit("[0-9]")) / size, "entropy": entropy,
        "parameters": F.regexp_count("url", F.lit("[?&][^=&#]+=")).cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"), "host_length": F.length("host").cast("double"),
        "suffix": F.element_at(F.split("host", r"\."), -1)})


def _train(labelled: DataFrame) -> tuple[GBTClassificationModel | None, list]:
    """The trees, and (suffix, share blocked, count) of the sample's suffixes."""
    suffixes = labelled.groupBy("suffix").agg(
        ((F.sum("label") + 0.5) / (F.count("*") + 1)).alias("suffix_blocked"),
        F.log1p(F.count("*")).alias("suffix_count")).collect()  # no more than the sample's rows
    if labelled.agg(F.count_distinct("label")).first()[0] < 2:
        return None, suffixes
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_with_suffixes(labelled, suffixes))
    return GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(data.select("features", "label")), suffixes


def _with_suffixes(urls: DataFrame, suffixes: list) -> DataFrame:
    known = urls.sparkSession.createDataFrame(suffixes, "suffix string, suffix_blocked double, suffix_count double")
    return urls.join(F.broadcast(known), "suffix", "left").fillna({"suffix_blocked": 0.0, "suffix_count": 0.0})


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], most: int = TRAINING_URLS) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages``.

    ``rules`` are pairs such as ``("example.com/en/", "block")``: host, slash and
    the start of the path.  A rule fits its host and all hosts below it.
    """
    rule, by_rule = _rule(rules)
    urls = _features(_parts(pages).withColumns({"rule": rule, "by_rule": by_rule}))
    labelled = urls.filter("by_rule IS NOT NULL").withColumn("label", (F.col("by_rule") == BLOCK).cast("double"))
    key = F.xxhash64("url")
    distinct = labelled.agg(F.count_distinct(key)).first()[0]
    share = F.pmod(key, F.lit(1 << 40)) < int(min(1.0, most / max(distinct, 1)) * (1 << 40))
    model, suffixes = _train(labelled.filter(share).dropDuplicates(["url"]).cache() if distinct else labelled)
    judged = _with_suffixes(urls, suffixes)
    if model is None:
        blocked = F.lit(False)
    else:
        judged = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(judged))
        blocked = vector_to_array("probability")[1] > 0.5
    verdict = F.coalesce("by_rule", F.when(blocked, BLOCK).otherwise(ALLOW))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
