"""Means with error bars, by resampling."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESAMPLES = 2_000
_HASHES = 2**32


def _times_drawn(key: str, resample: str) -> Column:
    """How often a resample draws a row: Poisson with mean 1, fixed by the row's key and the resample."""
    at_most = accumulate(math.exp(-1) / math.factorial(times) for times in range(12))
    draw = F.pmod(F.xxhash64(key, resample), F.lit(_HASHES))
    return sum(((draw >= int(share * _HASHES)).cast("int") for share in at_most), F.lit(0))


def means_with_intervals(rows: DataFrame, key: str, measures: tuple[str, ...], resamples: int = RESAMPLES) -> DataFrame:
    """(measure, n, mean, low, high): each measure's mean and the 95 % interval of its resampled means.

    ``key`` is unique and the measures are never null.  Drawing each row a Poisson number of
    times stands for drawing as many rows with replacement, and needs no row's place, so all
    resamples come from one aggregation.  All measures share the draws.  Sums are exact
    decimals, so any partitioning gives the same result.  No rows give no result.
    """
    # resample 0 holds every row once and gives the mean itself
    drawn = rows.withColumn("_resample", F.explode(F.sequence(F.lit(0), F.lit(resamples)))).withColumn(
        "_times", F.when(F.col("_resample") == 0, 1).otherwise(_times_drawn(key, "_resample"))).filter("_times > 0")
    means = drawn.groupBy("_resample").agg(F.sum("_times").alias("_n"), *[
        (F.sum(F.col(m).cast("decimal(24,15)") * F.col("_times")).cast("double") / F.sum("_times")).alias(m) for m in measures])
    whole = F.col("_resample") == 0
    results = [F.struct(
        F.lit(m).alias("measure"), F.max(F.when(whole, F.col("_n"))).alias("n"), F.max(F.when(whole, F.col(m))).alias("mean"),
        F.percentile(F.when(~whole, F.col(m)), F.lit(0.025)).alias("low"),
        F.percentile(F.when(~whole, F.col(m)), F.lit(0.975)).alias("high")) for m in measures]
    return means.agg(F.array(*results).alias("r")).select(F.inline("r")).filter("n IS NOT NULL")
