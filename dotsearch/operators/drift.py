"""How far the vectors of two index versions differ as a whole, element by element."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotsearch.functions.vectors import INDEX_DIM

#: Equal steps between the quantiles that describe one element's values.
STEPS = 500
#: Spark's quantile sketches miss a rank by at most one part in this many.
ACCURACY = 2_000


def _element_values(index: DataFrame, side: str) -> DataFrame:
    shares = [step / STEPS for step in range(STEPS + 1)]
    return index.select(F.posexplode("values").alias("element", "value")).groupBy("element").agg(
        F.avg(F.col("value").cast("double")).alias(f"mean_{side}"),
        F.percentile_approx("value", shares, ACCURACY).alias(f"quantiles_{side}"))


def _largest_gap(before: np.ndarray, after: np.ndarray) -> float:
    """Largest difference of two distributions given by their quantiles."""
    at = np.concatenate([before, after])
    reached = [np.maximum(np.searchsorted(side, at, "right") - 1, 0) / STEPS for side in (before, after)]
    return float(np.abs(reached[0] - reached[1]).max())


def element_drift(before: DataFrame, after: DataFrame, dim: int = INDEX_DIM) -> DataFrame:
    """(element, mean_before, mean_after, distance) for each of the ``dim`` vector elements.

    ``distance`` is the largest difference between the shares of records whose element is at
    most x, over all x, within 0.003.  It comes from mergeable quantile sketches, so each index
    is read once and only a few hundred numbers per element are kept.  An empty index has a null
    mean, and then the distance is null.
    """
    @F.pandas_udf("double")
    def distance(before: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([None if b is None or a is None else _largest_gap(b, a) for b, a in zip(before, after)], dtype="float64")

    elements = before.sparkSession.range(dim).select(F.col("id").cast("int").alias("element"))
    both = elements.join(_element_values(before, "before"), "element", "left").join(
        _element_values(after, "after"), "element", "left")
    return both.select("element", "mean_before", "mean_after",
                       distance("quantiles_before", "quantiles_after").alias("distance"))
