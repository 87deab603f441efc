"""A calibrated quality score from document statistics.

Random Fourier features approximate a Gaussian kernel over a document's statistics
(lengths, shares of character classes, repetition).  Each partition sums its part
of the normal equations, the sums are added up in Spark, and one small ridge system
is solved.  Isotonic regression on documents held back from the fit turns the ridge
output into probabilities.

Learning uses at most ``TRAINING_DOCUMENTS`` labelled documents; every document is
scored on its whole text.

Defined results for odd rows: null and empty texts have the statistics of an empty
text and are scored like any other; labels that are null are not learned from;
without labels of both kinds every score is the share of label 1, or 0.5; repeated
rows get equal scores, and a repeated doc_id counts once in learning; extra columns are
ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotsearch.session import ship_package
from dotsearch.sources.fs import checkpointed

TRAINING_DOCUMENTS = 20_000
FEATURES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1.0

_CLASSES = [(65, 91), (97, 123), (48, 58), (128, 256), (33, 34), (44, 45), (46, 47), (124, 125)]
_SYMBOLS = np.frombuffer(b"#*$%&<>@^~_=+\\/{}[]", np.uint8)


def statistics(text: str | None) -> list[float]:
    """The statistics that a document is judged by."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(len(data), 1)
    share = counts / size
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    distinct = len(set(words))
    top = Counter(words).most_common(1)[0][1] if words else 0
    present = share[share > 0]
    pairs = len(set(zip(words, words[1:])))
    return [np.log1p(len(data)), np.log1p(len(words)), len(data) / (len(words) + 1),
            *(10 * np.sqrt(share[a:b].sum()) for a, b in _CLASSES), 10 * np.sqrt(share[_SYMBOLS].sum()),
            float(-(present * np.log(present)).sum()), np.log1p(len(words)) - np.log1p(distinct), top / (len(words) + 1),
            pairs / max(len(words) - 1, 1), len(set(lines)) / max(len(lines), 1), np.log1p(len(words) / (len(lines) + 1))]


class QualityModel:
    """Random features, ridge weights and the calibration's steps."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.directions = rng.normal(0, 1 / KERNEL_WIDTH, (len(mean), FEATURES))
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.steps = (np.array([0.0]), np.array([0.5]))

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.cos((stats - self.mean) / self.scale @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.c_[z, np.ones(len(z))]

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.features(stats) @ self.weights, *self.steps), 0, 1)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing fit of ``y`` over ``x``: mean place and value of each level."""
    order = np.argsort(x, kind="stable")
    levels: list[list[float]] = []  # sum of x, sum of y, count
    for a, b in zip(x[order], y[order]):
        levels.append([a, b, 1])
        while len(levels) > 1 and levels[-2][1] * levels[-1][2] >= levels[-1][1] * levels[-2][2]:
            last = levels.pop()
            levels[-1] = [p + q for p, q in zip(levels[-1], last)]
    level = np.array(levels)
    return level[:, 0] / level[:, 2], level[:, 1] / level[:, 2]


def _normal_equations(sample: DataFrame, model: QualityModel) -> np.ndarray:
    """Sum over ``sample`` of the outer products of (features, label), added up by row in Spark."""
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = np.c_[model.features(np.stack(batch["stats"])), batch["label"]]
                total += z.T @ z
        yield pd.DataFrame({"line": np.arange(len(total)), "sums": list(total)})

    def add(line: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": line["line"].iloc[:1], "sums": [np.sum(np.stack(line["sums"]), axis=0)]})

    schema = "line int, sums array<double>"
    lines = sample.repartition(8).mapInPandas(part, schema).groupBy("line").applyInPandas(add, schema).toPandas()
    return np.stack(lines.sort_values("line")["sums"])


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """A model fitted on at most ``most`` rows of ``labels`` (doc_id, quality 0 or 1)."""
    ship_package(docs.sparkSession)
    usable = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("label"))
    rows = usable.count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(min(1.0, most / max(rows, 1)) * (1 << 40))
    chosen = usable.filter(share).limit(most)  # limit() only trims the hash sample's excess

    @F.pandas_udf("array<double>")
    def stats(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    # the labels number at most ``most``, so they go to the documents
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.max("text").alias("text"), F.first("label").alias("label"))
    sample = checkpointed(joined.select(
        stats("text").alias("stats"), F.col("label").cast("double").alias("label"),
        (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).alias("calibrate")))
    seen = sample.toPandas()
    if seen.empty or seen["label"].nunique() < 2:
        model = QualityModel(np.zeros(len(statistics(""))), np.ones(len(statistics(""))))
        model.steps = (np.array([0.0]), np.array([seen["label"].mean() if len(seen) else 0.5]))
        return model
    values = np.stack(seen["stats"])
    model = QualityModel(values.mean(axis=0), values.std(axis=0) + 1e-6)
    sums = _normal_equations(sample.filter("NOT calibrate"), model)
    model.weights = np.linalg.solve(sums[:-1, :-1] + RIDGE * np.eye(FEATURES + 1), sums[:-1, -1])
    held = seen["calibrate"].to_numpy()
    held = held if held.any() else ~held
    model.steps = isotonic(model.features(values[held]) @ model.weights, seen["label"].to_numpy()[held])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs``; a higher score makes label 1 likelier."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(shared.value.scores(np.array([statistics(t) for t in texts])))

    return docs.select("doc_id", score("text").alias("score"))
