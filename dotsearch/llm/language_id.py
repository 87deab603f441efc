"""Language identification with a small convolutional network on bytes.

A text is cut into windows of ``WINDOW`` bytes, all of it.  Filters two, three and
four bytes wide slide over a window, each keeps its highest response, and a softmax
over these gives the languages' probabilities; a document's are the mean over its
windows.  The network is trained in numpy and sent to the tasks (about 100 KB).

It learns from a bounded sample of distinct labelled texts.  Every language has the
same quota and gives all its texts if they are fewer, so a rare language is learned in
a table of any size.  A text's training windows come from random places all over it.

Defined results for odd rows: a null text, or one without a letter, is ``und`` with
score 0; repeated rows get equal results; labels that are null are not learned
from; a table without labels makes every document ``und``; extra columns are
ignored by ``identify_languages`` and kept by ``keep_identified``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dotsearch.session import ship_package

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Distinct labelled texts that training uses at most.
TRAINING_DOCUMENTS = 3000
#: Windows that it takes of each.
TRAINING_WINDOWS = 4
STEPS = 400
BATCH = 64
UNDETERMINED = "und"
#: Documents under this probability are rejected by ``keep_identified``.
LEAST_SCORE = 0.5


def windows(text: str) -> np.ndarray:
    """The text's bytes in rows of ``WINDOW``, the last one filled up with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return np.resize(np.r_[data, np.zeros(-len(data) % WINDOW, np.uint8)], (-(-len(data) // WINDOW), WINDOW))


class ByteNetwork:
    """Multi-width byte filters, max pooling and a softmax."""

    def __init__(self, labels: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def _respond(self, x: np.ndarray, kernel: np.ndarray) -> np.ndarray:
        n = WINDOW - len(kernel) + 1
        total = kernel[0][x[:, :n]]
        for k in range(1, len(kernel)):
            total += kernel[k][x[:, k:k + n]]
        return total

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        out = []
        for at in range(0, len(x), 32):
            part = x[at:at + 32]
            pooled = np.concatenate([self._respond(part, f).max(axis=1) for f in self.filters], axis=1)
            out.append(_softmax(np.maximum(pooled, 0) @ self.out + self.bias))
        return np.concatenate(out)

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = STEPS, seed: int = 1, rate: float = 0.01) -> None:
        """Adam on the cross-entropy of single windows."""
        rng = np.random.default_rng(seed)
        weights = [*self.filters, self.out, self.bias]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        each = np.arange(BATCH)
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(x), BATCH)
            bx, by = x[pick], y[pick]
            responses = [self._respond(bx, f) for f in self.filters]
            places = [r.argmax(axis=1) for r in responses]
            pooled = np.concatenate([r.max(axis=1) for r in responses], axis=1)
            active = np.maximum(pooled, 0)
            error = _softmax(active @ self.out + self.bias)
            error[each, by] -= 1
            error /= BATCH
            back = (error @ self.out.T) * (pooled > 0)
            gradients = []
            for i, (kernel, place) in enumerate(zip(self.filters, places)):
                own, g = back[:, i * FILTERS:(i + 1) * FILTERS], np.zeros_like(kernel)
                for k in range(len(kernel)):
                    np.add.at(g[k], (bx[each[:, None], place + k], np.arange(FILTERS)[None, :]), own)
                gradients.append(g)
            gradients += [active.T @ error, error.sum(axis=0)]
            for w, g, (m, v) in zip(weights, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _quota(counts: list[int], most: int) -> int:
    """Texts that a language gives at most, so that all together give ``most``; rare languages give all they have."""
    left = most
    for i, n in enumerate(sorted(counts)):
        share = left // (len(counts) - i)
        if n > share:
            return max(1, share)
        left -= n
    return max(counts)


def _drawn_windows(text: Column, key: Column, most: int) -> Column:
    """Up to ``most`` of the text's windows, one from a random place in each of as many equal stretches."""
    n = F.ceil(F.octet_length(text) / WINDOW)
    k = F.least(n, F.lit(most))

    def window(i: Column) -> Column:
        begin, end = F.floor(i * n / k), F.floor((i + 1) * n / k)
        place = begin + F.pmod(F.xxhash64(key, i), end - begin)
        return F.substring(text.cast("binary"), (place * WINDOW + 1).cast("int"), F.lit(WINDOW))

    return F.transform(F.sequence(F.lit(0).cast("long"), k - 1), window)


def training_sample(labelled: DataFrame, most: int = TRAINING_DOCUMENTS,
                    windows_each: int = TRAINING_WINDOWS) -> list[tuple[str, list[bytes]]]:
    """(lang, windows) of at most ``most`` distinct texts, but one of every language at least."""
    usable = labelled.filter("text IS NOT NULL AND lang IS NOT NULL AND text <> ''").select(
        "lang", "text", F.xxhash64("text").alias("key"))
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count_distinct("key").alias("n")).collect()}
    if not counts:
        return []
    quota = _quota(list(counts.values()), most)
    # the texts with a language's smallest hashes; the draw is wide enough to hold the quota and is trimmed below
    wide = quota + 8 * quota ** 0.5 + 20
    limits = labelled.sparkSession.createDataFrame(
        [(lang, int(min(1.0, wide / n) * (1 << 40))) for lang, n in counts.items()], "lang string, below long")
    place = F.pmod("key", F.lit(1 << 40))
    drawn = usable.join(F.broadcast(limits), "lang").filter(place < F.col("below")).select(
        "lang", "key", place.alias("place"), _drawn_windows(F.col("text"), F.col("key"), windows_each).alias("windows"))
    rows = drawn.groupBy("lang", "place", "key").agg(F.first("windows").alias("windows")).collect()
    taken: Counter[str] = Counter()
    sample = []
    for lang, _, _, found in sorted(rows, key=lambda r: r[:3]):
        taken[lang] += 1
        if taken[lang] <= quota:
            sample.append((lang, [bytes(w) for w in found]))
    return sample


def train_network(labelled: DataFrame, most: int = TRAINING_DOCUMENTS,
                  windows_each: int = TRAINING_WINDOWS) -> ByteNetwork | None:
    """A network trained on a sample of the rows of (text, lang); None if none has both."""
    sample = training_sample(labelled, most, windows_each)
    if not sample:
        return None
    labels = sorted({lang for lang, _ in sample})
    number = {lang: i for i, lang in enumerate(labels)}
    x = np.frombuffer(b"".join(w.ljust(WINDOW, b"\0") for _, found in sample for w in found), np.uint8)
    network = ByteNetwork(labels)
    network.train(x.reshape(-1, WINDOW), np.array([number[lang] for lang, found in sample for _ in found]))
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        net = shared.value
        for texts in batches:
            found = []
            for text in texts:
                if net is None or not text or not any(map(str.isalpha, text)):
                    found.append((UNDETERMINED, 0.0))
                    continue
                mean = net.probabilities(windows(text)).mean(axis=0)
                found.append((net.labels[int(mean.argmax())], min(1.0, float(mean.max()))))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return docs.select("doc_id", identify("text").alias("found")).select("doc_id", "found.*")


def keep_identified(docs: DataFrame, network: ByteNetwork | None, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without those in no language the network knows with ``least_score``."""
    unclear = identify_languages(docs, network).filter(
        (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < least_score)).select("doc_id").distinct()
    return docs.join(unclear, "doc_id", "left_anti").select(*docs.columns)
