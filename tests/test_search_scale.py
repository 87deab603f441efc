"""Searches whose queries or records come in many batches: same answers, bounded work."""

import numpy as np
import pyarrow as pa
import pytest

from dotsearch.operators import alerts
from dotsearch.operators.diverse import RELEVANCE, diverse_matches


def _vectors(rng, n, dim):
    x = np.round(rng.normal(size=(n, dim)), 2).astype(np.float32)
    x[n // 2:n // 2 + 40] = x[0]  # a group of copies
    return x


@pytest.fixture()
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    yield spark
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_diverse_matches_of_many_batches(small_batches):
    rng = np.random.default_rng(8)
    x, q = _vectors(rng, 4000, 12), _vectors(rng, 30, 12)
    index = small_batches.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(x)], "id string, values array<float>").coalesce(2)
    queries = small_batches.createDataFrame([(i, v.tolist()) for i, v in enumerate(q)], "query_id long, qvec array<float>")
    names, x, q = np.array([str(i) for i in range(len(x))]), x.astype(np.float64), q.astype(np.float64)
    want = set()
    for j, one in enumerate(q):
        chosen = []
        for rank in range(1, 5):
            value = x @ one if not chosen else RELEVANCE * (x @ one) - (1 - RELEVANCE) * (x @ x[chosen].T).max(axis=1)
            value[chosen] = -np.inf
            chosen.append(np.lexsort((names, -np.round(value, 6)))[0])
            want.add((j, rank, names[chosen[-1]]))
    assert {(r.query_id, r.rank, r.id) for r in diverse_matches(index, queries, 4, 12).collect()} == want


def test_alerts_leave_a_task_in_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr(alerts, "BATCH_MATCHES", 100)
    score = {}

    class Messages:
        sparkSession = spark

        def select(self, *_):
            return self

        def mapInArrow(self, function, schema):
            score["of"] = function

    saved = pa.table({"query_id": np.arange(30), "qvec": pa.array([[1.0, 0.0]] * 30, pa.list_(pa.float32())), "bar": np.full(30, -np.inf)})
    alerts._block_matches(Messages(), saved, 2, "")
    batch = pa.RecordBatch.from_pydict({"update_id": np.arange(20), "post_id": np.arange(20), "meta_title": ["t"] * 20,
                                        "vec": pa.array([[0.5, 0.0]] * 20, pa.list_(pa.float32()))})
    sizes = [len(b) for b in score["of"](iter([batch]))]
    assert sum(sizes) == 600 and max(sizes) <= 100
