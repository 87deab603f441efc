"""Index drift and ranking comparison against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dotsearch.operators.bootstrap import means_with_intervals
from dotsearch.operators.drift import element_drift
from dotsearch.operators.hybrid import hybrid_matches, hybrid_scores
from dotsearch.plans import index_jobs, ranking, search_jobs
from dotsearch.sources import tables
from spark_fixtures import data_dir


def largest_gap(before, after):
    """Exact largest difference of the two shares at most x."""
    at = np.concatenate([before, after])
    shares = [np.searchsorted(np.sort(side), at, "right") / len(side) for side in (before, after)]
    return np.abs(shares[0] - shares[1]).max()


def vectors(spark, values):
    return spark.createDataFrame([(v,) for v in values.tolist()], "values array<float>")


def test_drift_equals_exact_distances(spark):
    rng = np.random.default_rng(3)
    before = rng.normal(size=(3000, 4)).astype(np.float32)
    after = rng.normal(size=(700, 4)).astype(np.float32) + np.float32([0, 0.5, 0, 0])
    before[:, 2] = before[:, 2] > 0.3  # few different values
    after[:, 2] = after[:, 2] > 0
    after[:, 3] *= 20
    rows = element_drift(vectors(spark, before), vectors(spark, after), dim=4).orderBy("element").collect()
    for r in rows:
        b, a = before[:, r.element], after[:, r.element]
        assert abs(r.distance - largest_gap(b, a)) < 0.005
        assert abs(r.mean_before - b.mean(dtype=float)) < 1e-9 and abs(r.mean_after - a.mean(dtype=float)) < 1e-9
    same = element_drift(vectors(spark, before), vectors(spark, before[::-1]), dim=4).collect()
    assert all(r.distance <= 0.003 for r in same)
    empty = element_drift(vectors(spark, before), vectors(spark, before[:0]), dim=4).collect()
    assert len(empty) == 4 and all(r.distance is None and r.mean_after is None and r.mean_before is not None for r in empty)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_drift_of_the_change_feed(spark, sf):
    before, after = (np.stack(f(spark, data_dir(sf)).toPandas()["values"]) for f in (index_jobs.base_index, index_jobs.changed_index))
    rows = index_jobs.index_drift(spark, data_dir(sf)).collect()
    assert sorted(r.element for r in rows) == list(range(384))
    assert all(abs(r.distance - largest_gap(before[:, r.element], after[:, r.element])) < 0.01 for r in rows)


@pytest.mark.parametrize("n", [1, 8, 400])
def test_intervals_equal_drawing_with_replacement(spark, n):
    rng = np.random.default_rng(n)
    x = rng.beta(2, 1, size=n)
    rows = spark.createDataFrame([(i, float(v)) for i, v in enumerate(x)], "id long, x double")
    got = means_with_intervals(rows.repartition(7), "id", ("x",)).first()
    assert got == means_with_intervals(rows.coalesce(1), "id", ("x",)).first()
    low, high = np.quantile(x[rng.integers(0, n, size=(50_000, n))].mean(axis=1), [0.025, 0.975])
    assert got.n == n and abs(got["mean"] - x.mean()) < 1e-9
    assert max(abs(got.low - low), abs(got.high - high)) <= 0.2 * (high - low) + 1e-9
    assert means_with_intervals(rows.limit(0), "id", ("x",)).count() == 0


def test_pair_scores_equal_those_of_the_search(spark):
    folder = data_dir("sf0.001")
    index, queries = index_jobs.base_index(spark, folder), search_jobs.valid_queries(spark, folder)
    found = hybrid_matches(index, queries).select("query_id", "id", "score")
    scored = hybrid_scores(index, queries, found.select("query_id", "id"), block_queries=10)
    assert scored.count() == found.count() > 0
    assert found.join(scored, ["query_id", "id"]).filter(F.abs(F.col("score") - F.col("hybrid")) < 1e-9).count() == found.count()


def test_comparison_equals_a_plain_one(spark):
    folder = data_dir("sf0.01")
    index = index_jobs.base_index(spark, folder).toPandas().set_index("id")["values"]
    queries = search_jobs.valid_queries(spark, folder).toPandas().set_index("query_id")["qvec"]
    grades = tables.load(spark, folder, "relevance_judgments").dropna(subset=["grade"]).toPandas()
    qualities = []
    for query, judged in grades.groupby("query_id"):
        gains = [(str(p), g) for p, g in judged.groupby("post_id")["grade"].mean().items() if str(p) in index.index]
        if query in queries.index and any(g > 0 for _, g in gains):
            asked = np.array(queries[query], float)
            order = sorted(gains, key=lambda pg: (-round(float(np.array(index[pg[0]], float) @ asked), 6), pg[0]))
            discount = 1 / np.log2(np.arange(len(gains)) + 2)
            qualities.append([g for _, g in order] @ discount / (sorted((g for _, g in gains), reverse=True) @ discount))
    rows = {r.measure: r for r in ranking.compare_rankings(spark, folder).collect()}
    assert set(rows) == {"vector", "hybrid", "difference"}
    assert all(r.n_queries == len(qualities) and r.low <= r["mean"] <= r.high for r in rows.values())
    assert abs(rows["vector"]["mean"] - np.mean(qualities)) < 1e-9
    assert abs(rows["difference"]["mean"] - rows["hybrid"]["mean"] + rows["vector"]["mean"]) < 1e-9
