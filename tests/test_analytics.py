"""Jobs without an SQL statement of their result, checked against brute-force computations."""

import math

import numpy as np
import pandas as pd
import pytest
import regex

from spark_fixtures import data_dir
from dotsearch.operators import ivf
from dotsearch.operators.similarity import pairs_above
from dotsearch.plans.index_jobs import base_index
from pyspark.sql import functions as F
from dotsearch.plans import query_log, search_jobs

SF = "sf0.01"


def _accepted(folder):
    pv = pd.read_parquet(f"{folder}/post_vectors.parquet")
    ok = []
    for _, r in pv.iterrows():
        v = r["vec"]
        if r["model"] != "minilm-l6-v2-384" or v is None or len(v) != 384:
            continue
        a = np.array([np.nan if x is None else x for x in v], dtype=np.float64)
        if np.isfinite(a).all():
            ok.append((int(r["post_id"]), a))
    return ok


def _valid_queries(folder):
    q = pd.read_parquet(f"{folder}/search_queries.parquet")
    out = []
    for _, r in q.iterrows():
        v = r["qvec"]
        if v is None or len(v) != 384:
            continue
        a = np.array([np.nan if x is None else x for x in v], dtype=np.float64)
        if np.isfinite(a).all():
            out.append((int(r["query_id"]), a))
    return out


def _recall(approx: pd.DataFrame, exact: pd.DataFrame, key: str, other: str) -> float:
    want = exact.groupby(key)[other].apply(set)
    have = approx.groupby(key)[other].apply(set)
    scores = [len(want[q] & have.get(q, set())) / len(want[q]) for q in want.index]
    return float(np.mean(scores)) if scores else 1.0


def _norm(t):
    return regex.sub(r"^\s+|\s+$", "", regex.sub(r"\s+", " ", t.lower()))


@pytest.mark.parametrize("sf", [SF, "odd", "sf0.1"])
def test_approx_distinct_texts_close_to_exact(spark, sf):
    folder = data_dir(sf)
    q = pd.read_parquet(f"{folder}/search_queries.parquet")
    q = q[q["query_text"].notna()].copy()
    q["n"] = q["query_text"].map(_norm)
    q = q[q["n"] != ""]
    exact = q.groupby("client")["n"].nunique()
    got = query_log.approx_distinct_query_texts(spark, folder).toPandas().set_index("client")["approx_texts"]
    assert set(got.index) == set(exact.index)
    for c, e in exact.items():
        if e < 100:
            assert got[c] == e
        else:
            assert abs(got[c] - e) <= 0.05 * e


def _shingle_sets(folder):
    a = pd.read_parquet(f"{folder}/articles.parquet").sort_values("line_no")
    latest = a.groupby("post_id").tail(1)
    sets = {}
    for r in latest.itertuples():
        text = (r.title or "") + " " + (r.subtitle or "")
        toks = regex.findall(r"[\p{L}\p{N}]+", text.lower())
        if not toks:
            continue
        sh = {" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)} if len(toks) >= 3 else {" ".join(toks)}
        sets[int(r.post_id)] = sh
    return sets


def test_near_duplicate_pairs_match_all_pairs_scoring(spark):
    folder = data_dir("sf0.1")
    records = base_index(spark, folder).select(F.col("id").cast("long").alias("id"), "values")
    every = {(r.id_a, r.id_b): r.score for r in pairs_above(records, search_jobs.NEAR_DUPLICATE_THRESHOLD).collect()}
    listed = {(r.post_id_a, r.post_id_b): r.score for r in search_jobs.near_duplicate_pairs(spark, folder).collect()}
    assert listed.keys() == every.keys()
    np.testing.assert_allclose([listed[p] for p in every], list(every.values()), atol=1e-9)


def test_close_pairs_of_vectors_of_any_length_are_found_in_few_lists(spark):
    rng = np.random.default_rng(8)
    topics = rng.normal(size=(12, 16))
    x = np.repeat(topics, 40, axis=0) + 0.3 * rng.normal(size=(480, 16))
    x *= (rng.uniform(0.5, 1.3, size=480) / np.linalg.norm(x, axis=1))[:, None]
    x[:3] = 0
    x = x.astype(np.float32)
    records = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, values array<float>")
    scores = x.astype(float) @ x.T.astype(float)
    for threshold in (0.9, 1.2):
        want = {(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(scores >= threshold, 1)))}
        assert {(r.id_a, r.id_b) for r in ivf.ivf_pairs_above(records, threshold, n_lists=12).collect()} == want and want
    index = records.select(F.col("id").cast("string").alias("id"), "values")
    _, centroids, _, longest = ivf.build_lists(index, 12)
    assert ivf._near_lists(x.astype(float), centroids[:-1], longest[:-1], 1.2).mean() < 0.4
