"""Ranking weights against a plain Newton fit; index refresh on small rows built here."""

import datetime as dt

import numpy as np
import pytest

from dotsearch.operators.embed import HashingEncoder, embed_queries
from dotsearch.plans import ranking, refresh
from dotsearch.sources.articles_csv import count_lines, read_plain_download
from dotsearch.sources.index_store import VectorIndex


def newton(x, y, penalty):
    """Least mean log-loss plus ``penalty`` times the squared weights, intercept last and free."""
    z = np.c_[(x - x.mean(axis=0)) / x.std(axis=0), np.ones(len(x))]
    ridge = np.diag([2 * penalty] * x.shape[1] + [0.0])
    w = np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) / len(z) + ridge, z.T @ (p - y) / len(z) + ridge @ w)
    return w


def test_weights_equal_a_newton_fit(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3)) * [1, 5, 100]
    y = (x @ [1.0, 0.1, -0.002] + rng.normal(size=300) > 0.3).astype(float)
    rows = spark.createDataFrame(np.c_[x, y].tolist(), [*ranking.FEATURES, "label"])
    got = {r.feature: r.weight for r in ranking.fit_weights(rows).collect()}
    assert [got[f] for f in (*ranking.FEATURES, "intercept")] == pytest.approx(newton(x, y, ranking.PENALTY), rel=1e-3, abs=1e-5)
    assert ranking.fit_weights(rows.filter("label = 1")).count() == 0
    assert ranking.fit_weights(rows.limit(0)).count() == 0


def test_refresh_embeds_what_changed_and_drops_what_has_gone(spark, scratch):
    day = lambda n: dt.datetime(2024, 1, n)
    articles = spark.createDataFrame(
        [(1, 10, "old", None, day(1), None), (2, 11, "edited", "NA", day(1), day(9)), (3, 12, "new", "one", day(1), None),
         (4, 10, "old again", None, day(2), None)],
        "line_no long, post_id long, title string, subtitle string, published_at timestamp, updated_at timestamp")
    stored = [0.5] * 384
    before = spark.createDataFrame([("10", stored, None, day(5)), ("11", stored, "before", day(5)), ("13", stored, "gone", day(5))],
                                   "id string, values array<float>, meta_title string, indexed_at timestamp")
    index = VectorIndex(spark, scratch)
    got = {r.id: r for r in refresh.refresh_index(index, before, articles, HashingEncoder()).collect()}
    assert {i: (r.action, r.meta_title) for i, r in got.items()} == {
        "10": ("kept", None), "11": ("replaced", "edited "), "12": ("added", "new one")}
    assert got["10"]["values"] == stored and got["11"]["values"] != stored
    assert [r.id for r in index.quarantine().collect()] == ["13"]


def test_plain_download_is_numbered_over_its_files(spark, scratch):
    for name, body in (("b.csv", 'title,id,subtitle,x\nthird,7,NA,\n'), ("a.csv", 'title,id,subtitle,x\n"first\nline",9,s, 1\nnull,8,t,2\n')):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(body)
    rows = sorted(tuple(r) for r in read_plain_download(spark, scratch).collect())
    assert rows == [("0", "first\nline", "s", " 1"), ("1", None, "t", "2"), ("2", "third", None, None)]
    assert count_lines(spark, scratch).first()["lines"] == 5
    with open(f"{scratch}/c.csv", "w") as f:
        f.write("title,id,subtitle,x\na,1,b,c,too many\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_plain_download(spark, scratch).collect()


def test_queries_need_an_index_that_names_its_encoder(spark):
    queries = spark.createDataFrame([(1, "a")], "query_id long, query_text string")
    with pytest.raises(ValueError, match="records no encoder"):
        embed_queries(queries, HashingEncoder(), None)
