"""Passage search against plain scoring of every passage."""

import re

import numpy as np
import pytest

from dotsearch.operators.embed import py_hash_vector
from dotsearch.operators.passages import best_documents, passage_vectors
from dotsearch.plans import search_jobs
from dotsearch.sources import tables
from spark_fixtures import data_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_long_documents_equal_plain_scoring(spark, sf):
    docs = tables.load(spark, data_dir(sf), "documents").select("doc_id", "text").toPandas().dropna()
    word = re.compile(r"[^\W_]+")
    keys, vectors = [], []
    for doc, text in zip(docs["doc_id"], docs["text"]):
        words = word.findall(text.lower())
        for at in range(0, len(words), 256):
            keys.append((int(doc), at // 256))
            vectors.append(py_hash_vector(" ".join(words[at:at + 256])))
    scores_of = np.stack(vectors).astype(np.float32).astype(float)
    queries = tables.load(spark, data_dir(sf), "search_queries").select("query_id", "query_text").toPandas()
    want = {}
    for query, text in zip(queries["query_id"], queries["query_text"]):
        if text and word.search(text):
            best = {}
            for (doc, place), s in zip(keys, np.round(scores_of @ py_hash_vector(text).astype(np.float32).astype(float), 6)):
                best[doc] = max(best.get(doc, (-9, 0)), (s, -place))
            top = sorted(best.items(), key=lambda b: (-b[1][0], b[0]))[:5]
            want |= {(query, rank): (doc, -place, s) for rank, (doc, (s, place)) in enumerate(top, 1)}
    rows = search_jobs.search_long_documents(spark, data_dir(sf)).collect()
    got = {(r.query_id, r.rank): (r.doc_id, r.passage, r.score) for r in rows}
    assert got.keys() == want.keys() and got
    assert all(abs(got[key][2] - want[key][2]) < 2e-6 for key in want)
    assert sum(got[key][:2] == want[key][:2] for key in want) >= 0.99 * len(want)  # rounding may swap equal scores


def test_passages_of_odd_texts(spark):
    texts = [None, "", " ?! ", "one", "w " * 256, "w " * 257, "w " * 100_000]
    rows = passage_vectors(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [sum(r.doc_id == i for r in rows) for i in range(len(texts))] == [0, 0, 0, 1, 1, 2, 391]


def test_ties_go_to_the_first_document_and_passage(spark):
    passages = spark.createDataFrame([(d, p, [1.0, 0.0]) for d in (10, 9, 2) for p in (1, 0)] + [(1, 0, [-1.0, 0.0])],
                                     "doc_id long, passage int, values array<float>").repartition(3)
    queries = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.0])], "query_id long, qvec array<float>")
    rows = best_documents(passages, queries, 4, dim=2, block_queries=1).collect()
    assert sorted(map(tuple, rows)) == [(q, r, d, 0, s * w) for q, w in ((1, 1.0), (2, 0.5))
                                        for r, (d, s) in enumerate([(2, 1.0), (9, 1.0), (10, 1.0), (1, -1.0)], 1)]
    assert best_documents(passages.limit(0), queries, dim=2).count() == 0
