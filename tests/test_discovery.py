"""Compressed vectors, diverse matches, topic words and companions against plain versions."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dotsearch.operators.compress import Compressor, search_compressed, write_compressed
from dotsearch.operators.diverse import diverse_matches
from dotsearch.plans import discovery, search_jobs
from dotsearch.plans.index_jobs import base_index
from spark_fixtures import data_dir


@pytest.mark.parametrize("dim", [384, 8, 5])
def test_codes_of_any_vectors_lose_little(dim):
    rng = np.random.default_rng(dim)
    vectors = np.concatenate([rng.normal(size=(50, dim)), 1e6 * np.eye(dim)[:5], np.zeros((1, dim)), rng.exponential(size=(9, dim)) ** 3])
    compressor = Compressor.new(dim)
    codes = compressor.encode(vectors)
    assert codes.shape[1] == 4 + math.ceil(3 * dim / 8)
    back = compressor.decode(codes)
    error, length = ((vectors - back) ** 2).sum(axis=1), (vectors ** 2).sum(axis=1)
    assert (error <= (0.1 if dim == 384 else 0.5) * length).all() and error[:50].sum() < 0.08 * length[:50].sum()
    assert (compressor.encode(vectors[7:8]) == codes[7]).all()


def test_compressed_index_and_its_search(spark, scratch):
    folder = data_dir("sf0.01")
    rows = discovery.compress_index(spark, folder).join(base_index(spark, folder).select("id", F.col("values").alias("exact")), "id").toPandas()
    assert len(rows) == base_index(spark, folder).count() and rows["code"].map(len).max() <= 153
    exact, back = np.stack(rows["exact"]), np.stack(rows["values"])
    assert ((exact - back) ** 2).sum() < 0.04 * (exact ** 2).sum()
    write_compressed(base_index(spark, folder), f"{scratch}/index")
    queries = search_jobs.valid_queries(spark, folder)
    found = search_compressed(spark, f"{scratch}/index", base_index(spark, folder), queries)
    best = search_jobs.search_top_k(spark, folder)
    assert found.join(best, ["query_id", "id"]).count() >= 0.9 * best.count() == 0.9 * found.count()


def test_diverse_matches_equal_a_plain_greedy_choice(spark):
    rng = np.random.default_rng(2)
    records = rng.normal(size=(60, 4)).astype(np.float32)
    records[30:40] = records[0]
    asked = rng.normal(size=(7, 4)).astype(np.float32)
    index = spark.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(records)], "id string, values array<float>")
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(asked)], "query_id long, qvec array<float>")
    want = []
    for q, vector in enumerate(asked.astype(float)):
        score, chosen = records.astype(float) @ vector, []
        for rank in range(1, 6):
            value = score if not chosen else 0.7 * score - 0.3 * (records.astype(float) @ records[chosen].astype(float).T).max(axis=1)
            best = min((-round(value[i], 6), str(i)) for i in range(60) if i not in chosen)
            chosen.append(int(best[1]))
            want.append((q, rank, best[1]))
    got = diverse_matches(index, queries, 5, 4, block_queries=3).collect()
    assert sorted(r[:3] for r in map(tuple, got)) == want
    assert diverse_matches(index.limit(2), queries, 5, 4).count() == 14
    assert diverse_matches(index.limit(0), queries, 5, 4).count() == 0


def test_companions_equal_a_direct_count(spark):
    folder = data_dir("sf0.01")
    answers = {}
    for r in search_jobs.search_top_k(spark, folder).collect():
        answers.setdefault(r.query_id, []).append(r.id)
    counts = Counter(s for ids in answers.values() for n in range(2, 6) for s in combinations(sorted(ids), n))
    got = {tuple(r.ids): r.n_queries for r in discovery.articles_answered_together(spark, folder).collect()}
    assert got == {s: n for s, n in counts.items() if n > 1} and got


def test_cluster_words_equal_a_direct_count(spark):
    rng = np.random.default_rng(3)
    rows = [(int(c), [f"w{min(int(x), 30)}" for x in rng.exponential(4 + 3 * c, 6)]) for c in rng.integers(0, 4, 300)]
    total, sizes = len(rows), Counter(c for c, _ in rows)
    holding = Counter(w for _, words in rows for w in set(words))
    both = Counter((c, w) for c, words in rows for w in set(words))
    want = {}
    for c in sizes:
        found = []
        for w, n in holding.items():
            a = both[c, w]
            if a * (total - sizes[c]) > (n - a) * sizes[c]:
                cells = [(a, sizes[c], n), (sizes[c] - a, sizes[c], total - n), (n - a, total - sizes[c], n),
                         (total - sizes[c] - n + a, total - sizes[c], total - n)]
                found.append((-round(2 * sum(o * math.log(o * total / (x * y)) for o, x, y in cells if o), 6), w))
        want[c] = [w for _, w in sorted(found)[:5]]
    table = spark.createDataFrame(rows, "cluster int, words array<string>")
    assert {r.cluster: r.words for r in discovery.cluster_words(table).collect()} == want
    assert discovery.cluster_words(table.filter("cluster = 1")).count() == 0
