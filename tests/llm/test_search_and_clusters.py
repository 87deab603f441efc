"""Fingerprint groups, vector clusters and ranked term search against plain versions; the rows are made up."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dotsearch.llm import centroids, simhash, term_search
from test_documents import ODD, prose


def fingerprint_by_hand(spark, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    rows = spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()
    return sum(1 << b for b in range(64) if 2 * sum(r[0] >> b & 1 for r in rows) > len(rows))


def test_fingerprints_follow_the_definition(spark):
    texts = ODD[:5] + ["One TWO three  four\tfive two one TWO three", "Ünï cödé 日本語 😀"]
    for t in texts:
        assert simhash.fingerprint(t) == fingerprint_by_hand(spark, t)


def groups_by_hand(values):
    group = list(range(len(values)))
    for i, x in enumerate(values):
        for j in range(i):
            if (x ^ values[j]).bit_count() <= 3:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return group


@pytest.mark.parametrize("bucket", [4096, 5])
def test_links_connect_what_all_pairs_connect(spark, bucket):
    """Dense and sparse clouds of fingerprints; small buckets take all three cuts."""
    from dotsearch.operators.similarity import connected_components
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(20)} | {0, (1 << 64) - 1, 1 << 63}
    for centre in list(values)[:5]:
        for _ in range(60):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    rows = spark.createDataFrame([(v,) for v in signed], "print long")
    got = {r.node: r.component for r in connected_components(simhash.fingerprint_links(rows, bucket)).collect()}
    group = groups_by_hand([v % (1 << 64) for v in signed])
    assert [got.get(v, v) for v in signed] == [signed[g] for g in group]


def test_fingerprint_groups_of_documents(spark, make_docs):
    words = prose(1, 400).split()
    texts = ODD + [" ".join([*words[:i], "changed", *words[i + 1:]]) for i in range(0, 400, 40)] + [prose(i) for i in range(30)]
    docs = make_docs(texts)
    docs = docs.unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    rows = simhash.fingerprint_groups(docs).collect()
    values = [simhash.fingerprint(t) for t in texts]
    assert {(r.doc_id, r.print % (1 << 64), r.component_id) for r in rows} == {
        *zip(range(len(texts)), values, groups_by_hand(values)), (None, 0, 0)}
    assert simhash.fingerprint_groups(docs.limit(0)).count() == 0


def clusters_by_hand(kept, k, rounds):
    """kept: (vec_id, integer components)."""
    first = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]
    centres = [list(v) for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        near = [nearest(v)[1] for _, v in kept]
        for c in set(near):
            own = [v for (_, v), n in zip(kept, near) if n == c]
            centres[c] = [sum(x) // len(own) for x in zip(*own)]
    found = {i: nearest(v) for i, v in kept}
    return {i: (c, d, sum(x for x, y in found.values() if y == c), sum(x for x, _ in found.values()), centres[c])
            for i, (d, c) in found.items()}


@pytest.mark.parametrize("k, spread", [(5, 1.0), (16, 0.1), (3, 0.0)])
def test_clusters_match_a_plain_version(spark, k, spread):
    rng = np.random.default_rng(k)
    vectors = (rng.normal(size=(6, 8))[rng.integers(0, 6, 150)] + spread * rng.normal(size=(150, 8))).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(200, None, "x"), (201, [1.0] * 7, "x"), (202, [None] + [1.0] * 7, "x"), (203, [math.nan] * 8, "x"),
             (204, [math.inf] * 8, "x"), (205, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string")
    got = {r[0]: tuple(r)[1:] for r in centroids.cluster_vectors(table, k, 3, 8).collect()}
    assert got == clusters_by_hand([(i, np.floor(64 * v.astype(float)).astype(int).tolist()) for i, v in enumerate(vectors)], k, 3)
    assert centroids.cluster_vectors(table.filter("vec_id >= 200"), k, 3, 8).count() == 0


def test_cells_settle_most_vectors():
    rng = np.random.default_rng(1)
    centres = rng.integers(-60, 60, (16, 64))
    vectors = centres[rng.integers(0, 16, 2000)] + rng.integers(-8, 9, (2000, 64))
    edges = np.concatenate([np.quantile(vectors, np.arange(16) / 16, axis=0), vectors.max(axis=0)[None] + 1]).T.astype(np.int64)
    cells = np.stack([np.searchsorted(edges[d, 1:-1], vectors[:, d], "right") for d in range(64)], axis=1)
    nearest, exact = centroids.Nearest(edges, centres)(cells[:, ::2] << 4 | cells[:, 1::2], vectors)
    assert (nearest == ((vectors[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert exact < 0.1 * vectors.shape[0] * len(centres)


def ranking_by_hand(docs, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def counts(text):
        return Counter(term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    found = {i: c for i, t in docs if (c := counts(t))}
    n, total = len(found), sum(sum(c.values()) for c in found.values())
    df = Counter(t for c in found.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in found.items():
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in counts(text) if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("cells, block_bytes", [(4_000_000, 1 << 20), (900, 300)])
def test_rankings_match_a_plain_version(spark, make_docs, monkeypatch, cells, block_bytes):
    monkeypatch.setattr(term_search, "TRIE_CELLS", cells)
    rng = random.Random(8)
    words = prose(2, 120).split()

    def text(n):
        return " ".join(words[min(int(rng.expovariate(0.05)), 119)].title() for _ in range(n))

    texts = ODD + [text(rng.randint(1, 80)) for _ in range(300)]
    texts += texts[20:40]
    items = [(i, text(12)) for i in range(8)] + [(8, None), (9, "?!"), (10, "日本語, Ünï ONE"), (11, "unknownword")]
    docs, asked = make_docs(texts), spark.createDataFrame(items, "item_id long, text string")
    got = term_search.search_items(docs, asked, 10, block_bytes).collect()
    assert sorted(map(tuple, got)) == sorted(ranking_by_hand(list(enumerate(texts)), items, 10))
    assert term_search.search_items(docs.limit(0), asked).count() == 0
    assert term_search.search_items(docs, asked.limit(0)).count() == 0


def test_the_trie_skips_documents():
    rng = np.random.default_rng(3)
    vectors = [(np.unique(rng.geometric(0.02, 20)), None) for _ in range(2000)]
    vectors = [(n, rng.integers(1, 4, len(n))) for n, _ in vectors]
    trie = term_search.DocumentTrie(vectors, np.full(2000, 100))
    best = []
    asked = np.array([1, 2, 5])
    scored = trie.search(asked, np.array([10, 20, 50]), best, list(range(0, -2000, -1)), 5)
    exact = sorted(((int(sum(w * term_search.part_score(c[n == t], 100).sum() for t, w in zip(asked, (10, 20, 50)))), -i)
                    for i, (n, c) in enumerate(vectors)), reverse=True)[:5]
    assert sorted(best, reverse=True) == exact and scored < 1000
