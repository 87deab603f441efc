"""Ranked lexical search of all documents for a set of items, over tries of documents.

Only an item's terms can score, so documents are first reduced to the terms that occur in
some item, most frequent first.  In this order documents share prefixes, and a task keeps
its documents as a trie.  Every node knows the largest count of each term and the smallest
length factor among its documents.  Their score is a bound for all of them, so a depth-first
search per item skips every subtree whose bound lies below the item's weakest match so far.

Each task returns its best matches per item, which Spark merges.  Items are sent to the tasks
in blocks of bounded size.

The score of a document with length factor m for an item is the sum over the item's distinct
terms of ``w * ((10**9 * tf) div (1000 * tf + 20 * m))``, where
``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and ``m = 50 + (50 * n * N) div L``.  N counts
the documents with a term, L all their terms, n those of the document.

Defined results for odd rows: null texts and texts without a term match nothing and do not
count in N; rows that repeat an item_id are one item with the terms of all; documents that
repeat a doc_id are ranked one by one; a missing doc_id ranks before others of equal score;
texts of any length are read whole; other columns are ignored.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dotsearch.session import ship_package
from dotsearch.sources.fs import checkpointed

#: Bytes of item text that a task holds at once.
BLOCK_BYTES = 1 << 20
#: Documents in one trie times their distinct terms.
TRIE_CELLS = 4_000_000
#: Documents below a node that are scored one by one.
LEAF = 8

#: Letters, digits and everything beyond ASCII make up terms; A-Z are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def part_score(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term counted ``tf`` times adds to the score for each unit of its weight."""
    return (1_000_000_000 * tf) // (1000 * tf + 20 * m)


class DocumentTrie:
    """A trie of documents given as term numbers, most frequent first, with their counts.

    ``vectors`` has a pair of arrays (numbers, ascending; counts) per document.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], factors: np.ndarray):
        keys = [numbers.astype(">u4").tobytes() for numbers, _ in vectors]
        self.order = sorted(range(len(vectors)), key=keys.__getitem__)
        sizes = np.array([len(vectors[i][0]) for i in self.order])
        numbers = np.concatenate([vectors[i][0] for i in self.order])
        row = np.repeat(np.arange(len(sizes)), sizes)
        self.terms, column = np.unique(numbers, return_inverse=True)
        counts = np.zeros((len(sizes), len(self.terms)), np.int64)
        counts[row, column] = np.concatenate([vectors[i][1] for i in self.order])
        factors = factors[self.order]

        # how many leading terms each document shares with the one before it
        path = np.full((len(sizes), sizes.max()), -1)
        path[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = numbers
        differ = path[1:] != path[:-1]
        shared = np.where(differ.any(axis=1), differ.argmax(axis=1), path.shape[1])

        # nodes as ranges of documents; one with a single child is left out
        self.ranges, self.children = [(0, len(sizes))], []
        for low, high in self.ranges:  # grows while it is read
            inner = shared[low:high - 1]
            if high - low <= LEAF or inner.min() == path.shape[1]:
                self.children.append(())
                continue
            cuts = [low, *(low + 1 + np.flatnonzero(inner == inner.min())).tolist(), high]
            self.children.append(range(len(self.ranges), len(self.ranges) + len(cuts) - 1))
            self.ranges.extend(zip(cuts, cuts[1:]))

        most = np.empty((len(self.ranges), len(self.terms)), np.int64)
        least = np.empty(len(self.ranges), np.int64)
        for node in range(len(self.ranges) - 1, -1, -1):
            low, high = self.ranges[node]
            below = self.children[node]
            most[node] = most[below[0]:below[-1] + 1].max(axis=0) if below else counts[low:high].max(axis=0)
            least[node] = factors[low:high].min()
        self._bounds = part_score(most, least[:, None])
        self._scores = np.zeros_like(counts)
        self._scores[row, column] = part_score(counts[row, column], factors[row])

    def search(self, numbers: np.ndarray, weights: np.ndarray, best: list, names: list, k: int) -> int:
        """Add documents to ``best``, a heap of the ``k`` highest (score, name); gives the number scored.

        ``numbers`` are the item's terms, ascending, with their ``weights``.
        """
        at = np.minimum(np.searchsorted(self.terms, numbers), len(self.terms) - 1)
        known = self.terms[at] == numbers
        at, weights = at[known], weights[known]
        if not len(at):
            return 0
        bounds = (self._bounds[:, at] @ weights).tolist()
        scored = 0
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            if bounds[node] < (best[0][0] if len(best) == k else 1):
                continue
            if self.children[node]:
                # the most promising child is searched first
                open_nodes.extend(sorted(self.children[node], key=bounds.__getitem__))
                continue
            low, high = self.ranges[node]
            scored += high - low
            for i, score in enumerate((self._scores[low:high][:, at] @ weights).tolist(), low):
                if score > 0:
                    match = (score, names[self.order[i]])
                    if len(best) < k:
                        heapq.heappush(best, match)
                    elif match > best[0]:
                        heapq.heapreplace(best, match)
        return scored


def _reduced(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with a term: its number of terms, and the vocabulary's terms in it with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            found = [terms(t.as_py()) for t in batch.column(1)]
            counts = [Counter(filter(None.__ne__, map(numbers.get, words))) for words in found]
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(words) for words in found], pa.int64()),
                 pa.array([list(c) for c in counts], ints), pa.array([list(c.values()) for c in counts], ints)],
                names=["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>").filter("n > 0")


def _tries(batches: Iterator[pa.RecordBatch], place: np.ndarray, docs: int, total: int):
    """(trie, names) over the batches' documents; ``place`` ranks the terms by frequency."""
    vectors, factors, names, cells = [], [], [], 0
    for batch in batches:
        for doc_id, n, numbers, counts in zip(*(batch.column(i) for i in range(4))):
            ranked = place[numbers.values.to_numpy()]
            order = np.argsort(ranked)
            vectors.append((ranked[order], counts.values.to_numpy()[order]))
            factors.append(50 + 50 * n.as_py() * docs // total)
            # of equal scores the smallest doc_id is best
            names.append(-doc_id.as_py() if doc_id.is_valid else math.inf)
            cells += len(ranked)
            if len(vectors) * min(cells, len(place)) >= TRIE_CELLS:
                yield DocumentTrie(vectors, np.array(factors)), names
                vectors, factors, names, cells = [], [], [], 0
    if vectors:
        yield DocumentTrie(vectors, np.array(factors)), names


def _best(matches: DataFrame, k: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id")
    return matches.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _search_block(docs: DataFrame, items: dict[int, set[bytes]], k: int) -> DataFrame:
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    reduced = checkpointed(_reduced(docs, vocabulary))
    size = reduced.agg(F.count("*").alias("docs"), F.sum("n").alias("total")).first()
    held = np.zeros(len(vocabulary), np.int64)
    for r in reduced.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the items' terms
        held[r.term] = r["count"]
    place = np.empty(len(held), np.int64)
    place[np.argsort(-held, kind="stable")] = np.arange(len(held))
    queries = []
    for item_id, words in items.items():
        numbers = np.array([vocabulary[w] for w in words])
        order = np.argsort(place[numbers])
        weights = [math.floor(1000 * math.log((2 * size.docs + 2) / (2 * int(df) + 1))) for df in held[numbers[order]]]
        queries.append((item_id, place[numbers][order], np.array(weights, np.int64)))
    shared = docs.sparkSession.sparkContext.broadcast((place, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, queries = shared.value
        best = [[] for _ in queries]
        for trie, names in _tries(batches, place, size.docs, size.total):
            for (_, numbers, weights), heap in zip(queries, best):
                trie.search(numbers, weights, heap, names, k)
        for (item_id, _, _), heap in zip(queries, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array([item_id] * len(heap), pa.int64()),
                 pa.array([None if name == math.inf else -name for _, name in heap], pa.int64()),
                 pa.array([score for score, _ in heap], pa.int64())], names=["item_id", "doc_id", "score"])

    found = reduced.filter(F.size("terms") > 0).mapInArrow(search, "item_id long, doc_id long, score long")
    # two steps, so that no task merges the matches of all tasks
    return _best(_best(found.withColumn("part", F.spark_partition_id() % 64), k, "item_id", "part"), k, "item_id")


def search_items(docs: DataFrame, items: DataFrame, k: int = 50, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents of each item: (item_id, rank, doc_id, score), scores above 0 only.

    ``docs`` has doc_id and text, ``items`` item_id and text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    asked = items.filter("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        found: dict[int, set[bytes]] = {}
        for r in asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():  # about block_bytes
            if words := terms(r.text):
                found.setdefault(r.item_id, set()).update(words)
        if found:
            out = out.unionByName(_search_block(docs, found, k).select("item_id", "rank", "doc_id", "score"))
    return out
