"""Search by vector and by words together.

A record's keyword score for a query is BM25 over the tokens of its title: the sum, over
the query's distinct tokens that it holds, of the token's rarity times its saturated count.
It is divided by the query's highest keyword score, and the match score is the mean of that
and the dot product of the vectors.

Inside each task a block of records becomes a small inverted index: for every token that some
query asks for, the records holding it and what it adds to their score.  A query adds up the
lists of its own tokens only, so records without any of them are never scored for keywords,
and no (query, record) pair becomes a row.  The index is scanned in place, once for the
queries' highest keyword scores and once for the matches.  Queries are sent to the tasks in
blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dotsearch.functions.text import tokens
from dotsearch.functions.vectors import INDEX_DIM
from dotsearch.operators.search import QUERY_CHUNK, ROUND_DECIMALS, query_blocks, select_top

#: Queries that a task holds at once; with their vectors about 30 MB.
BLOCK_QUERIES = 10_000


class WordIndex:
    """Postings of a block of records: which hold a token, and what it adds to their keyword score."""

    def __init__(self, titles: list[list[str]], rarity: dict[str, float], mean_length: float):
        found: dict[str, tuple[list[int], list[float]]] = {}
        for row, words in enumerate(titles):
            spread = 0.3 + 0.9 * len(words) / mean_length if words else 0.0
            for word, n in Counter(w for w in words if w in rarity).items():
                rows, parts = found.setdefault(word, ([], []))
                rows.append(row)
                parts.append(rarity[word] * 2.2 * n / (n + spread))
        self._postings = {w: (np.array(rows), np.array(parts)) for w, (rows, parts) in found.items()}
        self._size = len(titles)

    def scores(self, words: list[str]) -> np.ndarray | None:
        """Every record's keyword score, or None when none holds any of ``words``."""
        held = [self._postings[w] for w in words if w in self._postings]
        if not held:
            return None
        out = np.zeros(self._size)
        for rows, parts in held:
            out[rows] += parts
        return out


def _read_block(index: DataFrame, size, queries: DataFrame, dim: int):
    """One block of queries: their ids, highest keyword scores, and (tokens, token rarity, vectors) as a broadcast.

    None when the block holds no query.
    """
    asked = queries.select("query_id", "qvec", F.array_distinct(tokens("query_text")).alias("words")).toArrow()
    if not asked.num_rows:
        return None
    sc = index.sparkSession.sparkContext
    words = asked.column("words").to_pylist()
    vocabulary = queries.select(F.explode(tokens("query_text")).alias("word")).distinct()
    held = index.select(F.explode(F.array_distinct("words")).alias("word")).join(
        vocabulary, "word", "left_semi").groupBy("word").count().collect()  # no more rows than the queries have words
    rarity = {r.word: math.log(1 + (size.records - r["count"] + 0.5) / (r["count"] + 0.5)) for r in held}
    ids = asked.column("query_id").combine_chunks()
    vectors = asked.column("qvec").combine_chunks().flatten().to_numpy().reshape(-1, dim).astype(np.float64)
    shared = sc.broadcast((words, rarity, vectors))

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, rarity, _ = shared.value
        best = np.zeros(len(words))
        for batch in batches:
            postings = WordIndex(batch.column(0).to_pylist(), rarity, size.mean_length)
            for q, query in enumerate(words):
                found = postings.scores(query)
                if found is not None:
                    best[q] = max(best[q], found.max())
        q = np.flatnonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(q, pa.int32()), pa.array(best[q])], names=["q", "best"])

    top = np.ones(len(words))
    for r in index.select("words").mapInArrow(highest, "q int, best double").groupBy("q").agg(F.max("best").alias("best")).collect():
        top[r.q] = r.best
    return ids, top, shared


def _block_matches(index: DataFrame, size, queries: DataFrame, k: int, dim: int) -> DataFrame | None:
    """(query_id, id, score, rounded) with at least the best ``k`` of every query of one block."""
    block = _read_block(index, size, queries, dim)
    if block is None:
        return None
    ids, top, shared = block

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, rarity, vectors = shared.value
        for batch in batches:
            if not len(batch):
                continue
            postings = WordIndex(batch.column(2).to_pylist(), rarity, size.mean_length)
            records = batch.column(1).flatten().to_numpy().reshape(-1, dim).astype(np.float64)
            names = np.array(batch.column(0).to_pylist())
            for start in range(0, len(words), QUERY_CHUNK):
                scores = 0.5 * (records @ vectors[start:start + QUERY_CHUNK].T)
                for q in range(scores.shape[1]):
                    found = postings.scores(words[start + q])
                    if found is not None:
                        scores[:, q] += 0.5 * found / top[start + q]
                rounded = np.round(scores, ROUND_DECIMALS)
                picks = select_top(rounded, names, None, np.full(scores.shape[1], k))
                row = np.concatenate(picks)
                q = np.repeat(np.arange(len(picks)), [len(p) for p in picks])
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(q + start)), pa.array(names[row]), pa.array(scores[row, q]), pa.array(rounded[row, q])],
                    names=["query_id", "id", "score", "rounded"])

    return index.select("id", "values", "words").mapInArrow(match, "query_id long, id string, score double, rounded double")


def _records_and_size(index: DataFrame):
    """The records with their title's tokens; their number and mean number of tokens."""
    records = index.select("id", "values", tokens("meta_title").alias("words"))
    return records, records.agg(F.count("*").alias("records"), F.avg(F.size("words")).alias("mean_length")).first()


def hybrid_matches(index: DataFrame, queries: DataFrame, k: int = 5, dim: int = INDEX_DIM,
                   block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` best records per query: (query_id, rank, id, score).

    ``index``: id, values and meta_title; ``queries``: query_id, qvec and query_text; all
    vectors valid and of length ``dim``.  Scores are ranked rounded to 6 decimals, then by id
    as text.  A null title or text has no tokens.
    """
    records, size = _records_and_size(index)
    found = index.sparkSession.createDataFrame([], "query_id long, id string, score double, rounded double")
    for block in query_blocks(queries, block_queries):
        matches = _block_matches(records, size, queries.filter(block), k, dim) if size.records else None
        found = found if matches is None else found.unionByName(matches)
    order = Window.partitionBy("query_id").orderBy(F.desc("rounded"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def _block_scores(pairs: DataFrame, block, mean_length: float, dim: int, schema: str) -> DataFrame:
    ids, top, shared = block
    place = {query: at for at, query in enumerate(ids.to_pylist())}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, rarity, vectors = shared.value
        for batch in batches:
            if not len(batch):
                continue
            q = np.array([place[query] for query in batch.column(0).to_pylist()])
            records = batch.column(2).flatten().to_numpy().reshape(-1, dim).astype(np.float64)
            dots = np.einsum("ij,ij->i", records, vectors[q])
            found = [WordIndex([title], rarity, mean_length).scores(words[at])
                     for at, title in zip(q, batch.column(3).to_pylist())]
            keywords = np.array([0.0 if f is None else f[0] for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(dots), pa.array(0.5 * dots + 0.5 * keywords / top[q])],
                names=["query_id", "id", "vector", "hybrid"])

    return pairs.select("query_id", "id", "values", "words").mapInArrow(score, schema)


def hybrid_scores(index: DataFrame, queries: DataFrame, pairs: DataFrame, dim: int = INDEX_DIM,
                  block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, id, vector, hybrid) for the given ``pairs`` of query_id and id.

    ``vector`` is the dot product, ``hybrid`` the score that ``hybrid_matches`` ranks by.  Pairs
    whose query or record is missing give no row.
    """
    records, size = _records_and_size(index)
    schema = "query_id long, id string, vector double, hybrid double"
    scored = index.sparkSession.createDataFrame([], schema)
    known = pairs.join(queries.select("query_id"), "query_id", "left_semi").join(records, "id")
    for condition in query_blocks(queries, block_queries) if size.records else []:
        block = _read_block(records, size, queries.filter(condition), dim)
        if block is not None:
            scored = scored.unionByName(_block_scores(known.filter(condition), block, size.mean_length, dim, schema))
    return scored
