"""Search of long documents by their best passage.

A document's tokens are cut into passages of equal length, and each passage has a vector of
its own.  The passages are scored where they are stored: a task keeps each query's best documents
only, each with its best passage there.  A document among a query's best also is among the best
of the task that holds its best passage, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dotsearch.functions.text import let, tokens
from dotsearch.functions.vectors import INDEX_DIM, hash_embed_tokens
from dotsearch.operators.search import (
    QUERY_CHUNK,
    ROUND_DECIMALS,
    _vectors,
    growing,
    longest,
    may_reach,
    pair_scores,
    query_blocks,
    select_top,
)

PASSAGE_TOKENS = 256
#: Queries that a task holds at once; with their vectors about 60 MB.
BLOCK_QUERIES = 40_000


def passage_vectors(docs: DataFrame, size: int = PASSAGE_TOKENS) -> DataFrame:
    """(doc_id, passage, values): the hashed vector of every ``size`` tokens of ``text``.

    Passages are numbered from 0 and the last one may be shorter.  Texts without a token, null
    texts among them, have no passage.
    """
    cut = let(tokens("text"), lambda words: F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(words) - 1, F.lit(0)) / size).cast("int")),
        lambda at: F.slice(words, at * size + 1, F.lit(size))))
    return docs.select("doc_id", F.posexplode(cut).alias("passage", "words")).filter(F.size("words") > 0).select(
        "doc_id", "passage", hash_embed_tokens("words").alias("values"))


def best_documents(passages: DataFrame, queries: DataFrame, k: int = 5, dim: int = INDEX_DIM,
                   block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, rank, doc_id, passage, score): the ``k`` documents with the best passages per query.

    ``passages``: doc_id, passage and values; ``queries``: query_id and qvec.  Scores are dot
    products rounded to 6 decimals; ties go to the smaller doc_id, and within a document to the
    earlier passage.
    """
    schema = "query_id long, doc_id long, passage int, score double"
    found = passages.sparkSession.createDataFrame([], schema)
    for block in query_blocks(queries, block_queries):
        asked = queries.filter(block).select("query_id", "qvec").toArrow()
        if asked.num_rows:
            found = found.unionByName(_block_documents(passages, asked, k, dim, schema))
    best = found.groupBy("query_id", "doc_id").agg(F.max(F.struct("score", (-F.col("passage")).alias("place"))).alias("best"))
    order = Window.partitionBy("query_id").orderBy(F.desc("best.score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", (-F.col("best.place")).alias("passage"), "best.score")


def _best_so_far(found: np.ndarray, k: int, bars: np.ndarray) -> np.ndarray:
    """The ``k`` best documents of every query, each with its earliest best passage; raises ``bars``."""
    found = found[np.lexsort((found["passage"], -found["score"], found["doc"], found["q"]))]
    again = (found["q"][1:] == found["q"][:-1]) & (found["doc"][1:] == found["doc"][:-1])
    found = found[np.append(True, ~again)] if len(found) else found
    found = found[np.lexsort((found["doc"], -found["score"], found["q"]))]
    starts = np.flatnonzero(np.diff(found["q"], prepend=-1))
    place = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    last = found[place == k - 1]
    bars[last["q"]] = last["score"]
    return found[place < k]


def _block_documents(passages: DataFrame, asked: pa.Table, k: int, dim: int, schema: str) -> DataFrame:
    shared = passages.sparkSession.sparkContext.broadcast(
        (asked["query_id"].to_numpy(), _vectors(asked["qvec"], dim, None)))
    kinds = [("q", np.int64), ("doc", np.int64), ("passage", np.int32), ("score", np.float64)]

    def all_scored(docs: np.ndarray, vectors: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, query, score) of each query's best documents; rows are ordered by document and passage."""
        ids, starts = np.unique(docs, return_index=True)
        ends = np.append(starts[1:], len(docs))
        scores = np.round(vectors.astype(np.float64) @ queries.astype(np.float64).T, ROUND_DECIMALS)
        picks = select_top(np.maximum.reduceat(scores, starts, axis=0), ids, None, np.full(scores.shape[1], k))
        q = np.repeat(np.arange(len(picks)), [len(p) for p in picks])
        # argmax finds the first, and so the earliest, of equal passages
        row = np.array([starts[d] + scores[starts[d]:ends[d], at].argmax() for d, at in zip(np.concatenate(picks), q)])
        return row, q, scores[row, q]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries = shared.value
        bars = np.full(len(names), -np.inf)
        held, fresh, waiting = np.zeros(0, kinds), [], 0
        for batch in growing(batches):
            docs, places = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            order = np.lexsort((places, docs))
            docs, places, vectors = docs[order], places[order], _vectors(batch.column(2), dim, None)[order]
            length = longest(vectors)
            for start in range(0, len(names), QUERY_CHUNK):
                part = queries[start:start + QUERY_CHUNK]
                near = may_reach(vectors, part, bars[start:start + QUERY_CHUNK], length)
                if near is None:
                    row, q, scores = all_scored(docs, vectors, part)
                else:
                    row, q = near
                    scores = np.round(pair_scores(vectors, part, row, q), ROUND_DECIMALS)
                found = np.zeros(len(row), kinds)
                found["q"], found["doc"], found["passage"], found["score"] = start + q, docs[row], places[row], scores
                fresh.append(found[scores >= bars[found["q"]]])
                waiting += len(fresh[-1])
            if waiting > len(held) // 2:
                held = _best_so_far(np.concatenate([held, *fresh]), k, bars)
                fresh, waiting = [], 0
        held = _best_so_far(np.concatenate([held, *fresh]), k, bars)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[held["q"]]), *(pa.array(np.ascontiguousarray(held[c])) for c in ("doc", "passage", "score"))],
            names=["query_id", "doc_id", "passage", "score"])

    return passages.select("doc_id", "passage", "values").mapInArrow(score, schema)
