"""Articles that answer a saved search better than its matches so far."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotsearch.functions.vectors import INDEX_DIM
from dotsearch.operators.search import QUERY_CHUNK, ROUND_DECIMALS, _vectors, longest, may_reach, pair_scores, query_blocks

#: Saved searches that a task holds at once; with their vectors about 60 MB.
BLOCK_SEARCHES = 40_000
#: Matches that leave a task at once.
BATCH_MATCHES = 50_000


def better_matches(messages: DataFrame, saved: DataFrame, block_searches: int = BLOCK_SEARCHES,
                   dim: int = INDEX_DIM) -> DataFrame:
    """Pairs whose dot product, rounded to 6 decimals, lies above the search's bar.

    ``messages``: update_id, post_id, meta_title, vec; ``saved``: query_id, qvec and bar, where
    a null bar lets every message through.  All vectors are valid and of length ``dim``.  The
    messages are scanned in place, once per block of searches.  A score equal to the bar is no
    match.
    """
    schema = "query_id long, update_id long, post_id long, meta_title string, score double"
    found = messages.sparkSession.createDataFrame([], schema)
    for block in query_blocks(saved, block_searches):
        part = saved.filter(block).select(
            "query_id", "qvec", F.coalesce("bar", F.lit(-math.inf)).alias("bar")).toArrow()
        if part.num_rows:
            found = found.unionByName(_block_matches(messages, part, dim, schema))
    return found


def _block_matches(messages: DataFrame, saved: pa.Table, dim: int, schema: str) -> DataFrame:
    shared = messages.sparkSession.sparkContext.broadcast(
        (saved["query_id"].to_numpy(), _vectors(saved["qvec"], dim, None), saved["bar"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, searches, bars = shared.value
        for batch in batches:
            vectors, about = _vectors(batch.column(3), dim, None), batch.select([0, 1, 2])
            length = longest(vectors)
            for start in range(0, len(names), QUERY_CHUNK):
                part = slice(start, start + QUERY_CHUNK)
                found = may_reach(vectors, searches[part], bars[part], length)
                if found is None:
                    scores = vectors.astype(np.float64) @ searches[part].astype(np.float64).T
                    row, q = np.nonzero(np.round(scores, ROUND_DECIMALS) > bars[part])
                    scores = scores[row, q]
                else:
                    row, q = found
                    scores = pair_scores(vectors, searches[part], row, q)
                    better = np.round(scores, ROUND_DECIMALS) > bars[part][q]
                    row, q, scores = row[better], q[better], scores[better]
                for at in range(0, len(row), BATCH_MATCHES):
                    now = slice(at, at + BATCH_MATCHES)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[start + q[now]]), *about.take(pa.array(row[now])).columns, pa.array(scores[now])],
                        names=["query_id", "update_id", "post_id", "meta_title", "score"])

    return messages.select("update_id", "post_id", "meta_title", "vec").mapInArrow(score, schema)
