"""Matches that do not repeat each other: maximal marginal relevance over the whole index.

A query's matches are chosen one after another.  After the first, a record's value is its
score less its likeness to the closest match chosen so far.  Every choice is one scan of the
index in place, and a task returns its best record per query, so no record is left out
beforehand.  A value is at most what the first match alone leaves of it, which is one dot
product, and only records that may beat the best so far by that are valued in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dotsearch.functions.vectors import INDEX_DIM
from dotsearch.operators.search import (
    QUERY_CHUNK,
    ROUND_DECIMALS,
    _finish,
    _partial_schema,
    _scan,
    _vectors,
    longest,
    may_reach,
    pair_scores,
    select_top,
)
from dotsearch.sources.fs import checkpointed

#: Share of the score in a record's value; the rest is the penalty for likeness.
RELEVANCE = 0.7
#: Queries that a task holds at once, with up to ``k`` vectors each: about 150 MB.
BLOCK_QUERIES = 16_384


def _best_values(shared: Broadcast):
    """Picks each query's most valuable record for a scan, given the matches chosen so far and their ids."""

    def best(x, queries, ks, ids, ids_fn, bars):
        chosen, taken = shared.value
        ids = ids_fn()
        place: dict[str, list[int]] = {}
        for at, i in enumerate(ids.tolist()):
            place.setdefault(i, []).append(at)
        length, doubles, out = longest(x), None, []
        for start in range(0, len(queries), QUERY_CHUNK):
            part = slice(start, start + QUERY_CHUNK)
            q, before = queries[part], [one[part] for one in chosen]
            most = RELEVANCE * q - (1 - RELEVANCE) * before[0] if before else q
            found = may_reach(x, most, bars[part], length)
            if found is None:
                doubles = x.astype(np.float64) if doubles is None else doubles
                scores = doubles @ q.astype(np.float64).T
                alike = None
                for one in before:
                    likeness = doubles @ one.astype(np.float64).T
                    alike = likeness if alike is None else np.maximum(alike, likeness, out=alike)
                value = np.round(_value(scores, alike), ROUND_DECIMALS)
                gone = np.zeros(value.shape, bool)
                for names in taken:
                    for at, name in enumerate(names[part].tolist()):
                        gone[place.get(name, []), at] = True
                picks = select_top(value, ids, None, ks[part], gone)
                at = np.repeat(np.arange(len(picks)), [len(p) for p in picks])
                row = np.concatenate(picks)
                scores, value = scores[row, at], value[row, at]
            else:
                row, at = found
                for names in taken:
                    free = ids[row] != names[part][at]
                    row, at = row[free], at[free]
                scores = pair_scores(x, q, row, at)
                alike = np.max([pair_scores(x, one, row, at) for one in before], axis=0) if before else None
                value = np.round(_value(scores, alike), ROUND_DECIMALS)
            keep = value >= bars[part][at]
            out.append((row[keep], start + at[keep], scores[keep], value[keep]))
        return tuple(np.concatenate(column) for column in zip(*out))

    return best


def _value(scores: np.ndarray, alike: np.ndarray | None) -> np.ndarray:
    return scores if alike is None else RELEVANCE * scores - (1 - RELEVANCE) * alike


def diverse_matches(index: DataFrame, queries: DataFrame, k: int = 5, dim: int = INDEX_DIM,
                    block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``k`` matches per query in order of choice: (query_id, rank, id, score).

    ``index``: id and values; ``queries``: query_id and qvec; all vectors valid and of length
    ``dim``.  Values are compared rounded to 6 decimals, ties by id as text.
    """
    spark = index.sparkSession
    records = index.select("id", "values")
    schema = _partial_schema(T.LongType(), [records.schema["values"]])
    blocks = max(1, math.ceil(queries.count() / block_queries))
    out = spark.createDataFrame([], "query_id long, rank int, id string, score double")
    for block in range(blocks):
        asked = queries.filter(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).select("query_id", "qvec").toArrow()
        if not asked.num_rows:
            continue
        names = asked["query_id"].combine_chunks()
        # a scan names the queries by their place in the block
        asked = pa.table({"query_id": np.arange(len(names)), "qvec": asked["qvec"], "_k": np.ones(len(names), np.int32)})
        chosen, taken, rows = [], [], []
        for rank in range(1, k + 1):
            shared = spark.sparkContext.broadcast((chosen, taken))
            best = _finish(_scan(records, asked, schema, ["values"], dim, _best_values(shared)), ["values"]).toArrow()
            shared.destroy()
            if not best.num_rows:
                break
            at = best["query_id"].to_numpy()
            rows.append(pa.table({"query_id": names.take(pa.array(at)), "rank": np.full(len(at), rank, np.int32),
                                  "id": best["id"], "score": best["score"]}))
            chosen.append(np.zeros((len(names), dim), np.float32))
            chosen[-1][at] = _vectors(best["values"], dim, None)
            ids = np.array(best["id"].to_pylist())
            taken.append(np.zeros(len(names), ids.dtype))
            taken[-1][at] = ids
        if rows:
            out = out.unionByName(checkpointed(spark.createDataFrame(pa.concat_tables(rows), out.schema)))
    return out
