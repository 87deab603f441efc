"""Similarity among the records of one index: 'more like this' and near-duplicates.

'More like this' searches the index with its own records.  Pairs above a
threshold come from a blocked self-join.  Records are hashed into ``B``
blocks; every unordered block pair (a, b) with a <= b becomes one group, and
each record is sent to the B groups its block takes part in.  Inside a group
numpy multiplies the two blocks and only the wanted pairs leave the task.
Memory per task is two blocks, whatever the index size; no pair is ever a row
unless it is part of the answer.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dotsearch.operators.search import DEFAULT_BLOCK_ROWS as SEARCH_BLOCK_ROWS
from dotsearch.operators.search import QUERY_CHUNK, best_rows, top_k_matches
from dotsearch.sources.fs import checkpointed

DEFAULT_BLOCK_ROWS = 10_000


def _blocks(records: DataFrame, block_rows: int, min_blocks: int = 1) -> tuple[DataFrame, int]:
    n = records.count()
    n_blocks = max(min_blocks, math.ceil(n / block_rows), 1)
    with_block = records.withColumn("_blk", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
    partner = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_other")
    paired = with_block.select("*", partner).select(
        "*",
        F.least("_blk", "_other").alias("_ga"),
        F.greatest("_blk", "_other").alias("_gb"),
    ).drop("_other")
    return paired, n_blocks


def _split(pdf: pd.DataFrame):
    a = int(pdf["_ga"].iloc[0])
    b = int(pdf["_gb"].iloc[0])
    left = pdf[pdf["_blk"] == a]
    right = pdf[pdf["_blk"] == b] if a != b else left
    return a, b, left, right


def _mat(pdf: pd.DataFrame) -> np.ndarray:
    if pdf.empty:
        return np.zeros((0, 0))
    return np.stack(pdf["values"].to_numpy()).astype(np.float64)


def top_k_similar(records: DataFrame, k: int = 5, block_rows: int = SEARCH_BLOCK_ROWS,
                  id_type: str = "bigint", chunk: int = QUERY_CHUNK) -> DataFrame:
    """For each record the k other records with the highest dot product.

    ``records``: (id, values) with valid vectors.  Output: (id, rank, similar_id, score);
    ranks by score rounded to 6 decimals descending, then similar id ascending as text.  A
    record never matches itself, but an exact copy of its vector under another id does.

    Every record is a query against the whole index, ``block_rows`` at a time.
    """
    as_queries = records.select(F.col("id").alias("query_id"), F.col("values").alias("qvec"))
    # a record finds itself too, and each of m rows with one id finds all m
    rows = records.groupBy("id").agg(F.count("*").alias("copies"), F.max(F.size("values")).alias("dim"))
    copies, dim = rows.agg(F.coalesce(F.max("copies"), F.lit(1)), F.coalesce(F.max("dim"), F.lit(1))).first()
    near = top_k_matches(records, as_queries, k + copies * copies, dim=dim, block_rows=block_rows,
                         best=partial(best_rows, chunk=chunk))
    order = Window.partitionBy("query_id").orderBy("rank")
    return (
        near.filter(F.col("query_id") != F.col("id"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select(F.col("query_id").cast(id_type).alias("id"), F.col("rank").cast("int"),
                F.col("id").cast(id_type).alias("similar_id"), "score")
    )


def pairs_above(records: DataFrame, threshold: float, block_rows: int = DEFAULT_BLOCK_ROWS,
                chunk: int = QUERY_CHUNK) -> DataFrame:
    """Unordered pairs of distinct records with dot product >= ``threshold``.

    ``records``: (id BIGINT, values).  Output (id_a, id_b, score) with id_a < id_b.
    """
    paired, _ = _blocks(records.select("id", "values"), block_rows)
    schema = T.StructType([
        T.StructField("id_a", T.LongType()),
        T.StructField("id_b", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ])

    def close_pairs(pdf: pd.DataFrame) -> pd.DataFrame:
        a, b, left, right = _split(pdf)
        if left.empty or right.empty:
            return pd.DataFrame({c: pd.Series([], dtype=object) for c in ("id_a", "id_b", "score")})
        lm, rm = _mat(left), _mat(right)
        li = left["id"].to_numpy().astype(np.int64)
        ri = right["id"].to_numpy().astype(np.int64)
        found = []
        for start in range(0, len(li), chunk):
            scores = lm[start:start + chunk] @ rm.T
            lc = li[start:start + chunk]
            hit = scores >= threshold
            if a == b:
                hit &= lc[:, None] < ri[None, :]
            r, c = np.nonzero(hit)
            x, y = lc[r], ri[c]
            found.append(pd.DataFrame({"id_a": np.minimum(x, y), "id_b": np.maximum(x, y), "score": scores[r, c]}))
        return pd.concat(found, ignore_index=True)

    return paired.groupBy("_ga", "_gb").applyInPandas(close_pairs, schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge list (src, dst).

    The component id is the smallest node id in the component.  Each round
    propagates the smallest label over every edge and then jumps each label to
    its own label's label (pointer jumping), so long chains collapse in a
    logarithmic number of rounds.  Rounds go on until no label changes: labels
    only ever fall, so an equal sum means equal labels.  Labels are checkpointed
    to the shared checkpoint folder every round, which keeps the lineage short
    and makes a round restartable after an executor loss.  A large component is
    a hot label; adaptive execution splits the skewed join partitions.
    """
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    both = checkpointed(e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).filter(
        F.col("u") != F.col("v")
    ).distinct())
    labels = checkpointed(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("label")).withColumnRenamed(
        "u", "node"
    ))
    total = None
    while True:
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels.select("node", F.col("label").alias("component"))
        total = now
        via_edges = both.join(labels.withColumnRenamed("node", "v"), "v").groupBy("u").agg(
            F.min("label").alias("nl")
        ).withColumnRenamed("u", "node")
        hooked = labels.join(via_edges, "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        parent = hooked.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        labels = checkpointed(hooked.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("grand", "label")).alias("label")
        ))
