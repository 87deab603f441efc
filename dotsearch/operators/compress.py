"""Vectors in about a tenth of their size, for any data and without training.

A fixed random rotation spreads every vector's length evenly over its elements, which then
look like draws from a normal distribution.  Each is rounded to the nearest of eight levels
that fit this distribution best, three bits an element, and one scale is kept per vector.
This loses 3 to 4 % of the squared length.  The rotation and the levels are shared by all
vectors and do not depend on them, so an index can grow or be rebuilt in parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dotsearch.functions.vectors import INDEX_DIM, dot
from dotsearch.operators.search import ROUND_DECIMALS, top_k_matches

BITS = 3


def normal_levels(n: int = 1 << BITS) -> list[float]:
    """The ``n`` values that lose least when draws from a normal distribution are rounded to them."""
    def density(x: float) -> float:
        return math.exp(-x * x / 2) / math.sqrt(2 * math.pi)

    def below(x: float) -> float:
        return (1 + math.erf(x / math.sqrt(2))) / 2

    levels = [-2 + 4 * (i + 0.5) / n for i in range(n)]
    for _ in range(300):
        edges = [-40.0, *((a + b) / 2 for a, b in zip(levels, levels[1:])), 40.0]
        levels = [(density(a) - density(b)) / (below(b) - below(a)) for a, b in zip(edges, edges[1:])]
    return levels


class Compressor:
    """Encodes and decodes rows of vectors with shared tables: signs of the rotation, and levels.

    All steps add or multiply element by element, so equal vectors get equal codes in any batch.
    """

    def __init__(self, signs: np.ndarray, levels: np.ndarray):
        self.signs, self.levels = signs, levels
        self.dim = signs.shape[1]
        self._block = self.dim & -self.dim  # the largest power of two that divides the length

    @classmethod
    def new(cls, dim: int = INDEX_DIM, seed: int = 0) -> Compressor:
        return cls(np.random.default_rng(seed).choice([-1.0, 1.0], (2, dim)), np.array(normal_levels()))

    def _within_blocks(self, x: np.ndarray) -> np.ndarray:
        """Hadamard transform of each block."""
        step = 1
        while step < self._block:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
            step *= 2
        return x / math.sqrt(self._block)

    def _across_blocks(self, x: np.ndarray) -> np.ndarray:
        parts = x.reshape(len(x), -1, self._block)
        return (parts - 2 * parts.mean(axis=1, keepdims=True)).reshape(len(x), -1)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """A row of bytes per vector: its scale, then its elements' levels."""
        x = vectors.astype(np.float64)
        for signs in self.signs:
            x = self._across_blocks(self._within_blocks(x * signs))
        deviation = np.sqrt((x * x).mean(axis=1, keepdims=True))
        level = np.searchsorted((self.levels[1:] + self.levels[:-1]) / 2, x / np.where(deviation > 0, deviation, 1))
        rounded = self.levels[level]
        scale = ((x * rounded).sum(axis=1) / (rounded * rounded).sum(axis=1)).astype("<f4")
        bits = np.unpackbits(level.astype(np.uint8)[:, :, None], axis=2)[:, :, -BITS:]
        return np.concatenate([scale.view(np.uint8).reshape(-1, 4), np.packbits(bits.reshape(len(x), -1), axis=1)], axis=1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(codes[:, 4:], axis=1)[:, :BITS * self.dim].reshape(len(codes), self.dim, BITS)
        level = (bits * (1 << np.arange(BITS)[::-1])).sum(axis=2)
        x = self.levels[level] * np.ascontiguousarray(codes[:, :4]).view("<f4")
        for signs in self.signs[::-1]:
            x = self._within_blocks(self._across_blocks(x)) * signs
        return x.astype(np.float32)


def write_compressed(records: DataFrame, path: str, dim: int = INDEX_DIM) -> None:
    """Write ``records`` (id, values) as codes below ``path``, with the tables that decode them."""
    compressor = Compressor.new(dim)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = compressor.encode(batch.column(1).flatten().to_numpy().reshape(-1, dim))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary())],
                                             names=["id", "code"])

    records.select("id", "values").mapInArrow(encode, "id string, code binary").write.parquet(f"{path}/codes")
    records.sparkSession.createDataFrame(
        [(compressor.signs.tolist(), compressor.levels.tolist())],
        "signs array<array<double>>, levels array<double>").write.parquet(f"{path}/tables")


def read_compressed(spark: SparkSession, path: str) -> DataFrame:
    """(id, code, values) with the values that the codes stand for."""
    shared = spark.read.parquet(f"{path}/tables").first()
    compressor = Compressor(np.array(shared.signs), np.array(shared.levels))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(compressor.decode(codes)), pa.list_(pa.float32()))],
                                             names=["id", "code", "values"])

    return spark.read.parquet(f"{path}/codes").mapInArrow(decode, "id string, code binary, values array<float>")


def search_compressed(spark: SparkSession, path: str, full: DataFrame, queries: DataFrame, k: int = 5, spare: int = 4) -> DataFrame:
    """The ``k`` best records per query, found among the codes and ranked by their full vectors.

    Only ``k * spare`` records per query are looked up in ``full`` (id, values).
    """
    near = top_k_matches(read_compressed(spark, path), queries, k * spare).select("query_id", "id")
    scored = near.join(full.select("id", "values"), "id").join(queries.select("query_id", "qvec"), "query_id").select(
        "query_id", "id", dot("qvec", "values").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", ROUND_DECIMALS)), "id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
