"""Text encoders behind one interface: ``name``, ``dim`` and ``column(text)``.

* ``HashingEncoder`` -- signed feature hashing of lower-cased letter/digit
  tokens, written as Spark expressions (no Python worker).
* ``PythonHashingEncoder`` -- the same function computed in a pandas UDF; it
  exercises the batched UDF path that model encoders use and must agree with
  ``HashingEncoder`` exactly.
* ``OnnxSentenceEncoder`` -- a sentence-transformer exported to ONNX (for
  example a 384-dimension MiniLM), run with onnxruntime inside the Python
  workers: the model is loaded once per worker process and texts are encoded
  in batches of ``batch_size``.  Mean pooling and L2 normalisation follow the
  sentence-transformers recipe.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dotsearch.functions.vectors import HASH_ENCODER_NAME, INDEX_DIM, INDEX_METRIC, MODEL_ENCODER_NAME, hash_embed

try:
    import regex as _regex
except ImportError:  # the hashing UDF falls back to a slower pure-Python scan
    _regex = None


class Encoder:
    name: str
    dim: int

    def column(self, text: Column | str) -> Column:
        raise NotImplementedError

    def recorded(self, text: Column | str, out: str = "values") -> Column:
        """The vector column named ``out`` with encoder, dimension and metric recorded on it.

        Spark keeps column metadata through renames and Parquet writes, so an
        index built from this column carries the name of its encoder.
        """
        meta = {"encoder": self.name, "dim": self.dim, "metric": INDEX_METRIC}
        return self.column(text).alias(out, metadata=meta)


def recorded_encoder(index: DataFrame, vec_col: str = "values") -> str | None:
    """The encoder name recorded on an index's vector column, if any."""
    return index.schema[vec_col].metadata.get("encoder")


class HashingEncoder(Encoder):
    def __init__(self, dim: int = INDEX_DIM, name: str = HASH_ENCODER_NAME):
        self.dim = dim
        self.name = name

    def column(self, text: Column | str) -> Column:
        return hash_embed(text, self.dim)


def _py_tokens(text: str) -> list[str]:
    low = text.lower()
    if _regex is not None:
        return _regex.findall(r"[\p{L}\p{N}]+", low)
    out, cur = [], []
    import unicodedata

    for ch in low:
        if unicodedata.category(ch)[0] in "LN":
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def py_hash_vector(text: str | None, dim: int = INDEX_DIM) -> np.ndarray:
    """Plain-Python implementation of the hashing encoder for one text (used by tests and the UDF path)."""
    v = np.zeros(dim, dtype=np.float64)
    for tok in _py_tokens(text or ""):
        h = hashlib.md5(tok.encode("utf-8")).hexdigest()
        v[int(h[:8], 16) % dim] += 1.0 if h[8] < "8" else -1.0
    n = float(np.sqrt((v * v).sum()))
    return (v / n if n > 0 else v).astype(np.float32)


class PythonHashingEncoder(Encoder):
    def __init__(self, dim: int = INDEX_DIM, name: str = HASH_ENCODER_NAME, batch_size: int = 100):
        self.dim = dim
        self.name = name
        self.batch_size = batch_size

    def column(self, text: Column | str) -> Column:
        dim, bs = self.dim, self.batch_size

        @F.pandas_udf("array<float>")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for s in batches:
                vals = s.tolist()
                out = []
                for start in range(0, len(vals), bs):
                    out.extend(py_hash_vector(t, dim) for t in vals[start:start + bs])
                yield pd.Series(out, index=s.index)

        return encode(F.col(text) if isinstance(text, str) else text)


def mean_pool_normalize(hidden: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean of token vectors under the attention mask, then L2 normalisation."""
    m = mask[..., None].astype(np.float32)
    return _normalised((hidden * m).sum(axis=1) / np.clip(m.sum(axis=1), 1e-9, None))


def _normalised(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.clip(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12, None)).astype(np.float32)


def token_windows(ids: list[int], most: int) -> list[list[int]]:
    """A text's ids cut into windows of at most ``most``, each with the text's first and last id around it."""
    if len(ids) <= most:
        return [ids]
    inner, step = ids[1:-1], most - 2
    return [[ids[0], *inner[at:at + step], ids[-1]] for at in range(0, len(inner), step)]


#: Batches of texts that are tokenised at once.
TOKENISED_BATCHES = 10
#: Tokens per window for which a full batch has room; longer windows go in smaller batches.
ROOM_PER_WINDOW = 64


def encode_texts(texts: list[str | None], tokenizer, session, batch_size: int = 100, max_tokens: int = 256) -> list[np.ndarray]:
    """Encode texts with a loaded tokenizer and ONNX session, ``batch_size`` windows at a time.

    A text longer than the model takes is read in windows, whose token vectors are averaged
    as if it were one.  Null counts as empty.  Long windows go in smaller batches, as the
    model's memory grows with a batch's tokens.
    """
    most = TOKENISED_BATCHES * batch_size
    if len(texts) > most:
        return [vector for start in range(0, len(texts), most)
                for vector in encode_texts(texts[start:start + most], tokenizer, session, batch_size, max_tokens)]
    names = {i.name for i in session.get_inputs()}
    windows = [(row, w) for row, found in enumerate(tokenizer.encode_batch(["" if t is None else t for t in texts]))
               for w in token_windows([i for i, seen in zip(found.ids, found.attention_mask) if seen], max_tokens)]
    windows.sort(key=lambda w: len(w[1]))  # windows of like length need little padding
    sums, counts = None, np.zeros(len(texts))
    while windows:
        longest = max(1, len(windows[-1][1]))
        size = max(1, min(batch_size, batch_size * ROOM_PER_WINDOW // longest))
        part, windows = windows[-size:], windows[:-size]
        ids = np.zeros((len(part), longest), np.int64)
        mask = np.zeros_like(ids)
        for i, (_, w) in enumerate(part):
            ids[i, :len(w)] = w
            mask[i, :len(w)] = 1
        feeds = {"input_ids": ids, "attention_mask": mask}
        if "token_type_ids" in names:
            feeds["token_type_ids"] = np.zeros_like(ids)
        hidden = session.run(None, feeds)[0]
        hidden *= mask[..., None].astype(np.float32)
        if sums is None:
            sums = np.zeros((len(texts), hidden.shape[-1]))
        rows = [row for row, _ in part]
        np.add.at(sums, rows, hidden.sum(axis=1))
        np.add.at(counts, rows, mask.sum(axis=1))
    return [] if sums is None else list(_normalised(sums / np.maximum(counts, 1)[:, None]))


_LOADED: dict[str, tuple] = {}


def _loaded(files: Broadcast) -> tuple:
    """Tokenizer and model of the broadcast files, loaded once per Python worker."""
    key, model, tokenizer = files.value
    if key not in _LOADED:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1  # Spark runs one task per core
        # batches differ in length, and memory kept for every length seen would only grow
        options.enable_cpu_mem_arena = options.enable_mem_pattern = False
        tok = Tokenizer.from_str(tokenizer)
        tok.no_truncation()
        tok.no_padding()
        _LOADED.clear()
        _LOADED[key] = tok, onnxruntime.InferenceSession(model, options, providers=["CPUExecutionProvider"])
    return _LOADED[key]


class OnnxSentenceEncoder(Encoder):
    """A sentence encoder exported to ONNX, given as the contents of its two files.

    The files are sent to the executors as a broadcast, so they may lie anywhere that Spark
    or the caller can read.
    """

    #: The model and its tokenizer are refused above this size.
    MOST_BYTES = 1 << 30

    def __init__(self, spark: SparkSession, model: bytes, tokenizer: str, dim: int = INDEX_DIM,
                 name: str = MODEL_ENCODER_NAME, batch_size: int = 100, max_tokens: int = 256):
        if len(model) + len(tokenizer) > self.MOST_BYTES:
            raise ValueError("the encoder's files are too large to send to every executor")
        self.dim = dim
        self.name = name
        self.batch_size = batch_size
        self.max_tokens = max_tokens
        self._files = spark.sparkContext.broadcast((hashlib.sha256(model).hexdigest(), bytes(model), tokenizer))

    @classmethod
    def from_table(cls, files: DataFrame, **options) -> OnnxSentenceEncoder:
        """The encoder whose ``model.onnx`` and ``tokenizer.json`` are rows (name, content) of ``files``."""
        found = {r.name: bytes(r.content) for r in files.filter(
            F.col("name").isin("model.onnx", "tokenizer.json")).select("name", "content").collect()}
        return cls(files.sparkSession, found["model.onnx"], found["tokenizer.json"].decode("utf-8"), **options)

    def column(self, text: Column | str) -> Column:
        files, batch_size, max_tokens = self._files, self.batch_size, self.max_tokens
        most = TOKENISED_BATCHES * batch_size

        @F.pandas_udf("array<float>")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            tokenizer, session = _loaded(files)
            for s in batches:
                for start in range(0, len(s), most):  # vectors are much larger than texts, so few are held
                    yield pd.Series(encode_texts(s.iloc[start:start + most].tolist(), tokenizer, session, batch_size, max_tokens))

        return encode(F.col(text) if isinstance(text, str) else text)


def embed_text(df: DataFrame, text_col: str, encoder: Encoder | None = None, out: str = "values") -> DataFrame:
    """Adds the encoder's vector of ``text_col`` as ``out``."""
    enc = encoder or HashingEncoder()
    return df.withColumn(out, enc.column(text_col))


def embed_queries(queries: DataFrame, encoder: Encoder, index_encoder: str | DataFrame | None,
                  text_col: str = "query_text", out: str = "values") -> DataFrame:
    """Encode query texts with the index's own encoder; refuse any other.

    ``index_encoder`` is the encoder name recorded with the index, or the index
    DataFrame itself (its vector column's recorded encoder is used).
    """
    if isinstance(index_encoder, DataFrame):
        index_encoder = recorded_encoder(index_encoder)
    if index_encoder is None:
        raise ValueError("the index records no encoder; name the one it was built with")
    if index_encoder != encoder.name:
        raise ValueError(
            f"query encoder {encoder.name!r} differs from the index encoder {index_encoder!r}"
        )
    return queries.filter(F.col(text_col).isNotNull()).withColumn(out, encoder.recorded(text_col, out))
