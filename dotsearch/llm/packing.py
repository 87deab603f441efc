"""Packing tokenised documents into training sequences of equal cost.

Attention makes a document of n tokens cost about ``LINEAR * n + QUADRATIC * n^2``.
Documents are placed longest first, each into the sequence of lowest cost so far
that still has room for it.  There are just as many sequences as the tokens fill,
so towards the end a document may fit nowhere whole; it is then cut to fill the
emptiest sequence and its rest is placed like any other.  Every token lands in
exactly one piece and all sequences but one of a group are full.

A task packs its documents in groups of a bounded number of tokens as it reads
them.  No document crosses the network, memory stays at one group whatever the
partition holds, and one sequence per group is padded.

Defined results for odd rows: a null text counts as empty and yields its end
token only; repeated rows are packed each for itself; extra columns are ignored;
an empty table gives an empty result.
"""

from __future__ import annotations

import os
import struct
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dotsearch.llm.cache import WordCache
from dotsearch.session import ship_package

SEQUENCE_TOKENS = 4096
GROUP_TOKENS = 4 << 20
LINEAR = 1.0
#: At this weight a 4096-token document costs twice its linear part.
QUADRATIC = 1 / 4096


class WordTokenizer:
    """Token ids of whole texts from a tokenizer whose tokens never span white space.

    Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` as
    little-endian unsigned 32-bit integers.  Each distinct word is tokenised once;
    plain words go straight to the byte-pair model, any other through the whole
    tokenizer.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._words = WordCache(self._word)
        # byte-level models write bytes that are no visible Latin-1 character as characters from U+0100 on
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
        self._byte_names = {b: 256 + n for n, b in enumerate(hidden)}

    def _word(self, word: str) -> bytes:
        if not word:
            return b""
        stem = word.rstrip(".,")
        tail = word[len(stem):]
        lower = stem.lower()
        if len(tail) < 2 and lower.isalpha() and (stem.isascii() or "Σ" not in stem and unicodedata.is_normalized(
                "NFC", stem) and unicodedata.is_normalized("NFC", lower)):
            if not lower.isascii():
                lower = lower.encode().decode("latin-1").translate(self._byte_names)
            ids = [t.id for t in self._model.tokenize(lower)]
            if tail:
                ids += [t.id for t in self._model.tokenize(tail)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer, with its words, for all tasks of a Python worker."""
    return WordTokenizer(path)


def assign(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places documents of the given positive lengths into the fewest sequences that hold them.

    Returns parallel arrays: document, start in the document, length and sequence
    of each piece.  Pieces of a sequence are listed in their order there.
    """
    n = -(-int(lengths.sum()) // capacity)
    room = np.full(n, capacity)
    cost = np.zeros(n)
    pieces = []
    whole = 0
    rest = []
    for doc, length in enumerate(lengths.tolist()):
        full = length // capacity
        for k in range(full):
            pieces.append((doc, k * capacity, capacity, whole))
            whole += 1
        if length % capacity:
            rest.append((length % capacity, doc, full * capacity))
    room[:whole] = 0
    rest.sort(key=lambda x: (-x[0], x[1]))
    for length, doc, start in rest:
        while length:
            fits = room >= length
            if fits.any():
                seq, take = int(np.where(fits, cost, np.inf).argmin()), length
            else:
                seq = int(room.argmax())
                take = int(room[seq])
            pieces.append((doc, start, take, seq))
            room[seq] -= take
            cost[seq] += LINEAR * take + QUADRATIC * take * take
            start, length = start + take, length - take
    placed = np.array(pieces, np.int64).reshape(-1, 4)
    placed = placed[np.argsort(placed[:, 3], kind="stable")]
    return placed[:, 0], placed[:, 1], placed[:, 2], placed[:, 3]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row per piece of a document.

    Columns: ``doc_id``; ``start``, the document's tokens before the piece;
    ``ids``, its token ids as little-endian unsigned 32-bit integers;
    ``doc_tokens``, the document's tokens with ``end_id``; ``sequence_id``; and
    ``offset``, the piece's place in the sequence.  ``tokenizer_path`` names a
    tokenizer file that every executor has.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_tokenizer(tokenizer_path)
        next_sequence = TaskContext.get().partitionId() << 33
        doc_ids: list = []
        tokens: list[bytes] = []
        held = 0

        def group() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence
            lengths = np.array([len(t) // 4 for t in tokens])
            doc, start, length, seq = assign(lengths, capacity)
            before = np.cumsum(length) - length
            first = np.r_[True, seq[1:] != seq[:-1]]
            offset = before - np.maximum.accumulate(np.where(first, before, 0))
            for at in range(0, len(doc), 2000):
                rows = range(at, min(at + 2000, len(doc)))
                part = slice(at, at + 2000)
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc_ids[doc[i]] for i in rows], id_kind),
                    pa.array(start[part]),
                    pa.array([tokens[doc[i]][4 * start[i]:4 * (start[i] + length[i])] for i in rows], pa.binary()),
                    pa.array(lengths[doc[part]]),
                    pa.array(seq[part] + next_sequence),
                    pa.array(offset[part])], names=schema.names)
            next_sequence += int(seq[-1]) + 1

        for batch in batches:
            id_kind = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                tokens.append(encode(text.as_py() or "") + end)
                held += len(tokens[-1]) // 4
                if held >= group_tokens:
                    yield from group()
                    doc_ids, tokens, held = [], [], 0
        if tokens:
            yield from group()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
