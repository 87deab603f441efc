"""Finding benchmark passages in training documents by the q-gram lemma.

If a passage of m characters occurs in a text with at most e edits, the two share
at least m - Q + 1 - Q * e of the passage's q-grams, all within e diagonals of each
other (a diagonal is a place in the text minus a place in the passage).  Shared
q-grams are counted in overlapping bands of diagonals, bands under the bound are
skipped, and an alignment inside the band confirms the rest.  The filter loses no
occurrence within the edit budget.

Case, punctuation and white space are ignored, typographic marks like plain ones.  The benchmark is sent to the tasks
in blocks of bounded size; documents are read in place and never shuffled.

Passages under ``MIN_PASSAGE`` bytes are found where they stand word for word, without
edits.  A single short word is reported but is no reason to drop a document.

Defined results for odd rows: null or empty texts hold and match nothing; repeated
passages count as one; a repeated document gives its rows again; extra columns are
ignored by ``benchmark_matches`` and kept by ``drop_contaminated``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotsearch.session import ship_package

Q = 12
#: Edits allowed, as a share of the passage's characters.
EDIT_SHARE = 0.06
#: Shorter passages must match exactly, from word to word.
MIN_PASSAGE = 30
#: Bytes of benchmark text that a task holds at once.
BLOCK_BYTES = 16 << 20

_TABLE_BITS = 20
#: ASCII characters but letters and digits, and in UTF-8 U+00A0 to U+00BF, general punctuation with its
#: spaces, CJK punctuation and full-width marks.
_OTHER = re.compile(rb"(?:[\x00-/:-@\[-`{-\x7f]|\xc2[\xa0-\xbf]|\xe2[\x80\x81][\x80-\xbf]|\xe3\x80[\x80-\xbf]"
                    rb"|\xef\xbc[\x80-\x8f\x9a-\xa0])+")


def normalise(text: str | None) -> bytes:
    """Lower-case letters and digits, with one space for anything between them."""
    return _OTHER.sub(b" ", (text or "").lower().encode("utf-8", "replace")).strip()


def _grams(data: bytes) -> np.ndarray:
    """A 64-bit hash of each run of ``Q`` bytes."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", data, 0, (1,))
    return (eight[:n] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[Q - 8:Q - 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F))


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def align(passage: bytes, region: bytes, budget: int) -> tuple[int, int] | None:
    """(edits, end in ``region``) of the passage's best occurrence, or None above the budget."""
    at = region.find(passage)
    if at >= 0:
        return 0, at + len(passage)
    # one column of the alignment at a time, as the differences between neighbouring rows, a bit per row
    # (Myers 1999); an occurrence may begin anywhere
    places: dict[int, int] = {}
    for i, c in enumerate(passage):
        places[c] = places.get(c, 0) | 1 << i
    last = 1 << len(passage) - 1
    every = 2 * last - 1
    more, less = every, 0
    edits = len(passage)
    best, end = budget + 1, 0
    for at, c in enumerate(region, start=1):
        equal = places.get(c, 0)
        kept = equal | less
        level = ((equal & more) + more ^ more) | equal
        up, down = less | every & ~(level | more), more & level
        if up & last:
            edits += 1
        elif down & last:
            edits -= 1
            if edits < best:
                best, end = edits, at
        up <<= 1
        more, less = (down << 1 | ~(kept | up)) & every, up & kept
    return (best, end) if best <= budget else None


class PassageIndex:
    """Finds a block of benchmark passages in texts."""

    def __init__(self, passages: list[tuple[int, bytes]]):
        self._short: dict[bytes, list[tuple[int, bytes]]] = {}  # by first word
        for i, t in passages:
            if len(t) < MIN_PASSAGE:
                self._short.setdefault(t.partition(b" ")[0], []).append((i, t))
        passages = [(i, t) for i, t in passages if len(t) >= MIN_PASSAGE]
        self._ids = [i for i, _ in passages]
        self._texts = [t for _, t in passages]
        grams = [_grams(t) for t in self._texts]
        hashes = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._passage = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self._place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self._seen = np.zeros(1 << _TABLE_BITS, bool)
        self._seen[_slot(self._hashes)] = True
        size = np.array([len(t) for t in self._texts], np.int64)
        self._budget = np.minimum((size * EDIT_SHARE).astype(np.int64), (size - Q) // Q)
        self._bound = size - Q + 1 - Q * self._budget

    def find(self, data: bytes) -> list[tuple[int, int, int, int]]:
        """(passage id, start, end, edits) of every occurrence in normalised ``data``."""
        return self._find_long(data) + (self._find_short(data) if self._short else [])

    def _find_short(self, data: bytes) -> list[tuple[int, int, int, int]]:
        found = []
        at = 0
        for word in data.split(b" "):
            for i, t in self._short.get(word, ()):
                end = at + len(t)
                if data.startswith(t, at) and data[end:end + 1] in (b"", b" "):
                    found.append((i, at, end, 0))
            at += len(word) + 1
        return found

    def _find_long(self, data: bytes) -> list[tuple[int, int, int, int]]:
        grams = _grams(data)
        at = np.flatnonzero(self._seen[_slot(grams)])
        low = np.searchsorted(self._hashes, grams[at], "left")
        n = np.searchsorted(self._hashes, grams[at], "right") - low
        if not n.any():
            return []
        hit = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        passage, diagonal = self._passage[hit], np.repeat(at, n) - self._place[hit]
        order = np.lexsort((diagonal, passage))
        diagonal = diagonal[order]
        count = np.bincount(passage, minlength=len(self._ids))
        ends = np.cumsum(count)
        found = []
        for p in np.flatnonzero((count >= self._bound) & (self._bound > 0)):
            own = diagonal[ends[p] - count[p]:ends[p]]
            budget, size = int(self._budget[p]), len(self._texts[p])
            # hits within 2 * budget diagonals of the one a band begins with
            inside = np.searchsorted(own, own + 2 * budget, "right") - np.arange(len(own))
            done = None
            for start in own[inside >= self._bound[p]].tolist():
                if done is not None and start < done:
                    continue
                done = start + 2 * budget  # these diagonals lie in the region aligned now
                begin = max(0, start - budget)
                match = align(self._texts[p], data[begin:start + 3 * budget + size], budget)
                if match:
                    end = begin + match[1]
                    found.append((self._ids[p], max(0, end - size), end, match[0]))
                    done = end - budget
        return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES,
                      single_words: bool = True) -> DataFrame:
    """One row per benchmark passage found in a document.

    Columns: ``doc_id``, ``item_id``, ``start`` and ``end`` in the document's
    normalised bytes, and ``edits``.  Without ``single_words``, passages of one short
    word are not searched for.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    schema = "doc_id long, item_id long, start long, end long, edits long"

    def in_block(block: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()  # about block_bytes
        passages = [(r.item_id, t) for r in rows if (t := normalise(r.text))
                    and (single_words or b" " in t or len(t) >= MIN_PASSAGE)]
        shared = spark.sparkContext.broadcast(passages)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(shared.value)
            for batch in batches:
                found = [(doc_id.as_py(), *m) for doc_id, text in zip(batch.column(0), batch.column(1))
                         for m in index.find(normalise(text.as_py()))]
                columns = list(zip(*found)) if found else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 names=["doc_id", "item_id", "start", "end", "edits"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)

    out = in_block(0)
    for block in range(1, blocks):
        out = out.unionByName(in_block(block))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    dirty = benchmark_matches(docs, benchmark, single_words=False).select("doc_id").distinct()
    return docs.join(dirty, "doc_id", "left_anti").select(*docs.columns)
