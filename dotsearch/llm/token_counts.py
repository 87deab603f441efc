"""Counting a text's unigram tokens without producing them.

A unigram tokenizer splits a word into the vocabulary pieces whose scores have
the largest sum.  To count them, an Aho-Corasick automaton lists the pieces that
end at each character, and dynamic programming carries the best score and its
number of pieces forward; no piece is stored.  The rules are those of the public
unigram tokenizers:

- white space becomes the marker U+2581, and a text begins with one;
- of equal sums the one whose last piece is longest wins;
- a character without a piece of its own may be an unknown token, scored 10 below
  the lowest piece, and neighbouring unknown tokens count as one.

Scores are minus the logarithm of the piece's rank, as frequencies fall by Zipf's
law: public vocabularies of byte-pair pieces carry ranks only.

Defined results for odd rows: a null or empty text has 0 tokens; repeated rows
count each for itself; extra columns are ignored.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dotsearch.llm.cache import WordCache
from dotsearch.session import ship_package

MARK = "▁"
UNKNOWN_PENALTY = 10.0
_SPACES = dict.fromkeys(map(ord, "\t\n\x0b\f\r"), " ")


def unigram_vocabulary(model_path: str) -> list[tuple[str, float]]:
    """(piece, score) of a sentencepiece model's ordinary pieces, best first.

    Pieces holding the marker anywhere but in front are left out, as a word never
    spans white space.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]
    ordinary = [p for p in pieces if MARK not in p[1:]]
    return [(p, -math.log(rank)) for rank, p in enumerate(ordinary, start=2)]


class TokenCounter:
    """Number of tokens of a text under a unigram vocabulary."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._single = {p for p, _ in vocabulary if len(p) == 1}
        self._unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self._words = WordCache(self.count_word)

    def count_word(self, word: str) -> int:
        """Tokens of one word, its marker included."""
        # best sum up to each character, its number of tokens, and whether its last one is unknown
        sums = [0.0] + [-math.inf] * len(word)
        counts = [0] * (len(word) + 1)
        unknown = [False] * (len(word) + 1)
        odd = deque(i for i, c in enumerate(word, start=1) if c not in self._single)

        def allow_unknown(at: int) -> None:
            if sums[at - 1] + self._unknown > sums[at]:
                sums[at] = sums[at - 1] + self._unknown
                counts[at] = counts[at - 1] + (not unknown[at - 1])
                unknown[at] = True

        # the automaton lists the pieces ending at a character from the longest to the shortest
        for end, (length, score) in self._pieces.iter(word):
            at = end + 1
            while odd and odd[0] < at:
                allow_unknown(odd.popleft())
            total = sums[at - length] + score
            if total > sums[at]:
                sums[at] = total
                counts[at] = counts[at - length] + 1
        for at in odd:
            allow_unknown(at)
        return counts[-1]

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self._words.__getitem__, _words(text)))


def _words(text: str) -> list[str]:
    """The text's words, each from its marker up to the next one."""
    spaced = text.translate(_SPACES)
    return [MARK + w for w in (spaced[1:] if spaced[0] == " " else spaced).split(" ")]


@cache
def _worker_counter(vocabulary: tuple[tuple[str, float], ...]) -> TokenCounter:
    """One counter, with its words, for all tasks of a Python worker."""
    return TokenCounter(list(vocabulary))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """(doc_id, n_tokens) of every row of ``docs``, over whole texts."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))  # as large as the vocabulary, whatever the table

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = _worker_counter(shared.value)
        for batch in texts:
            yield batch.map(count).astype("int64")

    return docs.select("doc_id", tokens(F.col("text")).alias("n_tokens"))
