"""A bounded cache of values computed per word inside a Python worker."""

from __future__ import annotations

from collections.abc import Callable


class WordCache(dict):
    """Maps a word to ``make(word)``, computing each word once until the cache is full.

    Words repeat so often that most lookups are plain dictionary reads.  A full
    cache starts over empty and long words are not kept, which bounds the worker's
    memory and changes no result.
    """

    #: In text without spaces a word may be a paragraph, which seldom comes again.
    LONGEST = 64

    def __init__(self, make: Callable, limit: int = 600_000):
        super().__init__()
        self._make = make
        self._limit = limit

    def __missing__(self, word):
        if len(self) >= self._limit:
            self.clear()
        value = self._make(word)
        if len(word) <= self.LONGEST:
            self[word] = value
        return value
