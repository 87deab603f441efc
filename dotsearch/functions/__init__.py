"""Column-level building blocks (JVM-side expressions and small vectorised helpers)."""

from dotsearch.functions.text import (
    MISSING_TOKENS,
    clean_missing,
    compose,
    fill_missing,
    is_missing_token,
    normalize_query,
    null_missing_tokens,
    preview,
    shingles,
    tokens,
)
from dotsearch.functions.vectors import (
    INDEX_DIM,
    dot,
    hash_embed,
    hash_embed_tokens,
    is_valid_vector,
    is_zero_vector,
    vector_reason,
)

__all__ = [
    "MISSING_TOKENS",
    "INDEX_DIM",
    "clean_missing",
    "compose",
    "dot",
    "fill_missing",
    "hash_embed",
    "hash_embed_tokens",
    "is_missing_token",
    "is_valid_vector",
    "is_zero_vector",
    "normalize_query",
    "null_missing_tokens",
    "preview",
    "shingles",
    "tokens",
    "vector_reason",
]
