"""Text normalisation, tokenisation patterns, and word and shingle hashing."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    translate,
    when,
)

# Words are delimited by ASCII whitespace, matching ``bytes.split`` exactly.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z, with a fast path for pure ASCII text."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(translated)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def position_multipliers(length: int) -> np.ndarray:
    """Return one odd multiplier per position, used to make a sum of hashes order-sensitive."""
    return mix64(np.arange(1, length + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def shingle_hashes(words: Sequence[bytes], length: int) -> np.ndarray:
    """Return a 64-bit hash of each ``length``-word shingle. Requires at least ``length`` words."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.correlate(hashes, position_multipliers(length), "valid")


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each n in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
