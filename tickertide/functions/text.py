"""Unicode-aware whitespace and word helpers. Spark's trim and ``\\s`` are not Unicode-aware."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    upper,
)

WHITESPACE = r"\p{IsWhite_Space}"
NON_WHITESPACE = r"\P{IsWhite_Space}"

# Letters, digits and the underscore. The letter above U+FFFF is redundant in the class, but Java's
# lookbehind only steps by whole code points if the pattern has a literal supplementary character.
WORD_CHARACTER = "[\\p{L}\\p{N}_\N{DESERET CAPITAL LETTER LONG I}]"
NON_WORD_CHARACTER = f"[^{WORD_CHARACTER[1:]}"

# Avoid Java's \b, which treats combining marks (e.g. emoji variation selectors) as word characters.
WORD_BOUNDARY = f"(?:(?<!{WORD_CHARACTER})(?={WORD_CHARACTER})|(?!{WORD_CHARACTER})(?<={WORD_CHARACTER}))"


def find_all(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` from left to right; null for null text."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_on_whitespace(text: Column) -> Column:
    """Split the text on whitespace into non-empty tokens."""
    return find_all(text, f"{NON_WHITESPACE}+")


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_extract(text, f"(?s){NON_WHITESPACE}(?:.*{NON_WHITESPACE})?", 0)


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return array_join(split_on_whitespace(text), " ")


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(NON_WHITESPACE)


def is_uppercase(word: Column) -> Column:
    """Return whether the word has at least one cased letter and all cased letters are uppercase."""
    return (word == upper(word)) & (word != lower(word))
