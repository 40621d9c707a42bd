"""Clean post titles and extract uppercase tokens as candidate stock symbols."""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    instr,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from tickertide.functions.text import (
    NON_WORD_CHARACTER,
    WHITESPACE,
    WORD_BOUNDARY,
    WORD_CHARACTER,
    find_all,
)

# Uppercase letters not followed by a lowercase letter: two or more, or a single letter separated
# from another such letter by one whitespace character. The pattern has no repeated groups, so long
# titles cannot cause a stack overflow.
_TOKEN_PATTERN = f"[A-Z](?:[A-Z]+|(?<=[A-Z]{WHITESPACE}[A-Z])|(?={WHITESPACE}[A-Z](?![a-z])))(?![a-z])"

_SHARED_PREFIX_LENGTH = 3


def build_removal_pattern(words: Collection[str]) -> str:
    """Build a regex matching any of ``words`` as a whole word, plus trailing whitespace.

    Words are matched literally. If several match at the same position, the longest wins.
    """
    if not words:
        return "(?!)"
    first_chars = re.escape("".join(sorted({word[0] for word in words})))
    alternation = _build_trie_pattern(words, _SHARED_PREFIX_LENGTH)
    return (
        f"(?=[{first_chars}]){WORD_BOUNDARY}{alternation}{WORD_BOUNDARY}{WHITESPACE}*"
    )


def _build_trie_pattern(words: Collection[str], depth: int) -> str:
    """Build an alternation that branches on shared prefixes to avoid trying every word in turn."""
    if depth == 0 or len(words) == 1:
        branches = [
            re.escape(word)
            for word in sorted(words, key=lambda word: (-len(word), word))
        ]
    else:
        # Descending order puts the empty suffix last, so longer words are tried first.
        branches = [
            re.escape(first_char)
            + _build_trie_pattern([word[1:] for word in group], depth - 1)
            for first_char, group in groupby(
                sorted(words, reverse=True), key=lambda word: word[:1]
            )
        ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def clean_title(title: Column, pattern: str) -> Column:
    """Remove the words matched by a ``build_removal_pattern`` regex from the title.

    This runs before tokenization because removing a word changes which uppercase letters are
    adjacent: ``F AND GME`` mentions both stocks, while ``THE F`` mentions none.
    """
    return regexp_replace(title, pattern, "")


def split_on_word_boundaries(text: Column) -> Column:
    """Split the text into alternating word and non-word segments."""
    return find_all(text, f"{WORD_CHARACTER}++|{NON_WORD_CHARACTER}++")


def remove_spans(segments: Column, spans: Column) -> Column:
    """Rejoin ``split_on_word_boundaries`` segments, omitting each span and its trailing whitespace.

    Each span has a zero-based ``start`` and a ``length``, both in segments. Spans must be sorted,
    and a span that starts inside an already removed span is ignored.
    """

    def join_segments(start: Column, end: Column) -> Column:
        text = array_join(F.slice(segments, start + 1, end - start), "")
        return when(start == 0, text).otherwise(
            regexp_replace(text, rf"\A{WHITESPACE}+", "")
        )

    def make_state(text: Column, end: Column) -> Column:
        return struct(text.alias("text"), end.alias("end"))

    def remove_span(acc: Column, span: Column) -> Column:
        text = concat(acc["text"], join_segments(acc["end"], span["start"]))
        next_state = make_state(text, span["start"] + span["length"])
        return when(span["start"] >= acc["end"], next_state).otherwise(acc)

    def finish(acc: Column) -> Column:
        return concat(acc["text"], join_segments(acc["end"], size(segments)))

    return aggregate(spans, make_state(lit(""), lit(0)), remove_span, finish)


def capital_tokens(text: Column) -> Column:
    """Extract uppercase tokens in order, keeping duplicates; empty array for null text.

    Word boundaries are ignored, so ``myBB`` yields ``BB`` and ``GMEs`` yields ``GM``.
    """
    return find_all(coalesce(text, lit("")), _TOKEN_PATTERN)


def group_repeated_words(words: Column) -> Column:
    """Group identical words of an array into one string each: ``["AMC AMC ", "BB "]``.

    Sorting lets repeats within a title be counted without a shuffle or pairwise comparisons.
    The words must not contain spaces.
    """
    sorted_text = concat(array_join(sort_array(words), " "), lit(" "))
    return find_all(sorted_text, r"([^ ]+ )\1*+")


def get_group_word(group: Column) -> Column:
    """Return the word repeated in a ``group_repeated_words`` group."""
    return substring_index(group, " ", 1)


def group_size(group: Column) -> Column:
    """Return the number of words in a ``group_repeated_words`` group."""
    return (length(group) / instr(group, " ")).cast("long")
