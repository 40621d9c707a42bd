"""Language-agnostic, document-level features for text quality classification."""

from __future__ import annotations

import unicodedata
from collections import Counter
from itertools import pairwise
from operator import eq

import numpy as np

from tickertide.llm.batches import map_characters

CHARACTER_CLASSES = "lower upper digit space stop pause exclaim symbol broken".split()
WORD_FEATURES = (
    "words",
    "word_length",
    "longest_word",
    "distinct_words",
    "top_word",
    "stuttered_words",
    "repeated_pairs",
    "line_words",
    "repeated_lines",
    "finished_lines",
    "short_lines",
)
FEATURES = (*(f"{name}_share" for name in CHARACTER_CLASSES), *WORD_FEATURES)

# Common prose punctuation, keyed by character class.
_PUNCTUATION = {"stop": ".?。？؟।", "pause": ",;:'\"()-–’“”«»、，", "exclaim": "!！"}
_SENTENCE_ENDS = tuple(_PUNCTUATION["stop"] + _PUNCTUATION["exclaim"] + '"”»')


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        char_class = "space"
    elif category[0] in "LM":
        char_class = "upper" if category == "Lu" else "lower"
    elif category[0] == "N":
        char_class = "digit"
    elif category[0] == "C" or character == "�":
        char_class = "broken"
    else:
        char_class = next(
            (name for name, marks in _PUNCTUATION.items() if character in marks),
            "symbol",
        )
    return CHARACTER_CLASSES.index(char_class)


def _compute_word_features(text: str) -> tuple[float, ...]:
    words = text.split()
    if not words:
        return (0.0,) * len(WORD_FEATURES)
    counts = Counter(words)
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    return (
        len(words),
        sum(map(len, words)) / len(words),
        max(map(len, counts)),
        len(counts) / len(words),
        max(counts.values()) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        (len(words) - 1 - len(set(pairwise(words)))) / len(words),
        len(words) / len(lines),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
        sum(len(line) < 30 for line in lines) / len(lines),
    )


def compute_features(texts: list[str]) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Empty texts get all zeros."""
    lengths = np.array([len(text) for text in texts])
    class_ids = np.split(
        map_characters(texts, _classify_character), np.cumsum(lengths)[:-1]
    )
    counts = np.array(
        [np.bincount(ids, minlength=len(CHARACTER_CLASSES)) for ids in class_ids]
    )
    shares = counts / np.maximum(lengths, 1)[:, None]
    return np.hstack([shares, list(map(_compute_word_features, texts))]).astype(
        np.float32
    )
