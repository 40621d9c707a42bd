"""Group spelling variants by mapping each rare word to a frequent word at edit distance 1.

A single insertion, deletion or substitution changes a word's letter-count vector by a squared
distance of at most 2. One matrix product gives all pairwise distances between two blocks of these
vectors, and only candidate pairs within that bound are compared letter by letter.

A block holds words of two consecutive lengths. An edit also leaves either the first or the second
half of the shorter word unchanged, so words are bucketed by each half and blocks are compared only
within a bucket. When too many words share a half (a hot key), the window in which they may differ
is bisected again. A bucket that still exceeds the block size is split into several blocks, and each
pair of blocks (a tile) is one unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    stack,
    struct,
    when,
    xxhash64,
)

from tickertide.llm.salting import salted_join, salt_bitmask_agg, with_salt
from tickertide.llm.words import ascii_lower, sanitise_text
from tickertide.operators.graph import symmetrise_edges
from tickertide.operators.lookup import Lookup
from tickertide.workspace import materialize_as_table

# ASCII letters and the upper quarter of Latin-1.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

MIN_LETTERS = 6
MIN_COUNT = 5
DOMINANCE_RATIO = 5
BLOCK_WORDS = 1024

_BLOCK_LETTERS = 1 << 20
_COUNT_COLUMNS = 128
_MAX_SQUARED_COUNT_DISTANCE = 2
# Tiling replicates a word once per block in its bucket, while bisecting its window makes two copies.
_HOT_BUCKET_BLOCKS = 4

# A window covers the edits at positions [``start``, ``end``) in words of a given length.
_WINDOW_KEYS = ["length", "start", "end"]
_BUCKET_KEYS = [*_WINDOW_KEYS, "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "first", "second"]


def extract_words(
    docs: DataFrame, min_letters: int = 1, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_letters`` letters.

    Only A-Z is lowercased. Null or empty texts produce no words, long texts are not truncated, and
    duplicate rows produce their words again. Other columns are ignored.
    """
    matches = regexp_extract_all(
        sanitise_text(), lit(f"{letter_pattern}{{{min_letters},}}+"), 0
    )
    words = docs.select("doc_id", explode(matches).alias("word"))
    return words.withColumn("word", ascii_lower(col("word")))


def _to_code_points(words: list[str], width: int) -> np.ndarray:
    """Encode words as a matrix of code points, one row per word, padded with -1."""
    codes = np.full((len(words), width), -1, np.int32)
    is_letter = np.arange(width) < np.fromiter(map(len, words), np.int64)[:, None]
    codes[is_letter] = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
    return codes


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    """Return the letter-count vector of each word.

    Letters of a large alphabet share columns, but an edit still changes at most two counts.
    """
    rows, positions = np.nonzero(codes >= 0)
    letters, columns = np.unique(codes[rows, positions], return_inverse=True)
    width = min(len(letters), _COUNT_COLUMNS)
    flat_counts = np.bincount(
        rows * width + columns % width, minlength=len(codes) * width
    )
    return flat_counts.reshape(len(codes), width).astype(np.float64)


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs from two letter-count blocks that may be one edit apart."""
    squared_distances = -2 * (left @ right.T)
    squared_distances += np.square(left).sum(1)[:, None]
    squared_distances += np.square(right).sum(1)
    return np.nonzero(squared_distances <= _MAX_SQUARED_COUNT_DISTANCE)


def _find_edit_position(shorter: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the first mismatch position for each pair of rows one edit apart, otherwise -1."""
    differs = shorter != other
    position = differs.argmax(1)
    is_after = np.arange(shorter.shape[1] - 1) >= position[:, None]
    is_insertion = ~((shorter[:, :-1] != other[:, 1:]) & is_after).any(1)
    return np.where(
        np.where(other[:, -1] < 0, differs.sum(1) == 1, is_insertion), position, -1
    )


def _find_tile_pairs(
    codes: np.ndarray,
    block_ids: np.ndarray,
    first_block: int,
    second_block: int,
    window: range,
) -> Iterator[np.ndarray]:
    """Yield the row pairs from two blocks that are one edit apart and first differ in ``window``."""
    counts = _letter_counts(codes)
    is_longer = codes[:, -1] >= 0
    batch_size = max(1, _BLOCK_LETTERS // codes.shape[1])
    for left_block, right_block in sorted(
        {(first_block, second_block), (second_block, first_block)}
    ):
        left = np.flatnonzero((block_ids == left_block) & ~is_longer)
        right = np.flatnonzero(block_ids == right_block)
        rows, columns = find_candidate_pairs(counts[left], counts[right])
        pairs = np.stack([left[rows], right[columns]])
        pairs = pairs[:, is_longer[pairs[1]] | (pairs[0] < pairs[1])]
        for start in range(0, pairs.shape[1], batch_size):
            batch = pairs[:, start : start + batch_size]
            position = _find_edit_position(codes[batch[0]], codes[batch[1]])
            yield batch[:, (position >= window.start) & (position < window.stop)]


def _compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
    length, start, end, _, first_block, second_block = (value.as_py() for value in key)
    words = tile["word"]
    codes = _to_code_points(words.to_pylist(), length + 1)
    pairs = _find_tile_pairs(
        codes, tile["block"].to_numpy(), first_block, second_block, range(start, end)
    )
    source, target = np.hstack([np.empty((2, 0), np.int64), *pairs])
    return pa.table({"source": words.take(source), "target": words.take(target)})


def _bisect_windows(members: DataFrame) -> DataFrame:
    """Emit a row for each half of a window, hashing the letters beyond that half as ``outside``."""
    word = col("word")
    start = col("start")
    end = col("end")
    middle = shiftright(start + end, 1)
    halves = stack(lit(2), start, middle, middle, end).alias("start", "end")
    outside_hash = xxhash64(F.left(word, start), F.right(word, col("length") - end))
    return members.select(word, "length", halves).withColumn("outside", outside_hash)


def _without_crowds(words: DataFrame, max_size: Column) -> Iterator[DataFrame]:
    """Assign words to windows covering all their positions, bisecting until no hot keys remain.

    Each word is listed under its own length and that length minus one. Two words one edit apart
    match outside any window containing the edit, so bisection keeps them in the same group. Groups
    hold at most ``max_size`` words, except for single-position windows, which the alphabet bounds.
    """
    word = col("word")
    length = col("length")
    group_keys = [*_WINDOW_KEYS, "outside"]
    lengths = explode(array(F.length(word), F.length(word) - 1)).alias("length")
    pending = words.select(word, lengths).filter(length > 0)
    pending = pending.withColumns({"start": lit(0), "end": length + 1})
    while True:
        members = _bisect_windows(pending)
        sizes = (
            members.filter(col("end") - col("start") > 1).groupBy(*group_keys).count()
        )
        hot_keys = Lookup.measured(
            materialize_as_table(sizes.filter(col("count") > max_size))
        )
        if not hot_keys.size_bytes:
            yield members
            return
        yield hot_keys.join_to(members, group_keys, "left_anti")
        pending = materialize_as_table(
            hot_keys.join_to(members, group_keys, "left_semi")
        )


def _assign_tiles(words: DataFrame, block_words: int) -> DataFrame:
    """Replicate each word to every tile that includes its block, for each of its windows."""
    word, length = col("word"), col("length")
    block_size = greatest(
        lit(1), least(lit(block_words), floor(_BLOCK_LETTERS / length))
    )
    members = reduce(
        DataFrame.unionByName, _without_crowds(words, _HOT_BUCKET_BLOCKS * block_size)
    )
    # Buckets average half a block, so few need to be split.
    bucket_count = ceil(2 * count("*") / block_size).alias("buckets")
    buckets_per_window = Lookup.measured(
        materialize_as_table(members.groupBy(*_WINDOW_KEYS).agg(bucket_count))
    )
    members = with_salt(buckets_per_window.join_to(members, _WINDOW_KEYS), "word")
    members = members.withColumn("bucket", pmod("outside", "buckets"))
    block_count = ceil(count("*") / block_size).alias("blocks")
    blocks_per_bucket = members.groupBy(*_BUCKET_KEYS).agg(
        block_count, salt_bitmask_agg()
    )
    return (
        salted_join(members, blocks_per_bucket, _BUCKET_KEYS)
        .withColumn("block", pmod(xxhash64(word, length), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"first": least("block", "other"), "second": greatest("block", "other")}
        )
        .select(*_TILE_KEYS, "block", word)
    )


def find_one_edit_pairs(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Return one ``source, target`` row per pair of distinct ``word`` values at edit distance 1.

    ``block_words`` controls the size of a task's matrices and does not affect the result.
    """
    num_partitions = max(
        words.sparkSession.sparkContext.defaultParallelism, words.rdd.getNumPartitions()
    )
    tiles = (
        _assign_tiles(words, block_words)
        .repartition(num_partitions, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
    )
    return tiles.applyInArrow(_compare_tile, "source string, target string")


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return ``word`` and ``root`` for words with a ``form``, propagating roots level by level.

    A form joins only to words one edit away, so there are no hot keys. Word frequency falls by at
    least the dominance ratio at each level, so few iterations are needed.
    """
    edges = forms.select("word", "form").dropna()
    frontier = forms.filter(col("form").isNull()).select(
        "word", col("word").alias("root")
    )
    resolved = frontier.limit(0)
    while not frontier.isEmpty():
        frontier = materialize_as_table(
            edges.join(frontier.toDF("form", "root"), "form").drop("form")
        )
        resolved = resolved.union(frontier)
    return resolved


def _most_frequent(word_col: str, count_col: str) -> Column:
    return F.min(
        struct((-col(count_col)).alias("negated"), col(word_col).alias("word"))
    )


def group_spellings(
    occurrences: DataFrame,
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Find the canonical spelling of each word, given one ``word`` row per occurrence.

    Returns one row per word with at least ``min_letters`` code points and ``min_count`` occurrences:

    - ``word``: the word itself.
    - ``form``: the most frequent word one edit away, if it occurs at least ``dominance`` times as
      often, otherwise null.
    - ``root``: the word reached by following ``form`` transitively.
    - ``n``: the word's occurrence count.
    - ``n_near``: the number of words one edit away.
    - ``form_n``: the occurrence count of ``form``.

    Ties between equally frequent forms go to the first in code point order. Null and empty words
    are excluded, and there is no maximum word length. Other columns are ignored, and empty input
    produces no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "the dominance must be above 1, or two words could be each other's form"
        )
    word_counts = materialize_as_table(
        occurrences.filter(F.length("word") >= max(min_letters, 1))
        .groupBy(make_valid_utf8("word").alias("word"))
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )
    neighbour_stats = (
        symmetrise_edges(find_one_edit_pairs(word_counts, block_words))
        .join(word_counts.toDF("target", "n"), "target")
        .groupBy(col("source").alias("word"))
        .agg(count("*").alias("n_near"), _most_frequent("target", "n").alias("best"))
    )
    dominant_form = when(-col("best.negated") >= dominance * col("n"), col("best"))
    forms = materialize_as_table(
        word_counts.join(neighbour_stats, "word", "left").select(
            "word",
            dominant_form["word"].alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            (-dominant_form["negated"]).alias("form_n"),
        )
    )
    return forms.join(_resolve_roots(forms), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
