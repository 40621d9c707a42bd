from __future__ import annotations

from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode

from tests.llm.corpora import create_documents_df, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows
from tickertide.llm import spelling
from tickertide.llm.spelling import group_spellings, extract_words, find_one_edit_pairs


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def brute_force_corrections(counts: dict[str, int]) -> list[tuple]:
    vocabulary = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    neighbours = {
        word: [other for other in vocabulary if is_one_edit_apart(word, other)]
        for word in vocabulary
    }
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates, key=lambda other: (-vocabulary[other], other), default=None
        )
        if best and vocabulary[best] >= 5 * vocabulary[word]:
            corrections[word] = best

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            vocabulary.get(corrections.get(word)),
        )
        for word, n in vocabulary.items()
    ]


def occurrences(spark, counts: dict):
    counts_df = create_df(spark, "word string, times int", counts.items())
    exploded_word = explode(array_repeat("word", col("times"))).alias("word")
    return with_conflicting_columns(counts_df.select(exploded_word))


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    texts = ["ÉCOLE d'Été, STRAßE×2x", None, "", "Ābcdef 🚀" + "A" * 100_000]
    words_df = extract_words(create_documents_df(spark, [*enumerate(texts), (0, "x")]))
    expected = [(0, word) for word in ("École", "d", "Été", "straße×", "x", "x")]
    assert_same_rows(words_df, [*expected, (3, "bcdef"), (3, "a" * 100_000)])
    assert extract_words(create_documents_df(spark, enumerate(texts)), 6).count() == 2


def test_corrections_break_ties_and_resolve_chains(spark):
    counts = {
        "spelling": 3125,
        "speling": 625,
        "spelin": 125,
        "spelon": 25,
        "spelonk": 5,
        "bandit": 25,
        "bandÿt": 25,
        "bandot": 5,
        "listen": 100,
        "silent": 5,
        "litsen": 5,
        "almost": 24,
        "almosts": 5,
        "seldom": 4,
        "short": 900,
        "shorts": 5,
    }
    rows = collect_rows(group_spellings(occurrences(spark, {**counts, None: 9, "": 9})))
    assert_same_rows(rows, brute_force_corrections(counts))
    by_word = {word: rest for word, *rest in rows}
    assert by_word["spelonk"] == ["spelon", "spelling", 5, 1, 25]
    assert by_word["bandot"] == ["bandit", "bandit", 5, 2, 25]
    assert by_word["litsen"] == [None, "litsen", 5, 0, None]
    assert by_word["almosts"] == [None, "almosts", 5, 1, None]


@pytest.mark.parametrize("block_words", [7, 1024])
def test_dense_vocabulary_matches_brute_force_for_any_block_size(spark, block_words):
    rng = Random(1)
    words = {"".join(rng.choices("aaab🚀", k=rng.randint(5, 9))) for _ in range(900)}
    counts = {word: rng.choice((4, 5, 5, 25, 25, 130)) for word in sorted(words)}
    result_df = group_spellings(occurrences(spark, counts), block_words=block_words)
    assert_same_rows(result_df, brute_force_corrections(counts))


def test_short_words_large_alphabets_and_very_long_words(spark, no_broadcasts):
    long_word = "ab" * 400_000
    words = ["a", "b", "ab", "\0", "a\0", *(f"{chr(0x4E00 + n)}字" for n in range(300))]
    expected = [
        sorted(pair) for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    ]
    words += [long_word, long_word[1:], long_word[:-2] + "ba"]
    pairs = collect_rows(
        find_one_edit_pairs(create_df(spark, "word string", zip(words)))
    )
    assert_same_rows(map(sorted, pairs), [*expected, (long_word, long_word[1:])])


def test_skewed_prefix_is_split_into_bounded_tiles(spark):
    words = ["pre" + "".join(letters) for letters in product("abcdefghijkl", repeat=3)]
    vocabulary_df = create_df(spark, "word string", zip(words))
    members_df = spelling._assign_tiles(vocabulary_df, 100)
    grouped_by_tile = members_df.groupBy(*spelling._TILE_KEYS)
    assert grouped_by_tile.count().agg(F.max("count")).first()[0] < 260
    assert find_one_edit_pairs(vocabulary_df, 100).count() == len(words) * 3 * 11 // 2


@pytest.mark.parametrize("shape", ["prefix{}", "{}suffix"])
def test_replication_is_bounded_for_shared_prefix_or_suffix(spark, shape):
    words = [shape.format("".join(letters)) for letters in product("abcde", repeat=6)]
    vocabulary_df = create_df(spark, "word string", zip(words))
    assert spelling._assign_tiles(vocabulary_df, 100).count() < 20 * len(words)
    assert find_one_edit_pairs(vocabulary_df, 100).count() == len(words) * 6 * 4 // 2


def test_finds_each_pair_once_when_windows_split_to_single_characters(
    spark, no_broadcasts
):
    words = [
        "".join(letters) for n in range(1, 5) for letters in product("abé", repeat=n)
    ]
    pairs = collect_rows(
        find_one_edit_pairs(create_df(spark, "word string", zip(words)), 2)
    )
    expected = [
        sorted(pair) for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    ]
    assert_same_rows(map(sorted, pairs), expected)


def test_gram_matrix_filter_selects_pairs_within_squared_distance_two():
    left, right = np.random.default_rng(0).integers(0, 3, (2, 60, 4)).astype(float)
    expected = np.nonzero(np.square(left[:, None] - right).sum(2) <= 2)
    assert np.array_equal(spelling.find_candidate_pairs(left, right), expected)


def test_word_counts_include_repeated_words_and_duplicate_rows(spark):
    rows = [(1, "Colour " * 13), (1, "Colour " * 13), (None, "colours " * 5), (2, None)]
    counts = Counter(colour=26, colours=5)
    assert_same_rows(
        group_spellings(extract_words(create_documents_df(spark, rows))),
        brute_force_corrections(counts),
    )


def test_empty_table(spark):
    assert_same_rows(group_spellings(extract_words(create_documents_df(spark, []))), [])


def test_rejects_dominance_that_allows_correction_cycles(spark):
    with pytest.raises(ValueError, match="dominance"):
        group_spellings(occurrences(spark, {}), dominance=1)
