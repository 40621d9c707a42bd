from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import brute_force
from tests.support import assert_same_rows, create_df, make_post, collect_rows
from tickertide.functions.titles import capital_tokens, build_removal_pattern
from tickertide.operators.mentions import clean_titles
from tickertide.operators.tokenizers import (
    MAX_PATTERN_WORDS,
    PatternTokenizer,
    TableTokenizer,
)

# (title, expected tokens, expected mentions)
CASES = [
    ("GME to the moon", "GME", "GME"),
    ("$TSLA, AMC2 and myBB", "TSLA AMC BB", "TSLA AMC BB"),
    ("GME GME GME", "GME GME GME", "GME GME GME"),
    ("GM GME GM", "GM GME GM", "GM GME GM"),
    ("gme Gme", "", ""),
    ("F is cheap", "", ""),
    ("BUY F", "BUY F", "F"),
    ("F AND GME", "F GME", "F GME"),
    ("F and GME", "GME", "GME"),
    ("THE F", "", ""),
    ("F  GME", "GME", "GME"),
    ("F\N{NO-BREAK SPACE}GME", "F GME", "F GME"),
    ("GME Is up", "GME", "GME"),
    ("GMEs", "GM", "GM"),
    ("BRK.B", "BRK", ""),
    ("YOLO ALL THE AMC", "AMC", "AMC"),
    ("AT&T", "AT", ""),
    ("GME🚀AMC", "GME AMC", "GME AMC"),
    ("ＧＭＥ ÉTÉ", "", ""),
    ("", "", ""),
    (None, "", ""),
]

FRAGMENTS = [*"ABCab_2 .'$+(É\t\n\xa0🚀\ufe0f𝐀", "AB", " A ", "A.B", "C++", "  "]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
removal_word_strategy = (
    st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=3)
    .map("".join)
    .map(str.strip)
)


def create_titles_df(spark, titles):
    return create_df(spark, "post_id long, title string", enumerate(titles))


def by_pattern(spark, words):
    return PatternTokenizer(build_removal_pattern(words))


def by_table(spark, words):
    return TableTokenizer.from_words(
        create_df(spark, "word string", [(word,) for word in words])
    )


def assert_matches_brute_force(spark, tokenizer, titles, removal_words):
    actual_df = tokenizer.cleaned(create_titles_df(spark, titles))
    actual_df = actual_df.withColumn("tokens", capital_tokens(col("clean_title")))
    expected = [brute_force.clean_title(title, removal_words) for title in titles]
    assert_same_rows(
        actual_df,
        [
            (n, c, brute_force.extract_uppercase_tokens(c))
            for n, c in enumerate(expected)
        ],
    )


def test_extracts_expected_tokens_and_mentions(inputs_with):
    posts = [make_post(n, "2021-07-24", title) for n, (title, _, _) in enumerate(CASES)]
    inputs = inputs_with(submissions=posts * 2)
    assert_same_rows(
        inputs.tokenizer().post_tokens(inputs.posts()),
        [(n, tokens.split()) for n, (_, tokens, _) in enumerate(CASES)],
    )
    assert_same_rows(
        inputs.matcher()
        .mentions(inputs.posts())
        .select("post_id", "symbol", "mention_count"),
        [
            (n, *item)
            for n, case in enumerate(CASES)
            for item in Counter(case[2].split()).items()
        ],
    )


@pytest.mark.parametrize("make", [by_pattern, by_table])
def test_removes_longest_whole_word_match(spark, make):
    expected = {
        "DON'T SELL": "SELL",
        "DON'TS SELL": "'TS SELL",
        "THEORY The the THE": "THEORY The the ",
        "ALL IN ON X": "ON X",
        "ALL INSIDE": "INSIDE",
        "A.M AXM": "AXM",
        "C++ C++X": "C++ X",
        "ÉTHE 𝐀THE _THE THE2": "ÉTHE 𝐀THE _THE THE2",
        "☀️THE\n\t END": "☀️END",
        "THE": "",
        None: None,
    }
    tokenizer = make(spark, "DON,DON'T,THE,ALL,ALL IN,A.M,C++".split(","))
    cleaned_df = clean_titles(create_titles_df(spark, expected), tokenizer)
    assert_same_rows(cleaned_df, enumerate(expected.values()))


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    st.lists(texts, min_size=40, max_size=60),
    st.sets(removal_word_strategy.filter(bool), max_size=12),
)
def test_pattern_tokenizer_matches_brute_force(spark, titles, removal_words):
    assert_matches_brute_force(
        spark, by_pattern(spark, removal_words), titles, removal_words
    )


def test_table_tokenizer_matches_brute_force(spark, no_broadcasts):
    rng = Random(0)
    titles = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(15))) for _ in range(2_000)
    ]
    words = {
        "".join(rng.choices(FRAGMENTS, k=n % 4 + 1)).strip() for n in range(300)
    } - {""}
    assert_matches_brute_force(spark, by_table(spark, words), titles, words)


def test_counts_all_mentions_in_very_long_title(inputs_with):
    inputs = inputs_with(
        submissions=[make_post(1, "2021-07-24", "GME THE F " * 50_000 + "AMC")]
    )
    counts_df = (
        inputs.matcher().mentions(inputs.posts()).select("symbol", "mention_count")
    )
    assert dict(collect_rows(counts_df)) == {"GME": 50_000, "F": 50_000, "AMC": 1}


def test_falls_back_to_table_tokenizer_above_max_pattern_words(inputs_with):
    words = [(f"gme{n}",) for n in range(MAX_PATTERN_WORDS + 1)]
    title = f"F GME0 GME{MAX_PATTERN_WORDS} AND GME GME{MAX_PATTERN_WORDS + 1}"
    inputs = inputs_with(
        submissions=[make_post(1, "2021-07-24", title)] * 2, common_words=words
    )
    matcher = inputs.matcher()
    assert isinstance(matcher.tokenizer, TableTokenizer)
    assert_same_rows(matcher.count(inputs.posts()), [("F", 1), ("GME", 2)])
