from __future__ import annotations

import math
import random

import pytest

from tests import brute_force
from tests.support import DEFAULT_ROWS, assert_same_rows, create_df, collect_rows
from tickertide.operators.scoring import HeadlineScorer

LEXICON = [
    *DEFAULT_ROWS["lexicon"],
    (3, "good", None),
    (4, "fine", -3.0),
    (5, "fine", 0.2),
    (6, "plain", 0.0),
    (7, "Outlook", 3.0),
    (8, ":)", 1.0),
    (9, "bomb", -2.5),
    (10, "kiss", 1.8),
    (11, "kind", 2.4),
]

# Expected valence sum per headline, before normalization. Identical under both rule sets.
SHARED_RULE_CASES = {
    "Results are good": 2.0,
    "Outlook is bad": -2.0,
    "Q&A today!!": 0.0,
    "Results are very good": 2.293,
    "Results are slightly bad": -1.707,
    "very big and good": 2 + 0.293 * 0.9,
    "very big old and good": 2.0,
    "Results are not good": -1.48,
    "not very good": 2.293 * -0.74,
    "very not good": -1.48 - 0.293 * 0.95,
    "not a b c good": -1.48,
    "slightly fine": 0.2 - 0.293,
    "Results are GOOD": 2.733,
    "RESULTS ARE GOOD": 2.0,
    "2021 GOOD": 2.733,
    "Results are good!!": 2.584,
    "bad ! ! ! ! ! !": -2 - 4 * 0.292,
    "good?": 2.0,
    "good???": 2.54,
    "good ????": 2.96,
    "Sales bad but outlook good": 2.0,
    "good BUT bad but bad": -5.0,
    "good bad!": 0.0,
    "not\N{NO-BREAK SPACE}good": -1.48,
    "": 0.0,
    None: 0.0,
}

MAIN_RULE_CASES = {
    "(good)": 2.0,
    "fine :)": 0.2,
    "Very PLAIN": 0.0,
    "the least good": 2.0,
}

FULL_RULE_CASES = {
    "(good)": 0.0,
    '"good': 2.0,
    "fine :)": 1.2,
    "Results VERY good": 2 + 0.293 + 0.733,
    "Results aren't good": -1.48,
    "the least good": -1.48,
    "at least good": 2.0,
    "never so good": 3.0,
    "never this truly good": 2.5,
    "it is the bomb": 3.0,
    "the bomb": -2.5,
    "it was the kiss of death": -1.5,
    "results kind of good": 2 - 0.293,
    "not good and one more good": 2 * -1.48,
}


def create_headlines_df(spark, texts):
    return create_df(spark, "id long, headline string", enumerate(texts))


@pytest.mark.parametrize(("rules", "own_cases"), [(HeadlineScorer, MAIN_RULE_CASES)])
def test_scores_match_hand_computed_examples(spark, inputs_with, rules, own_cases):
    valence_sums = SHARED_RULE_CASES | own_cases
    scorer = inputs_with(lexicon=LEXICON).scorer(rules)
    scores_df = scorer.scores(create_headlines_df(spark, valence_sums), "id")
    actual = {list(valence_sums)[n]: score for n, score in collect_rows(scores_df)}
    assert actual == {
        text: round(s / math.sqrt(s * s + 15), 4) for text, s in valence_sums.items()
    }


def test_random_headline_scores_match_brute_force(spark, inputs_with):
    rng = random.Random(1)
    words = "good GOOD bad! (Bad) fine plain very VERY slightly not but But, a 10% ?? É --".split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(2_000)]
    texts.append("not very good but bad " * 5_000)
    inputs = inputs_with(lexicon=LEXICON)
    expected = map(brute_force.Scorer(inputs.folder).score, texts)
    assert_same_rows(
        inputs.scorer().scores(create_headlines_df(spark, texts), "id"),
        enumerate(expected),
    )


def test_polarity_shares_add_punctuation_boost_to_dominant_polarity(spark, inputs_with):
    texts = ["Results are good!", "good and bad!", "no news", "?", None]
    scores_df = (
        inputs_with().scorer().score_records(create_headlines_df(spark, texts), "id")
    )
    assert_same_rows(
        scores_df.drop("compound"),
        [
            (0, 0.0, 2 / 5.292, 3.292 / 5.292),
            (1, 3 / 7, 1 / 7, 3 / 7),
            (2, 0.0, 1.0, 0.0),
            (3, 0.0, 0.0, 0.0),
            (4, 0.0, 0.0, 0.0),
        ],
    )
