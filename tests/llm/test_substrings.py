from __future__ import annotations

from random import Random

import pytest

from tests.llm.corpora import (
    create_documents_df,
    run_documents_sql,
    replace_words,
    random_text,
)
from tests.support import assert_same_rows, collect_rows
from tickertide.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from tickertide.llm.substrings import ReferenceBlock, remove_duplicate_passages


def brute_force_substring_dedup(rows, window):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        cleaned_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append(
            (doc_id, cleaned_text.decode(), len(words), len(removed_positions))
        )
    return results


def test_repeated_passages_match_reference_sql(spark, tables):
    expected = run_documents_sql(tables, REPEATED_PASSAGES_SQL)
    assert_same_rows(repeated_passages(spark, tables).drop("spans"), expected)


def test_greedy_factors_overlap_at_their_boundaries():
    block = ReferenceBlock(b"a b c d e x d e f g", 3)
    assert list(block.factor(b"a b c d e f g y".split(), lead=99)) == [
        (0, 5),
        (3, 4),
        (5, 0),
    ]


@pytest.mark.parametrize(
    ("letters", "window"), [("ab", 13), ("aaaab", 20), ("abcdef", 5)]
)
def test_small_vocabulary_texts_match_brute_force(
    spark, no_broadcasts, letters, window
):
    rng = Random(window)
    rows = [
        (n - 9, " ".join(rng.choices(letters, k=rng.randrange(400)))) for n in range(40)
    ]
    cleaned_df = remove_duplicate_passages(create_documents_df(spark, rows), window)
    assert_same_rows(
        cleaned_df.drop("spans"), brute_force_substring_dedup(rows, window)
    )


def test_edge_case_rows(spark):
    shared_text = random_text(0, 60)
    long_text = random_text(1, 100_000)
    rows = [
        (1, None),
        (2, " \t"),
        (3, random_text(0, 19)),
        (4, shared_text),
        (5, shared_text.replace(" ", "\n\x0b")),
        (6, shared_text.replace(" ", " ")),
        (7, replace_words(shared_text, 30)),
        (8, "la " * 700),
        (9, f"{long_text} {random_text(1, 25)}"),
        *(
            (n, f"{random_text(n, 9)} {shared_text} {random_text(-n - 1, 9)}")
            for n in range(10, 200)
        ),
    ]
    cleaned_rows = collect_rows(
        remove_duplicate_passages(
            create_documents_df(spark, [*rows, rows[3], rows[6], (None, shared_text)])
        )
    )
    expected = brute_force_substring_dedup(rows, 20)
    assert_same_rows(
        [row[:4] for row in cleaned_rows],
        [*expected, expected[3], expected[6], (None, shared_text, 60, 0)],
    )
    spans = {row[0]: [tuple(span.values()) for span in row[4]] for row in cleaned_rows}
    assert (spans[4], spans[7], spans[8]) == ([], [(0, 30), (31, 60)], [(1, 700)])


def test_empty_table(spark):
    assert remove_duplicate_passages(create_documents_df(spark, [])).isEmpty()
