from __future__ import annotations

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.llm.corpora import create_documents_df, random_text
from tests.support import read_rows, collect_rows, session_setting
from tickertide.llm.mixing import mix, plan_mix
from tickertide.llm.queries import source_mix


def brute_force_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_exact_mix(plan_df, rows):
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, *_ in rows:
        source_sizes[source] += len((text or "").encode().split())
    targets = brute_force_targets(source_sizes)
    plan_rows = plan_df.collect()
    assert Counter(row.doc_id for row in plan_rows) == Counter(row[0] for row in rows)
    for row in plan_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


EDGE_CASE_ROWS = [
    *((n, random_text(n, 30 + n % 7), "en", "hot") for n in range(200)),
    (200, "tiny source here", "en", "A"),
    (201, None, None, "blank"),
    (202, " \n", None, "blank"),
    (203, random_text(1, 900), "en", None),
    (None, random_text(2, 50), "en", "\U0001f600"),
    (205, random_text(3, 40_000), "en", "Ａ"),
    (206, random_text(4, 4_000), "en", ""),
]


def test_each_source_meets_target_word_count(spark, tables):
    assert_exact_mix(source_mix(spark, tables), read_rows(tables, "documents"))


def test_handles_edge_case_rows_and_capped_sources(spark, no_broadcasts):
    assert_exact_mix(
        plan_mix(
            create_documents_df(spark, EDGE_CASE_ROWS + EDGE_CASE_ROWS[-5:]), [5, 2, 1]
        ),
        EDGE_CASE_ROWS,
    )


def test_sampling_cutoff_follows_key_order_across_range_partitions(spark):
    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        plan_rows = plan_mix(
            create_documents_df(spark, EDGE_CASE_ROWS[:200]),
            {"hot": 1},
            total_words=10_000,
        ).collect()
    remaining_words = 10_000 - plan_rows[0].source_size
    for row in sorted(plan_rows, key=lambda row: row.key):
        assert row.taken == row.size + max(0, min(remaining_words, row.size))
        remaining_words -= row.size


def test_mix_upsamples_and_truncates_documents(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS + EDGE_CASE_ROWS[-5:])
    mixed_df = mix(docs, {"hot": 1, None: 2, "Ａ": 67}, total_words=70_000)
    assert mixed_df.dtypes == docs.dtypes
    original_texts = {row[0]: row[1] for row in EDGE_CASE_ROWS}
    word_counts = defaultdict(list)
    for doc_id, text, _, source, n_chars, *_ in collect_rows(mixed_df):
        assert original_texts[doc_id].startswith(text) and n_chars == len(text)
        word_counts[source].append(len(text.split()))
    assert sum(word_counts.pop("hot")) == 1_000
    assert {source: sorted(counts) for source, counts in word_counts.items()} == {
        None: [200, 900, 900],
        "Ａ": [27_000, 40_000],
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_empty_when_input_has_no_words(spark, rows):
    assert mix(create_documents_df(spark, rows), [1]).isEmpty()
