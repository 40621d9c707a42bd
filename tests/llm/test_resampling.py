from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import create_documents_df, run_documents_sql, random_text
from tests.support import assert_same_rows, create_df, collect_rows
from tickertide.llm import queries, resampling
from tickertide.llm.resampling import HashedNgrams, ImportanceModel, draw, resample


def tokenize_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def hash_ngrams(text: str | None, max_n: int, num_buckets: int) -> list[int]:
    words = tokenize_words(text)
    ngrams = (
        words[i : i + n] for n in range(1, max_n + 1) for i in range(len(words) - n + 1)
    )
    return [crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]


def brute_force_scores(rows, targets, max_n, num_buckets, percent) -> list[tuple]:
    source_counts = Counter(
        b for _, text in rows for b in hash_ngrams(text, max_n, num_buckets)
    )
    target_counts = Counter(
        b for text in targets for b in hash_ngrams(text, max_n, num_buckets)
    )
    source_total = source_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    scored_rows = []
    for doc_id, text in rows:
        doc_buckets = hash_ngrams(text, max_n, num_buckets)
        ratios = (
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in doc_buckets
        )
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(doc_buckets), 1
        )
        id_hash = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored_rows.append(
            [
                doc_id,
                len(doc_buckets),
                weight,
                weight + noise,
                None,
                len(tokenize_words(text)),
            ]
        )
    candidates = sorted(
        (row for row in scored_rows if row[-1] >= 20), key=lambda r: (-r[3], r[0])
    )
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], start=1):
        row[4] = rank
    return scored_rows


def texts(spark, values):
    return create_df(spark, "text string", zip(values))


@given(
    st.text(st.sampled_from("aZ9_`{@[/: \n\x00\x1c\x7f\x85\xa0É🚀")), st.integers(1, 4)
)
def test_incremental_crc32_matches_crc32_of_joined_ngrams(text, max_n):
    expected = len(tokenize_words(text)), hash_ngrams(text, max_n, 97)
    assert HashedNgrams(max_n, 97).of(text.encode()) == expected


@pytest.mark.parametrize(
    ("longest", "buckets", "percent"), [(1, 10_000, 10), (3, 50, 100)]
)
def test_edge_case_rows_match_brute_force(spark, longest, buckets, percent):
    rows = [(n, random_text(n, 15 + n % 10)) for n in range(-30, 60)]
    rows += [
        (70, None),
        (71, ""),
        (72, " _-! "),
        (73, random_text(1, 400_000)),
        rows[5],
        rows[5],
    ]
    targets = [random_text(5, 20), "ÉTÉ Was-here", None, ""]
    docs_df = create_documents_df(spark, rows)
    model = ImportanceModel.fit(
        docs_df, texts(spark, targets), HashedNgrams(longest, buckets)
    )
    expected = brute_force_scores(rows, targets, longest, buckets, percent)
    assert_same_rows(draw(docs_df, model, percent), expected)


def test_ties_break_by_ascending_id_with_nulls_last(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_gumbel_noise", lambda seed: lit(0))
    docs_df = create_documents_df(
        spark, [(doc_id, random_text(0, 20)) for doc_id in (5, None, 3, 9, -1)]
    )
    ranks_df = draw(
        docs_df, ImportanceModel.fit(docs_df, texts(spark, [])), 79.9
    ).select("doc_id", "rank")
    assert dict(collect_rows(ranks_df)) == {-1: 1, 3: 2, 5: 3, 9: None, None: None}


def test_resample_favours_target_distribution_and_preserves_schema(spark):
    topics = ("stock price market share " * 6, "goal match team coach " * 6)
    docs_df = create_documents_df(
        spark, [(n, topics[n % 5 > 0]) for n in range(300)] + [(None, topics[1])]
    )
    model = ImportanceModel.fit(docs_df, texts(spark, [topics[0] * 500]))
    sampled_df = resample(docs_df, model)
    assert sampled_df.schema == docs_df.schema
    assert_same_rows(sampled_df.select("text"), [topics[:1]] * 30)
    assert collect_rows(sampled_df) != collect_rows(resample(docs_df, model, seed=1))


def test_empty_or_too_small_table_samples_no_rows(spark):
    for rows in ([], [(1, random_text(1, 30))]):
        docs_df = create_documents_df(spark, rows)
        result_df = draw(docs_df, ImportanceModel.fit(docs_df, texts(spark, ["word"])))
        assert_same_rows(result_df, brute_force_scores(rows, ["word"], 1, 10_000, 10))


def test_rejects_too_many_buckets():
    with pytest.raises(ValueError, match="buckets"):
        HashedNgrams(buckets=1 << 30)


def test_sample_data_matches_reference_sql(spark, tables):
    result = queries.importance_sample(spark, tables).toArrow()
    expected = run_documents_sql(tables, queries.IMPORTANCE_SAMPLE_SQL)
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)
