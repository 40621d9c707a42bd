from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpora import create_documents_df
from tests.support import assert_same_rows, read_rows, collect_rows
from tickertide.llm import language
from tickertide.llm.language import BUCKET_BITS, LanguageModel, build_ngram_matrices
from tickertide.llm.queries import languages
from tickertide.llm.training import is_held_out

LABELLED_ROWS = [
    (1, "the quick brown fox jumps over the lazy dog and then they think", "en"),
    (2, "der schnelle braune Fuchs springt über den faulen Hund und schläft", "de"),
    (3, "быстрая лиса прыгает через ленивую собаку", "ru"),
    (4, "unlabelled words", None),
    (5, None, "xx"),
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(create_documents_df(spark, LABELLED_ROWS))


def count_ngram_buckets(texts):
    counters = [Counter() for _ in texts]
    for offsets, buckets in build_ngram_matrices(texts, BUCKET_BITS):
        for counter, row in zip(counters, np.split(buckets, offsets[1:]), strict=True):
            counter.update(row[row < 1 << BUCKET_BITS].tolist())
    return counters


def test_held_out_accuracy(spark, tables):
    true_labels = {
        doc_id: lang for doc_id, _, lang, *_ in read_rows(tables, "documents")
    }
    predictions = languages(spark, tables).collect()
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_ngram_counts_are_independent_of_batching():
    texts = ["Abab, ab!", "", "x", "12"]
    batch_counts = count_ngram_buckets(texts)
    assert batch_counts == [count_ngram_buckets([text])[0] for text in texts]
    normalized = " abab ab "
    ngrams = Counter(
        normalized[start : start + n]
        for n in range(1, 5)
        for start in range(len(normalized) - n + 1)
    )
    assert sorted(batch_counts[0].values()) == sorted(ngrams.values())


def test_handles_edge_case_rows(spark, model):
    german_with_english_prefix = "the dog " * 500 + "der Hund schläft " * 200_000
    rows = [
        (1, "THE DOG"),
        (1, "THE DOG"),
        (None, "лиса"),
        (2, german_with_english_prefix),
    ]
    rows_without_letters = [(3, None), (4, ""), (5, "12 !? ́")]
    predictions = collect_rows(
        model.predict(create_documents_df(spark, rows + rows_without_letters))
    )
    assert_same_rows(
        [row[:2] for row in predictions],
        [
            (1, "en"),
            (1, "en"),
            (None, "ru"),
            (2, "de"),
            (3, "und"),
            (4, "und"),
            (5, "und"),
        ],
    )
    assert all(
        score == 0 if lang == "und" else score > 0.9 for _, lang, score in predictions
    )


def test_filtering_keeps_rows_unchanged(spark, model):
    filtered_df = model.keep_identified(
        create_documents_df(spark, LABELLED_ROWS[:3] + LABELLED_ROWS[4:]),
        wanted=["de", "ru"],
    )
    assert_same_rows(filtered_df, create_documents_df(spark, LABELLED_ROWS[1:3]))


def test_rejects_unknown_script_and_keeps_known_languages(spark, tables):
    sample_df = spark.read.parquet(f"{tables}/documents.parquet")
    model = LanguageModel.fit(sample_df)
    assert model.keep_identified(
        create_documents_df(spark, LABELLED_ROWS[2:3])
    ).isEmpty()
    prose_df = sample_df.filter("n_chars > 30")
    assert model.keep_identified(prose_df).count() == prose_df.count()


def test_handles_training_data_without_labels(spark):
    docs = create_documents_df(spark, [(1, "words", None), (2, "123", None)])
    empty_model = LanguageModel.fit(docs)
    assert_same_rows(empty_model.predict(docs), [(1, "und", 0.0), (2, "und", 0.0)])
    assert_same_rows(empty_model.keep_identified(docs).select("doc_id"), [(1,)])
    assert empty_model.predict(create_documents_df(spark, [])).isEmpty()


def test_many_languages_require_explicit_bucket_bits(spark):
    rows = [(n, chr(0x4E00 + n) * 9, f"l{n:03d}") for n in range(300)]
    docs = create_documents_df(spark, rows)
    with pytest.raises(ValueError, match="fit 254 languages"):
        LanguageModel.fit(docs)
    model = LanguageModel.fit(docs, bits=14)
    assert model.log_probabilities.shape == (301, 2**14 + 1)
    assert_same_rows(
        model.predict(docs).drop("score"), [(n, lang) for n, _, lang in rows]
    )


def test_predictions_match_reference_naive_bayes(spark, model):
    counts_by_lang = {
        lang: count_ngram_buckets([text or ""])[0]
        for _, text, lang in LABELLED_ROWS
        if lang
    }
    seen_buckets = set().union(*counts_by_lang.values())
    log_probs = {
        lang: {
            b: math.log((counts[b] + 0.1) / (counts.total() + 0.1 * len(seen_buckets)))
            for b in seen_buckets
        }
        for lang, counts in counts_by_lang.items()
    }
    unseen_log_prob = min(
        min(lang_log_probs.values()) for lang_log_probs in log_probs.values()
    )
    texts = ["then", "den Fuchs", "the Hund", "лиса dog", "e", "zzz"]
    expected = []
    for n, ngrams in enumerate(count_ngram_buckets(texts)):
        log_likelihoods = {
            lang: sum(
                log_probs[lang].get(b, unseen_log_prob) for b in ngrams.elements()
            )
            for lang in log_probs
        }
        best_lang = max(log_likelihoods, key=log_likelihoods.get)
        candidate_scores = [
            *log_likelihoods.values(),
            -ngrams.total() * BUCKET_BITS * math.log(2),
        ]
        expected.append(
            (
                n,
                best_lang,
                1
                / sum(
                    math.exp((score - log_likelihoods[best_lang]) / 4)
                    for score in candidate_scores
                ),
            )
        )
    assert_same_rows(
        model.predict(create_documents_df(spark, enumerate(texts))), expected, 1e-5
    )


def test_breaks_ties_alphabetically_by_language(spark):
    docs = create_documents_df(
        spark, [(1, "same words", "zz"), (2, "same words", "aa")]
    )
    predictions_df = LanguageModel.fit(docs).predict(docs)
    assert_same_rows(predictions_df, [(1, "aa", 0.5), (2, "aa", 0.5)], 1e-6)


def test_held_out_labels_do_not_leak_into_training(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    corrupted_lang = when(is_held_out(), "xx").otherwise(col("lang"))
    docs.withColumn("lang", corrupted_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(languages(spark, str(tmp_path)), languages(spark, tables))


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 1000)
    with pytest.raises(ValueError, match="bucket bits"):
        LanguageModel.fit(create_documents_df(spark, LABELLED_ROWS))
