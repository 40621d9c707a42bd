from __future__ import annotations

import math
import zlib

import numpy as np
from pyspark.sql.functions import col, when

from tests.llm.corpora import create_documents_df, random_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df, read_rows, collect_rows
from tickertide.llm.quality import (
    AdditiveModel,
    fit_quality_model,
    extract_text_features,
    score_quality,
)
from tickertide.llm.queries import quality_scores
from tickertide.llm.text_features import compute_features
from tickertide.llm.training import is_held_out

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_per_class(spark, tables):
    true_labels = {
        doc_id: quality for doc_id, quality, _ in read_rows(tables, "labels")
    }
    scored_rows = quality_scores(spark, tables).collect()
    assert len(scored_rows) == len(read_rows(tables, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.8


def test_held_out_labels_do_not_leak_into_training(spark, tables, tmp_path):
    labels_df = spark.read.parquet(f"{tables}/labels.parquet")
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{tables}/documents.parquet")
    assert_same_rows(
        quality_scores(spark, str(tmp_path)), quality_scores(spark, tables)
    )


def test_scores_match_per_document_table_lookups(spark, tables):
    docs_df, labels_df = (
        spark.read.parquet(f"{tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_quality_model(extract_text_features(docs_df), labels_df)
    expected = []
    for doc_id, text, *_ in read_rows(tables, "documents"):
        features = compute_features([text or ""])[0].astype(np.float32).tolist()
        bins = [
            sum(edges < value)
            for edges, value in zip(model.edges, features, strict=True)
        ]
        contributions = (
            table[tuple(bins[n] for n in term)] for term, table in model.tables.items()
        )
        expected.append(
            (doc_id, 1 / (1 + math.exp(-model.intercept - sum(contributions))))
        )
    assert_same_rows(score_quality(docs_df, labels_df), expected, 1e-9)


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def compute_accuracy(model):
        return np.mean((model.scores(features[3000:]) > 0.5) == labels[3000:])

    interaction_model = AdditiveModel.fit(
        features[:3000], labels[:3000], interactions=1
    )
    assert [term for term in interaction_model.tables if len(term) == 2] == [(1, 3)]
    assert compute_accuracy(interaction_model) > 0.95
    assert (
        compute_accuracy(
            AdditiveModel.fit(features[:3000], labels[:3000], interactions=0)
        )
        < 0.6
    )


def test_edge_case_rows(spark):
    good_rows = [(n, f"{random_text(n, 40 + n)}.") for n in range(40)]
    spam_rows = [(n, "BUY!!! " * n) for n in range(40, 80)]
    trailing_spam_text = random_text(0, 300) + " BUY!!!" * 400_000
    edge_case_rows = [
        (100, None),
        (101, ""),
        (None, good_rows[0][1]),
        good_rows[0],
        (102, trailing_spam_text),
    ]
    labels = [(n, int(n < 40)) for n in range(80)] + [
        (1, 1),
        (100, None),
        (None, 0),
        (101, 7),
    ]
    docs_df = create_documents_df(spark, good_rows + spam_rows + edge_case_rows)
    scored_rows = collect_rows(
        score_quality(
            docs_df, with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels))
        )
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == 85 and all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[0] > 0.5 > scores[102]
    assert scores[100] == scores[101]


def test_empty_labels_and_empty_documents(spark):
    empty_labels_df = create_df(spark, LABELS_SCHEMA, [])
    assert_same_rows(
        score_quality(create_documents_df(spark, [(1, "text")]), empty_labels_df),
        [(1, 0.5)],
    )
    assert score_quality(create_documents_df(spark, []), empty_labels_df).isEmpty()
