from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.corpora import create_documents_df, replace_words, random_text
from tests.support import assert_same_rows
from tickertide.llm.pieces import decode, load_vocabulary
from tickertide.workspace import materialize_as_table

ROWS = [
    (1, random_text(1, 200), "en", "a"),
    (2, random_text(1, 200), "en", "a"),
    (3, replace_words(random_text(1, 200), 7), None, "a"),
    (4, random_text(4, 250), "en", None),
    (4, random_text(4, 250), "en", None),
    (None, random_text(5, 250), None, None),
    (6, None, None, None),
    (7, "", "en", "a"),
    (8, "1234 ---", "en", "a"),
]


def test_each_stage_consumes_previous_stage_output(spark):
    docs_df, id_counts = create_documents_df(spark, ROWS), []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_as_table(stage(spark, docs_df, "unused"))
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    assert id_counts[:3] == list(
        map(Counter, ([1, 2, 3, 4, 4, None], [2, 3, 4, None], [2, 4, None]))
    )
    assert id_counts[3][2] == 3 and id_counts[3].total() == 4
    assert id_counts[4] == id_counts[3] and docs_df.filter("not round_trip").isEmpty()


LONG_ROW = (9, random_text(9, 100_000), "en", "b")


@pytest.mark.parametrize(
    ("name", "places"),
    [
        ("language_id", [0, 1, 2, 3, 4, 5]),
        ("exact_dedup", [1, 2, 3, 5, 7, 8]),
        ("near_dedup", [0, 3, 5, 6, 8]),
    ],
)
def test_filter_stage_keeps_expected_edge_case_rows_unchanged(spark, name, places):
    filtered_df = dict(corpus_pipeline.STAGES)[name](
        spark, create_documents_df(spark, [*ROWS, LONG_ROW]), "unused"
    )
    assert_same_rows(
        filtered_df,
        create_documents_df(spark, [*(ROWS[index] for index in places), LONG_ROW]),
    )


def test_mixing_upsamples_small_sources_and_truncates_long_text(spark):
    mixed_df = corpus_pipeline.mix_sources(
        spark, create_documents_df(spark, [*ROWS, LONG_ROW]), "unused"
    )
    upsampled_rows = [ROWS[index] for index in (0, 1, 2, 3, 5, 8)]
    remaining_words = 100_000 - 2 * sum(len(row[1].split()) for row in upsampled_rows)
    assert_same_rows(
        mixed_df,
        create_documents_df(
            spark,
            [*upsampled_rows * 3, (9, random_text(9, remaining_words), "en", "b")],
        ),
    )


def test_encoding_round_trips_edge_case_rows(spark):
    encoded_df = corpus_pipeline.encode_pieces(
        spark, create_documents_df(spark, [*ROWS, LONG_ROW]), "unused"
    )
    expected = [(doc_id, text or "") for doc_id, text, *_ in [*ROWS, LONG_ROW]]
    assert_same_rows(decode(encoded_df, load_vocabulary()), expected)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_table(spark, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, create_documents_df(spark, []), "unused"
    ).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    create_documents_df(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    calls = []

    def first_stage(_spark, docs_df, _folder):
        calls.append("first")
        return docs_df.filter("doc_id < 4")

    def second_stage(_spark, docs_df, _folder):
        calls.append("second")
        return docs_df.filter(
            "doc_id > 1" if len(calls) > 2 else "raise_error('disk full') is null"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    run_args = spark, str(tmp_path), str(tmp_path / "stages")
    with pytest.raises(PySparkException, match="disk full"):
        corpus_pipeline.run(*run_args)
    assert_same_rows(corpus_pipeline.run(*run_args).select("doc_id"), [(2,), (3,)])
    assert calls == ["first", "second", "second"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_sample_data_is_encoded_losslessly(spark, tables):
    encoded_df = corpus_pipeline.run(spark, tables)
    assert encoded_df.count() > 500
    assert encoded_df.filter("not round_trip or n_tokens = 0").isEmpty()
