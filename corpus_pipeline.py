"""Convert raw documents to token IDs: filter by language, deduplicate, mix sources, tokenize.

Each stage takes the SparkSession, the previous stage's output, and the input directory. All but
the last preserve the input schema, including extra columns of any name. Empty input produces
empty output, and every stage processes the full text regardless of length. ``run`` writes each
stage's output to the shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertide.llm.exact_dedup import drop_exact_duplicates
from tickertide.llm.language import LanguageModel
from tickertide.llm.mixing import mix
from tickertide.llm.near_dedup import drop_near_duplicates
from tickertide.llm.pieces import encode, load_vocabulary
from tickertide.llm.queries import SOURCE_WEIGHTS, read_table
from tickertide.sources.files import VersionedDirectory
from tickertide.workspace import materialize_as_table, new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled rows and drop documents it cannot identify.

    Drops null and empty texts, texts with no letters, and texts for which no language is as
    likely as all others combined. A row's ``lang`` may be null, and duplicate rows are preserved.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster, plus rows with null IDs."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight, including the null source, preserving the total word count.

    An upsampled document appears as multiple rows with the same ID. At most one document per
    source is truncated, and texts with no words are dropped.
    """
    return mix(docs, SOURCE_WEIGHTS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as token IDs. Null or empty text yields no tokens."""
    return encode(docs, load_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Rerunning with the same ``work_folder`` resumes after the last completed stage. That directory
    must be dedicated to a single corpus and accessible to all executors.
    """
    work_folder = work_folder or new_scratch_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint = VersionedDirectory(spark, f"{work_folder}/{name}")
        if not checkpoint.current():
            with checkpoint.next_copy() as path:
                materialize_as_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(checkpoint.current())
    return docs
