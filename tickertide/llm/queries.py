"""Queries that run each operator on a full table in a data directory, with production settings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from tickertide.llm.exact_dedup import mark_exact_duplicates
from tickertide.llm.extraction import extract_main_text, fit_extractor
from tickertide.llm.language import LanguageModel
from tickertide.llm.mixing import plan_mix
from tickertide.llm.near_dedup import mark_near_duplicates
from tickertide.llm.neighbours import NeighbourGraph
from tickertide.llm.pieces import encode, load_vocabulary
from tickertide.llm.pii import replace_personal_data
from tickertide.llm.quality import score_quality
from tickertide.llm.resampling import ImportanceModel, draw
from tickertide.llm.simhash import simhash_components
from tickertide.llm.substrings import remove_duplicate_passages
from tickertide.llm.training import is_held_out
from tickertide.sources.files import Folder

log = logging.getLogger(__name__)

SOURCE_WEIGHTS = (5, 2, 1)
QUERY_ID_MODULUS = 20

# Anyone who knows the secret can test guesses against the surrogates. Spark redacts a config key
# with this name from its logs. The demo secret must not be used in production.
SECRET_CONFIG_KEY = "spark.tickertide.surrogates.secret"
DEMO_SECRET = "trial"

_TASK_BYTES = 256 << 10
_SPLIT_BYTES = 4 << 20

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
        AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

# DuckDB has no CRC-32 function, so the query computes it bit by bit for each distinct word.
IMPORTANCE_SAMPLE_SQL = r"""
WITH texts AS (
    SELECT doc_id, true AS in_docs, text FROM documents
    UNION ALL SELECT NULL, false, text FROM benchmark
), words AS (
    SELECT doc_id, in_docs, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts
), bytes AS (
    SELECT word, list_transform(regexp_extract_all(hex(encode(word)), '..'),
                                lambda pair: ('0x' || pair)::BIGINT) AS bytes
    FROM (SELECT DISTINCT word FROM words)
), hashed AS (
    SELECT word, xor(4294967295, list_reduce(
        flatten(list_transform(bytes, lambda b: list_transform(range(8), lambda n: b >> n & 1))),
        lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295
    )) % 10000 AS bucket
    FROM bytes
), counts AS (
    SELECT bucket, count(*) FILTER (in_docs)::DOUBLE AS s, count(*) - s AS t
    FROM words JOIN hashed USING (word) GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), scores AS (
    SELECT doc_id, count(gain) AS n_features,
           coalesce(floor(sum(gain) / n_features), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT + 0.5e0) / 4294967296
           )))::BIGINT AS score
    FROM documents LEFT JOIN (words JOIN hashed USING (word) JOIN gains USING (bucket))
        USING (doc_id)
    GROUP BY doc_id
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores WHERE n_features >= 20 QUALIFY rank <= count(*) OVER () // 10
)
SELECT * FROM scores LEFT JOIN drawn USING (doc_id)
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet``, repartitioning if it is too small for one split per core."""
    path = f"{data_dir}/{table_name}.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    size_bytes = Folder(spark, path).size_bytes()
    n_partitions = min(n_cores, size_bytes // _TASK_BYTES)
    return (
        df.repartition(n_partitions, df.columns[0])
        if n_partitions > size_bytes // _SPLIT_BYTES + 1
        else df
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on labels outside the holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scores_df = score_quality(read_table(spark, data_dir, "documents"), train_labels_df)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, training on the documents outside the holdout set."""
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = LanguageModel.fit(docs_df.filter(~is_held_out())).predict(docs_df)
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate passages and the SHA-256 digest of its remaining text."""
    deduplicated_df = remove_duplicate_passages(
        read_table(spark, data_dir, "documents")
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest, "spans")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return NeighbourGraph.build(embeddings_df).search(
        embeddings_df.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages_df = read_table(spark, data_dir, "pages")
    texts_df = extract_main_text(pages_df, fit_extractor(pages_df))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in every document, using the key set in ``SECRET_CONFIG_KEY``."""
    if (secret_key := spark.conf.get(SECRET_CONFIG_KEY, DEMO_SECRET)) == DEMO_SECRET:
        log.warning(
            "surrogates use a key that everyone knows; set %s", SECRET_CONFIG_KEY
        )
    return replace_personal_data(read_table(spark, data_dir, "documents"), secret_key)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the document to keep."""
    marked_df = mark_exact_duplicates(read_table(spark, data_dir, "documents"))
    return marked_df.withColumnRenamed("digest", "text_sha256")


def piece_encodings(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode every document into its n-best segmentations and check the decoding round trip."""
    return encode(read_table(spark, data_dir, "documents"), load_vocabulary(model_file))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster."""
    return mark_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a reweighted corpus of the same size."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by its similarity to the benchmark texts and sample 10% of them."""
    docs_df = read_table(spark, data_dir, "documents")
    model = ImportanceModel.fit(docs_df, read_table(spark, data_dir, "benchmark"))
    return draw(docs_df, model).drop("n_words")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate connected component."""
    return simhash_components(read_table(spark, data_dir, "documents"))
