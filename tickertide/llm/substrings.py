"""Substring deduplication using relative Lempel-Ziv (RLZ) parsing.

The reference is the corpus itself, split into blocks of words. An index identifies the earlier
blocks that can give a document a long factor (match), so only those blocks are fetched:

1. Each sliding window of words has an anchor: its shingle with the minimum hash (a minimizer).
   Identical windows have the same anchor and adjacent windows usually share one, so the index needs
   an entry only every few words. It maps each anchor to the block where it first occurs.
2. A passage with previously seen anchors is greedily factorised against each block they map to.
   Factors are compared word by word, and those at least one window long are duplicate spans.
3. Windows that cross a factor boundary may still duplicate each other, even though none of them
   appear in the block. They are compared with each other by a 128-bit digest.

The first occurrence of a window is either in its anchor's block or among the windows from step 3,
so every later occurrence is found. All rows except the documents themselves have bounded size, and
each task deduplicates locally before a shuffle, however often a passage occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    floor,
    inline,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from tickertide.llm.batches import map_batches, map_rows
from tickertide.llm.salting import salted_join, salt_bitmask_agg, with_salt
from tickertide.llm.words import WORD_PATTERN, sanitise_text, shingle_hashes
from tickertide.workspace import materialize_as_table

WINDOW_WORDS = 20
BLOCK_WORDS = 128

_MAX_CACHED_WINDOWS = 200_000
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def find_anchor_runs(
    words: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash, start offset and length of each run of windows sharing an anchor."""
    anchor_words = (2 * window + 4) // 5
    shingles = shingle_hashes(words, anchor_words)
    minima = (shingles & ~_LOW_32_BITS_MASK) | np.arange(len(shingles), dtype=np.uint64)
    covered, width = 1, window - anchor_words + 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    bounds = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1], [True]]))
    return (
        shingles[minima[bounds[:-1]] & _LOW_32_BITS_MASK].view(np.int64),
        bounds[:-1],
        np.diff(bounds),
    )


class ReferenceBlock:
    """A block of words, indexed by window, used as the reference for factorising passages."""

    def __init__(self, text: bytes, window: int):
        self.text = text
        self.words = text.split()
        self.window = window
        windows = zip(*(self.words[offset:] for offset in range(window)), strict=False)
        self.first_start: dict[tuple[bytes, ...], int] = {}
        for start, words in enumerate(windows):
            self.first_start.setdefault(words, start)

    def factor(self, words: list[bytes], lead: int) -> Iterator[tuple[int, int]]:
        """Greedily parse words into ``(start, length)`` factors; length 0 is an unmatched window.

        The passage begins ``lead`` words after the start of the block, and a factor's source must
        start before the factor itself. After each factor, parsing resumes at the first window that
        crosses its end.
        """
        start = 0
        while start + self.window <= len(words):
            source_start = self.first_start.get(
                tuple(words[start : start + self.window])
            )
            if source_start is None or source_start >= lead + start:
                yield start, 0
                start += 1
                continue
            length = self.window
            max_length = min(len(words) - start, len(self.words) - source_start)
            while (
                length < max_length
                and words[start + length] == self.words[source_start + length]
            ):
                length += 1
            yield start, length
            start += length - self.window + 1


def _digest(words: list[bytes]) -> bytes:
    return blake2b(b" ".join(words), digest_size=16).digest()


def _mark_local_duplicates(ranges: Iterator[tuple]) -> Iterator[tuple]:
    """Mark duplicate windows within a task by nulling the digest of all but the earliest."""
    earliest_by_digest: dict[bytes, list[int]] = {}
    for *span, digest in ranges:
        if digest is None:
            yield *span, None
        elif (earliest := earliest_by_digest.setdefault(digest, span)) != span:
            earliest_by_digest[digest] = min(earliest, span)
            yield *max(earliest, span), None
        if len(earliest_by_digest) >= _MAX_CACHED_WINDOWS:
            yield from (
                (*earliest, digest) for digest, earliest in earliest_by_digest.items()
            )
            earliest_by_digest.clear()
    yield from ((*earliest, digest) for digest, earliest in earliest_by_digest.items())


def _build_anchor_index(texts: DataFrame, window: int) -> DataFrame:
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            entries = []
            for doc_id, text in zip(*batch.to_pydict().values(), strict=True):
                if doc_id is not None and len(words := text.split()) >= window:
                    runs = find_anchor_runs(words, window)
                    entries.append((np.full(len(runs[0]), doc_id), *runs))
            if entries:
                yield [np.concatenate(column) for column in zip(*entries, strict=True)]

    return map_batches(
        texts, index_partition, "doc_id long, anchor long, start int, windows int"
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return word ranges to factorise, each with its block's ``source_id`` and ``source_begin``."""
    entries = with_salt(_build_anchor_index(texts, window), "doc_id")
    position = struct("doc_id", "start")
    repeated_anchors = (
        entries.groupBy("anchor")
        .agg(
            F.min(position).alias("first"),
            count("*").alias("count"),
            salt_bitmask_agg(),
        )
        .filter(col("count") > 1)
    )
    return (
        salted_join(entries, repeated_anchors, ["anchor"])
        .filter(position > col("first"))
        .groupBy(
            "doc_id",
            floor(col("start") / BLOCK_WORDS).alias("part"),
            col("first.doc_id").alias("source_id"),
            (col("first.start") - col("first.start") % BLOCK_WORDS).alias(
                "source_begin"
            ),
        )
        .agg(
            F.min("start").alias("begin"),
            F.max(col("start") + col("windows") + (window - 1)).alias("end"),
        )
        .drop("part")
    )


def _join_texts(texts: DataFrame, per_document: DataFrame, how: str) -> DataFrame:
    """Join per-document rows to the texts, renaming their ``doc_id`` to ``owner``.

    Filters on ``owner`` are not pushed through a null-safe join, so these joins all reuse one
    shuffle of the texts.
    """
    renamed = per_document.withColumnRenamed("doc_id", "owner")
    return texts.join(renamed, col("doc_id").eqNullSafe(col("owner")), how)


def _with_words(texts: DataFrame, ranges: DataFrame, output_col: str) -> DataFrame:
    """Add the document's words from ``begin`` to ``end`` to each range, tokenising each text once."""
    fields = [column for column in ranges.columns if column != "doc_id"]
    ranges_by_doc = ranges.groupBy("doc_id").agg(
        collect_list(struct(*fields)).alias("ranges")
    )
    words = regexp_extract_all(col("text").cast("string"), lit(WORD_PATTERN), 0)
    excerpt = F.slice("words", col("begin") + 1, col("end") - col("begin"))
    return (
        _join_texts(texts, ranges_by_doc, "inner")
        .select(col("owner").alias("doc_id"), "ranges", words.alias("words"))
        .select("doc_id", "words", inline("ranges"))
        .select(
            "doc_id", *fields, array_join(excerpt, " ").cast("binary").alias(output_col)
        )
    )


def _factorise_passages(
    texts: DataFrame, passages: DataFrame, window: int
) -> DataFrame:
    """Return the word ranges of all long factors, plus unmatched windows with their ``digest``."""
    passages = with_salt(passages, "doc_id", "begin")
    block_ranges = (
        passages.groupBy("source_id", "source_begin")
        .agg(salt_bitmask_agg())
        .toDF("doc_id", "begin", "salts")
        .withColumn("end", col("begin") + (BLOCK_WORDS + 2 * window))
    )
    blocks = _with_words(texts, block_ranges, "block").select(
        col("doc_id").alias("source_id"),
        col("begin").alias("source_begin"),
        "salts",
        "block",
    )
    passages = _with_words(texts, passages, "passage")
    pairs = salted_join(passages, blocks, ["source_id", "source_begin"])

    def factorise_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        reference = ReferenceBlock(b"", window)
        for doc_id, begin, passage, source_id, source_begin, block in rows:
            if block != reference.text:
                reference = ReferenceBlock(block, window)
            words = passage.split()
            offset = (
                begin - source_begin if source_id == doc_id else len(reference.words)
            )
            for start, length in reference.factor(words, offset):
                end = start + (length or window)
                digest = None if length else _digest(words[start:end])
                yield doc_id, begin + start, begin + end, digest

    # Sort so that each block is indexed once and a retried task marks the same duplicate windows.
    pairs = pairs.sortWithinPartitions("source_id", "source_begin", "doc_id", "begin")
    pairs = pairs.select(
        "doc_id", "begin", "passage", "source_id", "source_begin", "block"
    )
    schema = "doc_id long, begin int, end int, digest binary"
    return map_rows(
        pairs, lambda rows: _mark_local_duplicates(factorise_partition(rows)), schema
    )


def _find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    factors = _factorise_passages(
        texts, materialize_as_table(_find_candidate_passages(texts, window)), window
    )
    is_known_duplicate = col("digest").isNull()
    position = struct("doc_id", "begin")
    digest_window = Window.partitionBy("digest", when(is_known_duplicate, position))
    rank = F.rank().over(digest_window.orderBy("doc_id", "begin"))
    return factors.withColumn("rank", rank).filter(
        is_known_duplicate | (col("rank") > 1)
    )


def _remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, begins, ends in rows:
        words = text.split()
        retained_words = []
        merged_spans = []
        position = 0
        for begin, end in sorted(zip(begins or [], ends or [], strict=True)):
            if merged_spans and begin <= position:
                begin = merged_spans.pop()[0]
            retained_words += words[position:begin]
            position = max(position, end)
            merged_spans.append((begin, position))
        retained_words += words[position:]
        yield doc_id, b" ".join(retained_words), len(words), len(words) - len(
            retained_words
        ), merged_spans


def remove_duplicate_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. For
    each row, returns ``doc_id``, ``text`` (the remaining words joined by single spaces),
    ``n_words``, ``n_removed`` and the removed ``spans`` as zero-based, end-exclusive word offsets.

    Null texts are treated as empty, texts shorter than a window keep all their words, and long
    texts are not truncated. Rows that share an id are treated as one document and all receive its
    spans. Rows with a null id cannot be ordered, so nothing is removed from them. Other columns are
    ignored, and empty input produces no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(
        col("doc_id").cast("long"), sanitise_text().cast("binary").alias("text")
    )
    spans = (
        _find_duplicate_spans(texts, window)
        .groupBy("doc_id")
        .agg(collect_list(struct("begin", "end")).alias("spans"))
    )
    return map_rows(
        _join_texts(texts, spans, "left").select(
            "doc_id", "text", "spans.begin", "spans.end"
        ),
        _remove_spans,
        "doc_id long, text string, n_words long, n_removed long, "
        "spans array<struct<begin: int, end: int>>",
    )
