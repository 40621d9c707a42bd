from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import create_documents_df, replace_words, random_text
from tests.support import assert_same_rows, read_rows
from tickertide.llm import near_dedup
from tickertide.llm.bag_join import BagJoin
from tickertide.llm.darts import compute_signature
from tickertide.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tickertide.llm.queries import near_duplicate_groups


def brute_force_classes(rows):
    bags, inverted_index = {}, defaultdict(list)
    for doc_id, text, *_ in rows:
        words = (text or "").lower().encode().split()
        bags[doc_id] = Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        )
        for shingle in bags[doc_id]:
            inverted_index[shingle].append(doc_id)
    roots = {doc_id: doc_id for doc_id in bags}
    candidate_groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in candidate_groups for pair in combinations(ids, 2)}:
        overlap = sum(
            min(bags[a][key], bags[b][key]) for key in bags[a].keys() & bags[b].keys()
        )
        if overlap / (bags[a].total() + bags[b].total() - overlap) >= 0.8:
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [(doc_id, root, doc_id == root) for doc_id, root in roots.items()]


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 40), (6, 9), (300, 3), (5000, 1.5), (40, 0.01)]
)
def test_signature_agreement_estimates_weighted_jaccard(elements, scale):
    rng, errors = np.random.default_rng(elements), []
    for _ in range(30):
        keys = rng.integers(0, 1 << 63, elements).astype(np.uint64)
        weights_a, weights_b = rng.uniform(0.1, 1, (2, elements)) * scale
        agreement = np.mean(
            compute_signature(keys, weights_a, 192)
            == compute_signature(keys, weights_b, 192)
        )
        errors.append(
            agreement
            - np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05


def test_clusters_match_brute_force(spark, tables):
    assert_same_rows(
        near_duplicate_groups(spark, tables),
        brute_force_classes(read_rows(tables, "documents")),
    )


def test_skewed_buckets_preserve_connectivity(spark, no_broadcasts):
    rng = Random(0)
    base = random_text(0, 150)
    footer = random_text(1, 90)
    variants = [
        replace_words(base, *rng.sample(range(150), rng.randint(1, 6)))
        for _ in range(150)
    ]
    pages = [f"{random_text(n, 30)} {footer}" for n in range(10, 110)]
    chain = [
        replace_words(random_text(2, 400), *range(0, 10 * n, 10))
        for n in range(0, 40, 5)
    ]
    texts = [
        *variants,
        *pages,
        *(replace_words(page, 3) for page in pages[50:55]),
        *chain,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    small_tile_settings = NearDedupSettings(tile_shingles=600, tile_members=10)
    assert_same_rows(
        mark_near_duplicates(create_documents_df(spark, rows), small_tile_settings),
        brute_force_classes(rows),
    )


def test_tile_size_is_bounded_when_many_small_buckets_share_a_pivot(spark):
    members_df = spark.range(1, 3_201).selectExpr(
        "id % 32 as bucket", "id as doc_id", "0L as pivot"
    )
    tile_counts_df = (
        near_dedup._assign_pivot_tiles(members_df, NearDedupSettings())
        .groupBy("tile")
        .count()
    )
    sizes = [row["count"] for row in tile_counts_df.collect()]
    assert sum(sizes) == 3_200 and max(sizes) < 140


def generate_template_pages(count):
    """Return synthetic 300-word pages and their expected near-duplicate clusters.

    Pages differ only in 12 template slots, each with 20 possible values. A slot appears in 5 of
    the 296 shingles, so two pages reach a Jaccard similarity of 0.8 if at least 6 slots match.
    """
    slot_values = np.random.default_rng(count).integers(0, 20, (count, 12))
    rows, roots = [], np.arange(count)
    for doc_id, page_values in enumerate(slot_values):
        words = [f"word{position}" for position in range(300)]
        words[10::25] = [
            f"slot{slot}value{value}" for slot, value in enumerate(page_values)
        ]
        rows.append((doc_id, " ".join(words)))
        linked_roots = roots[(slot_values == page_values).sum(axis=1) >= 6]
        roots[np.isin(roots, linked_roots)] = linked_roots.min()
    return rows, [
        (doc_id, root, doc_id == root) for doc_id, root in enumerate(roots.tolist())
    ]


def test_replication_is_bounded_for_template_pages(spark, monkeypatch):
    row_counts, original_tiles = [], BagJoin.tiles

    def spy_tiles(bag_join, members_df):
        tiles_df = original_tiles(bag_join, members_df)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(BagJoin, "tiles", spy_tiles)
    rows, expected = generate_template_pages(4_000)
    assert_same_rows(mark_near_duplicates(create_documents_df(spark, rows)), expected)
    assert sum(not is_canonical for *_, is_canonical in expected) > 50
    assert sum(row_counts) < 40 * len(rows)


LONG_TEXT = random_text(3, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, " "),
    (3, "Two words"),
    (4, "two\nWORDS"),
    (5, "other words"),
    (6, LONG_TEXT),
    (7, replace_words(LONG_TEXT, 5, 59_000)),
    (8, f"{random_text(3, 30_000)} {random_text(4, 30_000)}"),
    (9, "la " * 100),
    (10, "la " * 20),
]


def test_edge_case_rows(spark):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, EDGE_CASE_ROWS[2], (None, "two words")]
    )
    expected = [*brute_force_classes(EDGE_CASE_ROWS), (3, 3, True), (None, None, True)]
    assert_same_rows(mark_near_duplicates(docs_df), expected)


def test_keeps_one_unchanged_row_per_cluster(spark):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, EDGE_CASE_ROWS[2], (None, "two words")]
    )
    expected = [row for row in EDGE_CASE_ROWS if row[0] not in (2, 4, 7)] + [
        (None, "two words")
    ]
    assert_same_rows(
        drop_near_duplicates(docs_df), create_documents_df(spark, expected)
    )


def test_empty_table(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).isEmpty()
