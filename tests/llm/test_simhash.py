from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pytest
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, replace_words, random_text
from tests.support import assert_same_rows, create_df, read_rows, collect_rows
from tickertide.llm import gray_index, queries, simhash
from tickertide.llm.gray_index import GrayIndex, gray_rank
from tickertide.llm.simhash import (
    drop_simhash_duplicates,
    simhash_components,
    find_spanning_edges,
)


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints: np.ndarray, max_distance: int
) -> list[tuple]:
    is_close = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    return list(zip(*np.nonzero(np.triu(is_close, 1)), strict=True))


def compute_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(rows) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    pairs = find_pairs_within_distance(np.array(fingerprints, np.uint64), 2)
    roots = compute_component_roots(ids, [(ids[a], ids[b]) for a, b in pairs])
    return [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in zip(ids, fingerprints, strict=True)
    ]


def generate_clustered_fingerprints(
    seed: int, count: int, num_clusters: int, max_flips: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    fingerprints = rng.choice(rng.integers(0, 2**64, num_clusters, np.uint64), count)
    for _ in range(max_flips):
        is_flipped = rng.integers(0, 2, count, np.uint64)
        fingerprints ^= is_flipped << rng.integers(0, 64, count, np.uint64)
    return np.unique(fingerprints)


def test_gray_rank_inverts_gray_code():
    ranks = np.arange(2**64 - 300, 2**64 - 1, dtype=np.uint64)
    assert np.array_equal(gray_rank(ranks ^ (ranks >> np.uint64(1))), ranks)


@pytest.mark.parametrize("count", [0, 1, 2, 5, 17, 1500])
@pytest.mark.parametrize("distance", [0, 2, 5])
def test_index_finds_each_pair_within_distance_once(count, distance, monkeypatch):
    monkeypatch.setattr(gray_index, "_FRONTIER", 500)
    index = GrayIndex(generate_clustered_fingerprints(count, count, count // 50 + 1, 5))
    expected = find_pairs_within_distance(index.fingerprints, distance)
    actual = [
        pair for batch in index.pairs(distance) for pair in zip(*batch, strict=True)
    ]
    assert sorted(actual) == expected
    expected_roots = compute_component_roots(range(len(index.fingerprints)), expected)
    assert list(index.roots(distance)) == list(expected_roots.values())


def test_masks_on_each_root_to_leaf_path_cover_every_bit_once():
    index = GrayIndex(generate_clustered_fingerprints(0, 999, 9, 4))
    positions = np.arange(len(index.fingerprints))
    path_masks = [
        masks[positions // gray_index.FANOUT**level]
        for level, (masks, _) in enumerate(index.levels)
    ]
    assert (np.bitwise_count(path_masks).sum(0) == 64).all()
    assert (np.bitwise_count(np.bitwise_or.reduce(path_masks)) == 64).all()
    assert np.bitwise_count(path_masks[0]).mean() < 16


def test_splitting_skewed_groups_preserves_connectivity(spark, no_broadcasts):
    skewed_fingerprints = np.concatenate(
        [
            generate_clustered_fingerprints(1, 2500, 2, 6),
            np.arange(300, dtype=np.uint64),
        ]
    )
    signed_values = skewed_fingerprints.view(np.int64).tolist()
    fingerprints_df = create_df(spark, "fingerprint long", zip(signed_values))
    groups_df = reduce(
        DataFrame.union, simhash._split_into_bounded_groups(fingerprints_df, 2, 100)
    )
    assert (
        groups_df.groupBy("mask", "pattern").count().agg(F.max("count")).first()[0]
        <= 100
    )
    edges = collect_rows(find_spanning_edges(fingerprints_df, shard_size=100))
    pairs = [
        (signed_values[a], signed_values[b])
        for a, b in find_pairs_within_distance(skewed_fingerprints, 2)
    ]
    assert compute_component_roots(signed_values, edges) == compute_component_roots(
        signed_values, pairs
    )


def test_edge_case_rows_match_brute_force(spark):
    text = random_text(0, 600)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "two words",
        "Two\x0bWords",
        "É a b c",
        "é a b c",
    ]
    texts += ["a\xa0b\x1cc d", "x y z " * 40, random_text(1, 70_000), text]
    texts += [replace_words(text, *range(0, 9 * edits, 9)) for edits in range(1, 30)]
    rows = [*enumerate(texts, start=-3), (4, texts[7])]
    result = collect_rows(
        simhash_components(create_documents_df(spark, rows), shard_size=8)
    )
    assert_same_rows(result, brute_force_clusters(rows))
    assert len({(fingerprint, root) for _, fingerprint, root in result}) > len(
        {row[2] for row in result}
    )


def test_null_ids_are_clustered_but_not_used_as_component_ids(spark):
    docs_df = create_documents_df(
        spark, [(None, "a b c"), (7, "A B C"), (8, "a b c"), (None, "other")]
    )
    result_df = simhash_components(docs_df).select("doc_id", "component_id")
    assert_same_rows(result_df, [(None, 7), (7, 7), (8, 7), (None, None)])
    assert_same_rows(
        drop_simhash_duplicates(docs_df), docs_df.filter("doc_id IS DISTINCT FROM 8")
    )


def test_empty_table(spark):
    assert_same_rows(simhash_components(create_documents_df(spark, [])), [])


def test_sample_data_matches_brute_force(spark, tables):
    expected = brute_force_clusters(read_rows(tables, "documents"))
    assert_same_rows(queries.fingerprint_groups(spark, tables), expected)
