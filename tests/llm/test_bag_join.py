from __future__ import annotations

from itertools import combinations
from random import Random

from pyspark.sql.functions import lit, xxhash64

from tickertide.llm.bag_join import BagJoin, build_profiles
from tickertide.workspace import materialize_as_table


def create_single_group_join(spark, bags, tile_tokens=200, tile_members=8):
    """Return a BagJoin and its members, with each bag in its own cluster and all in one group."""
    rows = [(root, sorted(bag)) for root, bag in enumerate(bags)]
    bags_df = spark.createDataFrame(rows, "root long, items array<long>")
    profiles_df = materialize_as_table(
        build_profiles(bags_df.withColumn("bag", xxhash64("root")))
    )
    members_df = profiles_df.withColumn("group", lit(1).cast("long"))
    return BagJoin(profiles_df, 0.8, tile_tokens, tile_members), members_df


def compute_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def assert_links_match_brute_force(spark, bags):
    pairs = combinations(enumerate(bags), 2)
    expected = [(m, n) for (m, a), (n, b) in pairs if len(a & b) / len(a | b) >= 0.8]
    join, members_df = create_single_group_join(spark, bags)
    assert compute_component_roots(
        len(bags), join.links(members_df).collect()
    ) == compute_component_roots(len(bags), expected)
    return expected


def random_template_bag(rng, num_slots=5, num_values=12):
    slot_values = [
        (slot, rng.randrange(num_values)) for slot in range(1, num_slots + 1)
    ]
    slot_items = {
        1_000 * slot + 10 * value + n
        for slot, value in slot_values
        for n in range(3 + value % 2)
    }
    return set(range(50)) | slot_items


def test_splitting_by_multiple_tokens_preserves_connected_components(spark):
    rng = Random(1)
    links = assert_links_match_brute_force(
        spark, [random_template_bag(rng) for _ in range(200)]
    )
    assert 20 < len(links) < 200


def test_links_pairs_sharing_one_token_at_exact_threshold(spark):
    bags = []
    for start in range(0, 12_000, 1_000):
        shared_items = set(range(start, start + 40))
        extras = (
            range(start + 50 * n, start + 50 * n + 5 + n % 2) for n in range(1, 15)
        )
        bags += [shared_items | set(extra) for extra in extras]
    assert len(assert_links_match_brute_force(spark, bags)) == 12 * 21


def test_unsplittable_group_is_tiled_instead_of_replicated_per_token(spark):
    rng = Random(2)
    bags = [set(rng.sample(range(400), 350)) for _ in range(32)]
    join, members_df = create_single_group_join(spark, bags, tile_tokens=100_000)
    assert join.tiles(members_df).count() == 1 + 31 * 4


def test_profiles_merge_items_in_same_bags_and_drop_unshared_items(spark):
    _, members_df = create_single_group_join(
        spark, [{1, 2, 3, 4, 5, 6}, {1, 2, 3, 4, 5, 7}, {1, 2, 3}, {8}]
    )
    rows = (
        members_df.orderBy("root")
        .select("size", "entries.weight", "entries.rest")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (6, [2, 3], [5, 3]),
        (6, [2, 3], [5, 3]),
        (3, [3], [3]),
    ]
