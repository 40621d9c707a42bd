"""Near-duplicate detection using LSH banding over DartMinHash signatures.

Each text is represented as a bag of word shingles, weighted by frequency. Two texts that share a
band are linked if their exact weighted Jaccard similarity meets the threshold; pairs below it are
never linked. Duplicate classes are the connected components, computed without enumerating all
pairs in a bucket:

1. Identical bags are deduplicated to one representative.
2. Each bucket member is compared with the bucket's pivot (its smallest id), which connects a group
   of near-duplicates with one comparison per member.
3. Buckets that still span several classes are pruned of members that provably cannot reach the
   threshold, such as texts that only share boilerplate.
4. The remaining members are compared by a ``BagJoin``, which replicates compact profiles instead of
   texts and splits skewed buckets, such as pages from one template, by their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tickertide.llm.bag_join import (
    BagJoin,
    ProbeIndex,
    BagProfile,
    can_reach_threshold,
    num_splits,
    build_profiles,
)
from tickertide.llm.batches import map_rows
from tickertide.llm.darts import compute_signature
from tickertide.llm.repeats import deduplicate_rows
from tickertide.llm.salting import salted_join, salt_bitmask_agg, with_salt
from tickertide.llm.words import (
    GOLDEN_GAMMA,
    concat_ranges,
    position_multipliers,
    sanitise_text,
    shingle_hashes,
)
from tickertide.operators.graph import connected_components
from tickertide.workspace import materialize_as_table


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for matching texts by the weighted Jaccard similarity of their lower-cased shingles.

    With the default bands, the LSH false negative rate is 6 in 100,000 at similarity 0.8 and 3 in
    ten million at 0.85. A tile holds about ``tile_shingles`` shingles in memory and streams about
    ``tile_members`` texts against them; neither setting affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 6
    tile_shingles: int = 500_000
    tile_members: int = 1_000

    def weighted_shingles(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of a text's distinct shingles and their counts."""
        words = text.lower().encode().split()
        words += [b""] * (self.shingle_words - len(words))
        return np.unique(shingle_hashes(words, self.shingle_words), return_counts=True)

    def bag(self, text: str) -> np.ndarray:
        """Return one item per shingle occurrence, reducing weighted Jaccard to set Jaccard."""
        shingles, weights = self.weighted_shingles(text)
        items = (
            np.repeat(shingles, weights)
            + concat_ranges(weights).view(np.uint64) * GOLDEN_GAMMA
        )
        return items.view(np.int64)


DEFAULT_SETTINGS = NearDedupSettings()


def _with_component_root(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``root``, the smallest id in the connected component of ``doc_id``."""
    joined = df.join(components.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("root", coalesce("root", "doc_id"))


def _compute_sketches(texts: DataFrame, settings: NearDedupSettings) -> DataFrame:
    multipliers = position_multipliers(settings.bands * settings.band_width)

    def sketch_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            shingles, weights = settings.weighted_shingles(text)
            signature = compute_signature(shingles, weights, len(multipliers))
            buckets = (
                (signature * multipliers)
                .reshape(settings.bands, -1)
                .sum(axis=1)
                .view(np.int64)
            )
            fingerprint = xxhash.xxh3_128_digest(shingles.tobytes() + weights.tobytes())
            yield doc_id, fingerprint, int(weights.sum()), buckets

    return map_rows(
        texts,
        sketch_rows,
        "doc_id long, fingerprint binary, size int, buckets array<long>",
    )


def _copies(sketches: DataFrame) -> DataFrame:
    """Map each exact duplicate to ``first``, the smallest id with an identical bag."""
    representatives = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), salt_bitmask_agg()
    )
    duplicates = salted_join(sketches, representatives, ["fingerprint"]).filter(
        col("doc_id") != col("first")
    )
    return duplicates.select("doc_id", "first")


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of each multi-document bucket, with the bucket's ``pivot``."""
    exploded = sketches.select(
        explode("buckets").alias("bucket"), "doc_id", "size", "salt"
    )
    buckets = (
        exploded.groupBy("bucket")
        .agg(
            F.min("doc_id").alias("pivot"),
            count("*").alias("count"),
            salt_bitmask_agg(),
        )
        .filter(col("count") > 1)
    )
    return salted_join(exploded, buckets, ["bucket"]).select(
        "bucket", "doc_id", "size", "pivot"
    )


def _assign_pivot_tiles(members: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Assign each distinct (document, pivot) pair to a ``tile``.

    The number of tiles depends on the pivot's pair count across all bands. An extra tile costs only
    one more copy of the pivot, so these tiles are a tenth of the usual size.
    """
    pairs = (
        members.filter(col("doc_id") != col("pivot"))
        .select("doc_id", "pivot")
        .distinct()
    )
    pairs = with_salt(materialize_as_table(pairs), "doc_id")
    num_tiles = num_splits(10 * count("*"), settings.tile_members).alias("parts")
    pairs_with_counts = salted_join(
        pairs, pairs.groupBy("pivot").agg(num_tiles, salt_bitmask_agg()), ["pivot"]
    )
    tile_index = pmod(xxhash64("doc_id"), col("parts"))
    return pairs_with_counts.withColumn(
        "tile", struct("pivot", tile_index.alias("part"))
    )


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return edges between bucket members and their pivot where similarity meets the threshold."""

    def build_profile(doc_id: int, text: str) -> BagProfile:
        bag = settings.bag(text)
        return BagProfile(doc_id, len(bag), bag, np.ones(len(bag)))

    def compare_with_pivot(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile in groupby(rows, itemgetter(1)):
            for is_member, side in groupby(tile, itemgetter(2)):
                profiles = (build_profile(doc_id, text) for doc_id, _, _, text in side)
                if not is_member:
                    pivot_index = ProbeIndex(list(profiles))
                for member in profiles:
                    yield from pivot_index.link(member, settings.threshold)

    pairs = _assign_pivot_tiles(members, settings)
    pivots = pairs.select("pivot", "tile", lit(False)).distinct()
    tile_docs = pairs.select("doc_id", "tile", lit(True).alias("is_member")).union(
        pivots
    )
    tiles = tile_docs.join(texts, "doc_id").repartition("tile")
    sorted_tiles = tiles.sortWithinPartitions("tile", "is_member", "doc_id")
    return map_rows(
        sorted_tiles, compare_with_pivot, "source long, target long"
    ).distinct()


def _filter_multi_class_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several classes, with the bucket's ``least_size``."""
    members = materialize_as_table(members.select("bucket", "doc_id", "size", "root"))
    members = with_salt(members, "doc_id")
    buckets = members.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("is_mixed"),
        F.min("size").alias("least_size"),
        salt_bitmask_agg(),
    )
    multi_class_members = salted_join(members, buckets.filter("is_mixed"), ["bucket"])
    return materialize_as_table(
        multi_class_members.select("bucket", "doc_id", "root", "least_size")
    )


def _build_member_profiles(
    members: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Build one profile per distinct member text, regardless of how many buckets contain it."""

    def compute_bags(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, root, bag_id, settings.bag(text))
            for doc_id, root, text, bag_id in rows
        )

    docs = members.select("doc_id", "root").distinct().join(texts, "doc_id").distinct()
    docs = docs.withColumn("bag", xxhash64("doc_id", "text"))
    bags = map_rows(
        docs, compute_bags, "doc_id long, root long, bag long, items array<long>"
    )
    return materialize_as_table(build_profiles(bags))


def _find_remaining_edges(
    members: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Compare the members that share enough shingles with other classes to reach the threshold."""
    profiles = _build_member_profiles(members, texts, settings)
    members = members.join(profiles, ["doc_id", "root"]).withColumnRenamed(
        "bucket", "group"
    )
    bag_join = BagJoin(
        profiles, settings.threshold, settings.tile_shingles, settings.tile_members
    )
    return bag_join.links(
        members.filter(can_reach_threshold(col("shared"), settings.threshold))
    )


def _find_duplicate_components(
    docs: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    texts = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", sanitise_text().alias("text")
    )
    sketches = with_salt(
        materialize_as_table(_compute_sketches(texts, settings)), "doc_id"
    )
    exact_duplicates = materialize_as_table(_copies(sketches))
    distinct_sketches = sketches.join(exact_duplicates, "doc_id", "left_anti")
    members = materialize_as_table(_get_bucket_members(distinct_sketches))
    texts = materialize_as_table(
        texts.join(members.select("doc_id").distinct(), "doc_id")
    )

    components = connected_components(
        _find_pivot_edges(members, texts, settings).union(exact_duplicates)
    )
    non_pivots = members.filter(col("doc_id") != col("pivot"))
    unresolved = _filter_multi_class_buckets(
        _with_component_root(non_pivots, components)
    )
    if unresolved.isEmpty():
        return components
    return connected_components(
        _find_remaining_edges(unresolved, texts, settings).union(components)
    )


def mark_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its class) and ``kept`` flag.

    Texts are compared in full. A text shorter than a shingle counts as one shingle, so null, empty
    and blank texts form one class. Rows with the same id are treated as one document and get the
    same class. Rows with a null id have no class and are kept. Other columns are ignored, and empty
    input returns no rows.
    """
    classes = _with_component_root(
        docs.select("doc_id"), _find_duplicate_components(docs, settings)
    )
    is_representative = col("doc_id").eqNullSafe(col("root"))
    return classes.select(
        "doc_id", col("root").alias("class_id"), is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows kept by ``mark_near_duplicates``, deduplicated and with all their columns."""
    duplicate_ids = _find_duplicate_components(docs, settings).select(
        col("node").alias("doc_id")
    )
    rows = docs.select(
        "doc_id", xxhash64("text").alias("version"), struct("*").alias("row")
    )
    distinct_rows = deduplicate_rows(rows, col("doc_id"), "doc_id", "version")
    return distinct_rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")
