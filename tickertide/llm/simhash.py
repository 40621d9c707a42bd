"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, STOC 2002).

Fingerprints are deduplicated first, so any number of exact duplicates becomes one entry. The
distinct fingerprints are partitioned into shards of bounded size, and a Gray-order index finds the
edges (near-duplicate pairs) within each shard.

Sharding loses no edges. If the bits are split into ``distance + 1`` bands, two fingerprints within
the distance match on at least one whole band, and all fingerprints that match on a band go to the
same shard. A group too large for a shard is split again in the same way, on its varying bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tickertide.llm.batches import apply_text_udf
from tickertide.llm.gray_index import GrayIndex
from tickertide.llm.salting import salted_join, salt_bitmask_agg, with_salt
from tickertide.operators.graph import connected_components
from tickertide.operators.lookup import (
    Lookup,
    broadcast_if_small,
    get_shuffle_partitions,
)
from tickertide.workspace import materialize_as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
SHARD_SIZE = 16_384

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 15
_SHARDS_PER_TASK = 64


def fingerprint(
    text: bytes, shingle_words: int = SHINGLE_WORDS, seed: int = SEED
) -> int:
    """Compute the SimHash: bits set in over half of the XXH64 shingle hashes, counting repeats."""
    words = text.lower().split()
    offsets = range(min(shingle_words, len(words)))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in offsets), strict=False),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), ">u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(0, np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def _fingerprint_column(docs: DataFrame, shingle_words: int) -> Column:
    """Return a column with each text's fingerprint as a signed 64-bit integer."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = map(
            fingerprint,
            texts.cast(pa.large_binary()).to_pylist(),
            repeat(shingle_words),
        )
        return pa.array(np.fromiter(values, np.uint64).view(np.int64))

    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_text_udf(docs.sparkSession, compute_fingerprints, "long")


def _initial_masks(num_bands: int) -> Column:
    """Build one bitmask per band, assigning all bits round-robin."""
    masks = [
        sum(1 << pos for pos in range(band, _FINGERPRINT_BITS, num_bands))
        for band in range(num_bands)
    ]
    return lit(np.array(masks, np.uint64).view(np.int64))


def _split_masks(varying_bits: Column, num_bands: int) -> Column:
    """Assign the varying bits to band masks round-robin. Every mask includes the constant bits."""
    positions = F.filter(
        sequence(lit(0), lit(_FINGERPRINT_BITS - 1)),
        lambda n: bit_get(varying_bits, n) == 1,
    )
    bits = transform(
        positions, lambda n: call_function("shiftleft", lit(1).cast("long"), n)
    )

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(bits, lambda _, i: i % num_bands == band)
        return aggregate(
            band_bits, bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_bands - 1)), build_mask)


def _split_into_bounded_groups(
    fingerprints: DataFrame, distance: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield groups of at most ``max_size`` fingerprints that match under a mask.

    Every edge falls within at least one group. Each split fixes a fraction of the varying bits, and
    a group of n distinct fingerprints varies in at least log2(n) bits, so few splits are needed.
    """
    fingerprint_col = col("fingerprint")
    group_keys = ["mask", "pattern"]
    varying_bits = (
        bit_or(fingerprint_col).bitwiseXOR(bit_and(fingerprint_col)).alias("varying")
    )
    pending = fingerprints.select(
        fingerprint_col, explode(_initial_masks(distance + 1)).alias("mask")
    )
    while True:
        members = pending.withColumn("pattern", fingerprint_col.bitwiseAND(col("mask")))
        sizes = members.groupBy(*group_keys).agg(count("*").alias("size"), varying_bits)
        oversized = Lookup.measured(
            materialize_as_table(sizes.filter(col("size") > max_size))
        )
        if not oversized.size_bytes:
            yield members
            return
        yield oversized.join_to(members, group_keys, "left_anti").select(
            *members.columns
        )
        masks = _split_masks(col("varying"), distance + 1)
        mask_cols = [f"part_{n}" for n in range(distance + 1)]
        group_masks = oversized.rows.select(
            *group_keys, *(masks[n].alias(name) for n, name in enumerate(mask_cols))
        )
        to_split = Lookup.measured(group_masks).join_to(members, group_keys)
        pending = materialize_as_table(
            to_split.select(
                fingerprint_col, explode(array(*mask_cols)).alias("mask")
            ).distinct()
        )


def find_spanning_edges(
    fingerprints: DataFrame, distance: int = MAX_DISTANCE, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``source, target`` edges that span each cluster of distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``distance`` would. Each shard
    emits at most one edge per fingerprint, however dense it is. ``shard_size`` controls the size of
    a task's index and does not affect connectivity.
    """
    if not 0 <= distance < shard_size.bit_length():
        raise ValueError(
            "the distance must be at least 0, and 2 to its power must fit a shard"
        )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        index = GrayIndex(np.unique(shard["fingerprint"].to_numpy().view(np.uint64)))
        values = index.fingerprints.view(np.int64)
        roots = values[index.roots(distance)]
        return pa.table(
            {"source": values[roots != values], "target": roots[roots != values]}
        )

    num_shards = (distance + 1) * fingerprints.count() // shard_size + 1
    num_partitions = max(
        get_shuffle_partitions(fingerprints.sparkSession),
        num_shards // _SHARDS_PER_TASK,
    )
    members = reduce(
        DataFrame.union, _split_into_bounded_groups(fingerprints, distance, shard_size)
    )
    shard = pmod(xxhash64("mask", "pattern"), lit(num_shards)).alias("shard")
    sharded = members.select(shard, "fingerprint").repartition(
        min(num_partitions, num_shards), "shard"
    )
    return sharded.groupBy("shard").applyInArrow(
        find_shard_edges, "source long, target long"
    )


def _find_components(
    fingerprints: DataFrame, distance: int, shard_size: int
) -> DataFrame:
    """Return the ``component_id`` and ``salts`` bitmask for each distinct fingerprint."""
    first_id = F.min("doc_id").alias("first_id")
    distinct = materialize_as_table(
        fingerprints.groupBy("fingerprint").agg(first_id, salt_bitmask_agg())
    )
    edges = find_spanning_edges(distinct.select("fingerprint"), distance, shard_size)
    components = connected_components(edges).toDF("fingerprint", "root")
    members = components.union(components.select("root", "root").distinct())
    salted = with_salt(
        members.join(distinct.drop("salts"), "fingerprint"), "fingerprint"
    )
    min_ids = salted.groupBy("root").agg(
        F.min("first_id").alias("least_id"), salt_bitmask_agg()
    )
    labels = salted_join(salted, min_ids, ["root"]).select("fingerprint", "least_id")
    component_id = coalesce("least_id", "first_id").alias("component_id")
    return distinct.join(labels, "fingerprint", "left").select(
        "fingerprint", "salts", component_id
    )


def simhash_components(
    docs: DataFrame,
    distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component, where edges connect
    fingerprints at most ``distance`` bits apart. Text is split on ASCII whitespace and only A-Z is
    lowercased. A text shorter than a shingle forms a single shingle, and long texts are not
    truncated. Null or blank texts have fingerprint zero, which is matched like any other.

    Duplicate rows are preserved. Rows with null ids take part in matching but never supply the
    component id, so a component with only null ids has a null ``component_id``. Other columns are
    ignored, and empty input produces no rows.
    """
    fingerprint_col = _fingerprint_column(docs, shingle_words).alias("fingerprint")
    fingerprints = with_salt(
        materialize_as_table(docs.select("doc_id", fingerprint_col)), "doc_id"
    )
    labelled = salted_join(
        fingerprints,
        _find_components(fingerprints, distance, shard_size),
        ["fingerprint"],
    )
    hex_fingerprint = lpad(
        lower(F.hex("fingerprint")), _FINGERPRINT_BITS // 4, "0"
    ).alias("fingerprint")
    return labelled.select("doc_id", hex_fingerprint, "component_id")


def drop_simhash_duplicates(
    docs: DataFrame, distance: int = MAX_DISTANCE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Drop near-duplicates, keeping rows with their component's smallest id or a null id.

    All columns are preserved. Rows are identified by ``doc_id`` alone, so rows that share an id are
    kept or dropped together.
    """
    components = simhash_components(docs, distance, shingle_words)
    duplicates = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    duplicate_ids = broadcast_if_small(materialize_as_table(duplicates))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
