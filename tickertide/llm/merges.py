"""Deterministic BPE segmentation over a lattice.

Starting from single characters, BPE repeatedly merges the adjacent pair that forms the
highest-priority piece, breaking ties by leftmost position. ``lengths`` holds the length of the
piece starting at each byte, or 0 if there is none. ``priority_table`` holds the priority of the
piece with a given length and start offset, or 0 if there is none.
"""

from __future__ import annotations

import heapq

import numpy as np

from tickertide.llm.lattice import Lattice

# The vectorized path merges one pair per chunk per pass. That is quadratic in the chunk length, so
# longer chunks use a heap instead.
_SHORT_CHUNK_BYTES = 64


def _merge_vectorized(
    lengths: np.ndarray,
    priority_table: np.ndarray,
    starts: np.ndarray,
    chunk_ends: np.ndarray,
) -> None:
    """Merge the pieces at ``starts`` within each chunk until no merge applies, in place."""
    while len(starts):
        piece_lengths = lengths.take(starts)
        pair_lengths = piece_lengths + np.roll(piece_lengths, -1)
        last_indices = np.flatnonzero(starts + piece_lengths == chunk_ends)
        pair_lengths[last_indices] = 0
        pair_lengths[pair_lengths >= len(priority_table)] = 0
        piece_counts = np.diff(last_indices, prepend=-1)
        sort_keys = -priority_table[pair_lengths, starts].astype(
            np.int64
        ) << 32 | np.arange(len(starts))
        best_keys = np.minimum.reduceat(sort_keys, last_indices + 1 - piece_counts)
        has_merge = best_keys < 0
        merge_indices = best_keys[has_merge] & 0xFFFFFFFF
        lengths[starts[merge_indices]], lengths[starts[merge_indices + 1]] = (
            pair_lengths[merge_indices],
            0,
        )
        is_active = np.repeat(has_merge, piece_counts)
        is_active[merge_indices + 1] = False
        starts = starts[is_active]
        chunk_ends = chunk_ends[is_active]


def _merge_with_heap(lengths: list[int], priority_table: np.ndarray) -> list[int]:
    heap: list[tuple[int, int, int]] = []

    def get_pair_length(start: int) -> int:
        next_start = start + lengths[start]
        return lengths[start] + lengths[next_start] if next_start < len(lengths) else 0

    def push_candidates(first: int, last: int) -> None:
        for start in range(first, last + 1):
            pair_length = get_pair_length(start)
            if pair_length < len(priority_table) and (
                priority := priority_table.item(pair_length, start)
            ):
                heapq.heappush(heap, (-priority, start, pair_length))

    push_candidates(0, len(lengths) - 1)
    while heap:
        _, start, pair_length = heapq.heappop(heap)
        if pair_length == get_pair_length(start):
            lengths[start + lengths[start]], lengths[start] = 0, pair_length
            push_candidates(
                next((i for i in reversed(range(start)) if lengths[i]), 0), start
            )
    return lengths


def apply_bpe_merges(
    lattice: Lattice, priorities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return the per-chunk id offsets and the piece ids.

    Priorities start at 1, and higher-priority pieces are merged first.
    """
    shape = (lattice.index.longest + 1, len(lattice.text))
    priority_table = np.zeros(shape, np.min_scalar_type(priorities.max()))
    for length, starts, pieces in lattice.found:
        priority_table[length, starts] = priorities.take(pieces)
    lengths = lattice.shortest_pieces.astype(np.int16)
    sizes = np.diff(lattice.offsets)
    starts = np.flatnonzero(
        (lengths > 0) & np.repeat(sizes <= _SHORT_CHUNK_BYTES, sizes)
    )
    chunk_ends = np.repeat(lattice.offsets[1:], sizes)[starts]
    _merge_vectorized(lengths, priority_table, starts, chunk_ends)
    for chunk in np.flatnonzero(sizes > _SHORT_CHUNK_BYTES):
        chunk_slice = slice(*lattice.offsets[chunk : chunk + 2])
        lengths[chunk_slice] = _merge_with_heap(
            lengths[chunk_slice].tolist(), priority_table[:, chunk_slice]
        )

    ids = np.zeros(len(lengths), np.int32)
    path = np.flatnonzero(lengths)
    for length, starts, pieces in lattice.found:
        is_on_path = lengths.take(starts) == length
        ids[starts[is_on_path]] = pieces[is_on_path]
    return np.searchsorted(path, lattice.offsets), ids[path]
