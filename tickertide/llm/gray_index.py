"""Hierarchical index for finding pairs of 64-bit fingerprints within a given Hamming distance.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries
Over MapReduce", EDBT 2015. Neighbours in Gray order share most of their leading bits. Bits common
to a group of consecutive nodes are stored in their parent, and each node keeps only the rest. A
search accumulates the distance as it descends and prunes a subtree once it exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 4

_FRONTIER = 1 << 16
_ALL_BITS_MASK = np.uint64(2**64 - 1)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """A tree with ``FANOUT`` children per node, built over ``fingerprints`` sorted in Gray order.

    ``levels[0]`` is the leaf level. For each node, a level stores a mask of the bits fixed by that
    node but by none of its ancestors, and a pattern holding the values of those bits.
    """

    def __init__(self, fingerprints: np.ndarray) -> None:
        self.fingerprints = patterns = fingerprints[np.argsort(gray_rank(fingerprints))]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        masks = np.full(len(patterns), _ALL_BITS_MASK)
        while len(patterns) > 1:
            starts = np.arange(0, len(patterns), FANOUT)
            parents = np.arange(len(patterns)) // FANOUT
            matching_bits = masks & ~(patterns ^ patterns[starts][parents])
            shared_bits = np.bitwise_and.reduceat(matching_bits, starts)
            self.levels.append((masks & ~shared_bits[parents], patterns))
            masks, patterns = shared_bits, patterns[starts]
        self.levels.append((masks, patterns))

    def pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the index pairs of all fingerprints within ``max_distance``, in bounded batches."""
        for start in range(0, len(self.fingerprints), _FRONTIER):
            queries = np.arange(start, min(start + _FRONTIER, len(self.fingerprints)))
            root_nodes = np.zeros_like(queries)
            distances = np.zeros(len(queries), np.uint8)
            yield from self._descend(
                len(self.levels) - 1, queries, root_nodes, distances, max_distance
            )

    def _descend(
        self,
        level: int,
        queries: np.ndarray,
        nodes: np.ndarray,
        distances: np.ndarray,
        max_distance: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search only the subtrees that start before each query, so each pair is yielded once."""
        if level == 0:
            yield nodes[nodes < queries], queries[nodes < queries]
            return
        masks, patterns = self.levels[level - 1]
        children = nodes[:, None] * FANOUT + np.arange(FANOUT)
        diff_bits = self.fingerprints[queries, None] ^ patterns.take(
            children, mode="clip"
        )
        child_distances = distances[:, None] + np.bitwise_count(
            diff_bits & masks.take(children, mode="clip")
        )
        precedes_query = children * FANOUT ** (level - 1) < queries[:, None]
        candidates = np.flatnonzero((child_distances <= max_distance) & precedes_query)
        for start in range(0, len(candidates), _FRONTIER):
            batch = candidates[start : start + _FRONTIER]
            yield from self._descend(
                level - 1,
                queries[batch // FANOUT],
                children.take(batch),
                child_distances.take(batch),
                max_distance,
            )

    def roots(self, max_distance: int) -> np.ndarray:
        """Return the smallest index in each fingerprint's connected component.

        Components are found by union-find over the pairs within ``max_distance``.
        """
        roots = np.arange(len(self.fingerprints))
        for left, right in self.pairs(max_distance):
            while (needs_union := roots[left] != roots[right]).any():
                left = roots[left[needs_union]]
                right = roots[right[needs_union]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while ((grandparents := roots[roots]) != roots).any():
                    roots = grandparents
        return roots
