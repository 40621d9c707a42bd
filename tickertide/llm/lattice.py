"""Segmentation lattice of byte strings into vocabulary pieces, with Viterbi and n-best search.

Scores are integers, so sums are exact and rounding errors cannot affect the A* heuristic.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd

from tickertide.llm.words import concat_ranges

NO_DETOUR = 1 << 62

# UTF-8 character length for each leading byte value; 0 for continuation bytes.
_UTF8_CHAR_LENGTHS = np.repeat(np.uint8([1, 0, 2, 3, 4]), [128, 64, 32, 16, 16])


class PieceIndex:
    """Index of vocabulary pieces, with byte fallback for out-of-vocabulary characters."""

    def __init__(
        self, ids: Mapping[bytes, int], byte_ids: np.ndarray, scores: np.ndarray
    ):
        self.ids = ids
        self.byte_ids = byte_ids
        self.scores = scores
        self.longest = max(map(len, ids))
        prefixes = {piece[:end] for piece in ids for end in range(1, len(piece) + 1)}
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        # Trie transitions: the position of 256 * state + byte is the next state. The root is -1.
        self.steps = pd.Index(
            [256 * states.get(prefix[:-1], -1) + prefix[-1] for prefix in states]
        )
        self.completed = np.array([ids.get(prefix, -1) for prefix in states], np.int32)
        self.binds = np.zeros((256, 256), bool)
        self.binds[:, 0x80:0xC0] = True
        for pair in {prefix[-2:] for prefix in prefixes if len(prefix) > 1}:
            self.binds[tuple(pair)] = True

    def can_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte boundaries (ends included) no piece or character can span."""
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_split_point = np.ones(len(data) + 1, bool)
        is_split_point[1:-1] = ~self.binds.ravel().take(pairs)
        return is_split_point

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each length with the start offsets and ids of the matching pieces in ``data``.

        ``max_lengths`` limits the length of a match at each start offset.
        """
        starts = np.arange(len(data), dtype=np.int32)
        states = np.full(len(data), -1)
        for length in range(1, self.longest + 1):
            states = self.steps.get_indexer(
                256 * states + data[length - 1 :].take(starts)
            )
            is_prefix = states >= 0
            pieces = self.completed.take(states)
            matched = np.flatnonzero(is_prefix & (pieces >= 0))
            yield length, starts.take(matched), pieces.take(matched)
            active = np.flatnonzero(is_prefix & (max_lengths.take(starts) > length))
            starts = starts.take(active)
            states = states.take(active)


class Lattice:
    """Lattices for a batch of UTF-8 chunks, scored by a single forward Viterbi pass.

    Each chunk has a node before every byte and one at its end. ``forward`` is each node's best
    score from the start of its chunk. Per chunk, ``scores`` is the best path's score,
    ``id_offsets`` locates that path in ``ids``, and ``detours`` is the score gap to the second-best
    path. ``found`` lists the edges as (length in bytes, start offsets, piece ids) tuples.
    """

    def __init__(self, index: PieceIndex, data: np.ndarray, offsets: np.ndarray):
        self.index = index
        self.text = data.tobytes()
        self.offsets = offsets
        sources, targets, pieces, depths = self._edges(data)
        weights = index.scores.take(pieces)
        first_nodes = offsets + np.arange(len(offsets))
        self.forward = np.full(first_nodes[-1], -NO_DETOUR)
        self.forward[first_nodes[:-1]] = 0
        for begin, end in pairwise(np.cumsum(np.bincount(depths))):
            weights[begin:end] += self.forward.take(sources[begin:end])
            np.maximum.at(self.forward, targets[begin:end], weights[begin:end])

        score_gaps = self.forward.take(targets) - weights
        optimal_edges = np.flatnonzero(score_gaps == 0)
        best_edge = np.full(len(self.forward), -1)
        np.maximum.at(best_edge, targets[optimal_edges], optimal_edges)
        score_gaps[best_edge[best_edge >= 0]] = NO_DETOUR
        min_gap = np.full(len(self.forward), NO_DETOUR)
        np.minimum.at(min_gap, targets, score_gaps)

        is_on_path = np.zeros(len(self.forward), bool)
        nodes = first_nodes[1:] - 1
        while len(nodes):
            is_on_path[nodes] = True
            nodes = sources[best_edge[nodes]]
            nodes = nodes[best_edge[nodes] >= 0]
        path = np.flatnonzero(is_on_path)
        self.ids = pieces[best_edge[path]]
        self.id_offsets = np.searchsorted(path, first_nodes)
        self.scores = self.forward[first_nodes[1:] - 1]
        self.detours = np.minimum.reduceat(min_gap[path], self.id_offsets[:-1])

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each edge's source node, target node, piece and target depth, sorted by depth."""
        sizes = np.diff(self.offsets)
        # Use the smallest dtype, since NumPy sorts narrow integers in linear time.
        depth_dtype = np.min_scalar_type(sizes.max(initial=0) + self.index.longest)
        depths = concat_ranges(sizes).astype(depth_dtype)
        nodes = (np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)).astype(
            np.int32
        )
        char_lengths = _UTF8_CHAR_LENGTHS.take(data)
        self.is_unknown = np.ones(len(data), bool)
        self.found = list(self.index.matches(data, np.repeat(sizes, sizes) - depths))
        for length, starts, _ in self.found[:4]:
            known_starts = starts[char_lengths.take(starts) == length]
            self.is_unknown[known_starts[:, None] + np.arange(length)] = False
        unknown_offsets = np.flatnonzero(self.is_unknown)
        self.shortest_pieces = np.where(self.is_unknown, 1, char_lengths)
        self.found.append(
            (1, unknown_offsets, self.index.byte_ids[data[unknown_offsets]])
        )
        edges = []
        for length, starts, pieces in self.found:
            sources = nodes.take(starts)
            edges.append(
                (sources, sources + length, pieces, depths.take(starts) + length)
            )
        columns = [np.concatenate(column) for column in zip(*edges, strict=True)]
        order = columns[-1].argsort(kind="stable")
        return tuple(column.take(order) for column in columns)

    def _edges_into(self, chunk: int, end: int) -> Iterator[tuple[int, int]]:
        for start in range(
            max(self.offsets.item(chunk), end - self.index.longest), end
        ):
            if (piece := self.index.ids.get(self.text[start:end])) is not None:
                yield start, piece
        if self.is_unknown[end - 1]:
            yield end - 1, self.index.byte_ids.item(self.text[end - 1])

    def paths(self, chunks: Sequence[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield all paths through ``chunks``, best first, as (gap to best score, ids per chunk).

        Runs A* backwards from the last node. The forward scores are an exact heuristic, so no
        partial path is expanded unnecessarily. Ties go to the path closest to completion, which
        avoids a combinatorial blow-up when many paths have the same score.
        """
        forward = self.forward.item
        score = self.index.scores.item
        tie_breaker = count(1)
        heap = [(0, len(chunks) - 1, self.offsets.item(chunks[-1] + 1), 0, None)]
        while heap:
            score_gap, chunk_pos, end, _, tail = heapq.heappop(heap)
            if end == self.offsets.item(chunks[chunk_pos]):
                if chunk_pos == 0:
                    path = [[] for _ in chunks]
                    while tail:
                        chunk_pos, piece, tail = tail
                        path[chunk_pos].append(piece)
                    yield score_gap, path
                    continue
                chunk_pos, end = chunk_pos - 1, self.offsets.item(
                    chunks[chunk_pos - 1] + 1
                )
            chunk = chunks[chunk_pos]
            for start, piece in self._edges_into(chunk, end):
                edge_gap = forward(end + chunk) - forward(start + chunk) - score(piece)
                new_tail = (chunk_pos, piece, tail)
                heapq.heappush(
                    heap,
                    (
                        score_gap + edge_gap,
                        chunk_pos,
                        start,
                        next(tie_breaker),
                        new_tail,
                    ),
                )
