"""DOM node features for the extraction model, from subtrees, markup, ancestors and siblings."""

from __future__ import annotations

import numpy as np

from tickertide.llm.attributes import CUE_BITS, WORD_CUES
from tickertide.llm.dom import DomForest

_BOILERPLATE_CATEGORIES = (
    "chrome",
    "form",
    "menu",
    "frame",
    "side",
    "notice",
    "advert",
    "comments",
    "learned",
)
_MAX_DISTANCE = 99


class NodeTable:
    """Columnar representation of a DOM forest, with subtree aggregations and ancestor lookups."""

    def __init__(self, forest: DomForest):
        self.nodes = np.arange(len(forest.parents))
        self.ends, self.depths, self.cues = map(
            np.array, (forest.ends, forest.depths, forest.cues)
        )
        self.parents = np.where(self.depths > 0, forest.parents, self.nodes)
        self.roots = np.repeat(forest.roots, self.ends[forest.roots] - forest.roots)
        self.sizes = np.array(list(map(len, forest.texts)))
        self.link_sizes = np.array(forest.link_sizes)
        self.stops = np.array([sum(map(text.count, ".,。")) for text in forest.texts])
        self.hints = np.array([attrs.hints for attrs in forest.attributes])
        self.odds = np.zeros((2, len(self.nodes)))
        for node, attrs in enumerate(forest.attributes):
            if attrs.tokens:
                self.odds[:, node] = min(odds := forest.odds(attrs)), max(odds)

    def has(self, *cues: str) -> np.ndarray:
        """Return a mask of nodes that have any of the given cues."""
        return (self.cues & sum(CUE_BITS[cue] for cue in cues)) > 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that precede each node in its page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.roots]

    def nearest(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each node's nearest marked ancestor-or-self, or its root if there is none."""
        ancestors = np.where(is_marked, self.nodes, self.parents)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def distance(self, is_marked: np.ndarray) -> np.ndarray:
        """Count the levels up to the nearest marked ancestor-or-self; ``_MAX_DISTANCE`` if none."""
        ancestors = self.nearest(is_marked)
        levels = np.minimum(self.depths - self.depths[ancestors], _MAX_DISTANCE - 1)
        return np.where(is_marked[ancestors], levels, _MAX_DISTANCE)

    def within(self, is_marked: np.ndarray) -> np.ndarray:
        """Return a mask of nodes that are marked or have a marked ancestor."""
        return is_marked[self.nearest(is_marked)]

    def is_furniture(self) -> np.ndarray:
        """Return a mask of boilerplate nodes, excluding wrappers around the main content."""
        is_titled = self.has("article", "content") & (self.below(self.has("title")) > 0)
        is_definite_boilerplate = self.has("chrome") | (
            self.has("comments") & ~is_titled
        )
        is_candidate = ~self.within(is_definite_boilerplate)
        is_main_content = self.has("article", "title") & is_candidate
        size = self.below(self.sizes * is_candidate)
        is_wrapper = (self.below(is_main_content) > 0) & (2 * size > size[self.roots])
        return (
            self.has(*_BOILERPLATE_CATEGORIES)
            & ~is_wrapper
            & ~(is_titled & is_candidate)
        )

    def features(self) -> np.ndarray:
        """Build the feature matrix, with one row per node."""
        size = self.below(self.sizes)
        node_count = self.ends - self.nodes
        is_child, parents = self.depths > 0, self.parents

        def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return numerator / np.maximum(denominator, 1)

        is_boilerplate = self.is_furniture()
        outside_boilerplate = ~self.within(is_boilerplate)
        content_size = self.below((self.sizes - self.link_sizes) * outside_boilerplate)
        is_title = self.has("title") & outside_boilerplate
        is_article = self.has("article") & outside_boilerplate
        is_content = self.has("content") & outside_boilerplate
        subtree_features = [
            safe_divide(size, size[self.roots]),
            safe_divide(content_size, content_size[self.roots]),
            safe_divide(content_size, size),
            safe_divide(self.below(self.link_sizes), size),
            size / node_count,
            self.below(is_title),
            self.below(self.has("paragraph")),
        ]
        sibling_count = np.bincount(parents, is_child, len(size))[parents]
        max_child_content = np.zeros(len(size), content_size.dtype)
        np.maximum.at(max_child_content, parents[is_child], content_size[is_child])
        columns = [
            *subtree_features,
            *(column[parents] for column in subtree_features),
            *(self.has(cue) for cue in CUE_BITS),
            size,
            node_count,
            safe_divide(self.below(self.stops), size),
            self.depths,
            sibling_count,
            safe_divide(size, size[parents]),
            safe_divide(content_size, max_child_content[parents]),
            safe_divide(size[parents] - size, sibling_count - 1),
            safe_divide(self.before(self.sizes), size[self.roots]),
            self.before(is_title),
            subtree_features[1][parents[parents]],
            subtree_features[0][self.nearest(is_boilerplate)],
            self.distance(is_boilerplate),
            self.distance(self.has("header", "top")),
            self.distance(self.has("inline")),
            self.within(self.has("inset")),
            self.has("paragraph", "heading", "title", "list", "table")[parents],
            *self.odds,
        ]
        # Whether a name such as "side-effects" indicates boilerplate depends on the whole element.
        is_hinted = self.has("hinted") & (self.below(is_title | is_article) == 0)
        hinted_ancestors = self.nearest(is_hinted)
        is_within_hinted = self.within(is_hinted)
        hint_features = [
            *(self.hints & CUE_BITS[cue] > 0 for cue in WORD_CUES if cue != "content"),
            self.has("hinted_class"),
            self.has("section", "heading", "paragraph", "table", "inset", "content"),
            subtree_features[3],
        ]
        columns += (
            np.where(is_within_hinted, feature[hinted_ancestors], -1)
            for feature in hint_features
        )
        for is_marked in (is_article, is_content):
            # 1 for marked nodes and their ancestors or descendants, else -1; 0 if the page has none.
            marked_count = self.below(is_marked)
            is_related = self.within(is_marked) | (marked_count > 0)
            columns.append(np.where(is_related, 1, -np.sign(marked_count[self.roots])))
        return np.array(columns, np.float32).T
