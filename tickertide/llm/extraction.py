"""Main text extraction from web pages using boosted trees over DOM nodes.

The model predicts, for each node, the log-odds that its subtree contains main text. Independent
predictions can conflict, for example a well-written paragraph inside a rejected comment section.
Decoding finds the most likely labelling of the whole page in which every kept node has a kept
parent and every kept container has a kept child.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, log, when, xxhash64

from tickertide.llm.batches import map_rows, apply_text_udf
from tickertide.llm.boosted_trees import BoostedTrees
from tickertide.llm.dom import DomForest
from tickertide.llm.layouts import generate_labelled_page
from tickertide.llm.node_features import NodeTable
from tickertide.llm.training import as_matrix
from tickertide.llm.words import sanitise_text
from tickertide.operators.ranking import bounded_sample
from tickertide.workspace import materialize

SAMPLE_PAGES = 300
SYNTHETIC_PAGES = 1_200
NODES_PER_PAGE = 200
NUM_TREES = 60

# The log-odds of a token seen on fewer pages would just leak the labels of those pages.
_MIN_TOKEN_PAGES = 3


@dataclass(frozen=True)
class Extractor:
    """Main-text log-odds per hashed attribute token, and the boosted trees that use them."""

    token_odds: dict[int, float]
    trees: BoostedTrees


def decode_tree(
    parents: list[int], is_text: list[bool], logits: list[float]
) -> list[bool]:
    """Return the consistent keep mask with maximum total log-odds. Parents must precede children."""
    gains = list(logits)
    positive_child_gain = [0.0] * len(gains)
    best_child_gain = [-np.inf] * len(gains)
    best_child = [-1] * len(gains)
    for node in reversed(range(len(gains))):
        if not is_text[node]:
            gains[node] += positive_child_gain[node] or best_child_gain[node]
        gain, parent = gains[node], parents[node]
        if parent >= 0:
            if gain > 0:
                positive_child_gain[parent] += gain
            if gain >= best_child_gain[parent]:
                best_child_gain[parent], best_child[parent] = gain, node
    keep_mask = []
    for node, (gain, parent) in enumerate(zip(gains, parents, strict=True)):
        if parent < 0:
            keep_mask.append(gain > 0)
        else:
            keep_mask.append(
                keep_mask[parent] and (gain > 0 or best_child[parent] == node)
            )
    return keep_mask


def extract_page_texts(pages: list[str], model: Extractor) -> list[str]:
    """Return the main text of each page. Text split by an inline node is scored as one block."""
    forest = DomForest(pages, model.token_odds)
    logits = model.trees.logits(NodeTable(forest).features())
    continuation_nodes = list(forest.continues)
    first_nodes = list(forest.continues.values())
    np.maximum.at(logits, first_nodes, logits[continuation_nodes])
    logits[continuation_nodes] = logits[first_nodes]
    keep_mask = decode_tree(
        forest.parents, list(map(bool, forest.texts)), logits.tolist()
    )
    return [forest.kept_text(root, keep_mask) for root in forest.roots]


def _build_training_examples(
    forest: DomForest, table: NodeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a page that can be labelled, and whether each contains main text.

    Labels come from label attributes if present. Otherwise they are inferred for pages that mark
    exactly one article: all of it is main text except the parts marked as boilerplate. Parts whose
    names only hint at boilerplate are left unlabelled.
    """
    is_main = np.array(forest.labels) == "main"
    has_label = any(forest.labels)
    if not has_label:
        outside_boilerplate = ~table.within(table.is_furniture())
        is_article = table.has("article") & outside_boilerplate
        is_innermost = is_article & (table.below(is_article) == 1)
        is_main = table.within(is_innermost) & outside_boilerplate
        is_ambiguous = table.within(is_main & ~is_innermost & table.has("hinted"))
        has_label = (
            (is_innermost.sum() == 1)
            & ~is_ambiguous
            & ~table.within(table.has("inline"))
        )
    nodes = np.flatnonzero((table.below(table.sizes) > 0) & has_label)
    return nodes, (table.below(table.sizes * is_main) > 0)[nodes]


def _parse_training_pages(
    rows: Iterator[tuple], token_odds: dict[int, float]
) -> Iterator[tuple]:
    for page_key, html, is_labelled in rows:
        forest = DomForest(
            [generate_labelled_page(page_key) if html is None else html],
            token_odds,
            is_labelled,
        )
        table = NodeTable(forest)
        yield page_key, forest, table, *_build_training_examples(forest, table)


def _fit_token_odds(training_df: DataFrame) -> dict[int, float]:
    """Estimate the main-text log-odds of each token, counting it once per page and label.

    Tokens are hashed into a fixed range, which bounds the size of the collected result.
    """

    def extract_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, forest, _, nodes, labels in _parse_training_pages(rows, {}):
            pairs = zip(
                (forest.attributes[n].tokens for n in nodes),
                labels.tolist(),
                strict=True,
            )
            yield from {(token, label) for tokens, label in pairs for token in tokens}

    tokens_df = map_rows(training_df, extract_tokens, "token int, is_main boolean")
    log_odds = log((count_if("is_main") + 0.5) / (count_if(~col("is_main")) + 0.5))
    frequent_log_odds = when(count("*") >= _MIN_TOKEN_PAGES, log_odds).alias("odds")
    return dict(tokens_df.groupBy("token").agg(frequent_log_odds).dropna().collect())


def fit_extractor(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    composed_pages: int = SYNTHETIC_PAGES,
    nodes_per_page: int = NODES_PER_PAGE,
    labelled: DataFrame | None = None,
) -> Extractor:
    """Train an extractor on the ``html`` of crawled, hand-labelled and synthetic pages.

    At most ``sample_pages`` rows are sampled from each of ``pages`` and ``labelled``, and at most
    ``nodes_per_page`` evenly spaced nodes from each page, which bounds the data collected to the
    driver. Hand-labelled pages mark their elements with ``data-extraction-label="main"`` or
    ``"other"``; that attribute is ignored in crawled pages.
    """

    def sample_html(df: DataFrame, is_labelled: bool) -> DataFrame:
        sampled_df = bounded_sample(
            df.select("page_id", "html"), "page_id", sample_pages
        )
        return sampled_df.select(
            xxhash64("html"), sanitise_text("html"), lit(is_labelled)
        )

    def extract_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_key, _, table, nodes, labels in _parse_training_pages(
            rows, token_odds
        ):
            features = table.features()
            step = len(nodes) // nodes_per_page + 1
            for node, label in zip(nodes[::step].tolist(), labels[::step], strict=True):
                yield page_key, node, features[node], int(label)

    seeds_df = pages.sparkSession.range(max(composed_pages, 1))
    training_df = sample_html(pages, False).union(
        seeds_df.select("id", lit(None), lit(True))
    )
    if labelled is not None:
        training_df = training_df.union(sample_html(labelled, True))
    training_df = materialize(training_df.toDF("order", "html", "is_labelled"))
    token_odds = _fit_token_odds(training_df)
    schema = "order long, node int, features array<float>, label int"
    examples_df = map_rows(training_df, extract_examples, schema)
    table = examples_df.toArrow().sort_by(
        [("order", "ascending"), ("node", "ascending")]
    )
    features = as_matrix(table["features"], len(table["features"][0]))
    return Extractor(
        token_odds, BoostedTrees.fit(features, table["label"].to_numpy(), NUM_TREES)
    )


def extract_main_text(pages: DataFrame, model: Extractor) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Character references are decoded, and whitespace within a block is collapsed to one space. A
    null page, or one without main text, yields an empty string; a block with zero log-odds is
    dropped. Duplicate rows and null ids or URLs pass through unchanged. Other columns are ignored,
    and empty input returns no rows.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(extract_page_texts(batch.to_pylist(), model), pa.string())

    text = apply_text_udf(pages.sparkSession, extract_batch, "string", "html")
    return pages.select("page_id", "url", text.alias("text"))
