"""A single-pass parser for the block structure of web pages that tolerates malformed HTML."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from html import unescape
from itertools import groupby

from tickertide.llm.attributes import CUE_BITS, TAG_CUES, Attributes, parse_attributes

# A word indicates boilerplate if its log-odds of marking main text are at or below this value.
LEARNED_CUE_THRESHOLD = -2.0

_BLOCK_BITS = dict.fromkeys("address center details div hgroup summary".split(), 0) | {
    tag: CUE_BITS[cue] for cue, tags in TAG_CUES.items() for tag in tags.split()
}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Void elements and document-level containers.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|svg\b[^<>]*/>"
    r"|(script|style|title|textarea|select|template|noscript|iframe|svg)"
    r"(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Python's int() rejects strings with thousands of digits. Eight significant digits already exceed
# the Unicode range, so longer numeric character references can safely be truncated.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_EMPTY_ATTRIBUTES = Attributes()


class DomForest:
    """The classifiable nodes of a batch of pages, stored as parallel lists in document order.

    Nodes include all block elements, plus inline and custom elements whose names suggest
    boilerplate. Only leaves (text-only elements and text runs between elements) have ``texts``.
    ``ends`` holds the exclusive end index of each node's subtree, and a page's root has parent -1.
    Text in scripts, styles, comments and hidden elements is ignored.

    ``token_odds`` holds the learned log-odds of hashed words. Label attributes are used only when
    ``labelled`` is set, so crawled pages cannot inject training labels.
    """

    def __init__(
        self,
        pages: list[str],
        token_odds: Mapping[int, float] | None = None,
        labelled: bool = False,
    ):
        self.parents = []
        self.ends = []
        self.depths = []
        self.cues = []
        self.attributes = []
        self.texts = []
        self.link_sizes = []
        self.labels = []
        self.roots = []
        # Maps a text run that follows an inline node to the first run with the same line and parent.
        self.continues: dict[int, int] = {}
        self._token_odds = token_odds or {}
        self._labelled = labelled
        self._known = {}
        self._stack = []
        self._open = Counter()
        self._hidden = None
        self._plain_inside = defaultdict(list)
        self._pieces = []
        self._linked = 0
        self._line = 0
        self._runs = {}
        self._first_runs = {}
        for html in pages:
            self.roots.append(self._start("", 0))
            self._read(html)
            self._end("")

    def odds(self, attributes: Attributes) -> list[float]:
        """Return the learned log-odds of an element's tokens, or ``[0.0]`` if it has none."""
        return [self._token_odds.get(token, 0.0) for token in attributes.tokens] or [
            0.0
        ]

    def kept_text(self, root: int, keep_mask: Sequence[bool]) -> str:
        """Return the text of a page's retained blocks in order, separated by blank lines."""
        leaves = (node for node in range(root, self.ends[root]) if self.texts[node])
        lines = (
            list(line) for _, line in groupby(leaves, lambda node: self._runs[node][0])
        )
        return "\n\n".join(
            filter(None, (self._joined(line, keep_mask) for line in lines))
        )

    def _joined(self, line_nodes: list[int], keep_mask: Sequence[bool]) -> str:
        if len(line_nodes) == 1:
            return self.texts[line_nodes[0]] * keep_mask[line_nodes[0]]
        parts = []
        for node in line_nodes:
            _, space_before, space_after = self._runs[node]
            parts += (
                " " * space_before,
                self.texts[node] * keep_mask[node],
                " " * space_after,
            )
        return " ".join("".join(parts).split())

    def _read(self, html: str) -> None:
        tokens = _MARKUP_PATTERN.split(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
        self._pieces.append(tokens[0])
        in_link = False
        for slash, tag, raw_attrs, text in zip(
            *(tokens[n::5] for n in range(2, 6)), strict=True
        ):
            tag = tag and tag.lower()
            if tag == "a":
                in_link = not slash and "href" in raw_attrs.lower()
            if tag in _BLOCK_BITS and slash:
                self._end(tag)
                in_link = False
            elif tag in _BLOCK_BITS:
                self._open_block(tag, raw_attrs)
            elif tag == "br":
                self._pieces.append(" ")
            elif tag == "hr":
                self._flush(False)
            elif tag == "body" and raw_attrs:
                self.labels[self.roots[-1]] = self._attributes(tag, raw_attrs).label
            elif tag and slash:
                self._close_inline(tag)
            elif (
                tag
                and tag not in _IGNORED_TAGS
                and not raw_attrs.endswith(("'/", '"/', " /"))
            ):
                self._open_inline(tag, raw_attrs)
            if text and self._hidden is None:
                self._pieces.append(text)
                self._linked += in_link and len(text)

    def _attributes(self, tag: str, raw_attrs: str) -> Attributes:
        if (attributes := self._known.get((tag, raw_attrs))) is None:
            attributes = parse_attributes(tag, raw_attrs)
            learned_bit = (
                CUE_BITS["learned"]
                if min(self.odds(attributes)) <= LEARNED_CUE_THRESHOLD
                else 0
            )
            label = attributes.label if self._labelled else None
            attributes = attributes._replace(
                cues=attributes.cues | learned_bit, label=label
            )
            self._known[tag, raw_attrs] = attributes
        return attributes

    def _open_block(self, tag: str, raw_attrs: str) -> None:
        while (
            top_tag := self._stack[-1][0]
        ) == "p" or top_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._end(top_tag)
        self._flush(False)
        self._start(tag, _BLOCK_BITS[tag], self._attributes(tag, raw_attrs))

    def _open_inline(self, tag: str, raw_attrs: str) -> None:
        attributes = self._attributes(tag, raw_attrs)
        if (
            attributes.cues & ~CUE_BITS["content"]
            or attributes.is_hidden
            or attributes.label
        ):
            self._flush(False, ends_line=False)
            self._start(tag, CUE_BITS["inline"], attributes)
            self._plain_inside[tag].append(0)
        elif self._open[tag]:
            self._plain_inside[tag][-1] += 1

    def _close_inline(self, tag: str) -> None:
        if not self._open[tag]:
            return
        if self._plain_inside[tag][-1]:
            self._plain_inside[tag][-1] -= 1
        else:
            self._end(tag, ends_line=self._stack[-1][0] != tag)

    def _start(
        self, tag: str, cues: int, attributes: Attributes = _EMPTY_ATTRIBUTES
    ) -> int:
        node = len(self.parents)
        parent = self._stack[-1][1] if self._stack else -1
        self.parents.append(parent)
        self.ends.append(node + 1)
        self.depths.append(len(self._stack))
        self.cues.append(cues | attributes.cues)
        self.attributes.append(attributes)
        self.texts.append("")
        self.link_sizes.append(0)
        self.labels.append(
            attributes.label or (self.labels[parent] if self._stack else None)
        )
        self._stack.append((tag, node))
        self._open[tag] += 1
        if attributes.is_hidden and self._hidden is None:
            self._hidden = node
        return node

    def _end(self, tag: str, ends_line: bool = True) -> None:
        if tag in _HEADING_TAGS and self._stack[-1][0] in _HEADING_TAGS:
            tag = self._stack[-1][0]
        self._flush(self._open[tag] > 0, ends_line)
        while self._open[tag]:
            closed_tag, node = self._stack.pop()
            self._open[closed_tag] -= 1
            self.ends[node] = len(self.parents)
            if self.cues[node] & CUE_BITS["inline"]:
                self._plain_inside[closed_tag].pop()
            if node == self._hidden:
                self._hidden = None
            if closed_tag == tag:
                break

    def _flush(self, is_closing: bool, ends_line: bool = True) -> None:
        """Flush the text buffered since the last node boundary into a leaf node."""
        line, self._line = self._line, self._line + ends_line
        if not self._pieces:
            return
        raw_text = "".join(map(unescape, self._pieces))
        link_chars, self._pieces, self._linked = self._linked, [], 0
        if not (text := " ".join(raw_text.split())):
            self._pieces = [" "] if raw_text and not ends_line else []
            return
        node = parent = self._stack[-1][1]
        if not is_closing or node != len(self.parents) - 1 or len(self._stack) == 1:
            node = self._start("#text", 0)
            self._end("#text", ends_line=False)
            if (first_run := self._first_runs.setdefault((line, parent), node)) != node:
                self.continues[node] = first_run
        self.texts[node], self.link_sizes[node] = text, min(link_chars, len(text))
        self._runs[node] = line, raw_text[0].isspace(), raw_text[-1].isspace()
