"""Extract features from an HTML element's attributes that indicate its role on the page.

Known keywords map to cue flags. Other words are hashed and their log-odds are learned from the
training pages, so site-specific and non-English names also contribute.
"""

from __future__ import annotations

import re
from typing import NamedTuple
from zlib import crc32

# Cues derived from a node's tag name.
TAG_CUES = {
    "article": "article main",
    "section": "section",
    "chrome": "aside dialog footer menu nav",
    "header": "header",
    "form": "button fieldset form label legend",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td tfoot th thead tr",
    "inset": "blockquote figcaption figure pre",
}
# Cues derived from keywords in a node's class, id and role attributes.
WORD_CUES = {
    "content": "article body content entry main post story text",
    "menu": """breadcrumb breadcrumbs menu nav navbar navigation pager pagination search tags
        toolbar""",
    "frame": "colophon contentinfo copyright foot footer masthead topbar",
    "top": "head header",
    "side": "aside complementary recommended related share sharing side sidebar social widget",
    "notice": """alert banner consent cookie cookies gdpr modal newsletter notice popup signup
        subscribe""",
    "advert": "ad ads adsense advert advertisement advertising adverts promo sponsor sponsored",
    "comments": "comment commentlist comments discussion disqus replies reply respond",
}
# Words that only describe layout or position, and prefixes that denote page state or metadata.
LAYOUT_WORDS = (
    """area bar block bottom box buttons col column container inner item left links list
    panel right section slot top unit wrap wrapper""".split()
)
STATE_WORDS = "author category has is no tag topic with without".split()

# Cues derived during parsing, in order: a name whose keyword is followed by an unknown word, as in
# "side-effects"; such a name in a class; a word learned to indicate boilerplate; an inline element.
_DERIVED_CUES = ["hinted", "hinted_class", "learned", "inline"]
CUE_BITS = {
    name: 1 << index
    for index, name in enumerate([*TAG_CUES, *WORD_CUES, *_DERIVED_CUES])
}

# In training pages, this attribute labels an element as "main" text or "other".
LABEL_ATTRIBUTE = "data-extraction-label"

TOKEN_BUCKETS = 1 << 20

_WORD_BITS = {
    word: CUE_BITS[cue] for cue, words in WORD_CUES.items() for word in words.split()
}
_KNOWN_WORDS = {*_WORD_BITS, *LAYOUT_WORDS}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[^\W\dA-Z_]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Attributes(NamedTuple):
    """An element's strong ``cues`` and weak ``hints`` as bitmasks, plus its hashed unknown words."""

    cues: int = 0
    hints: int = 0
    tokens: tuple[int, ...] = ()
    is_hidden: bool = False
    label: str | None = None


def parse_attributes(tag: str, raw_attrs: str) -> Attributes:
    """Parse a start tag's attributes. A custom element's tag name is treated as a class name."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    names = [
        (name, key)
        for key in ("class", "id", "role")
        for name in attrs.get(key, "").split()
    ]
    cues, hints, tokens = 0, 0, []
    for name, key in [*names, (tag, "class")] if "-" in tag else names:
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if not words or (words[0] in STATE_WORDS and len(words) > 1):
            continue
        tokens += (
            crc32(word.encode()) % TOKEN_BUCKETS for word in set(words) - _KNOWN_WORDS
        )
        bits = sum({_WORD_BITS.get(word, 0) for word in words})
        # Other cues override "content": "post-comments" and "comment-body" are both comments.
        bits = bits & ~CUE_BITS["content"] or bits
        if words[-1] in _KNOWN_WORDS or bits == CUE_BITS["content"]:
            cues |= bits
        elif bits:
            hints |= bits
            cues |= CUE_BITS["hinted"] | (
                CUE_BITS["hinted_class"] if key != "id" else 0
            )
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return Attributes(cues, hints, tuple(tokens), is_hidden, attrs.get(LABEL_ATTRIBUTE))
