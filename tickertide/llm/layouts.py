"""Synthetic training pages in common layouts, with a known label for every block.

Labels can only be inferred for crawled pages that use semantic markup. Synthetic pages cover the
remaining cases: layouts with conventional, site-specific or no class names, boilerplate inside the
article, and articles whose names resemble boilerplate. The model never sees the words of a text,
so these pages use placeholder text.
"""

from __future__ import annotations

from collections.abc import Callable
from random import Random

from tickertide.llm.attributes import LABEL_ATTRIBUTE, LAYOUT_WORDS, WORD_CUES

_SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "frame": "footer",
    "top": "header",
    "side": "aside",
}
_INLINE_BOILERPLATE = ("advert", "notice", "comments")
_SURROUNDING_BOILERPLATE = (*_INLINE_BOILERPLATE, "menu", "frame", "top", "side")
# Per page style, the probabilities of marking a section with a semantic tag and with a class.
_STYLES = [(1, 0.2), (1, 0.6), (0.6, 1), (0, 1), (0, 1), (0, 0.1)]


class _PageGenerator:
    """Generates one page whose sections are marked by semantic tag, by class, or rarely at all."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.tag_chance, self.class_chance = self.random.choice(_STYLES)
        self.mark_chance = max(self.tag_chance, self.class_chance)
        self.has_own_words = self.random.random() < 0.2

    def maybe(self, probability: float, html: str) -> str:
        return html if self.random.random() < probability else ""

    def some(self, max_count: int, factory: Callable[[], str]) -> str:
        return "".join(factory() for _ in range(self.random.randint(1, max_count)))

    def wrapped(self, html: str, *start_tags: str) -> str:
        """Wrap ``html`` in a randomly chosen start tag; an empty tag leaves it unwrapped."""
        tag = self.random.choice(start_tags)
        return f"<{tag}>{html}</{tag.split()[0]}>" if tag else html

    def words(self, max_words: int) -> str:
        return self.some(max_words, lambda: "x" * self.random.randint(2, 9) + " ")

    def sentence(self) -> str:
        return self.words(22) + self.maybe(0.1, self.link(3)) + self.maybe(0.9, ". ")

    def link(self, max_words: int) -> str:
        return f'<a href="/">{self.words(max_words)}</a> '

    def links(self, max_words: int) -> str:
        list_tag, item_tag = self.random.choice([("ul", "li"), ("", ""), ("", "p")])
        return self.wrapped(
            self.some(7, lambda: self.wrapped(self.link(max_words), item_tag)), list_tag
        )

    def blurb(self, max_sentences: int) -> str:
        text = self.some(max_sentences, self.sentence) + self.maybe(0.3, self.link(3))
        return self.wrapped(text, "", "p")

    def rare_word(self) -> str:
        return "".join(self.random.choices("bcdfghjklmnpqrstvwxz", k=8))

    def cue_word(self, *roles: str) -> str:
        return self.random.choice(WORD_CUES[self.random.choice(roles)].split())

    def name(self, role: str) -> str:
        """Return a class or id for ``role``. Pages with site-specific names all use the same set."""
        if self.has_own_words:
            return f"qx{role}"
        suffixes = ["", "", "", "-content", f"-{self.random.choice(LAYOUT_WORDS)}"]
        return self.cue_word(role) + self.random.choice(
            [*suffixes, f"-{self.rare_word()}"]
        )

    def box(self, role: str, inner_html: str, label: str = "other") -> str:
        tag = self.maybe(self.tag_chance, _SEMANTIC_TAGS.get(role, ""))
        name = self.maybe(
            self.class_chance if tag else self.mark_chance, self.name(role)
        )
        attribute = (
            "id"
            if role in _INLINE_BOILERPLATE and self.random.random() < 0.3
            else "class"
        )
        if role == "content" and (tag or name):
            distractor_class = self.cue_word(*_SURROUNDING_BOILERPLATE)
            distractor_class += self.maybe(
                0.5 if "<h1>" in inner_html else 1, f"-{self.rare_word()}"
            )
            name += self.maybe(0.3, f" {distractor_class}")
        return self.wrapped(
            inner_html,
            f'{tag or "div"} {attribute}="{name}" {LABEL_ATTRIBUTE}="{label}"',
        )

    def topic(self, tag: str) -> str:
        """Return a main-content start tag whose id or class begins with a cue such as "side"."""
        attribute = self.maybe(0.25 * (tag != "div"), "class") or "id"
        is_strong_cue = tag == "div" or attribute == "class"
        roles = [
            role
            for role in _SURROUNDING_BOILERPLATE
            if not (is_strong_cue and role in _INLINE_BOILERPLATE)
        ]
        return f'{tag} {attribute}="{self.cue_word(*roles)}-{self.rare_word()}"'

    def inline_intruder(self) -> str:
        name = self.name(self.random.choice(["advert", "advert", "notice", "side"]))
        tag = self.random.choice(["span", "ins", 'a href="/"', f"x-{self.rare_word()}"])
        text = self.random.choice(
            [self.words(4), self.sentence(), self.some(3, self.sentence)]
        )
        return self.wrapped(text, f'{tag} class="{name}" {LABEL_ATTRIBUTE}="other"')

    def listing(self) -> str:
        """Return a code block whose syntax-highlighted comments count as main text."""
        line = self.words(5) + self.wrapped(self.words(8), 'span class="comment"')
        return self.wrapped(line * self.random.randint(1, 3), "pre")

    def heading(self) -> str:
        return self.wrapped(self.words(7), "h3")

    def form(self) -> str:
        fields = (
            f"<label>{self.words(3)}</label><input><button>{self.words(2)}</button>"
        )
        return f'<form {LABEL_ATTRIBUTE}="other">{self.maybe(0.5, self.blurb(2))}{fields}</form>'

    def comment(self) -> str:
        name = self.maybe(0.6 * self.class_chance, "comment")
        author = self.maybe(0.6, f"<div>{self.link(2)}</div>")
        return (
            f'<div class="{name}">{author}{self.some(2, lambda: self.blurb(6))}</div>'
        )

    def comments(self) -> str:
        thread = self.maybe(0.6, self.heading()) + self.some(5, self.comment)
        return self.box("comments", thread + self.maybe(0.3, self.form()))

    def widget(self) -> str:
        content = self.random.choice([self.links(8), self.links(4), self.blurb(4)])
        return self.maybe(0.6, self.heading()) + content

    def sidebar(self) -> str:
        return self.box("side", self.some(2, self.widget))

    def interruption(self) -> str:
        role = self.random.choice(["advert", "advert", "notice", "side", "form"])
        if role in ("advert", "notice"):
            if self.mark_chance == 1 and self.random.random() < 0.3:
                return self.inline_intruder()
            return self.box(role, self.blurb(3))
        return self.sidebar() if role == "side" else self.form()

    def block(self, max_sentences: int, tag: str) -> str:
        """Return a paragraph, or occasionally a heading, list, table, quotation or boilerplate."""
        kind = self.random.randrange(30)
        if kind < 2:
            return self.heading()
        if kind == 2:
            return self.wrapped(
                self.some(5, lambda: self.wrapped(self.words(12), "li")), "ul"
            )
        if kind == 3:
            row = self.wrapped(
                self.some(3, lambda: self.wrapped(self.words(3), "td")), "tr"
            )
            return self.wrapped(row * 2, "table")
        if kind == 4:
            return self.wrapped(self.blurb(3), "blockquote")
        if kind < 7 and self.mark_chance == 1:
            return self.interruption()
        text = self.words(2) if kind == 7 else self.some(max_sentences, self.sentence)
        if kind == 8 and self.mark_chance == 1:
            return self.maybe(0.5, self.heading()) + self.links(
                self.random.choice([2, 8])
            )
        if kind == 9:
            section = self.maybe(0.7, self.heading()) + self.wrapped(text, tag)
            return self.wrapped(
                section, self.topic(self.random.choice(["section", "section", "div"]))
            )
        if kind == 10:
            title = self.wrapped(self.words(5), self.topic("h2"))
            return self.random.choice(
                [title, self.wrapped(text, self.topic("p")), self.listing()]
            )
        if kind == 11 and self.mark_chance == 1:
            text += self.inline_intruder() + self.maybe(0.7, self.sentence())
        return self.wrapped(text + self.maybe(0.05, self.link(8)), tag)

    def story(self) -> str:
        max_sentences = self.random.choice([1, 3, 6, 15])
        max_blocks = self.random.choice([2, 8, 20])
        tag = self.maybe(0.15, "div") or "p"
        body = self.wrapped(self.some(max_sentences, self.sentence), tag)
        body += self.maybe(
            0.9, self.some(max_blocks, lambda: self.block(max_sentences, tag))
        )
        body = self.wrapped(body, "", "", "section", 'div class="text"')
        title = self.maybe(0.85, self.wrapped(self.words(12), "h1"))
        title = self.wrapped(title, self.maybe(0.2 * self.tag_chance, "header"))
        footer = self.maybe(0.2, self.box("frame", self.blurb(1))) + self.maybe(
            0.2, self.comments()
        )
        return self.box(
            "content", title + body + self.maybe(self.mark_chance, footer), "main"
        )

    def masthead(self) -> str:
        menu = self.box("menu", self.links(2))
        logo = self.wrapped(self.words(6), "h1", "div", "p")
        choices = [menu, self.box("top", logo + menu), self.box("top", logo) + menu]
        return self.random.choice(choices)

    def middle(self) -> str:
        columns = [
            self.story() + self.maybe(0.4, self.comments()),
            self.maybe(0.5, self.sidebar()),
        ]
        self.random.shuffle(columns)
        if self.random.random() < 0.05:
            return "<table><tr><td>{}</td><td>{}</td></tr></table>".format(*columns)
        semantic_wrapper = self.maybe(self.tag_chance, "main")
        id_wrapper = self.maybe(self.class_chance, 'div id="content"')
        return self.wrapped(
            "".join(columns), "", "", "div", semantic_wrapper, id_wrapper
        )

    def page(self) -> str:
        if self.random.random() < 0.04:
            return (
                f'<body {LABEL_ATTRIBUTE}="main">{self.some(3, lambda: self.blurb(4))}'
            )
        parts = [
            self.maybe(0.2, self.interruption()),
            self.maybe(0.9, self.masthead()),
            self.maybe(0.4, self.interruption()),
            self.maybe(0.97, self.middle()),
            self.maybe(0.2, self.interruption()),
            self.maybe(
                0.9, self.box("frame", self.blurb(2) + self.maybe(0.4, self.links(2)))
            ),
        ]
        return self.wrapped("".join(parts), "", "div")


def generate_labelled_page(seed: int) -> str:
    """Generate a page labelled with ``LABEL_ATTRIBUTE``. Deterministic for a given seed."""
    return _PageGenerator(seed).page()
