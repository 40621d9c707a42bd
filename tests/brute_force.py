"""Naive row-by-row reference implementations used to verify the Spark jobs."""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime
from html.parser import HTMLParser
from statistics import fmean

from tests.support import read_rows


def clean_title(title: str, stopwords: set[str]) -> str:
    def is_word_character(index: int) -> bool:
        return 0 <= index < len(title) and (
            title[index].isalnum() or title[index] == "_"
        )

    def is_boundary(index: int) -> bool:
        return is_word_character(index - 1) != is_word_character(index)

    cleaned, index = "", 0
    while index < len(title):
        match_ends = [
            index + len(word) for word in stopwords if title.startswith(word, index)
        ]
        match_ends = [
            end for end in match_ends if is_boundary(index) and is_boundary(end)
        ]
        if match_ends:
            index = len(title) - len(title[max(match_ends) :].lstrip())
        else:
            cleaned += title[index]
            index += 1
    return cleaned


def extract_uppercase_tokens(text: str) -> list[str]:
    runs: list[list[int]] = []
    for index, character in enumerate(text):
        if "A" <= character <= "Z" and not "a" <= text[index + 1 : index + 2] <= "z":
            gap = text[runs[-1][-1] + 1 : index] if runs else "apart"
            if len(gap) > 1 or gap.strip():
                runs.append([])
            runs[-1].append(index)
    return [
        token
        for run in runs
        if len(run) > 1
        for token in text[run[0] : run[-1] + 1].split()
    ]


@dataclass
class _Element:
    tag: str
    id: str | None = None
    children: list = field(default_factory=list)

    def descendants(self):
        for child in self.children:
            if isinstance(child, _Element):
                yield child
                yield from child.descendants()

    def text(self) -> str:
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def text_of_first(self, tag: str) -> str | None:
        return next((e.text() for e in self.descendants() if e.tag == tag), None)


class _TreeBuilder(HTMLParser):
    def __init__(self, html: str) -> None:
        super().__init__()
        self.path = [_Element("document")]
        self.feed(html)
        self.close()

    def _close(self, *tags: str) -> None:
        for depth in reversed(range(len(self.path))):
            if self.path[depth].tag in tags:
                del self.path[depth:]
                return
            if self.path[depth].tag == "table":
                return

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th", "tr"):
            self._close("td", "th")
            self._close(tag)
        element = _Element(tag, dict(attrs).get("id"))
        self.path[-1].children.append(element)
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def parse_news_table(html: str | None) -> list[tuple[str | None, str | None]] | None:
    for element in _TreeBuilder(html or "").path[0].descendants():
        if element.id == "news-table":
            rows = [row for row in element.descendants() if row.tag == "tr"]
            return [(row.text_of_first("td"), row.text_of_first("a")) for row in rows]
    return None


def _parse_news_date(text: str) -> date | None:
    try:
        if re.fullmatch(r"[A-Za-z]{3}-\d\d-\d\d", text):
            return datetime.strptime(f"{text[:7]}20{text[7:]}", "%b-%d-%Y").date()
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


@dataclass
class Page:
    page_id: int
    ticker: str
    fetched_at: datetime
    rows: list | None
    dated: list = field(default_factory=list)
    rejected: list = field(default_factory=list)


def load_successful_pages(folder: str) -> list[Page]:
    """Parse the pages fetched with a 2xx status and return them oldest first."""
    pages = []
    for page_id, key, fetched_at, status, html in read_rows(folder, "quote_pages"):
        if status not in range(200, 300):
            continue
        page, date_text = (
            Page(page_id, key.split("_")[0], fetched_at, parse_news_table(html)),
            None,
        )
        for index, (timestamp_text, headline) in enumerate(page.rows or []):
            parts = (timestamp_text or "").split()
            if headline is not None and len(parts) > 1:
                date_text = parts.pop(0)
            day = _parse_news_date(date_text or "")
            rejection_checks = {
                "no_cell": timestamp_text is None,
                "no_link": headline is None,
                "empty_stamp": not parts,
                "no_date": date_text is None,
                "bad_date": day is None,
            }
            if reason := next(
                (name for name, failed in rejection_checks.items() if failed), None
            ):
                page.rejected.append((index, timestamp_text, reason))
            else:
                page.dated.append((index, day, parts[0], headline))
        pages.append(page)
    return sorted(pages, key=lambda page: (page.fetched_at, page.page_id))


class Scorer:
    def __init__(self, folder: str) -> None:
        lexicon_rows = sorted(read_rows(folder, "lexicon"))
        self.valences = {
            token: valence for _, token, valence in lexicon_rows if valence is not None
        }
        self.kinds = dict(read_rows(folder, "modifier_words"))

    def score(self, text: str) -> float:
        tokens = [raw_token.strip(string.punctuation) for raw_token in text.split()]
        tokens = [token for token in tokens if len(token) > 1]
        words = [token.lower() for token in tokens]
        total = 0.0
        for index, word in enumerate(words):
            valence = self.valences.get(word)
            if not valence:
                continue
            if tokens[index].isupper() and not all(map(str.isupper, tokens)):
                valence += math.copysign(0.733, valence)
            for preceding_word, decay in zip(
                reversed(words[:index]), (1, 0.95, 0.9), strict=False
            ):
                boost = math.copysign(0.293 * decay, valence)
                modifier_type = self.kinds.get(preceding_word)
                valence += {"booster": boost, "dampener": -boost}.get(modifier_type, 0)
                valence *= -0.74 if modifier_type == "negator" else 1
            if "but" in words and index != words.index("but"):
                valence *= 0.5 if index < words.index("but") else 1.5
            total += valence
        if abs(total) <= 1e-9:
            return 0.0
        question_boost = {0: 0, 1: 0, 2: 0.36, 3: 0.54}.get(text.count("?"), 0.96)
        total += math.copysign(0.292 * min(text.count("!"), 4) + question_boost, total)
        return round(total / math.sqrt(total * total + 15), 4)

    def days_of(self, page: Page) -> dict[date, tuple[int, float]]:
        """Return the page's headline count and mean sentiment score for each day."""
        scores_by_day = defaultdict(list)
        for _, day, _, headline in page.dated:
            scores_by_day[day].append(self.score(headline))
        return {
            day: (len(scores), fmean(scores)) for day, scores in scores_by_day.items()
        }


def compute_latest_sentiment(
    folder: str, tickers: set[str]
) -> dict[tuple[str, date], float]:
    scorer = Scorer(folder)
    latest_pages = {
        page.ticker: page
        for page in load_successful_pages(folder)
        if page.ticker in tickers
    }
    return {
        (ticker, day): mean
        for ticker, page in latest_pages.items()
        for day, (_, mean) in scorer.days_of(page).items()
    }
