"""Small synthetic tables with many ties, nulls, duplicates and boundary values."""

from __future__ import annotations

import random
from datetime import date, timedelta

from tests.support import at, make_feed_line, page, make_post
from tickertide.operators.posts import DEFAULT_COMMUNITY

SYMBOLS = [
    "AMC",
    "GME",
    "GM",
    "BB",
    "OR",
    "F",
    "ALL",
    "BRK.B",
    "amc",
    "AMC ",
    "",
    "Ｚ",
    "𝐙",
]
NAMES = [None, "", "Orbit", "orbit ", 'Ö, "Corp"', "𝐙or", "Ｚor"]
EXCHANGES = [None, "", "NORDEX"]
AUTHOR_NAMES = [None, "", "[deleted]", "ann", "Ann", "bob", "Ｚ", "𝐙"]
COMMUNITIES = [DEFAULT_COMMUNITY] * 8 + [DEFAULT_COMMUNITY.upper(), "", None]
TITLE_WORDS = [
    *SYMBOLS,
    "$F",
    "$ALL",
    "$$GM",
    "$",
    "THE",
    "AND",
    "GMEs",
    "MOON",
    "🚀",
    "é",
    "_",
]
HEADLINE_WORDS = "good GOOD bad! (Bad) very slightly not but But, a 10% ?? É --".split()
SEPARATORS = [" "] * 5 + ["", "  ", "\n", "\xa0", " ", ","]
CLOCK_TIMES = [
    "12:00AM",
    "12:30AM",
    "01:00AM",
    "11:00PM",
    "11:59PM",
    "12:00PM",
    "13:00PM",
    "",
    None,
]
POST_DAYS = [
    "1969-12-31",
    "2021-08-31",
    "2021-09-01",
    "2021-09-02",
    "2021-09-05",
    "2021-10-01",
]
OFFSET_SECONDS = [
    0,
    0,
    0.000001,
    900,
    1800,
    1800.5,
    3599.999999,
    3600,
    82_800,
    86_399.5,
]
RETRIEVAL_DELAYS = [0, 0.5, 60, 3599.999, 3600, 200_000, -30]


def awkward_rows(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_text(words: list[str]) -> str | None:
        parts = [choice(words) + choice(SEPARATORS) for _ in range(rng.randrange(7))]
        return choice(["".join(parts)] * 9 + [None])

    def random_post(post_id: int) -> tuple:
        created_at = at(choice(POST_DAYS)) + timedelta(seconds=choice(OFFSET_SECONDS))
        title = choice([random_text(TITLE_WORDS)] * 5 + ["BUY GME GME BB"])
        return make_post(
            post_id,
            created_at,
            title,
            choice(AUTHOR_NAMES),
            choice(COMMUNITIES),
            choice(RETRIEVAL_DELAYS),
        )

    def random_history_date() -> date:
        return date(2021, 6, 20) + timedelta(days=rng.randrange(50))

    posts = [random_post(n) for n in range(-200, 500)]
    news_dates = [None, *map(date.fromisoformat, POST_DAYS)]
    listed_symbols = SYMBOLS[:-1] + SYMBOLS[:3]
    assets = [
        (n, s, choice(NAMES), choice(EXCHANGES), None, None)
        for n, s in enumerate(listed_symbols)
    ]
    sentiment_scores = {
        (choice(SYMBOLS[:-2]), random_history_date()): choice([0.0, -1.0, 1.0, 0.1])
        for _ in range(500)
    }
    return {
        "submissions": posts + posts[::7] + posts[-1:] * 300,
        "post_feed": [
            make_feed_line(n, choice(POST_DAYS), random_post(480 + n % 40))
            for n in range(120)
        ],
        "assets": assets + assets[::2],
        "quote_pages": [
            page(
                n,
                choice(SYMBOLS),
                choice(POST_DAYS),
                ("Jul-03-21 x", random_text(HEADLINE_WORDS)),
            )
            for n in range(-5, 25)
        ],
        "headlines": [
            (
                n,
                choice(SYMBOLS),
                choice(news_dates),
                choice(CLOCK_TIMES),
                random_text(HEADLINE_WORDS),
                choice([None, -1, 1]),
            )
            for n in range(-100, 500)
        ],
        "mention_history": [
            (
                choice(SYMBOLS),
                choice([1, 1, 2, 10, 10**12]),
                random_history_date(),
                choice(NAMES),
                choice(EXCHANGES),
            )
            for _ in range(700)
        ],
        "sentiment_history": [
            (*key, compound) for key, compound in sentiment_scores.items()
        ],
    }
