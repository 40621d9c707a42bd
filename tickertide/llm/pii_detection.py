"""Column expressions for detecting PII and secrets in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract,
    regexp_substr,
    struct,
    transform,
    when,
)

from tickertide.llm import persons
from tickertide.llm.persons import END, START
from tickertide.llm.surrogates import passes_luhn

_NUMBER_START = r"(?<!\d[.,])"
_NUMBER_END = rf"{END}(?![.,]\d)"
_IPV4_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_COUNTRY_CODE = r"\+(?:[17]|[2-689]\d)[ .-]?"
_IPV6_GROUP = "[0-9A-Fa-f]{1,4}+"
_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"

# Maps each kind to (prefix pattern, value pattern). The prefix is kept and the value is replaced.
# Patterns must have no capturing groups, and a match must still match once extracted from its
# surrounding text. If several kinds match at the same position, the first takes precedence.
PATTERNS_BY_KIND = {
    "email": (
        "",
        # Bound matches that start inside a run of local-part characters to avoid quadratic time.
        rf"(?:(?<!{_EMAIL_LOCAL_CHAR})[\p{{L}}\p{{N}}]{_EMAIL_LOCAL_CHAR}*+|(?<={_EMAIL_LOCAL_CHAR})[\p{{L}}\p{{N}}]"
        rf"{_EMAIL_LOCAL_CHAR}{{0,254}}+)@(?:[\p{{L}}\p{{N}}-]++\.){{1,127}}\p{{L}}{{2,}}+",
    ),
    "secret": (
        r"""(?i:passw(?:or)?d|pwd|secret|token|(?:api|access|secret)[_-]?key)["']? *+"""
        r"""(?:= *+["']?|: *+(?:["']|(?=[^\s"']{0,64}\d|[^\s"']{64}\p{L})))"""
        r"|Bearer (?=[\w.-]{19,40}[A-Za-z0-9])",
        r"""[^\s"']{5,}[\p{L}\p{N}]""",
    ),
    "key": (
        r"A[KS]IA|AIza|gh[pousr]_|sk[-_]|xox[abps]-",
        r"(?=[\w-]{0,40}[A-Z0-9])[\w-]{16,}+",
    ),
    "login": (r"[a-z]{2,}+://[\w.%-]*+:", r"(?=[^\s@/]*?[\p{L}\p{N}])[^\s@/]++@"),
    "web_token": ("eyJ", r"[A-Za-z0-9][\w-]{7,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    "private_key": (
        r"BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----\s*+",
        r"(?=[+/]*+[A-Za-z0-9])[A-Za-z0-9+/=\s]{32,}+",
    ),
    "iban": (
        "",
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){2,6}(?: ?\d{1,3})?"
        + END,
    ),
    "ipv6": (
        "",
        rf"(?={_IPV6_GROUP}:)(?:(?:{_IPV6_GROUP}:){{7}}|"
        rf"(?=\w{{0,3}}\d)(?:{_IPV6_GROUP}:){{1,6}}:(?:{_IPV6_GROUP}:){{0,5}}){_IPV6_GROUP}{END}",
    ),
    "ipv4": ("", rf"(?=\d)(?<!\d\.){_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}{END}(?!\.\d)"),
    "card": (
        "",
        rf"(?=\d){_NUMBER_START}"
        rf"(?:\d{{4}}(?:[ -]?\d{{4}}){{3}}|3\d{{3}}[ -]?\d{{6}}[ -]?\d{{4,5}}){_NUMBER_END}",
    ),
    "ssn": ("", rf"\d{{3}}-\d\d-\d{{4}}{END}"),
    "phone": (
        f"(?:{_COUNTRY_CODE})?+",
        rf"(?=[\d(])(?:(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}|"
        r"(?:[2-9]\d\d [2-9]\d\d \d{4}|0[1-9]\d{1,3}[ -]\d{3,4}[ -]\d{3,4}|0[1-9](?: \d\d){4})"
        r"(?! \d)|"
        rf"(?<={START}{_COUNTRY_CODE})\(?\d(?:[ .()-]{{0,2}}\d){{6,12}}){END}",
    ),
}
_VALUE_PATTERN = "|".join(
    f"(?:{prefix})(?:{value})" for prefix, value in PATTERNS_BY_KIND.values()
)
PATTERN = f"{START}(?:{_VALUE_PATTERN})|{persons.CANDIDATE_PATTERN}"
WIDE_PATTERN = f"{PATTERN}|{persons.SINGLE_WORD_PATTERN}"


def is_candidate(mention: Column) -> Column:
    """Check whether a mention matches none of ``PATTERNS_BY_KIND`` and so may be a person name."""
    return ~mention.rlike(rf"^(?:{_VALUE_PATTERN})\z")


def _build_part(prefix: Column, kind: Column, value: Column) -> Column:
    return struct(prefix.alias("lead"), kind.alias("kind"), value.alias("value"))


def _build_name_part(token: Column) -> Column:
    word = regexp_substr(token, lit(r"\p{L}+"))
    kind = when(persons.could_be_name(word), "name")
    return _build_part(regexp_extract(token, r"^\P{L}*", 0), kind, word)


def split_mention(mention: Column) -> Column:
    """Split a mention into structs of ``lead`` (the prefix), ``kind`` and ``value``.

    Concatenating the prefixes and values reproduces the mention. Person names have one part per
    word, so a name gets the same surrogate wherever it appears. ``kind`` is null for honorifics,
    name particles and card-like numbers that fail the Luhn check.
    """
    cases = []
    for kind_name, (prefix, value) in PATTERNS_BY_KIND.items():
        anchored_pattern = rf"^({prefix})({value})\z"
        prefix, value = (
            regexp_extract(mention, anchored_pattern, group) for group in (1, 2)
        )
        kind = (
            when(passes_luhn(value), kind_name)
            if kind_name == "card"
            else lit(kind_name)
        )
        cases.append(
            when(
                mention.rlike(anchored_pattern), array(_build_part(prefix, kind, value))
            )
        )
    return coalesce(
        *cases, transform(persons.tokenize_mention(mention), _build_name_part)
    )
