"""Column expressions that generate entity surrogates and format them to match each mention.

An entity consists of a kind and an identity: its value normalised to remove case and separator
differences between mentions. Surrogates use the same normalised form as the identity.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    get,
    left,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sha2,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tickertide.llm.names import (
    ALPHABETS,
    GENDERED_SUFFIXES,
    GIVEN_NAMES,
    INVENTED_NAMES,
)

# Number of attempts to sample a real given name before falling back to a synthetic one.
_MAX_NAME_LIST_ATTEMPTS = 4

_GROUPED_KINDS = ["card", "iban", "phone", "ssn"]
_CASE_INSENSITIVE_KINDS = ["email", "ipv6", "name"]

# Preserve an email's top-level domain and a family name's gendered suffix.
_PRESERVED_SUFFIXES = {
    "email": r"\.[^.]+$",
    "name": f"(?<=..)(?:{'|'.join(GENDERED_SUFFIXES)})$",
}


def fold(name: str) -> str:
    """Case-fold a name so that "Strauß" and "STRAUSS" have the same identity."""
    return name.lower().replace("ß", "ss")


def normalise_identity(kind: Column, value: Column) -> Column:
    """Normalise a mention to the canonical value shared by all mentions of its entity."""
    return (
        when(kind.isin(_GROUPED_KINDS), regexp_replace(value, "[^A-Z0-9]", ""))
        .when(kind == "name", replace(lower(value), lit("ß"), lit("ss")))
        .when(kind.isin(_CASE_INSENSITIVE_KINDS), lower(value))
        .otherwise(value)
    )


def match_mention_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply the separators or casing of the mention ``value`` to a surrogate."""
    separators = split(value, "[A-Z0-9]")
    grouped = zip_with(
        separators,
        _split_characters(surrogate),
        lambda sep, new: concat_ws("", sep, new),
    )
    cased = zip_with(
        _split_characters(value), _split_characters(surrogate), _match_case
    )
    return (
        when(kind.isin(_GROUPED_KINDS), array_join(grouped, ""))
        .when((kind == "name") & (value == upper(value)), upper(surrogate))
        .when(kind.isin(_CASE_INSENSITIVE_KINDS), array_join(cased, ""))
        .otherwise(surrogate)
    )


def _split_characters(text: Column) -> Column:
    return array_remove(split(text, ""), "")


def _match_case(old: Column, new: Column) -> Column:
    return when(old != lower(old), upper(new)).otherwise(new)


def _seeded_randint(
    seed: Column, index: Column | int, upper_bound: Column | int
) -> Column:
    return pmod(xxhash64(seed, lit(index)), lit(upper_bound)).cast("int")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often the expression built by ``func`` references it."""
    return transform(array(value), func)[0]


def _randomise_characters(text: Column, seed: Column) -> Column:
    """Randomise letters and digits, preserving character class and case. Hex stays valid hex."""

    def replace_all(hex_letters: Column) -> Column:
        def replace_character(old: Column, index: Column) -> Column:
            def sample_character(alphabet: Column) -> Column:
                return substr(
                    alphabet,
                    _seeded_randint(seed, index, F.length(alphabet)) + 1,
                    lit(1),
                )

            candidates = (
                when(lower(old).rlike(pattern), letters)
                for pattern, letters in ALPHABETS
            )
            alphabet = coalesce(
                when(old.rlike("[a-fA-F]"), hex_letters), *candidates, old
            )
            return _match_case(old, _bind_once(alphabet, sample_character))

        return array_join(transform(_split_characters(text), replace_character), "")

    return _bind_once(
        when(text.rlike("^(?=.*[0-9])[0-9a-fA-F:]+$"), "abcdef"), replace_all
    )


def _random_digits(count: Column, seed: Column) -> Column:
    digits = transform(
        array_repeat(lit(0), count), lambda _, i: _seeded_randint(seed, i + 1, 10)
    )
    return array_join(digits.cast("array<string>"), "")


def _with_luhn_digit(digits: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    weighted_digits = transform(_split_characters(reverse(digits)), apply_luhn_weight)
    total = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def passes_luhn(number: Column) -> Column:
    """Check whether a number ends in a valid Luhn check digit, ignoring separators."""
    digits = regexp_replace(number, "[^0-9]", "")
    return _with_luhn_digit(left(digits, F.length(digits) - 1)) == digits


def _with_iban_check_digits(account: Column, country: Column) -> Column:
    def update_mod97(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    remainder = aggregate(
        _split_characters(concat(account, country, lit("00"))), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _random_ipv4(address: Column, seed: Column) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        min_value = element_at(lit([1, 10, 100]), F.length(octet))
        range_size = element_at(lit([9, 90, 155]), F.length(octet))
        return (min_value + _seeded_randint(seed, index, range_size)).cast("string")

    return array_join(transform(split(address, r"\."), replace_octet), ".")


def _hmac_sha256(key: str, text: str) -> str:
    return hmac.digest(key.encode(), text.encode(), "sha256").hex()


def _pick_given_name(old: Column, gender: Column, seed: Column, attempt: int) -> Column:
    """Pick a ``stem`` to randomise and an ``ending`` by script and gender; null if unknown."""
    candidates = []
    for (script, name_gender), names in GIVEN_NAMES.items():
        real_names = "", list(map(fold, names))
        stem, suffixes = (
            real_names
            if attempt < _MAX_NAME_LIST_ATTEMPTS
            else INVENTED_NAMES[script, name_gender]
        )
        suffix = get(
            split(lit(" ".join(suffixes)), " "),
            _seeded_randint(seed, -1, len(suffixes)),
        )
        parts = struct(lit(stem).alias("stem"), suffix.alias("ending"))
        candidates.append(
            when((gender == name_gender) & old.rlike(rf"^\p{{Is{script}}}"), parts)
        )
    return coalesce(*candidates)


def keyed_seed(key: str, *values: Column) -> Column:
    """Return a keyed SHA-256 digest of the values, which cannot be computed without the key."""
    inner_key = lit(_hmac_sha256(key, "inner"))
    outer_key = lit(_hmac_sha256(key, "outer"))
    message = concat_ws("\n", inner_key, *(value.cast("string") for value in values))
    return sha2(concat(outer_key, sha2(message, 256)), 256)


def generate_surrogate(
    kind: Column, old: Column, gender: Column, seed: Column, attempt: int
) -> Column:
    """Generate a checksum-valid surrogate with the kind, format, script and gender of ``old``."""
    length = F.length(old)
    first_char = left(old, lit(1))
    suffixes = (
        when(kind == name, regexp_extract(old, pattern, 0))
        for name, pattern in _PRESERVED_SUFFIXES.items()
    )
    suffix = coalesce(*suffixes, lit(""))
    given_name = _pick_given_name(old, gender, seed, attempt)
    stem = coalesce(given_name["stem"], left(old, length - F.length(suffix)))
    randomised = concat(
        _randomise_characters(stem, seed), coalesce(given_name["ending"], suffix)
    )
    trunk_digit = when(first_char == "0", first_char).otherwise(
        (2 + _seeded_randint(seed, 0, 8)).cast("string")
    )
    surrogates_by_kind = {
        "phone": concat(trunk_digit, _random_digits(length - 1, seed)),
        "ssn": concat(
            (1 + _seeded_randint(seed, 0, 5)).cast("string"),
            _random_digits(length - 1, seed),
        ),
        "card": _with_luhn_digit(concat(first_char, _random_digits(length - 2, seed))),
        "iban": _with_iban_check_digits(
            substr(_randomise_characters(old, seed), lit(5)), left(old, lit(2))
        ),
        "ipv4": _random_ipv4(old, seed),
    }
    return coalesce(
        *(when(kind == name, new) for name, new in surrogates_by_kind.items()),
        randomised,
    )
