"""Detect person names among capitalised words using local context and corpus statistics.

Every sequence of capitalised words is a candidate. A candidate is a high-confidence name if it
follows an honorific or a cue such as "Dear", precedes a cue such as "said", or contains a known
name. The words of high-confidence names are counted across the corpus and joined back, so a name
identified in one document is also detected in documents that mention it without a cue. Once a name
is detected in a document, all of its occurrences in that document are treated as names.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    length,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from tickertide.llm import names
from tickertide.llm.surrogates import fold
from tickertide.operators.lookup import Lookup
from tickertide.workspace import materialize_as_table

# A word is learned as a name if it is a high-confidence name in at least this fraction of the
# candidates containing it. This filters out noise such as one "New York said" among thousands of
# "New York" mentions.
MIN_LEARNED_NAME_SHARE = 0.05

START = r"(?<![\p{L}\p{N}])"
END = r"(?![\p{L}\p{N}])"


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


_GIVEN_NAMES = sorted(chain(*names.GIVEN_NAMES.values()))
_TITLES = list(chain(*names.HONORIFICS.values()))
_HAN_TITLE = _regex_alternation(names.HAN_HONORIFICS)

_TITLE_CASE_WORD = r"(?:\p{Lu}['’])?(?:\p{Lu}\p{Ll}++)++"
_UPPERCASE_WORD = r"\p{Lu}{2,}+"
_NAME_WORD = rf"(?!{_regex_alternation(_TITLES)}{END}){_TITLE_CASE_WORD}(?:-{_TITLE_CASE_WORD})*+{END}"
_NAME = rf"(?:\p{{Lu}}\. )*+(?:{_regex_alternation(names.NAME_PARTICLES)} ){{0,2}}{_NAME_WORD}"
_UPPERCASE_NAME = rf"{_UPPERCASE_WORD}{END}(?: {_UPPERCASE_WORD}{END})*+"
_TITLE_PREFIX = rf"(?:{_regex_alternation(_TITLES)}\.? ){{1,3}}"
_INTRODUCTION = rf"(?iu:{_regex_alternation(names.INTRODUCTION_PHRASES)}) "
_PREFIX_CUE = rf"(?i:{_regex_alternation(names.PRE_NAME_CUES)})\s++"
_SUFFIX_CUE = rf" {_regex_alternation(names.POST_NAME_CUES)}{END}"
_HAN_NAME = rf"[{names.HAN_FAMILY_NAMES}](?:(?!{_HAN_TITLE})\p{{IsHan}})"

_SPACE_SEPARATED_NAME = (
    rf"(?=\p{{Lu}})(?:{_TITLE_PREFIX}(?:{_NAME}(?: {_NAME})*+|{_UPPERCASE_NAME})"
    rf"|{_NAME_WORD}(?: {_NAME})++(?:{_SUFFIX_CUE})?+"
    rf"|(?=.\p{{Lu}}){_regex_alternation(map(str.upper, _GIVEN_NAMES))} {_UPPERCASE_WORD}{END}"
    rf"|{_regex_alternation(_GIVEN_NAMES)}{END})"
    rf"|{_INTRODUCTION}{_NAME}(?: {_NAME})*+|{_PREFIX_CUE}{_NAME}(?: {_NAME})++"
)
# Matches a name candidate together with its context cues. Has no capturing groups.
CANDIDATE_PATTERN = rf"{START}(?:{_SPACE_SEPARATED_NAME}|{_HAN_NAME}{{1,2}}{END})|{_HAN_NAME}{{0,2}}{_HAN_TITLE}"
# Matches standalone words that may refer to a name detected elsewhere in the document.
SINGLE_WORD_PATTERN = rf"{START}(?:{_TITLE_CASE_WORD}|{_UPPERCASE_WORD}){END}"


def extract_context_cue(mention: Column) -> Column:
    """Classify a candidate's context as "female", "male", "announced", "suggested" or null."""
    gender_cases = (
        when(
            mention.rlike(
                rf"^(?:{_TITLE_PREFIX})?{_regex_alternation(names.HONORIFICS[gender])}\.? "
            ),
            gender,
        )
        for gender in ("female", "male")
    )
    return coalesce(
        *gender_cases,
        when(
            mention.rlike(rf"^(?:{_TITLE_PREFIX}|{_INTRODUCTION}|\p{{IsHan}})"),
            "announced",
        ),
        when(mention.rlike(rf"^{_PREFIX_CUE}|{_SUFFIX_CUE}\z"), "suggested"),
    )


def tokenize_mention(mention: Column) -> Column:
    """Split a candidate into word tokens, each including its leading separator."""
    token_pattern = rf"\P{{L}}*+(?:{_HAN_TITLE}|(?:(?!{_HAN_TITLE})\p{{L}})++)"
    return regexp_extract_all(mention, lit(token_pattern), 0)


def could_be_name(word: Column) -> Column:
    """Check that a candidate word is not an honorific, a name particle or a stopword."""
    cue_words = re.findall(
        r"\w{2,}", " ".join([*names.INTRODUCTION_PHRASES, *names.PRE_NAME_CUES])
    )
    stopwords = {
        *map(str.lower, _TITLES),
        *names.HAN_HONORIFICS,
        *names.SENTENCE_STARTERS,
        *cue_words,
    }
    return ~word.rlike(r"^\p{Ll}") & ~lower(word).isin(sorted(stopwords))


def _classify_name_words(
    words_df: DataFrame, is_given: Column, is_family: Column
) -> DataFrame:
    """Add ``is_name`` and ``role`` columns using context cues and known given and family names."""
    mention_window = Window.partitionBy("row_id", "mention").orderBy("part")
    is_first, is_last = (
        shift("part").over(mention_window).isNull() for shift in (lag, lead)
    )
    cue = coalesce("cue", lit(""))
    is_name = col("is_name")
    is_alone = col("is_alone")
    starts_name = col("begins")
    ends_name = col("ends")
    position_flags = {
        "begins": is_given & ~is_last,
        "ends": is_family & ~is_first,
        "is_last": is_last,
    }
    matches_cue = when(cue == "suggested", ~is_alone).otherwise(cue != "")
    matches_known_name = (
        bool_or(starts_name).over(mention_window)
        | ends_name
        | lead(ends_name, 1, False).over(mention_window)
    )
    is_leading_word = ~col("is_last") & ~lag(is_name, 1, False).over(mention_window)
    role = when(
        starts_name | is_leading_word | (is_alone & is_given), "given"
    ).otherwise("family")
    return (
        words_df.withColumns(position_flags | {"is_alone": is_first & is_last})
        .withColumn("is_name", matches_cue | matches_known_name)
        .withColumn("role", when(is_name & (length("identity") > 1), role))
    )


def find_names(words_df: DataFrame) -> DataFrame:
    """Filter distinct candidate words to those that name a person, and add their ``role``.

    The role is "given" or "family", or null for initials and standalone names.
    """
    word = col("identity")
    in_name_list = [
        word.isin(list(map(fold, name_list)))
        for name_list in (_GIVEN_NAMES, names.FAMILY_NAMES)
    ]
    learned_role_aggs = (
        (count_if(col("role") == role) >= MIN_LEARNED_NAME_SHARE * count("*")).alias(
            role
        )
        for role in ("given", "family")
    )
    first_pass_df = _classify_name_words(words_df, *in_name_list).filter(
        col("is_name") | ~col("is_alone")
    )
    learned_names_df = materialize_as_table(
        first_pass_df.groupBy(word).agg(*learned_role_aggs).filter("given or family")
    )
    enriched_df = (
        Lookup.measured(learned_names_df)
        .join_to(words_df, "identity", "left")
        .fillna(False)
    )
    partitioned_df = enriched_df.repartition("row_id")
    classified_df = _classify_name_words(
        partitioned_df, in_name_list[0] | col("given"), in_name_list[1] | col("family")
    )
    has_role_in_doc = count("role").over(Window.partitionBy("row_id", word)) > 0
    is_cooccurring_given_name = in_name_list[0] & bool_or("is_name").over(
        Window.partitionBy("row_id")
    )
    flagged_df = classified_df.withColumn(
        "counts", col("is_name") | has_role_in_doc | is_cooccurring_given_name
    )
    return flagged_df.filter("counts").select(*words_df.columns, "role")


def name_attribute_aggs() -> list[Column]:
    """Return aggregates that infer ``is_given`` and ``gender`` from all mentions of a name."""
    word = col("identity")
    role = col("role")
    cue = col("cue")
    gender_from_lists = (
        when((col("kind") == "name") & word.isin(list(map(fold, given_names))), gender)
        for (_, gender), given_names in names.GIVEN_NAMES.items()
    )
    female_count, male_count = (
        count_if((role == "given") & (cue == label)) for label in ("female", "male")
    )
    is_given = count_if(role == "given") > count_if(role == "family")
    gender_from_title = when(is_given & (female_count > male_count), "female").when(
        is_given & (male_count > female_count), "male"
    )
    gender = coalesce(*gender_from_lists, gender_from_title)
    return [(is_given | gender.isNotNull()).alias("is_given"), gender.alias("gender")]
