"""Input table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + build_schema(**columns).fields)


def validate_schema(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` on missing columns or type mismatches. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected_type}"
        for field in expected
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


POSTS = build_schema(
    post_id=LONG,
    created_at=TIMESTAMP,
    subreddit=STRING,
    title=STRING,
    author=STRING,
    url=STRING,
)
SUBMISSIONS = extend_schema(POSTS, retrieved_at=TIMESTAMP)
POST_FEED = build_schema(
    line_id=LONG, file_name=STRING, landed_at=TIMESTAMP, payload=STRING
)
ASSETS = build_schema(
    asset_id=LONG,
    symbol=STRING,
    name=STRING,
    exchange=STRING,
    status=STRING,
    tradable=BOOLEAN,
)
QUOTE_PAGES = build_schema(
    page_id=LONG, page_key=STRING, fetched_at=TIMESTAMP, status=INT, html=STRING
)
HEADLINES = build_schema(
    headline_id=LONG,
    ticker=STRING,
    news_date=DATE,
    news_time=STRING,
    headline=STRING,
    tone=INT,
)
DAILY_MENTIONS = build_schema(
    symbol=STRING, mention_count=LONG, run_date=DATE, name=STRING, exchange=STRING
)
DAILY_SENTIMENT = build_schema(ticker=STRING, news_date=DATE, compound=DOUBLE)
LEXICON = build_schema(line_no=LONG, token=STRING, valence=DOUBLE)
MODIFIER_WORDS = build_schema(word=STRING, kind=STRING)
WORD_LIST = build_schema(word=STRING)
LABELLED_POSTS = build_schema(
    post_id=LONG,
    created_at=TIMESTAMP,
    title=STRING,
    labels=ArrayType(build_schema(position=INT, symbol=STRING, sense=STRING)),
)

INPUT_TABLES = {
    "submissions": SUBMISSIONS,
    "post_feed": POST_FEED,
    "assets": ASSETS,
    "quote_pages": QUOTE_PAGES,
    "headlines": HEADLINES,
    "mention_history": DAILY_MENTIONS,
    "sentiment_history": DAILY_SENTIMENT,
    "lexicon": LEXICON,
    "modifier_words": MODIFIER_WORDS,
    "common_words": WORD_LIST,
    "stop_words": WORD_LIST,
    "labelled_posts": LABELLED_POSTS,
}

# Columns that may be missing from a catalog or post archive. Few jobs use them, if any.
OPTIONAL_COLUMNS = {
    "assets": {"asset_id", "status", "tradable"},
    "submissions": {"retrieved_at"},
}
