"""Post filters. Predicates compare plain columns with literals to allow predicate pushdown."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_seconds

from tickertide.functions.dates import (
    SECONDS_PER_HOUR,
    scan_start,
    seconds_between,
    start_of_day,
    utc_day,
)

DEFAULT_COMMUNITY = "wallstreetbets"

# The forum's placeholders for the author of a deleted account and the title of a removed post.
DELETED_AUTHOR = "[deleted]"
REMOVED_TITLE = "[removed]"

LATE_AFTER_SECONDS = SECONDS_PER_HOUR


def filter_by_community(
    submissions: DataFrame, community: str = DEFAULT_COMMUNITY
) -> DataFrame:
    """Keep the submissions whose ``subreddit`` exactly matches ``community``."""
    return submissions.filter(col("subreddit") == community)


def filter_created_after(posts: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep the posts created strictly after ``cutoff``."""
    return posts.filter(col("created_at") > cutoff)


def filter_by_date_range(
    posts: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Keep the posts created within an inclusive UTC date range. None leaves that end unbounded."""
    if start_date:
        posts = posts.filter(col("created_at") >= start_of_day(start_date))
    if end_date is None:
        return posts
    return posts.filter(col("created_at") < start_of_day(end_date + timedelta(days=1)))


def with_post_date(posts: DataFrame) -> DataFrame:
    """Add ``post_date``, the UTC creation date of each post."""
    return posts.withColumn("post_date", utc_day(col("created_at")))


def has_known_author() -> Column:
    """Return whether a post's author is neither null nor deleted."""
    return col("author").isNotNull() & (col("author") != DELETED_AUTHOR)


def is_deleted_or_removed() -> Column:
    """Return whether a post's author was deleted or its title was removed."""
    return (col("author") == DELETED_AUTHOR) | (col("title") == REMOVED_TITLE)


def arrival_delay() -> Column:
    """Return the delay in seconds between a post's creation and its arrival in the archive."""
    return seconds_between(col("created_at"), col("retrieved_at"))


def is_late() -> Column:
    """Return whether a post arrived in the archive an hour or more after its creation."""
    return arrival_delay() >= LATE_AFTER_SECONDS


def recent_posts(posts: DataFrame, as_of: date) -> DataFrame:
    """Return the deduplicated posts for the ``as_of`` daily run, with the scan's start date."""
    start = scan_start(as_of)
    fields = ("post_id", "url", "author", "title", "subreddit")
    deduplicated = (
        filter_created_after(posts, start).select(*fields, "created_at").distinct()
    )
    return with_post_date(deduplicated).select(
        *fields,
        unix_seconds("created_at").alias("created_utc"),
        "post_date",
        lit(start.date().isoformat()).alias("scan_date"),
    )
