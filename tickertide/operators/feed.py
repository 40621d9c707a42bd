"""Validation, deduplication and change detection for the post feed's raw JSON lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    size,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tickertide import schemas
from tickertide.functions.dates import utc_day
from tickertide.functions.text import is_blank
from tickertide.operators.ranking import latest_per_key

TEXT_FIELDS = ("subreddit", "title", "author", "url")
VERSION_ORDER = ("landed_at", "line_id")

# 2100-01-01 in epoch seconds. Later values, such as millisecond timestamps, are treated as invalid.
EPOCH_LIMIT = 4_102_444_800

# Read numbers as strings so that quoted and unquoted values go through the same validation.
_RECORDS_SCHEMA = ArrayType(
    schemas.build_schema(
        **dict.fromkeys(("id", "created_utc", *TEXT_FIELDS), schemas.STRING)
    )
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_non_negative_long(text: Column) -> Column:
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))


def decode_lines(feed: DataFrame) -> DataFrame:
    """Parse each line into post fields and set a rejection ``reason`` on invalid lines.

    ``from_json`` ignores anything after the first value. To detect trailing text, each line is
    wrapped in a two-element array that ends with a sentinel record holding the line's hash.
    """
    payload = col("payload")
    records = col("_records")
    sentinel_id = xxhash64(payload).cast("string")
    wrapped_payload = concat(lit("["), payload, lit(',{"id":'), sentinel_id, lit("}]"))
    is_single_value = (size(records) == 2) & (get(records, 1)["id"] == sentinel_id)
    is_single_object = is_single_value & payload.rlike(r"\A[ \t\r\n]*\{")
    record = get(records, 0)
    epoch_seconds = _parse_non_negative_long(record["created_utc"])
    fields = {
        "post_id": _parse_non_negative_long(record["id"]),
        "created_at": timestamp_seconds(
            when(epoch_seconds < EPOCH_LIMIT, epoch_seconds)
        ),
        **{name: record[name] for name in TEXT_FIELDS},
    }
    reason = (
        when(is_blank(payload), "blank")
        .when(~is_single_object.eqNullSafe(True), "malformed")
        .when(col("post_id").isNull(), "bad_id")
        .when(col("created_at").isNull(), "bad_time")
    )
    # The explode blocks predicate pushdown, so downstream filters do not re-parse each line.
    parsed = explode(
        array(from_json(wrapped_payload, _RECORDS_SCHEMA, _STRICT_JSON_OPTIONS))
    )
    decoded = feed.withColumn("_records", parsed).withColumns(fields)
    return decoded.withColumn("reason", reason).drop("_records")


def invalid_lines(decoded: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their source file and rejection reason."""
    invalid = decoded.filter(col("reason").isNotNull())
    return invalid.select("line_id", "file_name", "reason", "payload")


def get_latest_versions(decoded: DataFrame) -> DataFrame:
    """Return the latest valid version of each post."""
    valid = decoded.filter(col("reason").isNull()).select(
        *schemas.POSTS.names, *VERSION_ORDER
    )
    return latest_per_key(valid, ["post_id"], VERSION_ORDER)


def feed_versions(decoded: DataFrame) -> DataFrame:
    """Convert valid lines to post versions, using the file's landing time as ``retrieved_at``."""
    valid = decoded.filter(col("reason").isNull()).withColumn(
        "retrieved_at", col("landed_at")
    )
    return valid.select(*schemas.SUBMISSIONS.names, *VERSION_ORDER)


def archive_versions(submissions: DataFrame) -> DataFrame:
    """Convert archived posts to versions whose null ordering columns sort before feed versions.

    Falls back to ``created_at`` as the arrival time if the archive has no ``retrieved_at`` column.
    """
    arrival_col = (
        "retrieved_at" if "retrieved_at" in submissions.columns else "created_at"
    )
    null_order_cols = (
        lit(None).cast(schemas.POST_FEED[c].dataType).alias(c) for c in VERSION_ORDER
    )
    return submissions.select(
        *schemas.POSTS.names, col(arrival_col).alias("retrieved_at"), *null_order_cols
    )


def get_latest_with_first_arrival(versions: DataFrame) -> DataFrame:
    """Return the latest version of each post with its earliest ``retrieved_at``."""
    latest = F.max(struct(*VERSION_ORDER, "created_at", *TEXT_FIELDS)).alias("latest")
    posts = versions.groupBy("post_id").agg(
        latest, F.min("retrieved_at").alias("retrieved_at")
    )
    return posts.select("post_id", "latest.*", "retrieved_at")


def drop_superseded_versions(incoming: DataFrame, seen_lines: DataFrame) -> DataFrame:
    """Drop incoming versions older than the post's latest seen line, and add ``is_new_line``."""
    version = struct(*VERSION_ORDER)
    seen_version = col("seen")
    latest_seen = seen_lines.groupBy("post_id").agg(F.max(version).alias("seen"))
    return (
        incoming.join(latest_seen, "post_id", "left")
        .filter(seen_version.isNull() | (version >= seen_version))
        .withColumn(
            "is_new_line",
            col("line_id").isNotNull() & ~seen_version.eqNullSafe(version),
        )
        .drop("seen")
    )


def classify_post_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify incoming posts against stored posts, preserving the stored ``retrieved_at``.

    ``last_change`` is ``inserted``, ``updated`` or null if unchanged. ``old_date`` is the UTC
    creation date of the stored version.
    """
    content = struct("created_at", *TEXT_FIELDS)
    stored_content = col("old")
    existing = stored.select(
        "post_id", content.alias("old"), col("retrieved_at").alias("first")
    )
    change_type = when(stored_content.isNull(), "inserted").when(
        ~stored_content.eqNullSafe(content), "updated"
    )
    change_cols = {
        "retrieved_at": coalesce("first", "retrieved_at"),
        "last_change": change_type,
        "old_date": utc_day(stored_content["created_at"]),
    }
    return (
        incoming.join(existing, "post_id", "left")
        .withColumns(change_cols)
        .drop("old", "first")
    )
