"""Table maintenance jobs for post versioning, compaction and retention."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    unix_micros,
    xxhash64,
)

from tickertide import schemas
from tickertide.jobs.ingest import validate_feed
from tickertide.operators.posts import is_deleted_or_removed, with_post_date
from tickertide.sources.posts import PostHistory
from tickertide.sources.roster import TickerRoster
from tickertide.sources.stored import (
    InvalidLineTable,
    MentionTable,
    PostVersionTable,
    StoredTable,
)
from tickertide.sources.tables import InputTables
from tickertide.workspace import materialize

log = logging.getLogger(__name__)


def start_post_versions(inputs: InputTables, target: PostVersionTable) -> None:
    """Initialize the post version table with the archived version of each post."""
    posts_df = inputs["submissions"].select(*schemas.POSTS.names).distinct()
    null_columns = {
        name: lit(None).cast(target.schema[name].dataType) for name in target.precedence
    }
    target.replace(with_post_date(posts_df).withColumns(null_columns))


def load_post_versions(
    inputs: InputTables, target: PostVersionTable, quarantine: InvalidLineTable
) -> None:
    """Add a version for every valid feed line, without reading existing versions."""
    target.upsert(with_post_date(validate_feed(inputs, quarantine)))


def _compute_checksum(df: DataFrame) -> Row:
    row_hash = xxhash64(to_json(struct("*")), unix_micros("created_at"))
    return df.agg(count("*"), bit_xor(row_hash)).first()


def expire_superseded_versions(target: PostVersionTable) -> DataFrame:
    """Delete superseded post versions and verify that the current posts are unchanged.

    Returns, per creation date, the number of original, deleted and remaining versions, and how many
    of the remaining ones came from the feed or are withdrawn. If interrupted, rerun the job.

    Only dates with a version of a newly loaded post are compared and rewritten. Older table
    snapshots still contain the deleted versions; their paths are logged as a warning for cleanup.
    """
    before_df = materialize(
        target.read_versions()
        .groupBy("post_date")
        .agg(count("*").alias("versions_before"))
    )
    compared_days, changed_days = target.days_to_compact()
    checksum_before = _compute_checksum(target.winners_of(compared_days))
    target.compact_days(compared_days, changed_days)
    if _compute_checksum(target.winners_of(compared_days)) != checksum_before:
        raise RuntimeError(
            f"the current posts of {target.path} changed while it was compacted"
        )
    after_df = (
        target.read_versions()
        .groupBy("post_date")
        .agg(
            count("*").alias("versions_after"),
            count("line_id").alias("feed_posts"),
            count_if(is_deleted_or_removed()).alias("withdrawn_posts"),
        )
    )
    num_erased = (col("versions_before") - col("versions_after")).alias(
        "versions_erased"
    )
    counts_df = before_df.join(after_df, "post_date", "left").fillna(0)
    report_df = materialize(
        counts_df.select(*before_df.columns, num_erased, *after_df.columns[1:])
    )
    log.info(
        "erased %d versions", report_df.agg(F.sum("versions_erased")).first()[0] or 0
    )
    if expired_paths := target.expired_paths():
        log.warning(
            "superseded versions remain until these copies are removed: %s",
            expired_paths,
        )
    return report_df


def forget_post_history(target: PostHistory, before: date) -> None:
    """Purge titles and authors superseded before the cutoff date from a post history table.

    Point-in-time reads after the cutoff are unaffected, and earlier ones are rejected from then on.
    Reloading a purged version does not restore it. If interrupted, rerun the job.
    """
    log.info("erased versions of posts of %d days", len(target.forget_before(before)))


def list_expired_copies(table: StoredTable, target: str) -> None:
    """Write the paths of a table's expired snapshots as text, for external storage cleanup.

    Do not run this concurrently with writes to the table. The library never deletes snapshots.
    """
    roster_paths = TickerRoster(MentionTable(table.spark, table.path)).expired_paths()
    paths = [(path,) for path in (*table.expired_paths(), *roster_paths)]
    table.spark.createDataFrame(paths, "path string").coalesce(1).write.text(target)
