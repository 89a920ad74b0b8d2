"""Join posts to the comments made in their first hour, regardless of arrival order or lateness.

Both sides are stored in a table instead of using a stream-stream join. That join's state would put all comments on a
viral post in one task, whereas a batch join can split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from kithmart.entities import COMMENT, POST
from kithmart.functions.times import period_number
from kithmart.operators.combine import null_safe_anti_join, union_all
from kithmart.operators.lineage import materialize
from kithmart.session import run_concurrently
from kithmart.streaming.runner import run_stream
from kithmart.warehouse.catalog import (
    Warehouse,
    partition_filter_sql,
    collect_partitions,
)
from kithmart.warehouse.tables import Table, columns_of_type

# A post has a null comment_id and is stored in both hourly buckets that its first hour overlaps.
SEEN_POSTS_AND_COMMENTS = Table(
    "live",
    "seen_posts_and_comments",
    {
        **columns_of_type("string", "post_id", "comment_id", "user_id"),
        "created_at": "timestamp_ntz",
        **columns_of_type("bigint", "hour", "week", "batch_no"),
    },
    key=("post_id", "hour", "comment_id", "user_id", "created_at"),
    partitioned_by=("week",),
)
EARLY_COMMENTS = Table(
    "live",
    "early_comments",
    {
        **columns_of_type("string", "post_id", "author_id"),
        "posted_at": "timestamp_ntz",
        **columns_of_type("string", "comment_id", "commenter_id"),
        "commented_at": "timestamp_ntz",
        "batch_no": "bigint",
    },
    partitioned_by=("batch_no",),
)


def track_early_comments(
    warehouse: Warehouse,
    posts: DataFrame,
    comments: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write each match to ``EARLY_COMMENTS`` exactly once, in the partition of the batch that completed it."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch.distinct())
        history = warehouse.read(SEEN_POSTS_AND_COMMENTS).filter(
            f"batch_no < {batch_id}"
        )
        history = history.filter(
            partition_filter_sql(
                SEEN_POSTS_AND_COMMENTS,
                (
                    collect_partitions(SEEN_POSTS_AND_COMMENTS, incoming)
                    if batch_id > 0
                    else []
                ),
            )
        )
        new_rows = null_safe_anti_join(
            incoming, history, SEEN_POSTS_AND_COMMENTS.key
        ).withColumn("batch_no", lit(batch_id))
        # Deduplicate, because a retried batch appends its rows again.
        existing_rows = history.join(
            incoming.select("post_id", "hour").distinct(),
            ["post_id", "hour"],
            "left_semi",
        ).distinct()
        combined = (
            materialize(union_all([new_rows, existing_rows]))
            if batch_id > 0
            else new_rows
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_partitions(
                EARLY_COMMENTS, _find_new_matches(combined, batch_id), [batch_id]
            ),
            lambda: warehouse.append(
                SEEN_POSTS_AND_COMMENTS,
                combined.filter(f"batch_no = {batch_id}").hint("rebalance", "week"),
            ),
        )

    hour = period_number("created_at", 3600)
    bucketed_streams = [
        posts.filter(POST.is_complete).withColumn(
            "hour", explode(array(hour, hour + 1))
        ),
        comments.filter(COMMENT.is_complete).withColumn("hour", hour),
    ]
    stream = union_all(bucketed_streams).selectExpr(
        *SEEN_POSTS_AND_COMMENTS.key, "hour DIV 168 AS week"
    )
    return run_stream(
        warehouse, EARLY_COMMENTS.name, stream, process_batch, trigger_interval
    )


def _find_new_matches(events: DataFrame, batch_id: int) -> DataFrame:
    """Return the post-comment matches in which at least one side arrived in the given batch."""
    posts = events.filter("comment_id IS NULL").selectExpr(
        "post_id",
        "hour",
        "user_id AS author_id",
        "created_at AS posted_at",
        "batch_no AS post_batch",
    )
    comments = events.filter("comment_id IS NOT NULL").selectExpr(
        "post_id",
        "hour",
        "comment_id",
        "user_id AS commenter_id",
        "created_at AS commented_at",
        "batch_no",
    )
    return (
        comments.join(posts, ["post_id", "hour"])
        .withColumn("batch_no", greatest("batch_no", "post_batch"))
        .filter(
            f"batch_no = {batch_id} AND commented_at >= posted_at AND commented_at < posted_at + INTERVAL 1 HOUR"
        )
    )
