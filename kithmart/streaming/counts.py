"""Exact distinct counts over streams.

Deduplication keys and running counts are keyed state in Spark's state store, so the cost of a batch does not grow
with the history. There is no watermark, because late events must never be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.streaming import StreamingQuery

from kithmart.entities import ACTIVITY
from kithmart.functions.times import period_number, period_start, week_start
from kithmart.network.friendships import symmetrize_pairs, order_endpoints
from kithmart.operators.combine import semi_join_batch, union_all
from kithmart.operators.lineage import materialize
from kithmart.operators.ranking import top_n_per_key
from kithmart.streaming.live import read_current_rows, start_upsert_stream
from kithmart.streaming.runner import drop_nearby_repeats
from kithmart.warehouse.catalog import Warehouse
from kithmart.warehouse.maintenance import read_matching_partitions
from kithmart.warehouse.tables import Table, columns_of_type

WINDOW_STEP_SECONDS = 15 * 60
STEPS_PER_WINDOW = 4

DAILY_ACTIVITY = Table(
    "live",
    "daily_activity_versions",
    {
        "dt": "date",
        **columns_of_type(
            "bigint",
            "total_posts",
            "total_comments",
            "total_reactions",
            "dau",
            "wau",
            "batch_no",
        ),
    },
    key=("dt",),
)
TRENDING_POSTS = Table(
    "live",
    "trending_posts_versions",
    {
        **{
            "window_start": "timestamp_ntz",
            "place": "int",
            "post_id": "string",
            "week": "date",
        },
        **columns_of_type("bigint", "users", "batch_no"),
    },
    key=("week", "window_start", "place"),
    partitioned_by=("week",),
)
FRIEND_DEGREES = Table(
    "live",
    "friend_degrees_versions",
    {"user_id": "string", **columns_of_type("bigint", "degree", "batch_no")},
    key=("user_id",),
)


def track_daily_activity(
    warehouse: Warehouse, activity: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each day's distinct event counts and daily and weekly active users into ``DAILY_ACTIVITY``."""
    events = activity.selectExpr(
        "kind", "event_id", "user_id", "to_date(created_at) AS day"
    ).dropna()
    facts = events.selectExpr(
        "stack(2, kind, event_id, 'dau', user_id) AS (measure, member)", "day"
    )
    # A user counts once toward DAU, and once toward WAU in each of the seven rolling windows that include the day.
    daily_struct = "(measure, day)"
    wau_structs = ", ".join(
        f"('wau' AS measure, day + {offset} AS day)" for offset in range(7)
    )
    facts = drop_nearby_repeats(facts).selectExpr(
        "member",
        f"inline(IF(measure = 'dau', array({daily_struct}, {wau_structs}), array({daily_struct}))) AS (measure, dt)",
    )
    measures = {f"total_{entity.table}": entity.name for entity in ACTIVITY} | {
        "dau": "dau",
        "wau": "wau",
    }
    daily_counts = facts.dropDuplicates().groupBy("dt")
    daily_counts = daily_counts.agg(
        *[
            expr(f"count_if(measure = '{measure}') AS {name}")
            for name, measure in measures.items()
        ]
    )
    return start_upsert_stream(
        warehouse, DAILY_ACTIVITY, daily_counts, trigger_interval
    )


def track_trending_posts(
    warehouse: Warehouse,
    reactions: DataFrame,
    top_n: int = 3,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the top posts by distinct reacting users in each one-hour sliding window into ``TRENDING_POSTS``.

    Counts only increase, so a window's new top N comes from its previous top N and the posts updated in this batch.
    """
    step = period_number("created_at", WINDOW_STEP_SECONDS).alias("step")
    post_reactions = (
        reactions.filter("target_type = 'post'")
        .select(col("target_id").alias("post_id"), "user_id", step)
        .dropna()
    )
    counts = (
        drop_nearby_repeats(post_reactions)
        .withColumn(
            "step", expr(f"explode(sequence(step - {STEPS_PER_WINDOW - 1}, step))")
        )
        .dropDuplicates()
        .groupBy(
            period_start("step", WINDOW_STEP_SECONDS).alias("window_start"), "post_id"
        )
        .agg(expr("count(*) AS users"))
    )

    def rank_top_posts(updated_counts: DataFrame, batch_id: int) -> DataFrame:
        candidates = updated_counts.withColumn("week", week_start("window_start"))
        if batch_id:
            candidates = materialize(candidates)
            stored = semi_join_batch(
                read_matching_partitions(warehouse, TRENDING_POSTS, candidates),
                candidates,
                ["window_start"],
            )
            candidates = union_all([candidates, stored]).groupBy(
                "week", "window_start", "post_id"
            )
            candidates = candidates.agg(F.max("users").alias("users"))
        return top_n_per_key(
            candidates, ["window_start"], [desc("users"), "post_id"], top_n
        )

    return start_upsert_stream(
        warehouse, TRENDING_POSTS, counts, trigger_interval, rank_top_posts
    )


def track_friend_degrees(
    warehouse: Warehouse, friends: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each user's friend count into ``FRIEND_DEGREES``. Duplicate and reversed friendships count once."""
    pairs = friends.filter("user_id <> friend_id").select(
        *order_endpoints("user_id", "friend_id")
    )
    edges_by_user = symmetrize_pairs(
        drop_nearby_repeats(pairs).dropDuplicates()
    ).groupBy("user_id")
    return start_upsert_stream(
        warehouse,
        FRIEND_DEGREES,
        edges_by_user.agg(expr("count(*) AS degree")),
        trigger_interval,
    )


def read_current_centrality(warehouse: Warehouse) -> DataFrame:
    """Return degrees and their ratio to the maximum. Normalizing on read avoids a rewrite when the maximum grows."""
    max_degree = warehouse.read(FRIEND_DEGREES).agg(F.max("degree")).first()[0]
    return read_current_rows(warehouse, FRIEND_DEGREES).withColumn(
        "degree_centrality", col("degree") / (max_degree or 1)
    )
