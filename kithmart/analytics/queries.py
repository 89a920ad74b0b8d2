"""Product analytics queries over the source tables in ``data_dir``.

Queries read all ingested rows and do not enforce referential integrity. Where duplicates would distort a count, events
are deduplicated to the first complete row per event key.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kithmart.analytics import communities, posts, sketches, users
from kithmart.analytics.facts import get_user_actions
from kithmart.detail.rules import filter_valid_rows
from kithmart.entities import (
    ACTIVITY,
    COMMENT,
    FRIEND,
    GROUP_MEMBER,
    LIKE,
    MEDIA,
    PINNED_POST,
    POST,
    REACTION,
    USER,
)
from kithmart.functions.times import DateLike, DayRange
from kithmart.operators.ranking import first_per_key
from kithmart.periods import REPORTING_DAYS, TRANSPORT_DAYS
from kithmart.sources.tables import SourceTables
from kithmart.warehouse.catalog import Warehouse


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments, likes, reactions, distinct responders, media and pins per post."""
    return posts.compute_post_engagement(
        SourceTables(spark, data_dir).kept_layer(*ACTIVITY, LIKE, MEDIA, PINNED_POST)
    )


def top_posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten posts by number of comments and reactions."""
    return posts.rank_daily_top_posts(
        SourceTables(spark, data_dir).kept_layer(*ACTIVITY)
    )


def reaction_mix_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid reactions, distinct users and distinct targets by week, target type and value, with all subtotals."""
    valid_reactions = filter_valid_rows(
        REACTION, SourceTables(spark, data_dir).landed(REACTION)
    )
    return posts.build_reaction_cube(
        first_per_key(valid_reactions, REACTION.key, ["raw_id"])
    )


def time_to_first_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's posts that received a non-author comment, with first-comment latency percentiles."""
    return posts.compute_first_comment_latency(
        SourceTables(spark, data_dir).kept_layer(POST, COMMENT)
    )


def media_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute comments and reactions per post by attached media type."""
    return posts.compute_engagement_by_media(
        SourceTables(spark, data_dir).kept_layer(*ACTIVITY, MEDIA)
    )


def friend_interaction_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of post responses that came from the author's friends."""
    return posts.count_responses_by_relationship(
        SourceTables(spark, data_dir).kept_layer(*ACTIVITY, FRIEND)
    )


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity, friends, communities and responses received."""
    return users.summarize_users(
        SourceTables(spark, data_dir).kept_layer(USER, *ACTIVITY, FRIEND, GROUP_MEMBER)
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that is active in each week since sign-up."""
    return users.compute_cohort_retention(
        SourceTables(spark, data_dir).kept(USER), _read_user_actions(spark, data_dir)
    )


def weekly_growth_accounting(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_DAYS
) -> DataFrame:
    """Count new, retained, returning and churned users for each full week in the date range."""
    return users.compute_growth_accounting(
        _read_user_actions(spark, data_dir),
        DayRange(days.first, days.last - timedelta(6)),
    )


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's number of active days and longest streak of consecutive active days."""
    return users.compute_activity_streaks(_read_user_actions(spark, data_dir))


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users who add a friend, then post, then receive a comment within two weeks of sign-up."""
    return users.compute_activation_funnel(
        SourceTables(spark, data_dir).kept_layer(USER, FRIEND, POST, COMMENT)
    )


def burst_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with 15 or more likes and reactions within a minute, which inflate engagement metrics."""
    return users.detect_activity_bursts(
        SourceTables(spark, data_dir).kept_layer(LIKE, REACTION)
    )


def home_feed(
    spark: SparkSession, data_dir: str, as_of: DateLike = TRANSPORT_DAYS.first
) -> DataFrame:
    """Return the ten most recent posts by each user's friends."""
    tables = SourceTables(spark, data_dir)
    return users.build_home_feeds(tables.kept(POST), tables.landed(FRIEND), as_of)


def stats_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily membership and activity per community, counting members' activity from the time they joined."""
    return communities.compute_daily_community_activity(
        SourceTables(spark, data_dir).kept_layer(*ACTIVITY, GROUP_MEMBER)
    )


def pinned_post_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the pinning community's members who responded to each pinned post."""
    raw_layer = SourceTables(spark, data_dir).landed_layer(
        PINNED_POST, GROUP_MEMBER, COMMENT, REACTION
    )
    return communities.compute_pin_reach(raw_layer)


def community_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find related communities by membership overlap."""
    return communities.compute_community_overlap(
        communities.distinct_memberships(
            SourceTables(spark, data_dir).landed(GROUP_MEMBER)
        )
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, days: DayRange = REPORTING_DAYS
) -> DataFrame:
    """Store daily HyperLogLog sketches of users, then estimate daily, weekly and monthly active users from them."""
    warehouse = Warehouse.temporary(spark)
    sketches.upsert_daily_sketches(warehouse, _read_user_actions(spark, data_dir))
    return sketches.estimate_active_users(warehouse, days)


def approx_author_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who responded to each author's posts."""
    tables = SourceTables(spark, data_dir)
    return sketches.estimate_author_audiences(
        tables.kept(POST), tables.landed_layer(COMMENT, LIKE, REACTION)
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event arrival lag, which determines the lookback window for rebuilding marts."""
    return sketches.estimate_arrival_lags(
        SourceTables(spark, data_dir).landed_layer(*ACTIVITY, LIKE, FRIEND)
    )


def approx_hot_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the viral posts and comments that receive at least 0.2% of all reactions."""
    return sketches.find_heavy_hitters(SourceTables(spark, data_dir).landed(REACTION))


def _read_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_user_actions(SourceTables(spark, data_dir).landed_layer(*ACTIVITY))
