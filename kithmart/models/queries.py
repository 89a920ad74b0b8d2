"""Queries that train and apply the models on the tables in ``data_dir``. Forecasts include the actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithmart.analytics.communities import distinct_memberships
from kithmart.analytics.facts import get_user_actions
from kithmart.entities import ACTIVITY, COMMENT, FRIEND, GROUP_MEMBER, POST, REACTION
from kithmart.functions.times import DateLike, DayRange
from kithmart.models.activity import (
    compute_churn_scores,
    forecast_engagement,
    compute_user_segments,
)
from kithmart.models.embeddings import embed_users
from kithmart.models.recommend import recommend_friends, recommend_memberships
from kithmart.network.friendships import get_friend_pairs
from kithmart.periods import FORECAST_DAYS, LAST_MONTH
from kithmart.sources.tables import SourceTables


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: DateLike = LAST_MONTH
) -> DataFrame:
    """Predict the probability that each monthly active user is inactive for the 30 days starting at ``cutoff``."""
    return compute_churn_scores(
        get_user_actions(SourceTables(spark, data_dir).landed_layer(*ACTIVITY)), cutoff
    )


def predict_friend_links(
    spark: SparkSession, data_dir: str, cutoff: DateLike = LAST_MONTH
) -> DataFrame:
    """Predict each user's five most likely new friends after ``cutoff``."""
    return recommend_friends(SourceTables(spark, data_dir).landed(FRIEND), cutoff)


def recommend_communities(
    spark: SparkSession, data_dir: str, cutoff: DateLike = LAST_MONTH
) -> DataFrame:
    """Recommend the five communities that each member is most likely to join after ``cutoff``."""
    return recommend_memberships(
        SourceTables(spark, data_dir).landed(GROUP_MEMBER), cutoff
    )


def predict_post_engagement(
    spark: SparkSession, data_dir: str, days: DayRange = FORECAST_DAYS
) -> DataFrame:
    """Forecast how many users respond to each post in ``days`` within its first 24 hours."""
    tables = SourceTables(spark, data_dir)
    return forecast_engagement(
        tables.kept(POST), tables.landed_layer(COMMENT, REACTION), days
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their post, comment and reaction counts."""
    return compute_user_segments(SourceTables(spark, data_dir).kept_layer(*ACTIVITY))


def user_graph_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user embeddings from friendships and memberships, for similarity search and as model features."""
    tables = SourceTables(spark, data_dir)
    return embed_users(
        get_friend_pairs(tables.landed(FRIEND)),
        distinct_memberships(tables.landed(GROUP_MEMBER)),
    )
