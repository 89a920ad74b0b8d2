"""Friendship network queries over the tables in ``data_dir``.

Unless stated otherwise, friendships are the distinct unordered pairs of different user ids, regardless of timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kithmart.entities import ACTIVITY, FRIEND
from kithmart.network import similarity, structure
from kithmart.network.betweenness import estimate_betweenness
from kithmart.network.circles import detect_communities
from kithmart.network.friendships import (
    FriendGraph,
    get_friend_pairs,
    build_friendship_history,
)
from kithmart.network.influence import pagerank, build_response_edges
from kithmart.sources.tables import SourceTables


def undirected_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per friendship with its start time, initiator and reciprocation time.

    Uses the earliest complete row in each direction.
    """
    return build_friendship_history(SourceTables(spark, data_dir).kept(FRIEND))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of users with each degree and the mean degree of their friends."""
    return structure.compute_degree_distribution(_load_friend_pairs(spark, data_dir))


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's triangle count and local clustering coefficient."""
    return structure.triangles(_load_network(spark, data_dir))


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's connected component."""
    return structure.compute_connected_components(_load_network(spark, data_dir))


def friend_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's core number in the k-core decomposition."""
    return structure.compute_core_numbers(_load_network(spark, data_dir))


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's betweenness centrality, which identifies users who bridge the network."""
    return estimate_betweenness(_load_network(spark, data_dir))


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a friend circle using community detection."""
    return detect_communities(_load_network(spark, data_dir))


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five non-friends by mutual friend count."""
    return similarity.rank_by_mutual_friends(_load_friend_pairs(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users with similar friend sets, as candidate duplicate or fake accounts."""
    return similarity.find_similar_users(_load_friend_pairs(spark, data_dir))


def influence_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's PageRank, with comments and reactions as edges from responder to author."""
    return pagerank(
        build_response_edges(SourceTables(spark, data_dir).kept_layer(*ACTIVITY))
    )


def _load_friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_friend_pairs(SourceTables(spark, data_dir).landed(FRIEND))


def _load_network(spark: SparkSession, data_dir: str) -> FriendGraph:
    return FriendGraph.of(_load_friend_pairs(spark, data_dir))
