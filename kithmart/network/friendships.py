"""Undirected friendships, and the graph with numeric node ids that iterative algorithms run on."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, least

from kithmart.functions.times import first_snapshot_date
from kithmart.operators.combine import join_dimension
from kithmart.operators.lineage import materialize


def order_endpoints(one: str, other: str) -> tuple[Column, Column]:
    return least(one, other).alias("user_a"), greatest(one, other).alias("user_b")


def get_friend_pairs(friends: DataFrame) -> DataFrame:
    """Return deduplicated undirected pairs with ``user_a < user_b``, excluding self-loops and null ids."""
    return (
        friends.filter("user_id <> friend_id")
        .select(*order_endpoints("user_id", "friend_id"))
        .distinct()
    )


def symmetrize_pairs(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each pair into two rows of ``user_id`` and ``friend_id``, one per direction."""
    return pairs.selectExpr(
        "stack(2, user_a, user_b, user_b, user_a) AS (user_id, friend_id)", *extra_cols
    )


def compute_degrees(pairs: DataFrame) -> DataFrame:
    return symmetrize_pairs(pairs).groupBy("user_id").agg(expr("count(*) AS degree"))


def build_friendship_history(friends: DataFrame) -> DataFrame:
    """Return each friendship's start time, initiator and reciprocation time. Expects one row per ordered pair."""
    pairs = friends.filter("user_id <> friend_id").groupBy(
        *order_endpoints("user_id", "friend_id")
    )
    pairs = pairs.agg(
        expr("min(created_at) AS since"),
        expr("min(created_at) FILTER (WHERE user_id < friend_id) AS from_a"),
        expr("IF(count(*) > 1, max(created_at), NULL) AS returned_at"),
    )
    initiator = expr("IF(from_a = since, user_a, user_b) AS initiator")
    first_day = first_snapshot_date("since").alias("first_day")
    return pairs.select(
        "user_a", "user_b", "since", initiator, "returned_at", first_day
    )


def assign_node_ids(users: DataFrame) -> tuple[DataFrame, int, int]:
    """Assign each ``user_id`` a 64-bit ``node`` id. Return the materialized rows, their count, and the ``node_of`` seed.

    A node id is a hash of the user id, so edges can be mapped without a join. On a collision, the next seed is tried.
    """
    for seed in count():
        nodes = materialize(
            users.selectExpr("*", f"{node_of('user_id', seed)} AS node")
        )
        row_count, distinct_count = nodes.agg(
            expr("count(*)"), expr("count(DISTINCT node)")
        ).first()
        if row_count == distinct_count:
            return nodes, row_count, seed


def node_of(user_id: str, seed: int) -> str:
    return f"xxhash64({seed}, {user_id})"


@dataclass(frozen=True)
class FriendGraph:
    """A graph of ``nodes`` (``user_id``, ``node``, ``degree``) and ``links`` (``src``, ``dst``) in both directions."""

    nodes: DataFrame
    links: DataFrame
    size: int

    @classmethod
    def of(cls, pairs: DataFrame) -> FriendGraph:
        pairs = materialize(pairs)
        nodes, node_count, seed = assign_node_ids(compute_degrees(pairs))
        edges = (
            symmetrize_pairs(pairs)
            .selectExpr(node_of("user_id", seed), node_of("friend_id", seed))
            .toDF("src", "dst")
        )
        return cls(nodes, materialize(edges.hint("rebalance", "dst")), node_count)

    @cached_property
    def steps(self) -> DataFrame:
        """The edges with ``step`` 1, plus a self-loop with ``step`` 0 for every node.

        The self-loop delivers a node's own state along with its neighbors'. Each iteration then reads the previous
        one only once, so several iterations can run in one job.
        """
        self_loops = self.nodes.selectExpr("node AS src", "node AS dst", "0 AS step")
        return self.links.selectExpr("*", "1 AS step").unionByName(self_loops)


def send(state: DataFrame, edges: DataFrame, *extra_join_keys: str) -> DataFrame:
    """Propagate each node's state along its outgoing edges. In the result, ``node`` is the receiver."""
    return join_dimension(
        edges.withColumnRenamed("dst", "node"),
        state.withColumnRenamed("node", "src"),
        ["src", *extra_join_keys],
    )
