"""User influence, measured by PageRank on the response graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kithmart.analytics.facts import get_post_authors, get_post_responses
from kithmart.entities import Layer
from kithmart.functions.measures import totals
from kithmart.network.friendships import node_of, assign_node_ids, send
from kithmart.operators.combine import join_dimension, union_all
from kithmart.operators.lineage import materialize, make_rolling_materializer

ITERATIONS_PER_JOB = 10


def build_response_edges(layer: Layer) -> DataFrame:
    """Count each ``user_id``'s responses to posts by another ``author_id``, as the edge ``weight``."""
    responses = join_dimension(
        get_post_responses(layer), get_post_authors(layer), "post_id"
    ).filter("user_id <> author_id")
    return responses.groupBy("user_id", "author_id").agg(expr("count(*) AS weight"))


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each user's PageRank ``score`` after the given iterations and their total incoming weight, ``received``.

    Dangling nodes (users without outgoing edges) distribute their score uniformly over all users. Their total is held
    by a virtual pool node, which receives a copy of whatever they receive and redistributes it evenly. An iteration
    then needs only one join and one aggregation, with no separate pass to sum the dangling scores.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, user_id, weight, 0L, author_id, 0L, weight) AS (user_id, sent, received)"
    )
    pool_df = edges.sparkSession.sql("SELECT CAST(NULL AS string) AS user_id")
    nodes, node_count, seed = assign_node_ids(
        union_all(
            [endpoints.groupBy("user_id").agg(*totals("sent", "received")), pool_df]
        )
    )
    users = nodes.filter("user_id IS NOT NULL")
    pool_node = node_of("NULL", seed)
    user_count = max(1, node_count - 1)

    # The uniform distribution gives each user 1 / user_count, and the pool that amount per dangling node.
    dangling_count = users.filter("sent = 0").count()
    uniform_scores = nodes.selectExpr(
        "node", f"nvl2(user_id, 1, {dangling_count}) / {user_count} AS score"
    )
    authors = users.selectExpr(
        "user_id AS author_id", "node AS author", "sent = 0 AS pooled"
    )
    node_edges = join_dimension(
        join_dimension(edges, users.select("user_id", "sent", "node"), "user_id"),
        authors,
        "author_id",
    )
    transitions = [
        node_edges.selectExpr(
            "node AS src",
            f"explode(IF(pooled, array(author, {pool_node}), array(author))) AS dst",
            "weight / sent AS share",
        ),
        uniform_scores.selectExpr(
            f"{pool_node} AS src", "node AS dst", "score AS share", "score AS restart"
        ),
    ]
    transitions = materialize(union_all(transitions).hint("rebalance", "dst"))

    scores = uniform_scores
    materialize_scores = make_rolling_materializer()
    for iteration in range(1, iterations + 1):
        score = expr(
            f"(1 - {damping}D) * sum(restart) + {damping}D * sum(score * share) AS score"
        )
        scores = send(scores, transitions).groupBy("node").agg(score)
        if iteration % ITERATIONS_PER_JOB == 0:
            scores = materialize_scores(scores)
    return users.join(scores, "node").select("user_id", "score", "received")
