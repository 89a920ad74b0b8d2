"""Community detection: find informal circles of friends using only the friendship graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kithmart.network.friendships import FriendGraph, send
from kithmart.operators.combine import join_dimension
from kithmart.operators.lineage import materialize_bucketed, make_rolling_materializer
from kithmart.session import estimate_num_tasks

# Each circle gets a fixed bonus of up to this many edges, so that neighbors break ties consistently.
EDGE_BONUS = 0.6
# Fraction of users that skip each sweep. If all moved at once, some pairs would swap circles forever.
SKIP_FRACTION = 0.1
MIN_GAIN = 1e-4
MAX_STALLED_SWEEPS = 2
# To limit skew, a user's incoming and outgoing messages are salted into one shard per this many friends.
SHARE_LINKS = 50_000


def detect_communities(graph: FriendGraph, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return each user's circle, identified by its smallest user id, and their number of friends in it.

    Each user starts in a singleton circle and, in each sweep, moves to the neighboring circle with the highest
    modularity gain, as in the first phase of the Louvain method. Circles only propagate along edges, and all random
    choices use hashes of the ids, so the result is deterministic. Iteration stops once modularity has improved by at
    most ``min_gain`` for two consecutive sweeps, and the assignment with the highest modularity is returned.
    """
    is_current_circle = "own > 0"
    edge_count = max(1, graph.links.count())
    num_shards_sql = f"(degree DIV {SHARE_LINKS} + 1)"
    edges = _write_bucketed_edges(graph, num_shards_sql, edge_count)
    gain_sql = f"ties - degree * ((volume - IF({is_current_circle}, degree, 0)) / {edge_count})"

    assignments = graph.nodes.selectExpr("node", "node AS circle", "degree")
    state = assignments.selectExpr("*", "degree AS volume")
    best_assignments = assignments
    best_modularity = -1.0
    stalled_sweeps = 0
    materialize_sweep = make_rolling_materializer(keep=MAX_STALLED_SWEEPS + 2)
    for sweep in count():
        # In the first sweep the self-loop counts as an edge to the user's own circle, so its founder stays in it.
        circle_edge_count = expr("sum(step) AS ties" if sweep else "count(*) AS ties")
        outgoing = state.selectExpr(
            "node",
            "circle",
            "volume",
            f"explode(sequence(0, {num_shards_sql} - 1)) AS share",
        )
        received = send(outgoing, edges, "share").withColumn(
            "share", expr(f"pmod(circle, {num_shards_sql})")
        )
        candidates = received.repartition("node", "share").groupBy(
            "node", "share", "degree", "circle", "volume"
        )
        candidates = candidates.agg(
            circle_edge_count, expr("count_if(step = 0) AS own")
        )
        skips_sweep = f"{is_current_circle} AND {_uniform_random_sql(f'node, {sweep}')} < {SKIP_FRACTION if sweep else 0}"
        sort_key = f"struct({skips_sweep}, {gain_sql} + {EDGE_BONUS} * {_uniform_random_sql('circle')}, circle)"
        updated = materialize_sweep(
            candidates.groupBy("node", "degree").agg(
                expr(f"max({sort_key}).circle AS circle"),
                expr(
                    f"max(ties - {int(not sweep)} - degree * (volume / {edge_count})) FILTER (WHERE {is_current_circle}) AS surplus"
                ),
            )
        )
        # This is the modularity of the assignment before the sweep. Decimals make the sum independent of row order.
        modularity = (
            float(
                updated.selectExpr(
                    "zeroifnull(sum(CAST(surplus AS decimal(18, 6))))"
                ).first()[0]
            )
            / edge_count
        )
        stalled_sweeps = (
            stalled_sweeps + 1 if modularity <= best_modularity + min_gain else 0
        )
        if modularity > best_modularity:
            best_assignments = assignments
            best_modularity = modularity
        if stalled_sweeps == MAX_STALLED_SWEEPS:
            break
        assignments = updated.select("node", "circle", "degree")
        volumes = assignments.groupBy("circle").agg(F.sum("degree").alias("volume"))
        state = join_dimension(assignments, volumes, "circle")

    assignments = best_assignments.drop("degree")
    users = graph.nodes.join(assignments, "node")
    circle_ids = users.groupBy("circle").agg(F.min("user_id").alias("circle_id"))
    neighbor_counts = send(assignments, graph.links).groupBy("node", "circle").count()
    labeled_users = join_dimension(
        users.join(neighbor_counts, ["node", "circle"], "left"), circle_ids, "circle"
    )
    return labeled_users.selectExpr(
        "user_id", "degree", "circle_id", "coalesce(count, 0) AS friends_inside"
    )


def _write_bucketed_edges(
    graph: FriendGraph, num_shards_sql: str, edge_count: int
) -> DataFrame:
    """Write ``graph.steps`` with the ``degree`` of ``dst``, bucketed by ``src`` and ``share`` to avoid a shuffle per sweep."""
    edges = join_dimension(
        graph.steps,
        graph.nodes.selectExpr("node AS src", f"{num_shards_sql} AS shares"),
        "src",
    )
    edges = join_dimension(
        edges, graph.nodes.selectExpr("node AS dst", "degree"), "dst"
    )
    edges = edges.selectExpr(
        "src", "pmod(dst, shares) AS share", "dst", "step", "degree"
    )
    return materialize_bucketed(
        edges, ["src", "share"], estimate_num_tasks(edges.sparkSession, edge_count)
    )


def _uniform_random_sql(seed: str) -> str:
    """Return SQL for a deterministic pseudo-random number between 0 and 1."""
    return f"(xxhash64({seed}) / pow(2, 64) + 0.5D)"
