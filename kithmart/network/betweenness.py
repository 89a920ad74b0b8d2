"""Approximate betweenness centrality by pivot sampling, with the sample size derived from an error bound."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kithmart.functions.measures import ratio
from kithmart.network.friendships import FriendGraph
from kithmart.network.pivot_rows import CELLS_PER_TASK
from kithmart.network.searches import EdgeBlocks
from kithmart.network.structure import compute_connected_components
from kithmart.operators.combine import join_dimension, union_all
from kithmart.operators.lineage import materialize
from kithmart.operators.ranking import top_n_per_key

MAX_ERROR = 0.1
CONFIDENCE = 0.95
# Target block size in cells (edges * pivots), which a task holds in compressed form.
CELLS_PER_BLOCK = 100_000_000
# Minimum number of blocks to partition the edges into, regardless of graph size.
MIN_BLOCKS = 16


def required_pivot_count(error: float, confidence: float) -> int:
    """Return the sample size from Hoeffding's inequality. One pivot's estimate of a user's share is between 0 and about 2."""
    return math.ceil(2 * math.log(2 / (1 - confidence)) / error**2)


def estimate_betweenness(
    graph: FriendGraph,
    error: float = MAX_ERROR,
    confidence: float = CONFIDENCE,
    task_links: int | None = None,
) -> DataFrame:
    """Estimate each user's betweenness centrality, both as a number of pairs and as a share of all pairs.

    With the given confidence, a user's estimate is off by at most ``error`` times the number of pairs in their
    connected component; typical errors are far smaller. Pivots are sampled by hash per component, and the result is
    exact for components with no more users than the sample size. Linear scaling weights a path by how far along it a
    user is, which avoids overestimating a pivot's neighbors (Geisberger, Sanders and Schultes, 2008).

    A task holds about ``task_links`` edges, by default a small fraction of the graph. A component that fits is
    searched within one task. All others use a distributed breadth-first search over edge blocks, which are larger by
    default because their search state is compressed. Both strategies give the same result.
    """
    users = materialize(
        graph.nodes.join(compute_connected_components(graph), "user_id")
    )
    pivot_count = required_pivot_count(error, confidence)
    block_links = task_links or max(
        1, min(CELLS_PER_BLOCK // pivot_count, graph.links.count() // MIN_BLOCKS)
    )
    task_links = task_links or max(1, min(CELLS_PER_TASK // pivot_count, block_links))
    fits_in_task = users.groupBy("component_id").agg(
        expr(f"sum(degree) <= {task_links} AS fits")
    )
    eligible_users = materialize(
        join_dimension(users.filter("component_size > 2"), fits_in_task, "component_id")
    )
    pivots = materialize(
        top_n_per_key(eligible_users, ["component_id"], ["node"], pivot_count)
    )

    small_component_edges = join_dimension(
        graph.links,
        eligible_users.filter("fits").selectExpr("node AS src", "component_id"),
        "src",
    )
    dependency_dfs = [
        _compute_dependencies_per_component(
            pivots.filter("fits").select("component_id", "node"), small_component_edges
        )
    ]
    if num_searches := pivots.filter("NOT fits").agg(F.max("place")).first()[0]:
        blocks = EdgeBlocks.of(
            eligible_users.filter("NOT fits"), graph.links, block_links
        )
        dependency_dfs.append(
            blocks.dependencies(
                pivots.filter("NOT fits").selectExpr("node", "place - 1 AS number"),
                num_searches,
            )
        )

    dependency_sums = (
        union_all(dependency_dfs)
        .groupBy("node")
        .agg(F.sum("dependency").alias("dependency"))
    )
    estimate = expr(
        f"zeroifnull(dependency) * component_size / least(component_size, {pivot_count})"
    )
    scored = users.join(dependency_sums, "node", "left").withColumn(
        "betweenness", estimate
    )
    share = ratio("betweenness", f"{(graph.size - 1) * (graph.size - 2) // 2}D").alias(
        "betweenness_share"
    )
    return scored.select("user_id", "degree", "betweenness", share)


def _compute_dependencies_per_component(
    pivots: DataFrame, edges: DataFrame
) -> DataFrame:
    """Compute the same result as ``EdgeBlocks.dependencies``, processing each component within one task."""

    def compute_dependencies(
        component_pivots: pa.Table, component_edges: pa.Table
    ) -> pa.Table:
        nodes, endpoints = np.unique(
            [component_edges["src"].to_numpy(), component_edges["dst"].to_numpy()],
            return_inverse=True,
        )
        (src, dst), node_count = endpoints.reshape(2, -1), len(nodes)
        dependencies = np.zeros(node_count)
        for source in np.searchsorted(nodes, component_pivots["node"].to_numpy()):
            path_counts, distances, levels, remaining_edges = (
                np.zeros(node_count),
                np.zeros(node_count),
                [],
                (src, dst),
            )
            path_counts[source] = 1
            while (is_unvisited := path_counts[remaining_edges[1]] == 0).any():
                remaining_edges = [
                    endpoint[is_unvisited] for endpoint in remaining_edges
                ]
                is_frontier = path_counts[remaining_edges[0]] > 0
                parents, children = (
                    endpoint[is_frontier] for endpoint in remaining_edges
                )
                levels.append((parents, children))
                path_counts += np.bincount(children, path_counts[parents], node_count)
                distances[children] = len(levels)
            coefficients = 1 / np.maximum(path_counts * distances, 1)
            for parents, children in reversed(levels):
                coefficients += np.bincount(parents, coefficients[children], node_count)
            dependencies += np.maximum(
                path_counts * distances * coefficients - 1, 0
            ).round(12)
        return pa.table({"node": nodes, "dependency": dependencies})

    components = pivots.groupBy("component_id").cogroup(edges.groupBy("component_id"))
    return components.applyInArrow(
        compute_dependencies, "node bigint, dependency double"
    )
