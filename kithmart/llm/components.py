"""Connected components of an undirected graph with integer node ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kithmart.llm.arrays import columns
from kithmart.llm.runtime import Batches, map_batches, stage_to_scratch, temporary_stage
from kithmart.operators.combine import join_dimension

EDGES_PER_TASK = 250_000


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node 0 to ``n_nodes`` - 1 of an in-memory graph."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def connected_components(
    edges: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Return every ``node`` of the edges (``one``, ``other``) with ``component_id``, the smallest id in its component.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): nodes that pick the same neighbour by hash are
    merged, which shrinks the graph by a constant factor per round regardless of its diameter. Once at most
    ``task_links`` edges remain, a single task labels them.
    """
    labels = stage_to_scratch(_label_components(edges, task_links, 0))
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component_id"))
    return join_dimension(labels, component_ids, "label").select("node", "component_id")


def _label_components(edges: DataFrame, task_links: int, depth: int) -> DataFrame:
    """Label all nodes of each component with the same arbitrary representative node."""
    with temporary_stage(edges) as edges:
        if edges.count() <= task_links:
            return stage_to_scratch(
                map_batches(
                    edges.repartition(1),
                    _label_components_locally,
                    "node bigint, label bigint",
                )
            )
        endpoints = edges.selectExpr(
            "explode(array(one, other)) AS node", "array(one, other) AS pair"
        )
        representative = expr(f"min_by(near, xxhash64(near, {depth})) AS piece")
        supernodes = stage_to_scratch(
            endpoints.selectExpr("node", "explode(pair) AS near")
            .groupBy("node")
            .agg(representative)
        )
        contracted = join_dimension(
            join_dimension(edges, supernodes.toDF("one", "left"), "one"),
            supernodes.toDF("other", "right"),
            "other",
        )
        contracted = contracted.filter("left <> right").selectExpr(
            "least(left, right) AS one", "greatest(left, right) AS other"
        )
        supernode_labels = _label_components(
            contracted.distinct(), task_links, depth + 1
        ).toDF("piece", "label")
    return join_dimension(supernodes, supernode_labels, "piece", "left").selectExpr(
        "node", "coalesce(label, piece) AS label"
    )


def _label_components_locally(batches: Batches) -> Batches:
    if edge_arrays := [np.stack(columns(batch, "one", "other")) for batch in batches]:
        nodes, endpoints = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "label": nodes[
                    local_connected_components(len(nodes), *endpoints.reshape(2, -1))
                ],
            }
        )
