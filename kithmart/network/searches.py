"""Shortest-path counting from hundreds of pivots at once, on graphs too large for one task (Brandes, 2001).

Edges are materialized once, bucketed by the block of their ``src``, and never shuffled again. A hub's edges are split
across several blocks. All breadth-first searches advance in lockstep, so the number of jobs depends on the longest path
rather than the number of pivots. Each hop of the forward pass shuffles only the frontier nodes, in one message per pair
of blocks. The backward pass follows only edges that lie on a shortest path.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from kithmart.network.pivot_rows import (
    PATHS,
    MESSAGE_SCHEMA,
    TOTALS,
    EdgeBlock,
    Messages,
    messages_to_table,
    decode_dependencies,
)
from kithmart.operators.combine import join_dimension, union_all
from kithmart.operators.lineage import materialize, materialize_bucketed
from kithmart.session import get_shuffle_partitions

# A single node's edges fill at most about 1 / SPLITS_PER_BLOCK of a block.
SPLITS_PER_BLOCK = 4
# Approximate cap on nodes per block, regardless of edge count, because a task holds two sums per node and pivot.
NODES_PER_BLOCK = 16_384
HOPS_PER_JOB = 16


@dataclass(frozen=True)
class EdgeBlocks:
    """Graph edges partitioned into blocks.

    ``links`` has ``block``, ``src``, ``dst`` and the number of blocks each endpoint is split across (``src_shares``
    and ``dst_shares``).
    """

    links: DataFrame
    blocks: int

    @classmethod
    def of(cls, nodes: DataFrame, edges: DataFrame, edges_per_block: int) -> EdgeBlocks:
        """Materialize the edges of ``nodes`` in blocks of about ``edges_per_block``.

        ``nodes`` must contain whole connected components and have a ``degree`` column.
        """
        num_nodes, total_degree = nodes.selectExpr(
            "count(*)", "zeroifnull(sum(degree))"
        ).first()
        num_blocks = (
            max(total_degree // edges_per_block, num_nodes // NODES_PER_BLOCK) + 1
        )
        nodes = nodes.selectExpr(
            "node",
            f"least(degree * {SPLITS_PER_BLOCK} DIV {edges_per_block} + 1, {num_blocks}) shares",
        )
        for endpoint in ("src", "dst"):
            edges = join_dimension(
                edges, nodes.toDF(endpoint, f"{endpoint}_shares"), endpoint
            )
        # Self-loops register a hub even in blocks that get none of its edges. They never lie on a shortest path.
        self_loops = nodes.filter("shares > 1").selectExpr(
            *(
                "node AS src",
                "node AS dst",
                "shares AS src_shares",
                "shares AS dst_shares",
            ),
            "explode(sequence(0, shares - 1)) AS share",
        )
        edges = edges.selectExpr("*", "pmod(dst, src_shares) AS share").unionByName(
            self_loops
        )
        edges = edges.selectExpr(
            "*", f"(pmod(src, {num_blocks}) + share) % {num_blocks} AS block"
        ).drop("share")
        return cls(
            materialize_bucketed(
                edges,
                "block",
                min(num_blocks, get_shuffle_partitions(edges.sparkSession)),
            ),
            num_blocks,
        )

    def dependencies(self, pivots: DataFrame, width: int) -> DataFrame:
        """Sum the shortest paths from the pivots through each ``node``, weighted by how far along the path it lies.

        Each pivot is a ``node`` with a ``number`` below ``width``. Pivots may share a number only if they are in
        different connected components.
        """
        levels = self._levels(
            pivots.selectExpr(f"pmod(node, {self.blocks}) AS block", "node", "number"),
            width,
        )
        backward_messages = levels[0].filter("false")
        for hops in range(len(levels) - 1, 0, -1):
            backward_messages = self._apply(
                partial(EdgeBlock.pulled_back, hops=hops),
                backward_messages.union(levels[hops]),
                width,
            )
            if hops % HOPS_PER_JOB == 1:
                backward_messages = materialize(backward_messages)
        return backward_messages.filter(f"kind = {TOTALS}").mapInArrow(
            decode_dependencies, "node bigint, dependency double"
        )

    def _levels(self, pivots: DataFrame, width: int) -> list[DataFrame]:
        """Run the forward pass and return the shortest paths at each BFS level, with their last edges.

        No edge leads back more than one level, so only the last two levels are checked for visited nodes.
        """
        levels = [materialize(self._apply(EdgeBlock.start, pivots, width))]
        while True:
            candidates = self._apply(
                EdgeBlock.pass_on, levels[-1].filter(f"kind = {PATHS}"), width
            )
            visited = union_all(levels[-2:]).filter(f"kind = {PATHS}").drop("amounts")
            frontier = self._apply(
                EdgeBlock.newly_reached, union_all([candidates, visited]), width
            )
            observation = Observation()
            level = materialize(
                frontier.observe(observation, expr("count(*) AS parcels"))
            )
            if not observation.get["parcels"]:
                return levels
            levels.append(level)

    def _apply(
        self, step: Callable[[EdgeBlock], Messages], messages: DataFrame, width: int
    ) -> DataFrame:
        """Cogroup messages with edges by block and run ``step`` on each block that receives messages."""
        num_blocks = self.blocks

        def process_block(block_messages: pa.Table, block_edges: pa.Table) -> pa.Table:
            return messages_to_table(
                step(EdgeBlock(block_messages, block_edges, num_blocks, width))
                if len(block_messages)
                else ()
            )

        # Re-alias the columns to avoid ambiguity with the same edges in the messages' lineage.
        edges = self.links.toDF(*self.links.columns)
        return (
            messages.groupBy("block")
            .cogroup(edges.groupBy("block"))
            .applyInArrow(process_block, MESSAGE_SCHEMA)
        )
