"""Pairwise set intersection counts and tiled many-to-many joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr

from kithmart.operators.combine import join_dimension, union_all
from kithmart.operators.lineage import materialize
from kithmart.session import get_shuffle_partitions, estimate_num_tasks

TILE_SIZE = 256
# Approximate maximum number of pairs per task, regardless of the total.
TASK_PAIRS = 1_000_000


def count_set_overlaps(
    memberships: DataFrame,
    set_id_col: str,
    element_col: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each pair of overlapping sets (``set_a`` < ``set_b``) with its intersection size in ``shared``.

    ``memberships`` must be deduplicated. Only overlapping sets are paired, so every generated pair appears in the
    result. The sets containing an element are split into tiles of about ``tile_size``, and tile pairs are distributed
    across all tasks. An element that belongs to many sets is therefore never collected or exploded in a single task.
    """
    element_counts = memberships.groupBy(element_col).count().filter("count > 1")
    tiles = materialize(
        join_dimension(
            memberships,
            element_counts.selectExpr(
                element_col, f"ceil(count / {tile_size}) AS tiles"
            ),
            element_col,
        )
        .groupBy(
            element_col, "tiles", expr(f"pmod(xxhash64({set_id_col}), tiles) AS tile")
        )
        .agg(collect_list(set_id_col).alias("sets"))
    )
    lower_tiles = tiles.filter("tile < tiles - 1")
    lower_tiles = lower_tiles.selectExpr(
        element_col,
        "tile AS low",
        "explode(sequence(tile + 1, tiles - 1)) AS high",
        "sets",
    )
    upper_tiles = tiles.filter("tile > 0")
    upper_tiles = upper_tiles.selectExpr(
        element_col,
        "explode(sequence(0, tile - 1)) AS low",
        "tile AS high",
        "sets AS other_sets",
    )
    tile_pairs = [
        tiles.selectExpr("sets", "sets AS other_sets", "true AS same_tile"),
        lower_tiles.join(upper_tiles, [element_col, "low", "high"]).selectExpr(
            "sets", "other_sets", "false AS same_tile"
        ),
    ]
    estimated_pairs = tiles.selectExpr(
        "zeroifnull(sum(tiles * size(sets) * size(sets))) DIV 2"
    ).first()[0]
    return (
        union_all(tile_pairs)
        .repartition(
            estimate_num_tasks(memberships.sparkSession, estimated_pairs, TASK_PAIRS)
        )
        .selectExpr("same_tile", "other_sets", "explode(sets) AS one")
        .selectExpr("same_tile", "one", "explode(other_sets) AS other")
        .filter("NOT same_tile OR one < other")
        .groupBy(
            expr("least(one, other) AS set_a"), expr("greatest(one, other) AS set_b")
        )
        .agg(expr("count(*) AS shared"))
    )


def tiled_join(
    left: DataFrame, right: DataFrame, join_key: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Inner join two DataFrames, salting keys with many rows on both sides into tiles that are joined in parallel.

    Adaptive query execution misses this skew because it measures a key's input, which is small relative to its output.
    """
    tagged_keys = union_all(
        [
            left.selectExpr(join_key, "true AS is_left"),
            right.selectExpr(join_key, "false AS is_left"),
        ]
    )
    tile_counts = tagged_keys.groupBy(join_key).agg(
        expr(f"ceil(count_if(is_left) / {tile_size}) AS _rows"),
        expr(f"ceil(count_if(NOT is_left) / {tile_size}) AS _columns"),
    )
    tile_counts = materialize(tile_counts.filter("_rows > 0 AND _columns > 0"))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt_expr = (
            f"pmod(xxhash64({', '.join(df.columns)}), {salt_col}s) AS {salt_col}"
        )
        replica_expr = f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}"
        tiles = join_dimension(df, tile_counts, join_key).selectExpr(
            *df.columns, salt_expr, replica_expr
        )
        return tiles.repartition(
            get_shuffle_partitions(df.sparkSession), join_key, "_row", "_column"
        )

    joined = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row"), [join_key, "_row", "_column"]
    )
    return joined.drop("_row", "_column")
