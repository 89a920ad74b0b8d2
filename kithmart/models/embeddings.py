"""Graph embeddings in which users in the same part of the network have high cosine similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kithmart.network.friendships import FriendGraph, send
from kithmart.operators.combine import join_dimension
from kithmart.operators.lineage import materialize, make_rolling_materializer

# Fraction of the mean to subtract. Kept below 1 so that vectors stay non-zero when they are all identical.
CENTERING = 0.95
# L2 norm of fixed-point vectors. Integer components make sums independent of row order.
FIXED_POINT_SCALE = 1 << 20


def embed_users(
    pairs: DataFrame, memberships: DataFrame, dimensions: int = 32, iterations: int = 3
) -> DataFrame:
    """Return a unit-length ``embedding`` for every user with a friend or community; dot products measure similarity.

    Communities are modeled as nodes, so a large one needs one edge per member rather than one per pair of members.
    Each node is initialized with random signs, and each iteration replaces its vector with the normalized sum over
    itself and its neighbors. This projects the graph's random walks into a low-dimensional space without simulating
    them (iterated random projection; Chen et al., 2019). The vectors are mean-centered at the end, since the shared
    mean would make all users appear similar.
    """
    friendships = pairs.selectExpr("'u' || user_a AS user_a", "'u' || user_b AS user_b")
    graph = FriendGraph.of(
        friendships.union(
            memberships.selectExpr("'u' || user_id", "'c' || community_id")
        )
    )
    dim_columns = [f"x{dim}" for dim in range(dimensions)]

    vectors = graph.nodes.selectExpr(
        "node", *[f"sign(xxhash64(node, '{col}')) AS {col}" for col in dim_columns]
    )
    for _ in range(iterations):
        sums = (
            send(vectors, graph.steps)
            .groupBy("node")
            .agg(*[expr(f"sum({col}) AS {col}") for col in dim_columns])
        )
        vectors = _normalize_vectors(sums, "node", dim_columns)

    users = graph.nodes.filter("startswith(user_id, 'u')").join(vectors, "node")
    users = materialize(users.selectExpr("substr(user_id, 2) AS user_id", *dim_columns))
    means = users.selectExpr(
        *[f"coalesce(avg({col}), 0)" for col in dim_columns]
    ).first()
    centered = users.selectExpr(
        "user_id",
        *[
            f"{col} - {CENTERING * mean}D AS {col}"
            for col, mean in zip(dim_columns, means)
        ],
    )
    embedding_sql = (
        f"CAST(array({', '.join(dim_columns)}) AS array<float>) AS embedding"
    )
    return _normalize_vectors(centered, "user_id", dim_columns).selectExpr(
        "user_id", embedding_sql
    )


def embed_bipartite_graph(
    edges: DataFrame, dimensions: int = 32, iterations: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Embed each ``user_id`` and ``item_id`` in a shared space as an integer ``vector`` of norm ``FIXED_POINT_SCALE``.

    Items are initialized with random signs. User and item vectors are then updated alternately, each as the normalized
    sum of its neighbors' vectors over all its edges.
    """
    dim_columns = [f"x{dim}" for dim in range(dimensions)]

    def propagate(vectors: DataFrame, src_key: str, dst_key: str) -> DataFrame:
        sums = (
            join_dimension(edges, vectors, src_key)
            .groupBy(dst_key)
            .agg(*[F.sum(col).alias(col) for col in dim_columns])
        )
        normalized = _normalize_vectors(
            sums.selectExpr(
                dst_key, *[f"double({col}) AS {col}" for col in dim_columns]
            ),
            dst_key,
            dim_columns,
        )
        return normalized.selectExpr(
            dst_key,
            *[
                f"bigint(rint({col} * {FIXED_POINT_SCALE})) AS {col}"
                for col in dim_columns
            ],
        )

    def assemble_vector(vectors: DataFrame, key: str) -> DataFrame:
        return vectors.selectExpr(key, f"array({', '.join(dim_columns)}) AS vector")

    random_signs = [
        f"IF(xxhash64(item_id, '{col}') < 0, -1L, 1L) AS {col}" for col in dim_columns
    ]
    items = edges.select("item_id").distinct().selectExpr("item_id", *random_signs)
    materialize_iteration = make_rolling_materializer()
    for _ in range(iterations):
        items = materialize_iteration(
            propagate(propagate(items, "item_id", "user_id"), "user_id", "item_id")
        )
    return materialize(
        assemble_vector(propagate(items, "item_id", "user_id"), "user_id")
    ), assemble_vector(items, "item_id")


def cosine_similarity_sql(left: str, right: str, dimensions: int) -> str:
    """Return a SQL expression for the cosine similarity of two vectors with L2 norm ``FIXED_POINT_SCALE``."""
    dot_product = " + ".join(
        f"{left}[{dim}] * {right}[{dim}]" for dim in range(dimensions)
    )
    return f"least(greatest(({dot_product}) / {FIXED_POINT_SCALE**2}, -1), 1)"


def _normalize_vectors(
    vectors: DataFrame, key: str, dim_columns: list[str]
) -> DataFrame:
    norm_sql = f"sqrt({' + '.join(f'{col} * {col}' for col in dim_columns)})"
    with_norm = vectors.selectExpr("*", f"greatest({norm_sql}, 1e-12D) AS length")
    return with_norm.selectExpr(
        key, *[f"{col} / length AS {col}" for col in dim_columns]
    )
