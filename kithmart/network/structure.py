"""Structural metrics of the friendship graph: degrees, triangles, connected components and k-cores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr

from kithmart.functions.measures import ratio
from kithmart.network.friendships import (
    FriendGraph,
    symmetrize_pairs,
    compute_degrees,
    send,
)
from kithmart.operators.combine import join_dimension, union_all
from kithmart.operators.lineage import materialize, make_rolling_materializer

CONTRACTION_RADIUS = 4
QUICK_SWEEPS = 12
# Maximum amount by which the approximate sweeps can lower a bound between two full sweeps.
APPROX_SWEEP_MAX_DROP = 4


def compute_degree_distribution(pairs: DataFrame) -> DataFrame:
    """Return, per degree, the user count, the fraction of users with at least that degree and mean friend degree."""
    friend_degrees = join_dimension(
        symmetrize_pairs(pairs),
        compute_degrees(pairs).toDF("friend_id", "friend_degree"),
        "friend_id",
    )
    user_stats = friend_degrees.groupBy("user_id").agg(
        expr("count(*) AS degree"), expr("avg(friend_degree) AS mean")
    )
    degree_stats = user_stats.groupBy("degree").agg(
        expr("count(*) AS users"), expr("avg(mean) AS mean_friend_degree")
    )
    # A graph with M edges has at most 2 * sqrt(M) distinct degrees, so this unpartitioned window fits in one task.
    ccdf_expr = (
        "sum(users) OVER (ORDER BY degree DESC) / sum(users) OVER () AS share_at_least"
    )
    return degree_stats.selectExpr("degree", "users", ccdf_expr, "mean_friend_degree")


def triangles(graph: FriendGraph) -> DataFrame:
    """Return each user's triangle count and local clustering coefficient.

    Each edge is oriented away from its lower-degree endpoint. This limits adjacency lists to sqrt(2M) entries for M
    edges, even for the largest hub. Each triangle is found exactly once, by intersecting the lists of an edge's
    endpoints.
    """
    degrees = graph.nodes.select("node", "degree")
    edges = graph.links
    for endpoint in ("src", "dst"):
        edges = join_dimension(
            edges, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint
        )
    oriented_edges = edges.filter(
        "src_degree < dst_degree OR src_degree = dst_degree AND src < dst"
    )
    adjacency_lists = materialize(
        oriented_edges.groupBy("src").agg(collect_list("dst").alias("higher"))
    )
    edge_neighbours = join_dimension(
        adjacency_lists.selectExpr("*", "explode(higher) AS dst"),
        adjacency_lists.toDF("dst", "beyond"),
        "dst",
    )
    triangle_nodes = edge_neighbours.selectExpr(
        "src", "dst", "explode(array_intersect(higher, beyond)) AS apex"
    )
    counts = (
        triangle_nodes.selectExpr("explode(array(src, dst, apex)) AS node")
        .groupBy("node")
        .count()
    )
    return graph.nodes.join(counts, "node", "left").select(
        "user_id",
        "degree",
        expr("coalesce(count, 0) AS triangles"),
        ratio("2 * count", "degree * (degree - 1)").alias("clustering"),
    )


def compute_connected_components(graph: FriendGraph) -> DataFrame:
    """Return each user's connected component id (its smallest user id) and component size.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is labelled with the minimum hash within a
    few hops, and nodes with the same label are merged. The graph shrinks by a constant factor per round, so the number
    of rounds is logarithmic regardless of diameter. The hash is one-to-one on 64-bit integers, so the result is exact.
    """
    edges = graph.links
    contractions = []
    materialize_edges = make_rolling_materializer()
    while not edges.isEmpty():
        labels = edges.groupBy(col("dst").alias("node")).agg(
            expr("min(xxhash64(src)) AS piece")
        )
        for _ in range(CONTRACTION_RADIUS - 1):
            labels = (
                send(labels, edges)
                .groupBy("node")
                .agg(expr("min(least(piece, xxhash64(src))) AS piece"))
            )
        labels = materialize(labels)
        contractions.append(labels)
        for endpoint in ("src", "dst"):
            edges = join_dimension(
                edges, labels.toDF(endpoint, f"new_{endpoint}"), endpoint
            )
        edges = materialize_edges(
            edges.selectExpr("new_src AS src", "new_dst AS dst")
            .filter("src <> dst")
            .distinct()
        )

    # A fully contracted component drops out of later rounds, so it is keyed by both its label and its last stage.
    components = graph.nodes.selectExpr("node", "node AS piece", "0 AS stage").filter(
        "false"
    )
    for stage, labels in reversed(list(enumerate(contractions))):
        resolved = join_dimension(
            labels, components.toDF("piece", "final_piece", "stage"), "piece", "left"
        )
        components = resolved.selectExpr(
            "node",
            "coalesce(final_piece, piece) AS piece",
            f"coalesce(stage, {stage}) AS stage",
        )
    members = materialize(graph.nodes.join(components, "node"))
    summary = members.groupBy("piece", "stage")
    summary = summary.agg(
        expr("min(user_id) AS component_id"), expr("count(*) AS component_size")
    )
    return join_dimension(members, summary, ["piece", "stage"]).select(
        "user_id", "component_id", "component_size"
    )


def compute_core_numbers(graph: FriendGraph) -> DataFrame:
    """Return each user's core number: the largest k for which they are in a subgraph of minimum degree k.

    Each node starts with its degree as an upper bound and repeatedly lowers it to the h-index of its neighbours'
    bounds. At convergence, the bounds are the core numbers (Montresor, De Pellegrini and Miorandi, 2013). Large drops
    happen early; the long tail of small ones is handled by cheaper, approximate sweeps.

    If a full sweep lowers no bound below some floor, no later sweep will. Only the subgraph above that floor is
    processed from then on.
    """
    bounds = graph.nodes.selectExpr("node", "degree AS bound")
    edges = graph.steps
    floor = 0
    converged_dfs = []
    materialize_bounds = make_rolling_materializer()
    materialize_edges = make_rolling_materializer()
    while True:
        updated_bounds = materialize_bounds(
            _full_sweep(edges, bounds).withColumn(
                "bound", expr(f"greatest(bound, {floor})")
            )
        )
        max_drop, min_changed_bound = (
            updated_bounds.filter("bound < previous")
            .selectExpr("max(previous - bound)", "min(bound)")
            .first()
        )
        bounds = updated_bounds.drop("previous")
        if not max_drop:
            cores = graph.nodes.join(union_all([bounds, *converged_dfs]), "node")
            return cores.selectExpr("user_id", "degree", "bound AS core_number")
        if max_drop <= APPROX_SWEEP_MAX_DROP:
            if min_changed_bound > floor:
                converged_dfs.append(
                    materialize(bounds.filter(f"bound <= {min_changed_bound}"))
                )
                floor = min_changed_bound
                bounds = bounds.filter(f"bound > {min_changed_bound}")
            edges = join_dimension(
                edges.drop("ceiling"), bounds.selectExpr("node AS src"), "src"
            )
            edges = materialize_edges(
                join_dimension(
                    edges, bounds.selectExpr("node AS dst", "bound AS ceiling"), "dst"
                )
            )
            bounds = _run_approx_sweeps(edges, bounds, floor)


def _full_sweep(edges: DataFrame, bounds: DataFrame) -> DataFrame:
    """Update each node's bound to the h-index of its neighbours' bounds.

    Neighbours are pre-aggregated by bound, so a hub's window has at most one row per distinct degree.
    """
    histogram = send(bounds, edges).groupBy("node", "bound")
    histogram = histogram.agg(
        expr("sum(step) AS neighbours"), expr("min(step) = 0 AS own")
    )
    cumulative = histogram.selectExpr(
        "*", "sum(neighbours) OVER (PARTITION BY node ORDER BY bound DESC) AS reaching"
    )
    return cumulative.groupBy("node").agg(
        expr("max(bound) FILTER (WHERE own) AS previous"),
        expr("max(least(bound, reaching)) AS bound"),
    )


def _run_approx_sweeps(edges: DataFrame, bounds: DataFrame, floor: int) -> DataFrame:
    """Tighten the bounds by counting neighbours at only a few thresholds at or just below each bound.

    If s neighbours have a bound of at least t, the node's core number is at most max(t - 1, s). ``edges`` must have the
    current bound of ``dst`` in ``ceiling``. Counts are updated incrementally, so after the first sweep only nodes whose
    bound has dropped send messages to their neighbours.
    """
    count_cols = [f"reaching_{offset}" for offset in range(APPROX_SWEEP_MAX_DROP)]
    limits_sql = ", ".join(
        f"greatest(ceiling - {offset + 1}, {name})"
        for offset, name in enumerate(count_cols)
    )
    delta_exprs = [
        f"int(ceiling - bound <= {offset}) - IF(ceiling - told <= {offset}, 1, 0)"
        for offset in range(APPROX_SWEEP_MAX_DROP)
    ]
    count_aggs = [
        expr(f"sum(IF(step = 0, {name}, {delta})) AS {name}")
        for name, delta in zip(count_cols, delta_exprs)
    ]
    bounds = bounds.selectExpr(
        "node",
        "bound",
        "bigint(NULL) AS told",
        *[f"0L AS {name}" for name in count_cols],
    )
    for _ in range(QUICK_SWEEPS):
        outgoing = bounds.selectExpr(
            "*", "explode(IF(bound = told, array(0), array(0, 1))) AS step"
        )
        received = send(outgoing, edges, "step").groupBy("node", "ceiling")
        counts = received.agg(
            expr("max(bound) FILTER (WHERE step = 0) AS told"), *count_aggs
        )
        bounds = counts.selectExpr(
            "node", f"least(ceiling, {limits_sql}) AS bound", "told", *count_cols
        )
    return bounds.selectExpr("node", f"greatest(bound, {floor}) AS bound")
