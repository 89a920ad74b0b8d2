"""Friend suggestions and similar-account detection based on mutual friends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr

from kithmart.network.friendships import symmetrize_pairs, compute_degrees
from kithmart.operators.combine import join_dimension, union_all
from kithmart.operators.lineage import materialize
from kithmart.operators.overlap import TASK_PAIRS, count_set_overlaps, tiled_join
from kithmart.operators.ranking import (
    explode_range,
    add_global_row_number,
    top_n_per_key,
)
from kithmart.session import estimate_num_tasks

HUB_DEGREE_THRESHOLD = 1000


def rank_by_mutual_friends(
    pairs: DataFrame, places: int = 5, hub_degree: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Return each user's exact top ``places`` non-friends by mutual friend count, breaking ties by smaller id."""
    candidates = find_mutual_friend_candidates(pairs, places, hub_degree)
    ranked = top_n_per_key(
        candidates, ["user_id"], [desc("mutual_friends"), "candidate_id"], places
    )
    return ranked.select("user_id", "place", "candidate_id", "mutual_friends")


def find_mutual_friend_candidates(
    pairs: DataFrame, places: int, hub_degree: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Return a superset of each user's top ``places`` non-friends, with exact mutual friend counts.

    A hub's friends are never fully cross-joined. Pairs are generated through non-hub friends, and shared hubs are then
    counted by intersecting the two users' hub lists. Candidates who share only hubs produce many ties, of which only
    the smallest ids can rank in the top ``places``; ``_find_hub_candidates`` supplies those.
    """
    pairs = materialize(pairs)
    edges = symmetrize_pairs(pairs)
    degrees = materialize(compute_degrees(pairs))
    hubs = degrees.filter(f"degree > {hub_degree}").selectExpr("user_id AS friend_id")
    has_hubs = not hubs.isEmpty()
    num_two_hop_walks = (
        degrees.filter(f"degree <= {hub_degree}")
        .selectExpr("zeroifnull(sum(degree * degree))")
        .first()[0]
    )
    candidates = _count_non_hub_mutual_friends(
        edges,
        hubs if has_hubs else None,
        estimate_num_tasks(pairs.sparkSession, num_two_hop_walks, TASK_PAIRS),
    )
    if has_hubs:
        hubs_by_user = join_dimension(edges, hubs, "friend_id").groupBy("user_id")
        hubs_by_user = materialize(
            hubs_by_user.agg(expr("sort_array(collect_list(friend_id)) AS hubs")).join(
                degrees, "user_id"
            )
        )
        hub_candidates = _find_hub_candidates(hubs_by_user, places, hub_degree).join(
            edges, ["user_id", "friend_id"], "left_anti"
        )
        candidates = union_all(
            [candidates, hub_candidates.selectExpr("*", "0L AS mutual_friends")]
        )
        candidates = candidates.groupBy("user_id", "friend_id").agg(
            F.max("mutual_friends").alias("mutual_friends")
        )
        for side in ("user", "friend"):
            side_hubs = hubs_by_user.selectExpr(
                f"user_id AS {side}_id", f"hubs AS {side}_hubs"
            )
            candidates = join_dimension(candidates, side_hubs, f"{side}_id", "left")
        shared_hub_count = expr(
            "zeroifnull(array_size(array_intersect(user_hubs, friend_hubs)))"
        )
        candidates = candidates.withColumn(
            "mutual_friends", col("mutual_friends") + shared_hub_count
        )
    return candidates.selectExpr(
        "user_id", "friend_id AS candidate_id", "mutual_friends"
    )


def find_similar_users(
    pairs: DataFrame,
    threshold: float = 0.5,
    min_friends: int = 3,
    hub_degree: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return all user pairs whose friend sets have Jaccard similarity of at least ``threshold`` (no false negatives).

    With friends sorted by ascending degree, two similar users must share a friend in the prefixes of their lists
    (prefix filtering; Xiao, Wang, Lin and Yu, 2008), so high-degree friends rarely generate candidates. A hub's friends
    are not collected into an array: a hub can only be similar to another high-degree user, and those are compared by
    counting set overlaps.
    """
    pairs = materialize(pairs)
    degrees = materialize(compute_degrees(pairs))
    edges = join_dimension(
        symmetrize_pairs(pairs), degrees.filter(f"degree >= {min_friends}"), "user_id"
    )
    overlap_dfs = [
        _prefix_filter_join(edges.filter(f"degree <= {hub_degree}"), degrees, threshold)
    ]
    if not degrees.filter(f"degree > {hub_degree}").isEmpty():
        high_degree_pairs = count_set_overlaps(
            edges.filter(f"degree >= {int(threshold * hub_degree)}"),
            "user_id",
            "friend_id",
        )
        high_degree_pairs = high_degree_pairs.toDF("one", "other", "shared_friends")
        for side in ("one", "other"):
            high_degree_pairs = join_dimension(
                high_degree_pairs, degrees.toDF(side, f"{side}_degree"), side
            )
        overlap_dfs.append(
            high_degree_pairs.filter(
                f"greatest(one_degree, other_degree) > {hub_degree}"
            )
        )
    jaccard_expr = (
        "shared_friends / (one_degree + other_degree - shared_friends) AS jaccard"
    )
    candidates = union_all(overlap_dfs)
    candidates = candidates.selectExpr(
        "least(one, other) AS user_a",
        "greatest(one, other) AS user_b",
        "shared_friends",
        jaccard_expr,
    )
    return candidates.filter(col("jaccard") >= threshold)


def _count_non_hub_mutual_friends(
    edges: DataFrame, hubs: DataFrame | None, num_partitions: int
) -> DataFrame:
    """Count non-hub ``mutual_friends`` for each ``user_id`` and non-friend ``friend_id`` with at least one.

    Each non-hub user sends their adjacency list to every friend. Pairs are therefore generated only in the task that
    counts them, and a user's candidates are co-located for ranking. Only a hub's candidates are salted across all
    partitions.
    """
    non_hub_edges = (
        edges if hubs is None else join_dimension(edges, hubs, "friend_id", "left_anti")
    )
    adjacency_lists = non_hub_edges.groupBy("friend_id").agg(
        collect_list("user_id").alias("others")
    )
    candidates = adjacency_lists.selectExpr(
        "explode(others) AS user_id", "others", "false AS is_friend"
    )
    candidates = candidates.union(
        edges.selectExpr("user_id", "array(friend_id)", "true")
    )
    partition_cols = ["user_id"]
    if hubs is not None:
        candidates = join_dimension(
            candidates,
            hubs.selectExpr("friend_id AS user_id", "true AS is_hub"),
            "user_id",
            "left",
        )
        split_expr = "explode(IF(is_hub, transform(others, other -> array(other)), array(others))) AS others"
        candidates = candidates.selectExpr("user_id", "is_friend", "is_hub", split_expr)
        partition_cols = [*partition_cols, "share"]
        candidates = candidates.selectExpr(
            "*", f"IF(is_hub, pmod(xxhash64(others), {num_partitions}), 0) AS share"
        )
    candidates = candidates.repartition(num_partitions, *partition_cols).selectExpr(
        *partition_cols, "is_friend", "explode(others) AS friend_id"
    )
    counts = candidates.filter("user_id <> friend_id").groupBy(
        *partition_cols, "friend_id"
    )
    counts = counts.agg(
        expr("count(*) AS mutual_friends"), expr("any(is_friend) AS is_friend")
    )
    return counts.filter("NOT is_friend").select(
        "user_id", "friend_id", "mutual_friends"
    )


def _prefix_filter_join(
    edges: DataFrame, degrees: DataFrame, threshold: float
) -> DataFrame:
    grouped = join_dimension(
        edges, degrees.toDF("friend_id", "popularity"), "friend_id"
    ).groupBy("user_id", "degree")
    adjacency_lists = materialize(
        grouped.agg(
            expr(
                "sort_array(collect_list((popularity, friend_id))).friend_id AS friends"
            )
        )
    )
    # Similar users overlap by at least this fraction of their summed degrees. The epsilon absorbs rounding error.
    min_overlap_ratio = threshold / (1 + threshold) - 1e-9
    entries = adjacency_lists.selectExpr(
        "user_id", "degree", "posexplode(friends) AS (position, friend_id)"
    )
    entries = entries.selectExpr(
        "friend_id", "user_id", "degree", "degree - position AS rest"
    )
    index_prefixes = entries.filter(f"rest >= {2 * min_overlap_ratio}D * degree").toDF(
        "friend_id", "one", "one_degree", "one_rest"
    )
    probe_prefixes = entries.filter(
        f"rest >= {(1 + threshold) * min_overlap_ratio}D * degree"
    )
    candidates = (
        tiled_join(
            index_prefixes,
            probe_prefixes.toDF("friend_id", "other", "other_degree", "other_rest"),
            "friend_id",
        )
        .filter(
            "one_degree < other_degree OR one_degree = other_degree AND one < other"
        )
        .filter(
            f"least(one_rest, other_rest) >= {min_overlap_ratio}D * (one_degree + other_degree)"
        )
        .select("one", "other")
        .distinct()
    )
    for side in ("one", "other"):
        candidates = join_dimension(
            candidates,
            adjacency_lists.toDF(side, f"{side}_degree", f"{side}_friends"),
            side,
        )
    overlap_expr = "CAST(size(array_intersect(one_friends, other_friends)) AS bigint) AS shared_friends"
    return candidates.selectExpr(
        "one", "other", "one_degree", "other_degree", overlap_expr
    )


def _find_hub_candidates(hubs_by_user: DataFrame, places: int, crowd: int) -> DataFrame:
    """Return a superset of the (``user_id``, ``friend_id``) pairs that can rank in the top ``places`` on hubs alone.

    Users are grouped by shared subsets of hubs, starting with single hubs. Groups of at most ``crowd`` users generate
    all pairs. In larger groups, each user is paired only with the first ``degree + places + 1`` members by id. At most
    ``degree + 1`` of those are the user or a friend, so any later member who shares only that subset is outranked by
    ``places`` candidates. Users who share more hubs are grouped again when the subset is extended with a later hub,
    unless every member has that hub and the group would be unchanged.
    """
    members = hubs_by_user.selectExpr(
        "user_id", "degree", "hubs AS later", "'' AS subset", "-1L AS count"
    )
    small_groups, large_groups = [], []
    while not members.isEmpty():
        extended = members.selectExpr("*", "posexplode(later) AS (at, hub)").selectExpr(
            *("user_id", "degree", "count AS count_before"),
            "slice(later, at + 2, size(later)) AS later",
            "sha2(subset || hub, 256) AS subset",
        )
        extended = materialize(
            join_dimension(
                extended, extended.groupBy("subset").count(), "subset"
            ).filter("count <> count_before")
        )
        members = extended.filter(f"count > {crowd}").drop("count_before")
        small_groups.append(
            extended.filter(f"count <= {crowd}").select("user_id", "subset")
        )
        large_groups.append(members.select("user_id", "degree", "subset", "count"))

    numbered = materialize(
        add_global_row_number(union_all(large_groups), ["subset", "user_id"], "line")
    )
    group_offsets = numbered.groupBy("subset").agg(
        expr("min(line) - 1 AS before_first")
    )
    lookups = explode_range(
        join_dimension(numbered, group_offsets, "subset"),
        f"least(count, degree + {places + 1})",
        "nth",
    )
    lookups = lookups.selectExpr("user_id", "before_first + nth AS line")
    large_group_pairs = join_dimension(
        lookups, numbered.selectExpr("line", "user_id AS friend_id"), "line"
    ).filter("user_id <> friend_id")
    small_group_pairs = count_set_overlaps(
        union_all(small_groups), "user_id", "subset"
    ).toDF("user_a", "user_b", "shared")
    return symmetrize_pairs(small_group_pairs).unionByName(
        large_group_pairs.drop("line")
    )
