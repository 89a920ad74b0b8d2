"""Test the network jobs against pure Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from statistics import median

import pytest

from kithmart.network import circles, friendships, queries, similarity, structure
from kithmart.network.betweenness import MAX_ERROR, estimate_betweenness
from kithmart.network.circles import detect_communities
from kithmart.network.friendships import FriendGraph, get_friend_pairs, assign_node_ids
from kithmart.network.influence import pagerank
from kithmart.network.searches import EdgeBlocks
from kithmart.network.similarity import (
    find_mutual_friend_candidates,
    rank_by_mutual_friends,
    find_similar_users,
)
from kithmart.operators.overlap import tiled_join
from kithmart.sources.sql import INTERACTIONS_CTE, VALID_ROWS_CTES
from tests.support import (
    assert_same_rows,
    make_df,
    read_table,
    collect_sorted,
    run_sql,
    measure_shuffle,
)


def generate_friendships() -> list[tuple]:
    """Generate three overlapping hubs, random edges, a clique, a long path, small components and invalid rows."""
    rng = random.Random(7)
    users = [f"user_{n}" for n in range(60)]
    hubs = {"hub": 55, "user_5": 30, "Hub": 25}
    rows = [
        (hub, user) for hub, size in hubs.items() for user in rng.sample(users, size)
    ]
    rows += [tuple(rng.sample(users, 2)) for _ in range(50)]
    rows += combinations(users[:6], 2)
    rows += pairwise(["user_9", *[f"tail_{n}" for n in range(9)]])
    rows += [
        (similar_user, user)
        for similar_user in ("twin_a", "twin_b")
        for user in users[20:40]
    ]
    rows += [("", " "), ("é", "z"), ("z", "é"), ("z", "🙂")]
    return rows + [("alone", "alone"), (None, "user_1"), ("user_1", None)]


def build_adjacency_sets(rows) -> dict[str, set[str]]:
    friends = defaultdict(set)
    for user, friend in rows:
        if None not in (user, friend) and user != friend:
            friends[user].add(friend)
            friends[friend].add(user)
    return dict(friends)


def search(friends, source) -> tuple[dict[str, int], Counter]:
    distances = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for user in queue:
        for friend in friends[user]:
            if friend not in distances:
                distances[friend] = distances[user] + 1
                queue.append(friend)
            if distances[friend] == distances[user] + 1:
                path_counts[friend] += path_counts[user]
    return distances, path_counts


def build_friend_pairs(spark, rows):
    return get_friend_pairs(make_df(spark, rows, "user_id string, friend_id string"))


def read_raw_friends(data_dir):
    return build_adjacency_sets(
        (row["user_id"], row["friend_id"])
        for row in read_table(data_dir, "raw_friends")
    )


FRIENDSHIP_ROWS = generate_friendships()
FRIENDS_BY_USER = build_adjacency_sets(FRIENDSHIP_ROWS)


@pytest.fixture(scope="module")
def network(spark):
    return FriendGraph.of(build_friend_pairs(spark, FRIENDSHIP_ROWS))


def test_node_id_collision_retries_with_new_seed(spark, monkeypatch):
    monkeypatch.setattr(
        friendships,
        "node_of",
        lambda column, seed: f"xxhash64({column})" if seed else "0L",
    )
    nodes_df, node_count, seed = assign_node_ids(
        make_df(spark, [("a",), ("b",)], "user_id string")
    )
    assert (len(set(collect_sorted(nodes_df, "node"))), node_count, seed) == (2, 2, 1)


def test_triangle_counts_match_reference(network):
    expected = [
        (
            user,
            sum(
                b in FRIENDS_BY_USER[a]
                for a, b in combinations(FRIENDS_BY_USER[user], 2)
            ),
        )
        for user in FRIENDS_BY_USER
    ]
    assert collect_sorted(
        structure.triangles(network), "user_id", "triangles"
    ) == sorted(expected)


def test_connected_components_handle_long_paths(spark):
    rows = FRIENDSHIP_ROWS + list(pairwise(f"chain_{n}" for n in range(300)))
    friends = build_adjacency_sets(rows)
    components = {user: search(friends, user)[0] for user in friends}
    expected = sorted(
        (user, min(component), len(component)) for user, component in components.items()
    )
    assert (
        collect_sorted(
            structure.compute_connected_components(
                FriendGraph.of(build_friend_pairs(spark, rows))
            )
        )
        == expected
    )


def test_core_numbers_match_reference(network):
    remaining = set(FRIENDS_BY_USER)
    core_number = 0
    expected = []
    while remaining:
        degree, user = min(
            (len(FRIENDS_BY_USER[user] & remaining), user) for user in remaining
        )
        core_number = max(core_number, degree)
        expected.append((user, len(FRIENDS_BY_USER[user]), core_number))
        remaining.remove(user)
    assert collect_sorted(structure.compute_core_numbers(network)) == sorted(expected)


def test_core_numbers_stay_exact_as_outer_shells_converge(spark, monkeypatch):
    shells = {"a": (1, 8), "b": (2, 24), "c": (3, 40)}
    rows = [("a0", "b0"), ("b0", "c0")]
    for shell, (width, length) in shells.items():
        rows += [
            (f"{shell}{a}", f"{shell}{b}")
            for a, b in combinations(range(length), 2)
            if b - a <= width
        ]
    monkeypatch.setattr(structure, "QUICK_SWEEPS", 2)
    input_counts = []
    original_sweep = structure._full_sweep
    monkeypatch.setattr(
        structure,
        "_full_sweep",
        lambda *args: input_counts.append(args[0].count()) or original_sweep(*args),
    )
    cores_df = structure.compute_core_numbers(
        FriendGraph.of(build_friend_pairs(spark, rows))
    )
    assert collect_sorted(cores_df, "user_id", "core_number") == sorted(
        (u, shells[u[0]][0]) for u in build_adjacency_sets(rows)
    )
    assert input_counts[-1] < input_counts[0]


def test_unchanged_bounds_are_not_resent(spark):
    clique = FriendGraph.of(
        build_friend_pairs(spark, list(combinations(map(str, range(40)), 2)))
    )
    message_dfs, original_send = [], structure.send
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            structure,
            "send",
            lambda *args: message_dfs.append(original_send(*args)) or message_dfs[-1],
        )
        edges_df = clique.steps.selectExpr("*", "39L AS ceiling")
        bounds_df = structure._run_approx_sweeps(
            edges_df, clique.nodes.selectExpr("node", "degree AS bound"), 1
        )
    assert collect_sorted(bounds_df, "bound") == [(39,)] * 40
    assert [df.count() for df in message_dfs[:3]] == [40 * 40, 40, 40]


def reference_betweenness(friends) -> dict[str, float]:
    scores = dict.fromkeys(friends, 0.0)
    for source in friends:
        (distances, path_counts), dependencies = search(friends, source), Counter()
        for user in reversed(distances):
            for predecessor in (
                friend
                for friend in friends[user]
                if distances[friend] == distances[user] - 1 > 0
            ):
                dependencies[predecessor] += (
                    path_counts[predecessor]
                    / path_counts[user]
                    * (1 + dependencies[user])
                )
            scores[user] += dependencies[user] / 2
    return scores


@pytest.mark.parametrize("task_links", [10, 10_000])
def test_betweenness_is_exact_when_all_nodes_are_pivots(network, task_links):
    bfs_results = {user: search(FRIENDS_BY_USER, user) for user in FRIENDS_BY_USER}
    expected = dict.fromkeys(FRIENDS_BY_USER, 0.0)
    for start, end in combinations(FRIENDS_BY_USER, 2):
        (start_distances, start_paths), (end_distances, end_paths) = (
            bfs_results[start],
            bfs_results[end],
        )
        for user in start_distances.keys() & end_distances.keys() - {start, end}:
            if start_distances[user] + end_distances[user] == start_distances[end]:
                expected[user] += start_paths[user] * end_paths[user] / start_paths[end]
    scores = dict(
        collect_sorted(
            estimate_betweenness(network, task_links=task_links),
            "user_id",
            "betweenness",
        )
    )
    assert scores == pytest.approx(expected, abs=1e-6)


def test_sampled_betweenness_meets_error_bound_and_is_exact_for_small_components(
    spark, small_data
):
    friends = read_raw_friends(small_data)
    exact = reference_betweenness(friends)
    component_sizes = {user: len(search(friends, user)[0]) for user in friends}
    graph = FriendGraph.of(
        build_friend_pairs(
            spark, [(user, friend) for user in friends for friend in friends[user]]
        )
    )
    for max_error, result_df in (
        (MAX_ERROR, queries.approx_betweenness(spark, small_data)),
        (0.3, estimate_betweenness(graph, 0.3)),
    ):
        scores = dict(collect_sorted(result_df, "user_id", "betweenness"))
        assert all(
            abs(scores[user] - exact[user])
            <= max_error * math.comb(component_sizes[user] - 1, 2)
            for user in friends
        )
        assert all(
            scores[user] == pytest.approx(exact[user])
            for user in friends
            if component_sizes[user] < 50
        )
        assert (
            median(
                abs(scores[user] / value - 1) for user, value in exact.items() if value
            )
            < max_error
        )


def test_edge_blocks_split_hubs_and_need_no_reshuffle(spark):
    star_graph = FriendGraph.of(
        build_friend_pairs(spark, [("hub", f"fan_{n}") for n in range(3000)])
    )
    blocks = EdgeBlocks.of(star_graph.nodes, star_graph.links, 200)
    block_sizes_df = blocks.links.groupBy("block").count()
    assert max(size for _, size in block_sizes_df.collect()) < 3 * 200
    assert (
        "Exchange" not in block_sizes_df._jdf.queryExecution().executedPlan().toString()
    )
    pivots_df = star_graph.nodes.filter("user_id IN ('fan_0', 'fan_1')").selectExpr(
        "node", "int(right(user_id, 1)) AS number"
    )
    dependencies_df = star_graph.nodes.join(
        blocks.dependencies(pivots_df, 2), "node"
    ).filter("dependency > 0")
    assert collect_sorted(dependencies_df, "user_id", "dependency") == [
        ("hub", pytest.approx(2999))
    ]


def test_betweenness_handles_multiple_components_spanning_blocks(spark):
    rows = [
        (f"{component}{n}", f"{component}{(n + step) % 9}")
        for component in "ab"
        for n in range(9)
        for step in (1, 2)
    ]
    scores = dict(
        collect_sorted(
            estimate_betweenness(FriendGraph.of(build_friend_pairs(spark, rows[1:]))),
            "user_id",
            "betweenness",
        )
    )
    assert scores == pytest.approx(
        reference_betweenness(build_adjacency_sets(rows[1:]))
    )


def test_bfs_shuffle_bytes_per_edge_are_bounded(spark):
    endpoint_exprs = [
        f"string(pmod(xxhash64(id, '{column}'), 1000)) AS {column}"
        for column in ("user_id", "friend_id")
    ]
    graph = FriendGraph.of(
        get_friend_pairs(spark.range(6000).selectExpr(*endpoint_exprs))
    )
    blocks = EdgeBlocks.of(graph.nodes, graph.links, 1500)
    pivots_df = graph.nodes.selectExpr("node", "int(user_id) AS number").filter(
        "number < 400"
    )
    with measure_shuffle(spark) as shuffle_metrics:
        assert blocks.dependencies(pivots_df, 400).count() == 1000
    assert 0 < shuffle_metrics["bytes"] < 4 * 400 * 12_000


def reference_suggestions(friends_by_user) -> list[tuple]:
    expected = []
    for user, friends in friends_by_user.items():
        ranked = sorted(
            (-len(friends & friends_by_user[candidate]), candidate)
            for candidate in friends_by_user.keys() - friends - {user}
        )
        expected += [
            (user, rank, candidate, -score)
            for rank, (score, candidate) in enumerate(ranked[:5], start=1)
            if score
        ]
    return sorted(expected)


@pytest.mark.parametrize("hub_degree", [5, 1000])
def test_suggestions_are_exact_with_and_without_hub_handling(spark, hub_degree):
    assert collect_sorted(
        rank_by_mutual_friends(
            build_friend_pairs(spark, FRIENDSHIP_ROWS), hub_degree=hub_degree
        )
    ) == reference_suggestions(FRIENDS_BY_USER)


def test_candidate_count_is_bounded_with_many_overlapping_hubs(spark):
    rows = [(f"hub_{n % 70}", f"fan_{n}") for n in range(70 * 40)]
    rows += [(f"idol_{hub}", f"bot_{n}") for hub in range(25) for n in range(40)]
    pairs_df = build_friend_pairs(spark, rows)
    assert collect_sorted(
        rank_by_mutual_friends(pairs_df, hub_degree=30)
    ) == reference_suggestions(build_adjacency_sets(rows))
    assert (
        find_mutual_friend_candidates(pairs_df, 5, hub_degree=30).count() < 8 * 70 * 40
    )


def test_candidates_are_counted_in_bounded_tasks_and_not_shuffled(spark, monkeypatch):
    rows = [
        (f"host_{center}", f"guest_{center}_{n:03}")
        for center in range(10)
        for n in range(100)
    ]
    pairs_df = build_friend_pairs(spark, rows)
    candidate_count = 10 * 100 * 99
    monkeypatch.setattr(similarity, "TASK_PAIRS", 2500, raising=False)
    with measure_shuffle(spark) as shuffle_metrics:
        assert collect_sorted(
            rank_by_mutual_friends(pairs_df)
        ) == reference_suggestions(build_adjacency_sets(rows))
    assert shuffle_metrics["rows"] < candidate_count / 5
    partition_sizes = Counter(
        collect_sorted(
            find_mutual_friend_candidates(pairs_df, 5), "spark_partition_id()"
        )
    )
    assert (
        partition_sizes.total() == candidate_count
        and max(partition_sizes.values()) < 2 * 2500
    )


def test_tiled_join_matches_inner_join(spark):
    left_df = spark.range(60).selectExpr("least(id % 9, 3) AS key", "id AS one")
    right_df = spark.range(50).selectExpr("least(id % 7, 2) + 1 AS key", "id AS other")
    assert collect_sorted(
        tiled_join(left_df, right_df, "key", tile_size=8)
    ) == collect_sorted(left_df.join(right_df, "key"))


def test_candidate_generation_avoids_cross_join_of_hub_neighbors(spark):
    neighbors = [f"fan_{n:04}" for n in range(3000)]
    pairs_df = build_friend_pairs(
        spark,
        [("star", user) for user in neighbors]
        + [("other star", user) for user in neighbors[1000:]],
    )
    candidates = find_mutual_friend_candidates(pairs_df, places=5).collect()
    assert len(candidates) < 30 * len(neighbors)
    top_candidates = sorted(
        (-row.mutual_friends, row.candidate_id)
        for row in candidates
        if row.user_id == "fan_2999"
    )[:5]
    assert top_candidates == [(-2, user) for user in neighbors[1000:1005]]


@pytest.mark.parametrize("hub_degree", [6, 1000])
def test_similar_users_match_brute_force_jaccard(spark, hub_degree):
    eligible_pairs = combinations(
        sorted(user for user in FRIENDS_BY_USER if len(FRIENDS_BY_USER[user]) >= 3), 2
    )
    overlaps = [
        (
            a,
            b,
            len(FRIENDS_BY_USER[a] & FRIENDS_BY_USER[b]),
            len(FRIENDS_BY_USER[a] | FRIENDS_BY_USER[b]),
        )
        for a, b in eligible_pairs
    ]
    expected = [
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in overlaps
        if 2 * intersection >= union
    ]
    assert ("twin_a", "twin_b", 20, 1.0) in expected
    assert (
        collect_sorted(
            find_similar_users(
                build_friend_pairs(spark, FRIENDSHIP_ROWS), hub_degree=hub_degree
            )
        )
        == expected
    )


def reference_pagerank(edges) -> list[tuple]:
    users = {user for edge in edges for user in edge[:2]}
    out_weights, in_weights = Counter(), Counter()
    for user, author, weight in edges:
        out_weights[user] += weight
        in_weights[author] += weight
    scores = dict.fromkeys(users, 1 / len(users))
    for _ in range(20):
        next_scores = dict.fromkeys(
            users,
            (0.15 + 0.85 * sum(scores[user] for user in users - out_weights.keys()))
            / len(users),
        )
        for user, author, weight in edges:
            next_scores[author] += 0.85 * scores[user] * weight / out_weights[user]
        scores = next_scores
    return [(user, scores[user], in_weights[user]) for user in users]


def test_influence_pagerank_matches_reference(spark, small_data):
    edges_sql = "SELECT user_id, author_id, count(*) FROM interactions WHERE user_id <> author_id GROUP BY ALL"
    expected = reference_pagerank(
        run_sql(f"WITH {VALID_ROWS_CTES}, {INTERACTIONS_CTE} {edges_sql}", small_data)[
            1
        ]
    )
    assert_same_rows(
        collect_sorted(queries.influence_pagerank(spark, small_data)), expected
    )


def test_pagerank_without_dangling_nodes(spark):
    edges = [("", "b", 3), ("b", "", 1), ("c", "b", 2), ("c", "", 5)]
    scores_df = pagerank(
        make_df(spark, edges, "user_id string, author_id string, weight bigint")
    )
    assert_same_rows(collect_sorted(scores_df), reference_pagerank(edges))


def test_communities_have_high_modularity_and_are_deterministic(spark, small_data):
    friends = read_raw_friends(small_data)
    assignments = collect_sorted(queries.friend_circles(spark, small_data))
    members = defaultdict(set)
    for user, _, community, _ in assignments:
        members[community].add(user)
    assert [row[0] for row in assignments] == sorted(friends)
    assert all(
        community == min(users) and users <= search(friends, community)[0].keys()
        for community, users in members.items()
    )
    assert all(
        (degree, internal_degree) == (len(friends[u]), len(friends[u] & members[c]))
        for u, degree, c, internal_degree in assignments
    )

    total_degree = sum(map(len, friends.values()))
    null_model_fraction = sum(
        (sum(len(friends[user]) for user in users) / total_degree) ** 2
        for users in members.values()
    )
    assert (
        sum(row[3] for row in assignments) / total_degree - null_model_fraction >= 0.6
    )

    reversed_pairs_df = build_friend_pairs(
        spark, [(friend, user) for user in friends for friend in friends[user]]
    ).repartition(3)
    assert (
        collect_sorted(detect_communities(FriendGraph.of(reversed_pairs_df)))
        == assignments
    )


def test_community_detection_splits_hubs_without_reshuffling_edges(
    network, monkeypatch
):
    expected = collect_sorted(detect_communities(network))
    edge_dfs = []
    original_send = circles.send
    monkeypatch.setattr(circles, "SHARE_LINKS", 10)
    monkeypatch.setattr(
        circles,
        "send",
        lambda state_df, edges_df, *on: edge_dfs.append(edges_df)
        or original_send(state_df, edges_df, *on),
    )
    assert collect_sorted(detect_communities(network)) == expected
    shard_sizes_df = edge_dfs[0].groupBy("src", "share").count()
    assert (
        max(row["count"] for row in shard_sizes_df.collect())
        < len(FRIENDS_BY_USER["hub"]) / 2
    )
    assert (
        "Exchange" not in shard_sizes_df._jdf.queryExecution().executedPlan().toString()
    )
