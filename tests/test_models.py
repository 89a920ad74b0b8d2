"""Tests for model accuracy on held-out outcomes and for data leakage from after the cutoff."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from kithmart.entities import FRIEND
from kithmart.models import best_items, queries, recommend
from kithmart.models.embeddings import FIXED_POINT_SCALE, embed_bipartite_graph
from kithmart.models.linear import LinearModel
from kithmart.models.recommend import recommend_friends
from kithmart.sources.sql import ACTIVITY_CTE_TEMPLATE, VALID_ROWS_CTES
from kithmart.sources.tables import SourceTables
from tests.support import (
    at,
    make_df,
    landed,
    read_table,
    collect_sorted,
    run_sql,
    write_tables,
)

CUTOFF = at("09-01")


def area_under_curve(positive_scores, negative_scores) -> float:
    differences = np.subtract.outer(positive_scores, negative_scores)
    return float((differences > 0).mean() + (differences == 0).mean() / 2)


def cut_at(cutoff, data_dir, output_dir, *table_names) -> str:
    def is_before_cutoff(row):
        return (row.get("created_at") or row.get("joined_at") or cutoff) < cutoff

    tables = {
        name: [
            tuple(row.values())
            for row in read_table(data_dir, name)
            if is_before_cutoff(row)
        ]
        for name in table_names
    }
    return write_tables(output_dir, **tables)


def hit_ratio_vs_popularity(recommendations, edges) -> float:
    """Validate the recommendations and return their hit count divided by that of a top-5 popularity baseline."""
    known_items = defaultdict(set)
    for user, item, time in edges:
        if time < CUTOFF:
            known_items[user].add(item)
    holdout_edges = {
        (user, item) for user, item, _ in edges if item not in known_items.get(user, ())
    }
    item_degrees = Counter(item for items in known_items.values() for item in items)
    popular_items = sorted(item_degrees, key=lambda item: (-item_degrees[item], item))

    assert [row[:2] for row in recommendations] == [
        (user, rank) for user in sorted(known_items) for rank in range(1, 6)
    ]
    assert len({(row[0], row[2]) for row in recommendations}) == len(recommendations)
    for index, (user, rank, item, score, is_hit) in enumerate(recommendations):
        assert item in item_degrees and item not in known_items[user] and item != user
        assert math.isfinite(score) and (
            rank == 1 or score <= recommendations[index - 1][3]
        )
        assert is_hit == ((user, item) in holdout_edges)
    baseline_edges = (
        (user, item)
        for user in known_items
        for item in [
            i for i in popular_items if i not in known_items[user] and i != user
        ][:5]
    )
    return sum(row[4] for row in recommendations) / sum(
        edge in holdout_edges for edge in baseline_edges
    )


def patch_classifier_weights(monkeypatch, *weights) -> None:
    model = LinearModel(-5.0, dict(zip(recommend.FEATURES, weights)))
    monkeypatch.setattr(recommend, "fit_classifier", lambda *_: model)


def test_churn_predictions_meet_auc_threshold_without_leakage(
    spark, small_data, tmp_path
):
    predictions = collect_sorted(queries.predict_churn(spark, small_data))
    churned_scores, retained_scores = (
        [score for _, churned, score in predictions if churned is label]
        for label in (True, False)
    )
    assert area_under_curve(churned_scores, retained_scores) >= 0.7

    tables = ("raw_posts", "raw_comments", "raw_reactions")
    rows = [row for name in tables for row in read_table(small_data, name)]
    actions = [row for row in rows if None not in (row["user_id"], row["created_at"])]
    active_before = {
        row["user_id"] for row in actions if at("08-02") <= row["created_at"] < CUTOFF
    }
    active_after = {
        row["user_id"] for row in actions if CUTOFF <= row["created_at"] < at("10-01")
    }
    assert [row[:2] for row in predictions] == sorted(
        (user, user not in active_after) for user in active_before
    )

    history_dir = cut_at(CUTOFF, small_data, tmp_path, *tables)
    assert collect_sorted(queries.predict_churn(spark, history_dir)) == [
        (user, True, score) for user, _, score in predictions
    ]


def test_friend_predictions_beat_popularity_baseline_without_leakage(
    spark, small_data, tmp_path
):
    rows = [
        row for row in read_table(small_data, "raw_friends") if None not in row.values()
    ]
    edges = [(a, b, time) for _, a, b, time, _ in map(dict.values, rows) if a != b]
    predictions = collect_sorted(queries.predict_friend_links(spark, small_data))
    assert (
        hit_ratio_vs_popularity(
            predictions, edges + [(b, a, time) for a, b, time in edges]
        )
        >= 2
    )
    history_dir = cut_at(CUTOFF, small_data, tmp_path, "raw_friends")
    assert collect_sorted(queries.predict_friend_links(spark, history_dir)) == [
        (*row[:4], False) for row in predictions
    ]


def test_friend_predictions_are_independent_of_hub_degree_threshold(spark, small_data):
    friends_df = SourceTables(spark, small_data).landed(FRIEND)
    assert collect_sorted(
        recommend_friends(friends_df, CUTOFF, hub_degree=20)
    ) == collect_sorted(recommend_friends(friends_df, CUTOFF))


@pytest.mark.parametrize("hub_degree, weight", [(1000, 2.0), (20, 2.0), (20, -2.0)])
def test_friend_predictions_match_brute_force_top_k(
    spark, tmp_path, monkeypatch, hub_degree, weight
):
    # The model scores newer users higher, and the hub's newest friends have the largest IDs.
    edges = [("hub", f"u{n:02}", at(f"08-{1 + n // 3:02}")) for n in range(80)]
    edges += [(f"u{n:02}", f"v{n % 7}", at("07-01")) for n in range(20)]
    patch_classifier_weights(monkeypatch, weight, 0.3, 0.0, -1.0, 0.0, 0.0)
    friends, tenure_days = defaultdict(set), Counter()
    for user, friend, time in edges + [(b, a, time) for a, b, time in edges]:
        friends[user].add(friend)
        tenure_days[user] = max(tenure_days[user], (CUTOFF - time).days)

    def score(user, candidate):
        partial_logit = weight * len(
            friends[user] & friends[candidate]
        ) ** 0.5 + 0.3 * math.log(len(friends[candidate]))
        return 1 / (1 + math.exp(5 - partial_logit + math.log(tenure_days[candidate])))

    expected = []
    for user in sorted(friends):
        ranked = sorted(
            friends.keys() - friends[user] - {user},
            key=lambda candidate: (-score(user, candidate), candidate),
        )
        expected += [
            (user, rank, candidate, pytest.approx(score(user, candidate)))
            for rank, candidate in enumerate(ranked[:5], 1)
        ]
    raw_friends_df = SourceTables(
        spark, write_tables(tmp_path, raw_friends=landed(*edges))
    ).landed(FRIEND)
    assert [
        row[:4]
        for row in collect_sorted(
            recommend_friends(raw_friends_df, CUTOFF, hub_degree=hub_degree)
        )
    ] == expected


def test_hub_neighbors_are_not_cross_joined_when_mutual_friend_weight_is_negative(
    spark,
):
    edges = [
        (f"hub_{hub}", f"u{n:03}")
        for n in range(600)
        for hub in (1, 2, 3)
        if n % hub == 0
    ]
    edges += [(f"u{n:03}", f"u{n * 7 + 1:03}") for n in range(80)]
    friends = defaultdict(set)
    for user, friend in edges + [edge[::-1] for edge in edges]:
        friends[user].add(friend)
    rows = [(user, friend, at("07-01")) for user in friends for friend in friends[user]]
    edges_df = make_df(
        spark, rows, "user_id string, item_id string, since timestamp_ntz"
    )
    snapshot = recommend.GraphSnapshot.of(edges_df, CUTOFF.date())
    model = LinearModel(0.0, {recommend.CLOSENESS_FEATURE: -0.5, "ln(item_ties)": 1.0})
    candidates = collect_sorted(
        recommend._generate_friend_candidates(snapshot, model, 5, 50),
        "user_id",
        "item_id",
        "closeness",
    )
    assert len(candidates) < 50 * len(friends)
    assert all(
        closeness == len(friends[user] & friends[candidate])
        for user, candidate, closeness in candidates
    )

    def get_sort_key(user, candidate):
        return (
            0.5 * len(friends[user] & friends[candidate]) ** 0.5
            - math.log(len(friends[candidate])),
            candidate,
        )

    candidate_pairs = {row[:2] for row in candidates}
    for user in friends:
        top_k = sorted(
            get_sort_key(user, candidate)
            for candidate in friends.keys() - friends[user] - {user}
        )[:5]
        assert {(user, candidate) for _, candidate in top_k} <= candidate_pairs


def test_candidates_with_equal_closeness_are_pruned_to_top_k(spark):
    edges = [("host", f"u{n:03}", at("07-01")) for n in range(200)]
    rows = edges + [(friend, user, time) for user, friend, time in edges]
    edges_df = make_df(
        spark, rows, "user_id string, item_id string, since timestamp_ntz"
    )
    snapshot = recommend.GraphSnapshot.of(edges_df, CUTOFF.date())
    candidates_df = recommend._generate_friend_candidates(
        snapshot, LinearModel(0.0, {recommend.CLOSENESS_FEATURE: 1.0}), 5, 1000
    )
    assert collect_sorted(
        candidates_df.filter("user_id = 'u150' AND closeness = 1"), "item_id"
    ) == [(f"u00{n}",) for n in range(5)]
    assert candidates_df.count() < 10 * len(edges)


def test_community_recommendations_match_brute_force_top_k(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    memberships = {
        f"u{n:03}": {f"c{n % 10 * 30 + rng.randrange(35):03}" for _ in range(5)}
        for n in range(200)
    }
    memberships["keen"] = {f"c{n:03}" for n in range(3, 305)}
    edges = [
        (user, item) for user, items in memberships.items() for item in sorted(items)
    ]
    patch_classifier_weights(monkeypatch, 1.0, 0.5, 0.0, 0.0, 0.0, 0.0)
    user_vectors, item_vectors = (
        dict(df.collect())
        for df in embed_bipartite_graph(
            make_df(spark, edges, "user_id string, item_id string")
        )
    )
    member_counts = Counter(item for _, item in edges)

    def score(user, item):
        cosine = np.clip(
            np.dot(user_vectors[user], item_vectors[item]) / FIXED_POINT_SCALE**2, 0, 1
        )
        return 1 / (
            1 + math.exp(5 - 4 * cosine**4 - 0.5 * math.log(member_counts[item]))
        )

    expected = []
    for user in sorted(memberships):
        ranked = sorted(
            member_counts.keys() - memberships[user],
            key=lambda item: (-score(user, item), item),
        )
        expected += [
            (user, rank, item, pytest.approx(score(user, item)))
            for rank, item in enumerate(ranked[:5], 1)
        ]
    data_dir = write_tables(
        tmp_path,
        raw_group_members=landed(*[(item, user, at("08-20")) for user, item in edges]),
    )
    assert [
        row[:4]
        for row in collect_sorted(queries.recommend_communities(spark, data_dir))
    ] == expected


@pytest.mark.parametrize("bonus", [3.0, 0.0, -1.0])
def test_find_top_items_returns_top_k_per_item_block(spark, monkeypatch, bonus):
    monkeypatch.setattr(best_items, "SLAB_ITEMS", 500)
    directions = np.random.default_rng(1).normal(size=(460, 4))
    vectors = np.rint(
        directions
        / np.linalg.norm(directions, axis=1, keepdims=True)
        * FIXED_POINT_SCALE
    ).astype(int)
    user_vectors = vectors[:60]
    item_vectors = vectors[60:].repeat(2, axis=0)
    item_bias = -(np.arange(len(item_vectors)) // 50) / 4
    user_rows = [
        (str(user), vector.tolist(), 1 + user % 7)
        for user, vector in enumerate(user_vectors)
    ]
    item_rows = [
        (str(item), vector.tolist(), item_bias[item], item + 1)
        for item, vector in enumerate(item_vectors)
    ]
    input_dfs = (
        make_df(
            spark, user_rows, "user_id string, vector array<bigint>, wanted bigint"
        ),
        make_df(
            spark,
            item_rows,
            "item_id string, item_vector array<bigint>, appeal double, rank bigint",
        ),
    )
    expected = []
    for user, cosines in enumerate(
        np.clip(user_vectors @ item_vectors.T / FIXED_POINT_SCALE**2, 0, 1)
    ):
        ranked = np.lexsort((-cosines, -(item_bias + bonus * cosines**4)))
        expected += [
            (user, item)
            for block in (0, 1)
            for item in ranked[ranked % 2 == block][: 1 + user % 7]
        ]
    assert collect_sorted(
        best_items.find_top_items(*input_dfs, bonus, 4, FIXED_POINT_SCALE),
        "int(user_id)",
        "int(item_id)",
    ) == sorted(expected)


def test_community_recommendations_beat_popularity_baseline_on_large_dataset(
    spark, large_data
):
    rows = [
        row
        for row in read_table(large_data, "raw_group_members")
        if None not in row.values()
    ]
    edges = [(row["user_id"], row["community_id"], row["joined_at"]) for row in rows]
    assert (
        hit_ratio_vs_popularity(
            collect_sorted(queries.recommend_communities(spark, large_data)), edges
        )
        > 1.5
    )


def test_community_recommendations_beat_popularity_baseline_without_leakage(
    spark, small_data, tmp_path
):
    rows = [
        row
        for row in read_table(small_data, "raw_group_members")
        if None not in row.values()
    ]
    recommendations = collect_sorted(queries.recommend_communities(spark, small_data))
    edges = [(row["user_id"], row["community_id"], row["joined_at"]) for row in rows]
    assert hit_ratio_vs_popularity(recommendations, edges) > 1
    history_dir = cut_at(CUTOFF, small_data, tmp_path, "raw_group_members")
    assert collect_sorted(queries.recommend_communities(spark, history_dir)) == [
        (*row[:4], False) for row in recommendations
    ]


def test_all_eligible_users_are_recommended_when_training_data_is_sparse(
    spark, tmp_path
):
    friends = landed(("a", "b", at("08-20")), ("c", "", at("08-21")), ("a", None, None))
    data_dir = write_tables(tmp_path, raw_friends=friends)
    recommendations = collect_sorted(
        queries.predict_friend_links(spark, data_dir), "user_id", "candidate_id"
    )
    assert recommendations == sorted(
        pair
        for user in "ab"
        for candidate in ("c", "")
        for pair in ((user, candidate), (candidate, user))
    )


def test_engagement_predictions_beat_mean_baseline_without_leakage(
    spark, large_data, tmp_path
):
    predictions = collect_sorted(queries.predict_post_engagement(spark, large_data))
    responders_sql = f"""WITH {VALID_ROWS_CTES}
        SELECT p.post_id, count(DISTINCT r.user_id) FROM posts p LEFT JOIN (
            SELECT post_id, user_id, created_at FROM raw_comments
            UNION ALL SELECT target_id, user_id, created_at FROM raw_reactions WHERE target_type = 'post') r
        ON r.post_id = p.post_id AND r.created_at >= p.created_at AND r.created_at < p.created_at + INTERVAL 24 HOURS
        WHERE p.created_at::DATE BETWEEN '2024-09-01' AND '2024-09-29' GROUP BY p.post_id"""
    assert [row[:2] for row in predictions] == run_sql(responders_sql, large_data)[1]
    actual = np.log1p([row[1] for row in predictions])
    predicted = np.array([row[2] for row in predictions])
    assert np.mean((actual - predicted) ** 2) <= 0.9 * actual.var()

    cutoff = at("09-10 12:00")
    history_dir = cut_at(
        cutoff, large_data, tmp_path, "raw_posts", "raw_comments", "raw_reactions"
    )
    (tmp_path / "raw_posts.parquet").write_bytes(
        Path(large_data, "raw_posts.parquet").read_bytes()
    )
    future_post_ids = {
        row["post_id"]
        for row in read_table(history_dir, "raw_posts")
        if (row["created_at"] or CUTOFF) > cutoff
    }
    history_predictions = collect_sorted(
        queries.predict_post_engagement(spark, history_dir)
    )
    assert [
        row[::2] for row in history_predictions if row[0] not in future_post_ids
    ] == [row[::2] for row in predictions if row[0] not in future_post_ids]


def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(
    spark, small_data
):
    users = collect_sorted(queries.segment_users(spark, small_data))
    count_exprs = ", ".join(
        f"count(*) FILTER (kind = '{kind}')" for kind in ("post", "comment", "reaction")
    )
    sql = f"WITH {VALID_ROWS_CTES}, {ACTIVITY_CTE_TEMPLATE.format('')} SELECT user_id, {count_exprs} FROM activity GROUP BY user_id"
    assert [row[:4] for row in users] == run_sql(sql, small_data)[1]
    points = np.log1p([row[1:4] for row in users])
    segments = np.array([row[4] for row in users])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("sizes, used", [([1, 1, 2], 2), ([1, 1, 1, 2, 3, 4, 50], 4)])
def test_segmentation_uses_as_many_segments_as_possible(spark, tmp_path, sizes, used):
    posts = [
        (f"{user} {n}", f"u{user}", "", at("07-01"))
        for user, post_count in enumerate(sizes)
        for n in range(post_count)
    ]
    data_dir = write_tables(tmp_path, raw_posts=landed(*posts))
    assignments = set(
        collect_sorted(queries.segment_users(spark, data_dir), "posts", "segment")
    )
    assert len(assignments) == len(set(sizes))
    assert {segment for _, segment in assignments} == set(range(used))


def test_embedding_similarity_ranks_future_friends_above_random_pairs(
    spark, small_data, tmp_path
):
    history_dir = cut_at(
        CUTOFF, small_data, tmp_path, "raw_friends", "raw_group_members"
    )
    vectors = {
        user: np.array(vector)
        for user, vector in queries.user_graph_embeddings(spark, history_dir).collect()
    }
    assert all(
        np.linalg.norm(vector) == pytest.approx(1, abs=1e-5)
        for vector in vectors.values()
    )

    def read_friend_pairs(data_dir):
        return {
            frozenset((row["user_id"], row["friend_id"]))
            for row in read_table(data_dir, "raw_friends")
        }

    def cosine_similarity(pair):
        return np.dot(*(vectors[user] for user in pair))

    rng, users = random.Random(1), sorted(vectors)
    future_pairs = [
        pair
        for pair in read_friend_pairs(small_data) - read_friend_pairs(history_dir)
        if len(pair & vectors.keys()) == 2
    ]
    random_pairs = [rng.sample(users, 2) for _ in range(1000)]
    assert (
        area_under_curve(
            list(map(cosine_similarity, future_pairs)),
            list(map(cosine_similarity, random_pairs)),
        )
        >= 0.75
    )
