"""Friend and community recommendations.

Both use timestamped user-item edges. A logistic regression model, trained on the edges created in the 30 days before
the cutoff, ranks all items that a user has no edge to. An item is pruned only if it provably cannot reach the user's
top N. Edges created after the cutoff are used only to report which recommendations came true.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exp, expr, lit

from kithmart.entities import FRIEND, GROUP_MEMBER
from kithmart.functions.measures import totals
from kithmart.functions.times import DateLike, as_date, is_before_day
from kithmart.models.best_items import find_top_items
from kithmart.models.embeddings import (
    FIXED_POINT_SCALE,
    cosine_similarity_sql,
    embed_bipartite_graph,
)
from kithmart.models.linear import LinearModel, fit_classifier, quantize_feature_sql
from kithmart.network.friendships import symmetrize_pairs, order_endpoints
from kithmart.network.similarity import (
    HUB_DEGREE_THRESHOLD,
    find_mutual_friend_candidates,
)
from kithmart.operators.combine import join_dimension, union_all
from kithmart.operators.lineage import materialize, materialize_all
from kithmart.operators.overlap import count_set_overlaps
from kithmart.operators.ranking import (
    explode_range,
    add_global_row_number,
    add_running_sums,
    top_n_per_key,
)
from kithmart.session import map_concurrently, get_shuffle_partitions, run_concurrently

EDGE_KEYS = ["user_id", "item_id"]
TRAINING_DAYS = 30
EMBEDDING_DIMENSIONS = 32
SAMPLES_PER_USER = 64
# Closeness of a user and a community whose embeddings have a cosine similarity of 1.
MAX_CLOSENESS = 16
# Cosine similarities cluster near 1, so a high exponent is needed to separate the best matches.
COSINE_POWER = 8
CLOSENESS_FEATURE = "sqrt(closeness)"
SHARED_HUB_COUNT_EXPR = "zeroifnull(array_size(array_intersect(user_hubs, item_hubs)))"
RANKS_PER_BAND = 65_536
# Item and user columns, mapped to the feature expression derived from each.
ITEM_FEATURES = {
    "item_ties": "ln(item_ties)",
    "item_recent_ties": "log1p(item_recent_ties)",
    "item_age": "ln(least(item_age, 90))",
}
USER_FEATURES = {
    "user_ties": "ln(user_ties)",
    "user_recent_ties": "log1p(user_recent_ties)",
}
FEATURES = (CLOSENESS_FEATURE, *ITEM_FEATURES.values(), *USER_FEATURES.values())


@dataclass(frozen=True)
class GraphSnapshot:
    """The edges (``ties``) created before a given day, with user and item features as of that day."""

    ties: DataFrame
    users: DataFrame
    items: DataFrame

    @classmethod
    def of(cls, edges: DataFrame, day: date) -> GraphSnapshot:
        edges = edges.filter(is_before_day("since", day)).selectExpr(
            *EDGE_KEYS, f"datediff(DATE '{day}', since) AS age"
        )
        feature_dfs = (
            edges.groupBy(f"{side}_id").agg(
                expr(f"count(*) AS {side}_ties"),
                expr(f"count_if(age <= {TRAINING_DAYS}) AS {side}_recent_ties"),
                expr(f"max(age) AS {side}_age"),
            )
            for side in ("user", "item")
        )
        return cls(edges.select(*EDGE_KEYS), *materialize_all(*feature_dfs))

    def with_features(self, pairs: DataFrame) -> DataFrame:
        return join_dimension(
            join_dimension(pairs, self.items, "item_id"), self.users, "user_id"
        )

    def items_by(self, score: Column) -> DataFrame:
        """Return the items with a ``rank`` column, ordered by descending ``score`` and then by id."""
        scored = self.items.withColumn("merit", score)
        return materialize(
            add_global_row_number(scored, [desc("merit"), "item_id"], "rank").drop(
                "merit"
            )
        )


def recommend_friends(
    friends: DataFrame,
    cutoff: DateLike,
    places: int = 5,
    hub_degree: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return the exact top ``places`` non-friends by model score for each user with a friend before ``cutoff``.

    Closeness is the number of mutual friends. The model is trained on all friends of friends and on the most popular
    users. ``hub_degree`` affects only the execution strategy, not the result.
    """
    pairs = friends.filter(FRIEND.is_complete).filter("user_id <> friend_id")
    pairs = pairs.groupBy(*order_endpoints("user_id", "friend_id")).agg(
        F.min("created_at").alias("since")
    )
    edges = materialize(symmetrize_pairs(pairs, "since").toDF(*EDGE_KEYS, "since"))
    training, current = _build_snapshots(edges, as_date(cutoff))
    model = fit_classifier(
        _build_friend_examples(training, current.ties, places, hub_degree),
        FEATURES,
        "formed > 0",
        "copies",
    )
    ranked = _select_top_candidates(
        current.with_features(
            _generate_friend_candidates(current, model, places, hub_degree)
        ),
        model,
        places,
    )
    return _add_outcomes(ranked, edges).toDF(
        "user_id", "place", "candidate_id", "score", "became_friends"
    )


def recommend_memberships(
    members: DataFrame,
    cutoff: DateLike,
    places: int = 5,
    samples_per_user: int = SAMPLES_PER_USER,
) -> DataFrame:
    """Return the exact top ``places`` unjoined communities by model score for each user in one before ``cutoff``.

    User and community embeddings are computed from all memberships, and closeness increases with their cosine
    similarity. The model is trained on every new membership, plus ``samples_per_user`` hash-sampled negatives per
    user, weighted to represent all unjoined communities.
    """
    edges = members.filter(GROUP_MEMBER.is_complete).groupBy(
        "user_id", col("community_id").alias("item_id")
    )
    edges = materialize(edges.agg(F.min("joined_at").alias("since")))
    training, current = map_concurrently(
        edges.sparkSession, _add_embeddings, _build_snapshots(edges, as_date(cutoff))
    )
    model = fit_classifier(
        _build_membership_examples(training, current.ties, samples_per_user),
        FEATURES,
        "formed",
        "copies",
    )
    ranked = _select_top_candidates(
        _generate_community_candidates(current, model, places), model, places
    )
    return _add_outcomes(ranked, edges).toDF(
        "user_id", "place", "community_id", "score", "joined_later"
    )


def _build_snapshots(edges: DataFrame, cutoff: date) -> list[GraphSnapshot]:
    """Build graph snapshots at the start of the training window and at the cutoff."""
    days = [cutoff - timedelta(TRAINING_DAYS), cutoff]
    return map_concurrently(
        edges.sparkSession, lambda day: GraphSnapshot.of(edges, day), days
    )


def _partial_log_odds(model: LinearModel, features: Iterable[str]) -> Column:
    return LinearModel(
        0.0, {feature: model.weights.get(feature, 0.0) for feature in features}
    ).value()


def _item_log_odds(model: LinearModel) -> Column:
    """Return the part of the log odds that depends only on item features (the ``appeal`` column)."""
    return _partial_log_odds(model, ITEM_FEATURES.values())


def _predict_probability(model: LinearModel, item_log_odds: Column) -> Column:
    """Return the predicted probability. ``item_log_odds`` is added as one term, so rounding preserves monotonicity."""
    return 1 / (
        1
        + exp(
            -(
                model.intercept
                + _partial_log_odds(model, [*USER_FEATURES.values(), CLOSENESS_FEATURE])
                + item_log_odds
            )
        )
    )


def _select_top_candidates(
    candidates: DataFrame, model: LinearModel, places: int
) -> DataFrame:
    scored = candidates.select(
        *EDGE_KEYS,
        "closeness",
        *ITEM_FEATURES,
        *USER_FEATURES,
        _item_log_odds(model).alias("appeal"),
    )
    order_by = [desc("score"), desc("closeness"), desc("appeal"), "item_id"]
    return top_n_per_key(
        scored.withColumn("score", _predict_probability(model, col("appeal"))),
        ["user_id"],
        order_by,
        places,
    )


def _add_outcomes(ranked: DataFrame, edges: DataFrame) -> DataFrame:
    return ranked.join(edges, EDGE_KEYS, "left").selectExpr(
        "user_id", "place", "item_id", "score", "since IS NOT NULL"
    )


def _get_top_ranked_items(
    users: DataFrame, ranked_items: DataFrame, count: str
) -> DataFrame:
    return join_dimension(
        explode_range(users, count, "rank"), ranked_items, "rank"
    ).select(*EDGE_KEYS)


def _count_set_overlaps(memberships: DataFrame) -> DataFrame:
    """Count the shared elements of each pair of overlapping sets, in both directions, from (set, element) rows."""
    return symmetrize_pairs(
        count_set_overlaps(memberships, *memberships.columns).toDF(
            "user_a", "user_b", "shared"
        ),
        "shared",
    )


def _compute_non_hub_closeness(day: GraphSnapshot, hubs: DataFrame) -> DataFrame:
    return _count_set_overlaps(
        join_dimension(day.ties, hubs, "item_id", "left_anti").select(*EDGE_KEYS)
    ).toDF(*EDGE_KEYS, "closeness")


def _get_hub_neighbors(day: GraphSnapshot, hubs: DataFrame) -> DataFrame:
    """Return each user who is friends with a hub, with a sorted array of their ``hubs``."""
    edges_by_user = join_dimension(day.ties, hubs, "item_id").groupBy("user_id")
    return materialize(
        edges_by_user.agg(expr("sort_array(collect_list(item_id)) AS hubs"))
    )


def _add_hub_lists(rows: DataFrame, hub_neighbors: DataFrame, *sides: str) -> DataFrame:
    for side in sides:
        rows = join_dimension(
            rows, hub_neighbors.toDF(f"{side}_id", "hubs"), f"{side}_id", "left"
        )
        rows = rows.withColumn(f"{side}_hubs", expr("coalesce(hubs, array())")).drop(
            "hubs"
        )
    return rows


def _build_friend_examples(
    day: GraphSnapshot, later_edges: DataFrame, places: int, hub_degree: int
) -> DataFrame:
    """Build training examples from friends of friends and popular non-friends, with label ``formed`` and weight ``copies``.

    Pairs that share a hub are counted in aggregate, as negatives whose only mutual friends are hubs. Any pair with
    more specific data is subtracted from that count with a weight of -1 and, if eligible, gets its own row.
    """
    hubs = day.items.filter(f"item_ties > {hub_degree}").select("item_id")
    non_hub_pairs, popular_pairs = run_concurrently(
        later_edges.sparkSession,
        lambda: _compute_non_hub_closeness(day, hubs),
        lambda: _get_top_ranked_items(
            day.users, day.items_by(col("item_ties")), f"user_ties + {places + 1}"
        ),
    )
    self_pairs = day.users.selectExpr("user_id", "user_id AS item_id")
    pairs_by_flag = {
        "offered": union_all([non_hub_pairs, popular_pairs]),
        "taken": union_all([day.ties, self_pairs]),
        "formed": later_edges,
    }
    pairs = union_all(df.withColumn(flag, lit(1)) for flag, df in pairs_by_flag.items())
    pairs = day.with_features(
        pairs.groupBy(*EDGE_KEYS).agg(*totals("closeness", *pairs_by_flag))
    ).withColumn("copies", lit(1))
    if hubs.isEmpty():
        return pairs.filter("taken = 0 AND offered > 0")

    hub_neighbors = _get_hub_neighbors(day, hubs)
    pairs = _add_hub_lists(pairs, hub_neighbors, "user", "item")
    shared_hub_count = expr(SHARED_HUB_COUNT_EXPR)
    pair_examples = pairs.withColumn(
        "closeness", col("closeness") + shared_hub_count
    ).filter("taken = 0 AND offered + closeness > 0")
    corrections = pairs.filter(shared_hub_count > 0).withColumns(
        {"closeness": shared_hub_count, "copies": lit(-1)}
    )
    return union_all(
        [
            pair_examples,
            union_all([_count_hub_pairs(day, hub_neighbors), corrections]).withColumn(
                "formed", lit(0)
            ),
        ]
    )


def _count_hub_pairs(day: GraphSnapshot, hub_neighbors: DataFrame) -> DataFrame:
    """Count the ordered pairs that share hubs, grouping users by hub set and quantized features before pairing."""

    def group_by_hubs_and_features(
        rows: DataFrame, side: str, features: Mapping[str, str]
    ) -> DataFrame:
        rows = rows.join(hub_neighbors.toDF(f"{side}_id", f"{side}_hubs"), f"{side}_id")
        feature_bins = [
            expr(quantize_feature_sql(feature)).alias(f"{name}_cell")
            for name, feature in features.items()
        ]
        representative_values = [F.min(name).alias(name) for name in features]
        return rows.groupBy(f"{side}_hubs", *feature_bins).agg(
            *representative_values, expr(f"count(*) AS {side}s")
        )

    hub_sets = hub_neighbors.select("hubs").distinct()
    overlaps = _count_set_overlaps(hub_sets.selectExpr("hubs", "explode(hubs) AS hub"))
    overlaps = overlaps.union(hub_sets.selectExpr("hubs", "hubs", "size(hubs)")).toDF(
        "user_hubs", "item_hubs", "closeness"
    )
    item_groups = join_dimension(
        overlaps,
        group_by_hubs_and_features(day.items, "item", ITEM_FEATURES),
        "item_hubs",
    )
    item_groups = item_groups.groupBy(
        "user_hubs", "closeness", *[f"{name}_cell" for name in ITEM_FEATURES]
    )
    item_groups = item_groups.agg(
        *[F.min(name).alias(name) for name in ITEM_FEATURES], *totals("items")
    )
    group_pairs = join_dimension(
        item_groups,
        group_by_hubs_and_features(day.users, "user", USER_FEATURES),
        "user_hubs",
    )
    return group_pairs.selectExpr(
        "closeness", *ITEM_FEATURES, *USER_FEATURES, "users * items AS copies"
    )


def _generate_friend_candidates(
    day: GraphSnapshot, model: LinearModel, places: int, hub_degree: int
) -> DataFrame:
    """Generate non-friend candidates that include each user's top ``places`` with their exact ``closeness``.

    At equal closeness, only the item log odds determine the order. Users are therefore renumbered by item log odds,
    so only the lowest numbers at each closeness, among a hub's friends, and among users with no mutual friends can
    reach the top N.
    """
    ranked_items = day.items_by(_item_log_odds(model)).select("item_id", "rank")
    if model.weights.get(CLOSENESS_FEATURE, 0) < 0:
        return _generate_distant_candidates(day, ranked_items, places, hub_degree)
    pairs = join_dimension(day.ties, ranked_items.toDF("user_id", "user_a"), "user_id")
    pairs = join_dimension(
        pairs, ranked_items.toDF("item_id", "user_b"), "item_id"
    ).filter("user_a < user_b")
    candidates = find_mutual_friend_candidates(
        pairs.select("user_a", "user_b"), places, hub_degree
    )
    candidates = top_n_per_key(
        candidates, ["user_id", "mutual_friends"], ["candidate_id"], places
    ).drop("place")
    candidates = candidates.toDF("user_rank", "item_rank", "closeness")
    for side in ("user", "item"):
        candidates = join_dimension(
            candidates, ranked_items.toDF(f"{side}_id", f"{side}_rank"), f"{side}_rank"
        )
    return _exclude_existing_friends(
        day,
        candidates,
        _get_top_ranked_items(day.users, ranked_items, f"user_ties + {places + 1}"),
    )


def _exclude_existing_friends(day: GraphSnapshot, *offered: DataFrame) -> DataFrame:
    pairs = union_all([*offered, day.ties.withColumn("taken", lit(1))]).groupBy(
        *EDGE_KEYS
    )
    return pairs.agg(*totals("closeness", "taken")).filter(
        "taken = 0 AND user_id <> item_id"
    )


def _generate_distant_candidates(
    day: GraphSnapshot, ranked_items: DataFrame, places: int, hub_degree: int
) -> DataFrame:
    """Variant of ``_generate_friend_candidates`` for a model with a negative weight on mutual friends.

    Candidates that share the same number of hubs with a user are ranked by item log odds. Only the user's friends and
    candidates with a non-hub mutual friend can be skipped in such a ranking, which bounds how deep it must be read.
    """
    hubs = day.items.filter(f"item_ties > {hub_degree}").select("item_id")
    non_hub_pairs = materialize(_compute_non_hub_closeness(day, hubs))
    hub_neighbors = _get_hub_neighbors(day, hubs)
    users = _add_hub_lists(
        join_dimension(
            day.users, non_hub_pairs.groupBy("user_id").count(), "user_id", "left"
        ),
        hub_neighbors,
        "user",
    )
    limit_expr = f"user_ties + zeroifnull(count) + {places + 1} AS wanted"
    users = materialize(users.selectExpr("user_id", "user_hubs", limit_expr))
    rankings = _rank_items_per_hub_set(
        users, materialize(_add_hub_lists(ranked_items, hub_neighbors, "item"))
    )
    top_items = join_dimension(
        explode_range(users, "wanted", "position"), rankings, ["user_hubs", "position"]
    ).select(*EDGE_KEYS)
    pairs = _add_hub_lists(
        _exclude_existing_friends(day, non_hub_pairs, top_items),
        hub_neighbors,
        "user",
        "item",
    )
    return pairs.selectExpr(
        *EDGE_KEYS, f"closeness + {SHARED_HUB_COUNT_EXPR} AS closeness"
    )


def _rank_items_per_hub_set(users: DataFrame, ranked_items: DataFrame) -> DataFrame:
    """For each ``user_hubs`` set, return the items with their ``position`` among those sharing the same number of hubs.

    The ranking is scanned once per hub set, in batches of increasing size, until the number of items with no shared
    hubs reaches the largest ``wanted`` of the set's users. Later items cannot have higher log odds or lower closeness.
    """
    item_count, batches = ranked_items.count(), []
    pending = users.groupBy("user_hubs").agg(
        expr("max(wanted) AS missing"), expr("0L AS passed")
    )
    while not batches or not pending.isEmpty():
        offsets = explode_range(
            pending, f"least(4 * (passed + missing), {item_count} - passed)", "step"
        )
        batch = join_dimension(
            offsets.selectExpr("*", "passed + step AS rank"), ranked_items, "rank"
        )
        batch = materialize(
            batch.selectExpr(
                "user_hubs",
                "missing",
                "rank",
                "item_id",
                f"{SHARED_HUB_COUNT_EXPR} AS shared",
            )
        )
        batches.append(batch.withColumn("one", lit(1)))
        progress_aggs = expr("max(missing) - count_if(shared = 0) AS missing"), expr(
            "max(rank) AS passed"
        )
        pending = (
            batch.groupBy("user_hubs")
            .agg(*progress_aggs)
            .filter(f"missing > 0 AND passed < {item_count}")
        )
    band = expr(f"rank DIV {RANKS_PER_BAND}")
    rankings = add_running_sums(
        union_all(batches), ["user_hubs", "shared"], band, ["rank"], {"position": "one"}
    )
    return rankings.select("user_hubs", "position", "item_id")


def _add_embeddings(day: GraphSnapshot) -> GraphSnapshot:
    user_embeddings, item_embeddings = embed_bipartite_graph(
        day.ties, EMBEDDING_DIMENSIONS
    )
    item_embeddings = item_embeddings.toDF("item_id", "item_vector")
    return GraphSnapshot(
        day.ties,
        *materialize_all(
            day.users.join(user_embeddings, "user_id"),
            day.items.join(item_embeddings, "item_id"),
        ),
    )


def _add_closeness(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", f"{MAX_CLOSENESS} * pow(greatest(cosine, 0), {COSINE_POWER}) AS closeness"
    )


def _add_cosine(pairs: DataFrame) -> DataFrame:
    """Return the pairs and their features, replacing the two embeddings with their ``cosine`` similarity."""
    similarity_sql = cosine_similarity_sql(
        "vector", "item_vector", EMBEDDING_DIMENSIONS
    )
    return pairs.selectExpr(
        *EDGE_KEYS, *ITEM_FEATURES, *USER_FEATURES, f"{similarity_sql} AS cosine"
    )


def _exclude_existing_edges(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Filter with a left join, as Spark would push an anti join below ``_add_cosine`` and shuffle both embeddings."""
    return (
        pairs.join(edges.withColumn("tied", lit(True)), EDGE_KEYS, "left")
        .filter("tied IS NULL")
        .drop("tied")
    )


def _build_membership_examples(
    day: GraphSnapshot, later_edges: DataFrame, samples_per_user: int
) -> DataFrame:
    """Build training examples from new memberships and systematically sampled negatives.

    Every n-th community by size is sampled from a per-user offset and given a weight (``copies``) of n.
    ``later_edges`` contains the snapshot's edges and those created since.
    """
    stride = day.items.count() // samples_per_user + 1
    users = day.users.repartition(
        get_shuffle_partitions(later_edges.sparkSession), "user_id"
    )
    items = day.items_by(col("item_ties")).selectExpr(
        "*", f"(rank - 1) % {stride} AS start"
    )
    sampled = _add_cosine(
        join_dimension(
            users.selectExpr("*", f"pmod(xxhash64(user_id), {stride}) AS start"),
            items,
            "start",
        )
    )
    positives = _add_cosine(
        day.with_features(later_edges.join(day.ties, EDGE_KEYS, "left_anti"))
    )
    negatives = _exclude_existing_edges(sampled, later_edges).selectExpr(
        "*", "false AS formed", f"{stride} AS copies"
    )
    return _add_closeness(
        negatives.unionByName(
            positives.selectExpr("*", "true AS formed", "1 AS copies")
        )
    )


def _generate_community_candidates(
    day: GraphSnapshot, model: LinearModel, places: int
) -> DataFrame:
    """Generate unjoined communities with their features, including each user's top ``places``.

    The search does not exclude a user's existing communities, so it over-fetches by that number.
    """
    users = day.users.selectExpr("user_id", "vector", f"user_ties + {places} AS wanted")
    items = day.items_by(_item_log_odds(model)).withColumn(
        "appeal", _item_log_odds(model)
    )
    similarity_weight = model.weights.get(CLOSENESS_FEATURE, 0.0) * MAX_CLOSENESS**0.5
    candidates = find_top_items(
        users, items, similarity_weight, COSINE_POWER / 2, FIXED_POINT_SCALE
    )
    return _add_closeness(
        day.with_features(candidates.join(day.ties, EDGE_KEYS, "left_anti"))
    )
