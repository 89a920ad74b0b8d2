"""Post engagement metrics. Input layers must be deduplicated to one complete row per event key."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, explode, expr, lit, to_date

from kithmart.analytics.facts import get_post_authors, get_post_responses
from kithmart.entities import (
    COMMENT,
    FRIEND,
    MEDIA,
    MEDIA_TYPES,
    PINNED_POST,
    POST,
    REACTION_VALUES,
    TARGET_TYPES,
    Layer,
)
from kithmart.functions.measures import ALL, ratio, totals
from kithmart.functions.times import week_start
from kithmart.network.friendships import order_endpoints
from kithmart.operators.combine import join_dimension, union_all
from kithmart.operators.lineage import materialize
from kithmart.operators.ranking import exact_percentiles, top_n_per_key


def compute_post_engagement(layer: Layer) -> DataFrame:
    """Count comments, likes, reactions, distinct responders, media and pins per post."""
    kind_by_col = {"comments": "comment", "likes": "like", "reactions": "reaction"}
    per_responder = get_post_responses(layer).groupBy("post_id", "user_id")
    per_responder = per_responder.agg(
        *[
            expr(f"count_if(kind = '{kind}') AS {name}")
            for name, kind in kind_by_col.items()
        ]
    )
    measure_cols = [*kind_by_col, "responders", "media", "pins"]
    contributions = [
        per_responder.selectExpr("post_id", *kind_by_col, "1 AS responders"),
        layer[MEDIA].selectExpr("attached_to_post AS post_id", "1 AS media"),
        layer[PINNED_POST].selectExpr("post_id", "1 AS pins"),
    ]
    counts = union_all(contributions).groupBy("post_id").agg(*totals(*measure_cols))
    return (
        get_post_authors(layer)
        .select("post_id", "author_id")
        .join(counts, "post_id", "left")
        .fillna(0, measure_cols)
    )


def rank_daily_top_posts(layer: Layer, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` posts by responses received that day, with their share of the daily total."""
    daily_counts = get_post_responses(layer).groupBy(
        "post_id", to_date("created_at").alias("dt")
    )
    daily_counts = materialize(
        join_dimension(
            daily_counts.agg(expr("count(*) AS interactions")),
            get_post_authors(layer),
            "post_id",
        )
    )
    daily_totals = daily_counts.groupBy("dt").agg(
        F.sum("interactions").alias("day_total")
    )
    top_posts = top_n_per_key(
        daily_counts, ["dt"], [desc("interactions"), "post_id"], n
    ).join(daily_totals, "dt")
    share_expr = "interactions / day_total AS day_share"
    return top_posts.selectExpr(
        "dt", "place", "post_id", "author_id", "interactions", share_expr
    )


def build_reaction_cube(reactions: DataFrame) -> DataFrame:
    """Build a cube of exact reaction, distinct user and distinct target counts by week, target type and reaction value.

    A plain cube with two distinct counts expands every row 24 times. Instead, each user and target is aggregated, per
    week and overall, into a bitmask recording which of the ten (type, value) combinations it occurs in. Rows are then
    counted by mask, and all subtotals are derived from that small table.
    """
    combinations = list(product(TARGET_TYPES, REACTION_VALUES))
    when_clauses = " ".join(
        f"WHEN target_type = '{target_type}' AND reaction = '{value}' THEN {1 << bit_index}"
        for bit_index, (target_type, value) in enumerate(combinations)
    )
    cell_exprs = []
    for target_type, value in product((*TARGET_TYPES, ALL), (*REACTION_VALUES, ALL)):
        cell_bits = [
            target_type in (ALL, combo_type) and value in (ALL, combo_value)
            for combo_type, combo_value in combinations
        ]
        cell_exprs.append(
            f"struct('{target_type}', '{value}', {sum(bit << bit_index for bit_index, bit in enumerate(cell_bits))})"
        )

    # Emit each reaction twice: once for its own week, and once with a null week for the all-weeks subtotal.
    week_col = explode(array(week_start("created_at"), lit(None)))
    unpivot_expr = "stack(3, 'reactions', string(mask), 'users', user_id, target_type, target_id) AS (subject, subject_id)"
    return (
        reactions.withColumn("mask", expr(f"CASE {when_clauses} END"))
        .withColumn("week", week_col)
        .selectExpr("week", "mask", unpivot_expr)
        .groupBy("week", "subject", "subject_id")
        .agg(expr("bit_or(mask) AS mask"), expr("count(*) AS count"))
        .groupBy("week", "mask")
        .agg(
            expr("sum(count) FILTER (WHERE subject = 'reactions') AS reactions"),
            expr("count_if(subject = 'users') AS users"),
            expr(f"count_if(subject IN {TARGET_TYPES}) AS targets"),
        )
        .selectExpr(
            "*",
            f"inline(array({', '.join(cell_exprs)})) AS (target_type, reaction, cell)",
        )
        .filter("mask & cell <> 0")
        .groupBy(
            expr(f"coalesce(CAST(week AS string), '{ALL}') AS week_start"),
            "target_type",
            "reaction",
        )
        .agg(*totals("reactions", "users", "targets"))
    )


def compute_first_comment_latency(layer: Layer) -> DataFrame:
    """Compute percentiles of the seconds from a post to its first non-author comment, by post date.

    Also returns each date's total posts and the number that received such a comment.
    """
    posts = get_post_authors(layer)
    non_author_comments = join_dimension(layer[COMMENT], posts, "post_id").filter(
        "user_id <> author_id AND created_at >= posted_at"
    )
    latencies = non_author_comments.groupBy("post_id").agg(
        expr("min(CAST(created_at - posted_at AS bigint)) AS wait")
    )
    histogram = materialize(
        posts.join(latencies, "post_id", "left")
        .groupBy(to_date("posted_at").alias("dt"), "wait")
        .count()
    )
    daily_counts = histogram.groupBy("dt").agg(
        expr("sum(count) AS posts"), expr("sum(nvl2(wait, count, 0)) AS answered")
    )
    percentiles = exact_percentiles(
        histogram, ["dt"], "wait", "count", {"median_wait_s": 50, "p90_wait_s": 90}
    )
    return daily_counts.join(percentiles, "dt", "left")


def compute_engagement_by_media(layer: Layer) -> DataFrame:
    """Compute responses per post by media class: no media, each single media type, or mixed types."""
    type_index_expr = (
        f"nullif(array_position(array{MEDIA_TYPES}, media_type), 0) AS type"
    )
    contributions = [
        layer[POST].selectExpr("post_id", "true AS is_post"),
        layer[MEDIA].selectExpr("attached_to_post AS post_id", type_index_expr),
        get_post_responses(layer).selectExpr("post_id", "1 AS response"),
    ]
    media_class_expr = f"""CASE WHEN min(type) IS NULL THEN 'none' WHEN min(type) < max(type) THEN 'mixed'
        ELSE element_at(array{MEDIA_TYPES}, CAST(min(type) AS int)) END AS media_class"""
    posts = union_all(contributions).groupBy("post_id")
    posts = posts.agg(
        expr("any(is_post) AS is_post"),
        expr(media_class_expr),
        expr("count(response) AS responses"),
    )
    histogram = materialize(
        posts.filter("is_post").groupBy("media_class", "responses").count()
    )
    class_stats = histogram.groupBy("media_class").agg(
        expr("sum(count) AS posts"),
        expr("sum(IF(responses = 0, count, 0)) AS silent_posts"),
        expr("sum(responses * count) AS interactions"),
        expr("sum(responses * count) / sum(count) AS interactions_per_post"),
    )
    medians = exact_percentiles(
        histogram, ["media_class"], "responses", "count", {"median_interactions": 50}
    )
    return class_stats.join(medians, "media_class")


def count_responses_by_relationship(layer: Layer) -> DataFrame:
    """Count daily post responses from the author, the author's friends as of the response time, and everyone else."""
    friendships = (
        layer[FRIEND]
        .groupBy(*order_endpoints("user_id", "friend_id"))
        .agg(F.min("created_at").alias("since"))
    )
    responses = join_dimension(
        get_post_responses(layer), get_post_authors(layer), "post_id"
    )
    responses = responses.select("created_at", *order_endpoints("user_id", "author_id"))
    return (
        join_dimension(responses, friendships, ["user_a", "user_b"], "left")
        .groupBy(to_date("created_at").alias("dt"))
        .agg(
            expr("count(*) AS responses"),
            expr("count_if(user_a = user_b) AS by_author"),
            expr("count_if(user_a <> user_b AND since <= created_at) AS by_friends"),
        )
        .select(
            "dt",
            "by_author",
            "by_friends",
            expr("responses - by_author - by_friends AS by_strangers"),
            ratio("by_friends", "responses").alias("friend_share"),
        )
    )
