"""Activity models: churn prediction, post engagement forecasting and user segmentation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count_distinct,
    expr,
    log1p,
    to_date,
)

from kithmart.analytics.facts import get_post_responses
from kithmart.entities import ACTIVITY, Layer
from kithmart.functions.times import DateLike, DayRange, as_date, is_before_day
from kithmart.marts.activity import union_activity_events
from kithmart.models.linear import fit_classifier, fit_regression
from kithmart.operators.combine import join_dimension
from kithmart.operators.lineage import materialize

CHURN_DAYS = 30
CHURN_FEATURES = (
    "ln(active_days)",
    "ln(actions)",
    "log1p(last_week_days)",
    "ln(days_silent)",
    "ln(days_known)",
)

# Smoothing pseudo-count: shrinks an author's mean towards the global mean, as if they had this many extra average posts.
PRIOR_POSTS = 2
ENGAGEMENT_FEATURES = (
    f"earlier_outcomes / (earlier_posts + {PRIOR_POSTS})",
    f"1 / (earlier_posts + {PRIOR_POSTS})",
    "log1p(earlier_posts)",
    "sin(hour(posted_at) * pi() / 12)",
    "cos(hour(posted_at) * pi() / 12)",
    "int(weekday(posted_at) >= 5)",
)


def compute_churn_scores(actions: DataFrame, cutoff: DateLike) -> DataFrame:
    """Return the churn probability and actual outcome for each user active in the 30 days before ``cutoff``.

    Churn means no activity in the next 30 days. The model is trained on a snapshot from 30 days earlier, whose labels
    were already known at the cutoff.
    """
    cutoff = as_date(cutoff)
    user_days = materialize(
        actions.groupBy("user_id", to_date("created_at").alias("dt")).count()
    )
    model = fit_classifier(
        _build_churn_snapshot(user_days, cutoff - timedelta(CHURN_DAYS)),
        CHURN_FEATURES,
        "churned",
    )
    return _build_churn_snapshot(user_days, cutoff).select(
        "user_id", "churned", model.probability().alias("churn_score")
    )


def forecast_engagement(
    posts: DataFrame, responses: Layer, days: DayRange
) -> DataFrame:
    """Return the 24-hour responder count and predicted ln(1 + responders) for each post in ``days``.

    Predictions are made as of posting time. The model is trained on posts whose first 24 hours ended before ``days``.
    To avoid leakage, author history only includes posts from at least two calendar days earlier, whose first 24 hours
    had ended when the new post was created.
    """
    posts = materialize(
        posts.selectExpr("post_id", "user_id AS author_id", "created_at AS posted_at")
    )
    first_day_responses = join_dimension(
        get_post_responses(responses), posts, "post_id"
    )
    first_day_responses = first_day_responses.filter(
        "created_at >= posted_at AND created_at < posted_at + INTERVAL 24 HOURS"
    )
    responders = first_day_responses.groupBy("post_id").agg(
        count_distinct("user_id").alias("responders")
    )
    outcomes = materialize(
        posts.join(responders, "post_id", "left")
        .fillna(0)
        .withColumn("dt", to_date("posted_at"))
    )

    history_window = "OVER (PARTITION BY author_id ORDER BY dt RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)"
    author_history = (
        outcomes.groupBy("author_id", "dt")
        .agg(
            expr("count(*) AS posts"),
            expr("sum(CAST(log1p(responders) AS decimal(8, 6))) AS outcomes"),
        )
        .selectExpr(
            "author_id",
            "dt",
            f"coalesce(sum(posts) {history_window}, 0) AS earlier_posts",
            f"coalesce(double(sum(outcomes) {history_window}), 0) AS earlier_outcomes",
        )
    )
    examples = join_dimension(outcomes, author_history, ["author_id", "dt"])
    train_df = examples.filter(is_before_day("posted_at", days.first - timedelta(1)))
    model = fit_regression(train_df, ENGAGEMENT_FEATURES, "log1p(responders)")
    forecast_df = examples.filter(days.holds_time("posted_at"))
    return forecast_df.select(
        "post_id", "responders", model.value().alias("predicted_log")
    )


def compute_user_segments(layer: Layer, num_segments: int = 4) -> DataFrame:
    """Return each user's post, comment and reaction counts and a k-means segment based on the log-scaled counts.

    Users with identical counts are aggregated into one weighted point, so the training set stays small regardless of
    the number of users. Segments are numbered from least to most active.
    """
    count_columns = [entity.table for entity in ACTIVITY]
    count_exprs = [
        expr(f"count_if(kind = '{entity.name}') AS {entity.table}")
        for entity in ACTIVITY
    ]
    users = materialize(
        union_activity_events(layer).groupBy("user_id").agg(*count_exprs)
    )
    point = array(*map(log1p, count_columns))
    centers = _fit_cluster_centers(
        materialize(
            users.groupBy(*count_columns).count().select(point.alias("point"), "count")
        ),
        num_segments,
    )
    distances = _squared_distances(
        sorted(centers, key=sum) or [[0.0] * len(count_columns)]
    )
    segment = (array_position(distances, array_min(distances)) - 1).cast("int")
    return users.withColumn("point", point).select(
        "user_id", *count_columns, segment.alias("segment")
    )


def _build_churn_snapshot(user_days: DataFrame, as_of: date) -> DataFrame:
    with_age = user_days.selectExpr(
        "user_id", "count", f"datediff(DATE '{as_of}', dt) AS age"
    )
    history_filter = "FILTER (WHERE age > 0)"
    return (
        with_age.filter(f"age > -{CHURN_DAYS} AND age <= {CHURN_DAYS}")
        .groupBy("user_id")
        .agg(
            expr(f"count(*) {history_filter} AS active_days"),
            expr(f"sum(count) {history_filter} AS actions"),
            expr(f"count_if(age <= 7) {history_filter} AS last_week_days"),
            expr(f"min(age) {history_filter} AS days_silent"),
            expr(f"max(age) {history_filter} AS days_known"),
            expr("min(age) > 0 AS churned"),
        )
        .filter("active_days > 0")
    )


def _fit_cluster_centers(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return ``num_clusters`` centers of non-empty clusters, or the points themselves if there are at most that many."""
    first_rows = points.take(num_clusters + 1)
    if len(first_rows) <= num_clusters:
        return [row.point for row in first_rows]
    kmeans = KMeans(k=num_clusters, weightCol="count", seed=1, maxIter=100, tol=5e-3)
    model = kmeans.fit(points.withColumn("features", array_to_vector("point")))
    centers = [
        center.tolist()
        for center, size in zip(model.clusterCenters(), model.summary.clusterSizes)
        if size
    ]
    while len(centers) < num_clusters:
        centers.append(
            points.orderBy(array_min(_squared_distances(centers)).desc(), "point")
            .first()
            .point
        )
    return centers


def _squared_distances(centers: list[list[float]]) -> Column:
    def squared_distance_sql(center: list[float]) -> str:
        return " + ".join(
            f"pow(point[{dim}] - {value}D, 2)" for dim, value in enumerate(center)
        )

    return expr(f"array({', '.join(map(squared_distance_sql, centers))})")
