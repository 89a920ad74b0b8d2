"""User behavior analytics over time.

Actions are aggregated to one row per user and day or week before any window function is applied, so even the most
active account's window partition is bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, to_date

from kithmart.analytics.facts import get_post_responses
from kithmart.entities import (
    ACTIVITY,
    COMMENT,
    FRIEND,
    GROUP_MEMBER,
    LIKE,
    POST,
    REACTION,
    USER,
    Layer,
)
from kithmart.functions.measures import totals
from kithmart.functions.times import (
    DateLike,
    DayRange,
    is_before_day,
    period_number,
    period_start,
    week_start,
)
from kithmart.network.friendships import symmetrize_pairs, get_friend_pairs
from kithmart.operators.combine import join_dimension, union_all
from kithmart.operators.lineage import materialize, materialize_layer
from kithmart.operators.ranking import first_per_key, top_n_per_key


def summarize_users(layer: Layer) -> DataFrame:
    """Return each user's activity counts, active days, friend and community counts, and responses received."""
    extra_columns = {
        POST: ["post_id"],
        COMMENT: ["post_id"],
        REACTION: ["target_type", "target_id"],
    }
    activity = materialize_layer(
        {
            entity: layer[entity].select("user_id", "created_at", *columns)
            for entity, columns in extra_columns.items()
        }
    )
    count_columns = [entity.table for entity in ACTIVITY]
    daily_activity = (
        union_all(
            df.selectExpr("user_id", "created_at", f"1 AS {entity.table}")
            for entity, df in activity.items()
        )
        .groupBy("user_id", to_date("created_at").alias("dt"))
        .agg(*totals(*count_columns), F.max("created_at").alias("last_active_at"))
    )
    response_counts = (
        get_post_responses(activity)
        .groupBy("post_id")
        .count()
        .join(activity[POST], "post_id")
    )
    metric_inputs = [
        daily_activity,
        symmetrize_pairs(get_friend_pairs(layer[FRIEND])).selectExpr(
            "user_id", "1 AS friends"
        ),
        layer[GROUP_MEMBER].selectExpr("user_id", "1 AS communities"),
        response_counts.selectExpr("user_id", "count AS received"),
    ]
    user_metrics = (
        union_all(metric_inputs)
        .groupBy("user_id")
        .agg(
            *totals(*count_columns),
            count("dt").alias("active_days"),
            F.max("last_active_at").alias("last_active_at"),
            *totals("friends", "communities", "received"),
        )
    )
    return (
        layer[USER]
        .select("user_id", "name")
        .join(user_metrics, "user_id", "left")
        .fillna(0)
    )


def compute_cohort_retention(users: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the share of each weekly sign-up cohort that is active in its sign-up week and in each later week."""
    cohorts = users.select("user_id", week_start("created_at").alias("cohort_week"))
    cohort_sizes = cohorts.groupBy("cohort_week").agg(expr("count(*) AS cohort_size"))
    return (
        _distinct_active_weeks(actions)
        .join(cohorts, "user_id")
        .filter("week_start >= cohort_week")
        .groupBy(
            "cohort_week",
            expr("CAST(datediff(week_start, cohort_week) DIV 7 AS int) AS week_no"),
        )
        .agg(expr("count(*) AS active_users"))
        .join(cohort_sizes, "cohort_week")
        .selectExpr(
            "cohort_week",
            "week_no",
            "cohort_size",
            "active_users",
            "active_users / cohort_size AS retention",
        )
    )


def compute_growth_accounting(actions: DataFrame, date_range: DayRange) -> DataFrame:
    """Count the active, new, retained, returning and lost users for each week that starts in ``date_range``."""
    user_window = "OVER (PARTITION BY user_id ORDER BY week_start)"
    user_weeks = _distinct_active_weeks(actions).selectExpr(
        "week_start AS week",
        f"""CASE WHEN lag(week_start) {user_window} IS NULL THEN 'new'
            WHEN lag(week_start) {user_window} = week_start - 7 THEN 'retained' ELSE 'returning' END AS arrival""",
        f"IF(lead(week_start) {user_window} = week_start + 7, NULL, 'lost') AS departure",
    )
    changes = user_weeks.selectExpr(
        "stack(2, week, arrival, week + 7, departure) AS (week_start, change)"
    )
    week_spine = (
        date_range.calendar(actions.sparkSession)
        .filter("weekday(dt) = 0")
        .toDF("week_start")
    )
    statuses = ("new", "retained", "returning", "lost")
    status_counts = [
        expr(f"count_if(change = '{status}') AS {status}_users") for status in statuses
    ]
    return (
        union_all([changes.filter(date_range.holds_day("week_start")), week_spine])
        .groupBy("week_start")
        .agg(expr("count_if(change <> 'lost') AS active_users"), *status_counts)
    )


def compute_activity_streaks(actions: DataFrame) -> DataFrame:
    """Return each user's active days, number of daily streaks, and the length and start of the longest streak."""
    active_days = actions.select(
        "user_id", to_date("created_at").alias("dt")
    ).distinct()
    # Gaps and islands: the date minus its row number is constant within a streak.
    streaks = (
        active_days.selectExpr(
            "*", "dt - row_number() OVER (PARTITION BY user_id ORDER BY dt) AS run"
        )
        .groupBy("user_id", "run")
        .agg(expr("count(*) AS days"), expr("min(dt) AS first_day"))
    )
    return streaks.groupBy("user_id").agg(
        expr("sum(days) AS active_days"),
        expr("count(*) AS streaks"),
        expr("max(days) AS longest_days"),
        expr("min_by(first_day, struct(-days, first_day)) AS longest_start"),
    )


def compute_activation_funnel(layer: Layer, days: int = 14) -> DataFrame:
    """Count, per sign-up week, the users who within ``days`` made a friend, then posted, then got another's comment."""
    users = layer[USER].selectExpr(
        "user_id", "created_at AS opens", f"created_at + INTERVAL {days} DAYS AS closes"
    )
    window_columns = ["user_id", "opens", "closes"]
    friend_events = layer[FRIEND].filter("user_id <> friend_id")
    friend_events = friend_events.selectExpr(
        "explode(array(user_id, friend_id)) AS user_id", "created_at"
    )
    made_friend = (
        join_dimension(friend_events, users, "user_id")
        .filter("created_at >= opens AND created_at < closes")
        .groupBy(*window_columns)
        .agg(F.min("created_at").alias("befriended_at"))
    )
    posted = (
        join_dimension(layer[POST], made_friend, "user_id")
        .filter("created_at >= befriended_at AND created_at < closes")
        .select(*window_columns, "post_id", "created_at")
    )
    comments = layer[COMMENT].selectExpr(
        "post_id", "user_id AS commenter_id", "created_at AS commented_at"
    )
    got_comment = join_dimension(comments, posted, "post_id").filter(
        "commenter_id <> user_id AND commented_at >= created_at AND commented_at < closes"
    )
    steps = {
        "signed_up": users,
        "made_friend": made_friend,
        "posted": posted,
        "got_comment": got_comment,
    }
    return (
        union_all(
            df.selectExpr("user_id", "opens", f"{step} AS step")
            for step, df in enumerate(steps.values())
        )
        .groupBy("user_id", week_start("opens").alias("signup_week"))
        .agg(F.max("step").alias("step"))
        .groupBy("signup_week")
        .agg(
            *[
                expr(f"count_if(step >= {step}) AS {name}")
                for step, name in enumerate(steps)
            ]
        )
    )


def detect_activity_bursts(layer: Layer, min_events: int = 15) -> DataFrame:
    """Find users with at least ``min_events`` likes and reactions in a 60-second window starting at one such event.

    A 60-second window overlaps at most two clock minutes, one of which must contain at least half of the burst, so only
    those busy minutes and their neighbors are examined. A window's count is the events in its starting minute, minus
    those before its start, plus the next minute's events before the same offset. This takes one running sum per user
    and minute, which avoids skew by spreading a bot's events across many tasks.
    """
    events = union_all(
        layer[entity].select("user_id", "created_at") for entity in (LIKE, REACTION)
    )
    events = materialize(events.withColumn("minute", period_number("created_at", 60)))
    busy_minutes = (
        events.groupBy("user_id", "minute").count().filter(f"2 * count >= {min_events}")
    )
    candidates = busy_minutes.selectExpr(
        "user_id", "explode(sequence(minute - 1, minute + 1)) AS minute"
    ).distinct()
    offset_counts = (
        join_dimension(
            events, materialize(candidates), ["user_id", "minute"], "left_semi"
        )
        .withColumn("elapsed", col("created_at") - period_start("minute", 60))
        .selectExpr(
            "user_id",
            "elapsed",
            "stack(2, minute, 1, 0, minute - 1, 0, 1) AS (minute, own, next)",
        )
        .groupBy("user_id", "minute", "elapsed")
        .agg(*totals("own", "next"))
    )
    over_prefix = "OVER (PARTITION BY user_id, minute ORDER BY elapsed ROWS BETWEEN UNBOUNDED PRECEDING AND"
    count_sql = f"sum(own) {over_prefix} UNBOUNDED FOLLOWING) + coalesce(sum(next - own) {over_prefix} 1 PRECEDING), 0)"
    bursts = (
        offset_counts.selectExpr("*", f"{count_sql} AS peak_events")
        .filter(f"own > 0 AND peak_events >= {min_events}")
        .select(
            "user_id",
            "peak_events",
            (period_start("minute", 60) + col("elapsed")).alias("peak_start"),
        )
    )
    peaks = first_per_key(bursts, ["user_id"], [desc("peak_events"), "peak_start"])
    return peaks.join(
        events.groupBy("user_id").agg(expr("count(*) AS total_events")), "user_id"
    )


def build_home_feeds(
    posts: DataFrame, friends: DataFrame, as_of: DateLike, length: int = 10
) -> DataFrame:
    """Build each user's feed from the latest posts their friends created before ``as_of``.

    Only an author's latest ``length`` posts can appear in a feed, so posts are limited before the join to cap fan-out.
    """
    order_by = [desc("created_at"), "post_id"]
    published = posts.filter(is_before_day("created_at", as_of)).selectExpr(
        "user_id AS author_id", "post_id", "created_at"
    )
    latest_posts = top_n_per_key(published, ["author_id"], order_by, length).drop(
        "place"
    )
    candidates = join_dimension(
        symmetrize_pairs(get_friend_pairs(friends)).toDF("user_id", "author_id"),
        latest_posts,
        "author_id",
    )
    return top_n_per_key(candidates, ["user_id"], order_by, length).select(
        "user_id", "place", "post_id", "author_id", "created_at"
    )


def _distinct_active_weeks(actions: DataFrame) -> DataFrame:
    return actions.select(
        "user_id", week_start("created_at").alias("week_start")
    ).distinct()
