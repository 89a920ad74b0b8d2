"""The platform and community marts, which aggregate user activity by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from kithmart.entities import ACTIVITY, GROUP_MEMBER, Entity, Layer
from kithmart.functions.measures import ALL, ratio
from kithmart.functions.times import DayRange
from kithmart.operators.combine import union_all

# Trailing window length, in days, for each active-user metric.
ACTIVE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}
MAX_WINDOW_DAYS = max(ACTIVE_WINDOWS.values())


def union_activity_events(layer: Layer, *extra_columns: str) -> DataFrame:
    """Union posts, comments and reactions into rows of ``kind``, ``event_id``, ``user_id`` and ``created_at``."""
    return union_all(
        layer[entity].selectExpr(
            f"'{entity.name}' AS kind",
            f"{entity.key[0]} AS event_id",
            "user_id",
            "created_at",
            *extra_columns,
        )
        for entity in ACTIVITY
    )


def compute_platform_stats(detail: Layer, days: DayRange) -> DataFrame:
    """Return one row per day with content counts, exact DAU, WAU and MAU, and their ratios.

    On each day a user is counted once, through their latest active day, so each active day is valid until the user's
    next one. Active days with the same date and span are pre-aggregated before being exploded into calendar days. The
    cost therefore scales with the number of active days, rather than with active days times the window length.
    """
    kind_by_column = {f"total_{entity.table}": entity.name for entity in ACTIVITY}
    events = _get_events_for_days(
        detail, ACTIVITY, days.reaching_back(MAX_WINDOW_DAYS - 1)
    )
    active_days = events.groupBy("user_id", "dt").agg(
        *[
            expr(f"count_if(kind = '{kind}') AS {column}")
            for column, kind in kind_by_column.items()
        ]
    )
    span_sql = f"least(datediff(lead(dt) OVER (PARTITION BY user_id ORDER BY dt), dt), {MAX_WINDOW_DAYS})"
    cohorts = (
        active_days.selectExpr(
            "dt AS active_on", f"{span_sql} AS span", *kind_by_column
        )
        .groupBy("active_on", "span")
        .agg(
            expr("count(*) AS users"),
            *[F.sum(column).alias(column) for column in kind_by_column],
        )
    )
    cohort_days = cohorts.selectExpr(
        "*", "explode(sequence(0, span - 1)) AS age"
    ).selectExpr("*", "active_on + age AS dt")
    daily_counts = (
        union_all(
            [
                cohort_days.filter(days.holds_day("dt")),
                days.calendar(events.sparkSession),
            ]
        )
        .groupBy("dt")
        .agg(
            *[
                expr(f"sum(IF(age = 0, {column}, 0)) AS {column}")
                for column in kind_by_column
            ],
            *[
                expr(f"sum(IF(age < {length}, users, 0)) AS {name}")
                for name, length in ACTIVE_WINDOWS.items()
            ],
        )
    )
    return daily_counts.select(
        "dt",
        *kind_by_column,
        ratio("total_comments + total_reactions", "total_posts").alias(
            "interactions_per_post"
        ),
        *ACTIVE_WINDOWS,
        ratio("dau", "wau").alias("dau_wau_ratio"),
        ratio("wau", "mau").alias("wau_mau_ratio"),
    )


def compute_community_stats(detail: Layer, days: DayRange) -> DataFrame:
    """Count new memberships and content per day. Posts have no community ID, so each day has one network-wide row."""
    entity_by_column = {"new_members": GROUP_MEMBER} | {
        entity.table: entity for entity in ACTIVITY
    }
    events = _get_events_for_days(detail, list(entity_by_column.values()), days)
    count_exprs = [
        expr(f"count_if(kind = '{entity.name}') AS {column}")
        for column, entity in entity_by_column.items()
    ]
    with_empty_days = union_all([events, days.calendar(events.sparkSession)])
    return with_empty_days.groupBy("dt").agg(
        lit(ALL).alias("community_id"), *count_exprs
    )


def _get_events_for_days(
    detail: Layer, entities: Sequence[Entity], days: DayRange
) -> DataFrame:
    def select_events(entity: Entity) -> DataFrame:
        df = detail[entity].filter(days.holds_time(entity.time_field))
        if "month_key" in df.columns:
            df = df.filter(f"month_key BETWEEN {days.first:%Y%m} AND {days.last:%Y%m}")
        return df.selectExpr(
            f"'{entity.name}' AS kind",
            "user_id",
            f"CAST({entity.time_field} AS date) AS dt",
        )

    return union_all(map(select_events, entities))
